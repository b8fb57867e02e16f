"""Jobs that validate delivered CSV files and ingest them into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from profilekit.functions.vectors import slice_array
from profilekit.layout import N_COLUMNS, N_INPUTS
from profilekit.operators import deliveries
from profilekit.sources.files import new_work_path
from profilekit.sources.outputs import scratch_tables, write_table
from profilekit.sources.tables import read_table


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header against the expected columns before ingestion."""
    return deliveries.header_report(read_table(spark, data_dir, "csv_lines"))


def report_csv_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every cell and line in the delivered files that would fail a strict cast."""
    return deliveries.cast_errors(read_table(spark, data_dir, "csv_lines"))


@scratch_tables()
def ingest_train_csv(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered train files into one typed table with consecutive row numbers.

    Lines are parsed against the layout's 925-column schema and written to ``out_dir/train``. Malformed lines and
    files with an invalid header go to ``out_dir/quarantine`` with a reason. A rerun overwrites all outputs.
    """
    out_dir = out_dir or new_work_path(spark, "ingest-train-csv")
    ingested = deliveries.ingest(
        read_table(spark, data_dir, "csv_lines"), "train", strict=False
    )
    write_table(ingested.refused_files, f"{out_dir}/quarantine/train_files")
    write_table(ingested.bad_lines, f"{out_dir}/quarantine/train_lines")
    columns = {
        "x": slice_array("values", range(N_INPUTS)),
        "targets": slice_array("values", range(N_INPUTS, N_COLUMNS)),
    }
    return write_table(
        ingested.rows.withColumns(columns).drop("values"), f"{out_dir}/train"
    )


@scratch_tables()
def ingest_test_csv(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the test files strictly: every row needs a prediction, so a file with any malformed line is rejected.

    Lines are parsed against the layout's 557-column schema and written to ``out_dir/test``. Rejected files
    are listed in ``out_dir/quarantine`` with their first error. A rerun overwrites both outputs.
    """
    out_dir = out_dir or new_work_path(spark, "ingest-test-csv")
    ingested = deliveries.ingest(
        read_table(spark, data_dir, "csv_lines"),
        "test",
        strict=True,
        number_by_file=True,
    )
    write_table(ingested.refused_files, f"{out_dir}/quarantine/test_files")
    return write_table(
        ingested.rows.withColumnRenamed("values", "x"), f"{out_dir}/test"
    )
