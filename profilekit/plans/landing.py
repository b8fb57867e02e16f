"""Jobs that ingest raw files into the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from profilekit.functions.catalogue import CATALOGUE, Catalogue
from profilekit.functions.csv_text import file_kind
from profilekit.functions.vectors import unpack
from profilekit.layout import NAMES_BY_KIND
from profilekit.operators import decoding
from profilekit.operators.deliveries import ingest
from profilekit.sources.decoders import Decoder, decode_snap
from profilekit.sources.files import new_work_path
from profilekit.sources.outputs import (
    collect_at_most,
    create_local_dataframe,
    scratch_tables,
    write_table,
)
from profilekit.sources.raw_files import (
    UNKNOWN_KIND,
    CsvPaths,
    read_csv_lines,
    read_snapshot_files,
)
from profilekit.sources.restart import fingerprint, get_work_unit_stats, write_units
from profilekit.sources.tables import WIDE_TABLES, read_table, table_path

SUMMARY_SCHEMA = "table_name string, n_rows bigint, n_refused_files bigint, n_refused_lines bigint, n_bad_lines bigint"


def land_csv_files(
    spark: SparkSession, data_dir: str, *, out_dir: str, paths: CsvPaths = CsvPaths()
) -> DataFrame:
    """Write the lines of all CSV files under ``data_dir`` to the ``csv_lines`` table.

    Files are classified as train, test or template using ``paths``, or by a directory of that name in their path.
    Lines from all other files are stored with an unknown kind.
    """
    return write_table(
        read_csv_lines(spark, data_dir, paths), table_path(out_dir, "csv_lines")
    )


def land_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    archive_dir: str | None = None,
    decoder: Decoder = decode_snap,
    catalogue: Catalogue = CATALOGUE,
) -> DataFrame:
    """Decode raw snapshot files into the ``snapshot_slabs`` table, partitioned by month.

    Reads from ``snapshot_files`` or, if given, from ``archive_dir``, whose listing is saved as ``archive_files``.
    Unexpected and unreadable files are listed in ``out_dir/quarantine/snapshot_files`` with a reason.
    A rerun decodes only the months whose files have changed. Returns the slabs with their source file and entry.
    """
    out_dir = out_dir or new_work_path(spark, "land-snapshot-files")
    if archive_dir:
        files = read_snapshot_files(spark, archive_dir, catalogue)
        listing = files.selectExpr(
            "file_path", "size_bytes", "written_at AS fetched_at"
        )
        write_table(listing, table_path(out_dir, "archive_files"))
    else:
        files = read_table(spark, data_dir, "snapshot_files")
    month = catalogue.month_or_stray(col("file_path"))
    max_months = catalogue.n_months + 1
    files_to_rank = None if decoding.file_ids_fit_slab_ids(files) else files
    config_fingerprint = fingerprint(
        [files] if files_to_rank else [],
        catalogue,
        getattr(decoder, "__qualname__", decoder),
    )

    def filter_files(months: list[str]) -> DataFrame:
        return files.withColumn("sim_month", month).filter(month.isin(months))

    def validate_files(months: list[str]) -> DataFrame:
        return decoding.validate_files(
            filter_files(months), decoder, catalogue
        ).repartition("sim_month")

    def decode_slabs(months: list[str]) -> DataFrame:
        return decoding.with_slab_ids(
            decoding.decode_files(filter_files(months), decoder, catalogue),
            files_to_rank,
        )

    month_stats = get_work_unit_stats(files, month, max_months)
    report_path = f"{out_dir}/reports/snapshot_files"
    write_units(
        spark, report_path, "sim_month", config_fingerprint, month_stats, validate_files
    )
    validation_results = spark.read.schema(decoding.FILE_VALIDATION_SCHEMA).parquet(
        report_path
    )
    write_table(
        validation_results.filter("reason IS NOT NULL").drop("n_slabs"),
        f"{out_dir}/quarantine/snapshot_files",
    )

    slab_counts = collect_at_most(
        validation_results.groupBy("sim_month").sum("n_slabs"), max_months
    )
    work_units = {
        name: month_stats[name]._replace(n_rows=n_slabs)
        for name, n_slabs in slab_counts
        if n_slabs
    }
    write_units(
        spark,
        table_path(out_dir, "snapshot_slabs"),
        "sim_month",
        config_fingerprint,
        work_units,
        decode_slabs,
    )
    return (
        spark.read.schema(decoding.LANDED_SCHEMA)
        .parquet(table_path(out_dir, "snapshot_slabs"))
        .drop("sim_month")
    )


@scratch_tables()
def write_wide_tables(
    lines: DataFrame, out_dir: str, strict_kinds: tuple[str, ...]
) -> list[dict]:
    """Write the three wide tables and the quarantined data to ``out_dir``, and return a summary per file kind."""
    line_counts = lines.groupBy("file_name").agg(count("*").alias("n_lines"))

    def quarantine_files(files: DataFrame, kind: str) -> dict[str, int]:
        quarantined = write_table(files, f"{out_dir}/quarantine/{kind}_files")
        counts = quarantined.selectExpr(
            "count(*) AS n_refused_files",
            "coalesce(sum(n_lines), 0) AS n_refused_lines",
        )
        return counts.first().asDict()

    unknown_files = line_counts.filter(file_kind(col("file_name")).isNull()).withColumn(
        "reason", lit("unknown_kind")
    )
    summary = [
        {
            "table_name": UNKNOWN_KIND,
            "n_rows": 0,
            **quarantine_files(unknown_files, UNKNOWN_KIND),
            "n_bad_lines": 0,
        }
    ]
    for kind, table in WIDE_TABLES.items():
        ingested = ingest(lines, kind, strict=kind in strict_kinds)
        wide = ingested.rows.selectExpr(
            "row_no AS row_id", "sample_id", *unpack("values", NAMES_BY_KIND[kind])
        )
        summary.append(
            {
                "table_name": table,
                "n_rows": write_table(wide, table_path(out_dir, table)).count(),
                **quarantine_files(
                    ingested.refused_files.join(line_counts, "file_name"), kind
                ),
                "n_bad_lines": write_table(
                    ingested.bad_lines, f"{out_dir}/quarantine/{kind}_lines"
                ).count(),
            }
        )
    return summary


def build_wide_tables(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the delivered CSV lines into ``train_rows``, ``test_rows`` and ``submission_template``.

    ``row_id`` is assigned across files in file name order. Malformed train lines are quarantined individually;
    a test or template file with a malformed line is rejected entirely. Returns per-table counts of loaded rows,
    rejected files and their lines, and malformed lines. An extra ``unknown`` row counts files of unknown kind.
    """
    out_dir = out_dir or new_work_path(spark, "build-wide-tables")
    summary = write_wide_tables(
        read_table(spark, data_dir, "csv_lines"), out_dir, ("test", "template")
    )
    return create_local_dataframe(spark, summary, SUMMARY_SCHEMA)
