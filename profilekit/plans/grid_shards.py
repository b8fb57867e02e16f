"""Jobs that convert snapshot slabs into shards of training records."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from profilekit.functions.catalogue import sim_month
from profilekit.functions.scaling import Scaling
from profilekit.operators.blocks import table_records, to_blocks
from profilekit.operators.chunks import SHARDS_PER_CHUNK, Chunking
from profilekit.operators.records import (
    N_ADDITIONAL_TABLE_SHARDS,
    source_name,
    split_name,
)
from profilekit.operators.samples import (
    GRID_RECORD_SCHEMA,
    count_complete_samples_by_day,
    grid_records,
)
from profilekit.operators.slabs import (
    GRID,
    Grid,
    classify,
    incomplete_samples,
    filter_malformed_slabs,
    sample_coverage,
)
from profilekit.plans.inputs import read_slabs, load_weighted_scaling
from profilekit.plans.settings import shards_path
from profilekit.plans.train_table import write_stats
from profilekit.sources.files import new_work_path
from profilekit.sources.outputs import collect_at_most, read_with_schema_of, write_table
from profilekit.sources.restart import (
    ROWS_PER_WRITE_BATCH,
    fingerprint,
    run_stage,
    get_work_unit_stats,
    write_units,
)
from profilekit.sources.tables import read_table, table_path


def write_grid_shards(
    slabs: DataFrame,
    scaling: Scaling,
    out_dir: str,
    grid: Grid = GRID,
    rows_per_wave: int = ROWS_PER_WRITE_BATCH,
) -> DataFrame:
    """Write the monthly shards, quarantined slabs and reports to ``out_dir``, and return the records.

    A single scan classifies the slabs and partitions them by month, so each write batch reads only its own
    months. That table and the shards are rewritten only for months with slabs in new or changed files.
    """
    spark = slabs.sparkSession
    n_months = grid.catalogue.n_months
    path = shards_path(out_dir, "grid")
    coverage_path = f"{out_dir}/sample_coverage"
    month = grid.catalogue.month_or_stray(concat_ws("/", "folder", "file_name"))
    month_stats = get_work_unit_stats(slabs, month, n_months + 1)

    def classify_slabs(months: list[str]) -> DataFrame:
        return classify(slabs.filter(month.isin(months)), grid).withColumn(
            "sim_month", month
        )

    write_units(
        spark,
        f"{out_dir}/slabs_by_month",
        "sim_month",
        fingerprint([], grid),
        month_stats,
        classify_slabs,
        math.inf,
    )
    classified = read_with_schema_of(classify_slabs([]), f"{out_dir}/slabs_by_month")

    def validate_slabs() -> None:
        write_table(
            filter_malformed_slabs(classified.drop("sim_month")),
            f"{out_dir}/quarantine/slabs",
        )
        coverage = write_table(sample_coverage(classified), coverage_path)
        write_table(
            incomplete_samples(coverage), f"{out_dir}/reports/incomplete_samples"
        )

    run_stage(
        spark,
        coverage_path,
        fingerprint([], grid, sorted(month_stats.items())),
        validate_slabs,
    )
    daily_counts = count_complete_samples_by_day(
        spark.read.parquet(coverage_path), grid
    )

    def build_records(months: list[str]) -> DataFrame:
        in_batch = col("sim_month").isin(months)
        return grid_records(
            classified.filter(in_batch), daily_counts.filter(in_batch), scaling, grid
        )

    monthly_counts = collect_at_most(
        daily_counts.groupBy("sim_month").sum("size"), n_months
    )
    work_units = {
        name: month_stats[name]._replace(n_rows=n_samples)
        for name, n_samples in monthly_counts
    }
    write_units(
        spark,
        path,
        "shard",
        fingerprint([], grid, scaling),
        work_units,
        build_records,
        rows_per_wave,
    )
    records = spark.read.schema(GRID_RECORD_SCHEMA).parquet(path)
    nan_counts = records.groupBy(sim_month(col("sim_hour")).alias("sim_month")).agg(
        *(F.sum(name).alias(name) for name in ("n_nan_before", "n_nan_after"))
    )
    write_table(nan_counts, f"{out_dir}/reports/nan_counts")
    return records.select("sim_hour", "col_id", "shard", "idx", "x", "targets")


def build_grid_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    grid: Grid = GRID,
    zero_infinities: bool = False,
    refreshed_in: str | None = None,
    rows_per_wave: int = ROWS_PER_WRITE_BATCH,
) -> DataFrame:
    """Standardise the complete snapshot samples with the saved statistics, and write two shards per month.

    Also writes the malformed slabs, incomplete samples and monthly NaN counts to ``out_dir``.
    Progress is committed in batches of about ``rows_per_wave`` rows. A restart skips completed months,
    and a late-arriving file rebuilds only the months it contains slabs for.
    """
    out_dir = out_dir or new_work_path(spark, "build-grid-shards")
    scaling = replace(
        load_weighted_scaling(spark, data_dir, refreshed_in),
        zero_infinities=zero_infinities,
    )
    return write_grid_shards(
        read_table(spark, data_dir, "snapshot_slabs"),
        scaling,
        out_dir,
        grid,
        rows_per_wave,
    )


def build_additional_training_set(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the extended training set: the first 28 table shards and all monthly shards, with the same scaling.

    Statistics come from the train table only. The statistics and the records (partitioned by split and shard)
    are written to ``out_dir/additional``, which the training jobs can use as their data directory.
    """
    dataset_dir = (
        f"{out_dir or new_work_path(spark, 'build-additional-training-set')}/additional"
    )
    train = read_table(spark, data_dir, "train_rows")
    slabs = read_slabs(spark, data_dir, GRID)
    chunking = Chunking.of(train)
    scaling = write_stats(
        train, chunking, read_table(spark, data_dir, "submission_template"), dataset_dir
    )

    blocks = to_blocks(
        train,
        chunking,
        scaling,
        math.ceil(N_ADDITIONAL_TABLE_SHARDS / SHARDS_PER_CHUNK),
    )
    shard = col("shard")
    table_shards = table_records(blocks).filter(shard < N_ADDITIONAL_TABLE_SHARDS)
    grid_shards = grid_records(
        slabs,
        count_complete_samples_by_day(sample_coverage(slabs), GRID),
        scaling,
        GRID,
    )
    columns = [
        shard,
        "idx",
        source_name(shard).alias("source"),
        split_name(shard).alias("split"),
        "x",
        "targets",
    ]
    records = table_shards.select("record_id", *columns).union(
        grid_shards.select("record_id", *columns)
    )
    return write_table(
        records, table_path(dataset_dir, "shard_records"), ["split", "shard"]
    ).drop("record_id")
