"""Jobs that validate decoded snapshot slabs and assemble them into samples."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when

from profilekit.functions.catalogue import sim_hour
from profilekit.operators import samples, slabs
from profilekit.operators.sample_table import SampleTable
from profilekit.operators.slabs import GRID, Grid
from profilekit.plans.inputs import read_slabs, load_weighted_scaling
from profilekit.sources.files import new_work_path
from profilekit.sources.outputs import write_table

DEFAULT_LATE_FROM = datetime(2024, 5, 16, tzinfo=UTC)


def validate_snapshot_slabs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, grid: Grid = GRID
) -> DataFrame:
    """Classify each slab as malformed (with a reason), superseded by corrections, or current.

    Malformed slabs are copied to ``out_dir/quarantine/slabs`` with their validation result.
    """
    out_dir = out_dir or new_work_path(spark, "validate-snapshot-slabs")
    ledger_df = slabs.slab_ledger(read_slabs(spark, data_dir, grid))
    write_table(slabs.filter_malformed_slabs(ledger_df), f"{out_dir}/quarantine/slabs")
    return slabs.slab_verdicts(ledger_df)


def snapshot_hour_coverage(
    spark: SparkSession, data_dir: str, *, grid: Grid = GRID
) -> DataFrame:
    """Report the number of complete grid columns per hour, and the variables missing from the rest."""
    return slabs.hour_coverage(slabs.sample_coverage(read_slabs(spark, data_dir, grid)))


def transpose_snapshots(
    spark: SparkSession, data_dir: str, *, grid: Grid = GRID
) -> DataFrame:
    """Transpose level-major slabs into the latest vertical profile for each variable and grid column."""
    label = slabs.slot_label(col("slot"))
    return slabs.get_latest_profiles(read_slabs(spark, data_dir, grid)).select(
        sim_hour(col("hour_index")).alias("sim_hour"),
        substring_index(label, ":", 1).alias("side"),
        substring_index(label, ":", -1).alias("var_name"),
        "col_id",
        "slab_id",
        "vals",
    )


def pair_snapshot_tendencies(
    spark: SparkSession, data_dir: str, *, grid: Grid = GRID
) -> DataFrame:
    """Pair each state profile before and after the model step, and compute its change per second."""
    return samples.compute_state_tendencies(read_slabs(spark, data_dir, grid), grid)


def assemble_grid_rows(
    spark: SparkSession, data_dir: str, *, grid: Grid = GRID
) -> DataFrame:
    """Assemble slabs into raw samples with the same layout as the train table."""
    return samples.assemble_samples(read_slabs(spark, data_dir, grid), grid).select(
        "sim_hour", "col_id", "x", "targets"
    )


def upsert_late_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    late_from: datetime = DEFAULT_LATE_FROM,
    grid: Grid = GRID,
) -> DataFrame:
    """Incrementally upsert slabs written at or after ``late_from`` into the sample table.

    If ``out_dir/samples`` does not exist yet, it is initialised from the earlier slabs. Returns the
    complete samples, each with its merge ``outcome``: inserted, updated or kept.
    """
    slabs_df = read_slabs(spark, data_dir, grid)
    is_late = col("written_at") >= late_from
    load_id = int(late_from.timestamp())
    table = SampleTable(
        spark,
        f"{out_dir or new_work_path(spark, 'upsert-late-snapshots')}/samples",
        grid,
    )
    if table.is_empty:
        table.merge(slabs_df.filter(~is_late), load=0)
    table.merge(slabs_df.filter(is_late), load_id)
    outcome = when(col("completed_by") == load_id, "inserted").when(
        col("changed_by") == load_id, "updated"
    )
    return table.samples().select(
        "sim_hour",
        "col_id",
        outcome.otherwise("kept").alias("outcome"),
        "last_written_at",
        "x",
        "targets",
    )


def audit_grid_cleaning(
    spark: SparkSession, data_dir: str, *, grid: Grid = GRID
) -> DataFrame:
    """Count the grid values that cleaning sets to 0 or leaves infinite, by month and column group."""
    samples_df = samples.assemble_samples(read_slabs(spark, data_dir, grid), grid)
    return samples.audit_non_finite_values(
        samples_df, load_weighted_scaling(spark, data_dir)
    )


def grid_drift_by_month(
    spark: SparkSession, data_dir: str, *, grid: Grid = GRID
) -> DataFrame:
    """Measure the monthly drift of the grid samples from the saved statistics, which are never refitted."""
    samples_df = samples.assemble_samples(read_slabs(spark, data_dir, grid), grid)
    return samples.compute_monthly_drift(
        samples_df, load_weighted_scaling(spark, data_dir)
    )
