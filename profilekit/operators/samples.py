"""Assemble the latest profiles from snapshot slabs into samples, and assign samples to monthly shards.

Duplicate and superseded slabs are removed by this stage, so group sizes are bounded by the grid: a model day has
at most 9,216 samples, no matter how skewed the input is towards one month or file.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    isnan,
    lit,
    posexplode,
    row_number,
    sort_array,
    split_part,
    struct,
    transform,
    when,
    zip_with,
)

from profilekit.functions.aggregates import exact_mean, exact_std
from profilekit.functions.catalogue import HOURS_PER_DAY, day_index, sim_hour, sim_month
from profilekit.functions.columns import column_group
from profilekit.functions.scaling import Scaling
from profilekit.functions.vectors import (
    count_equal,
    is_finite,
    literal_array,
    or_nan,
    or_zero,
    slice_array,
)
from profilekit.layout import LEVELS, N_COLUMNS, N_INPUTS, STATE_PROFILES
from profilekit.operators.chunks import assign_round_robin
from profilekit.operators.distribution import cluster_by
from profilekit.operators.numbering import compute_bucket_offsets
from profilekit.operators.records import (
    SHARDS_PER_MONTH,
    first_monthly_shard,
    record_id,
)
from profilekit.operators.slabs import (
    ALL_SLOTS_MASK,
    INPUT_SLOTS,
    STATE_SLOT_NUMBERS,
    Grid,
    get_complete_samples,
    has_all_slots,
    get_latest_profiles,
)
from profilekit.sources.outputs import materialise_small

# Index ranges in the array formed by concatenating a sample's 39 profiles in slot order.
INPUT_POSITIONS = range(N_INPUTS)
STATE_BEFORE_POSITIONS = range(len(STATE_PROFILES) * LEVELS)
STATE_AFTER_POSITIONS = range(N_INPUTS, N_INPUTS + len(STATE_BEFORE_POSITIONS))
SCALARS_AFTER_POSITIONS = range(STATE_AFTER_POSITIONS.stop, N_COLUMNS)

# Days with few samples are grouped into runs of about this many samples to avoid small files.
SAMPLES_PER_RUN = 1024
GRID_RECORD_SCHEMA = (
    "record_id bigint, sim_hour string, col_id int, shard int, idx bigint, x array<float>, targets array<float>, "
    "n_nan_before int, n_nan_after int"
)


def tendency(before: Column, after: Column, grid: Grid) -> Column:
    """Compute the element-wise change per second over one model step. Missing values produce NaN."""
    return zip_with(
        before, after, lambda start, end: or_nan((end - start) / grid.step_seconds)
    )


def _nulls_as_nan(values: Column) -> Column:
    # Nulls are rare, so pre-check: array_contains is null or true for any array with a null, false for most others.
    may_contain_null = coalesce(array_contains(values, math.inf), lit(True))
    return when(may_contain_null, transform(values, or_nan)).otherwise(values)


def sample_columns(values: Column, grid: Grid) -> dict[str, Column]:
    """Build the raw ``x`` and ``targets`` columns from a sample's 39 concatenated profiles."""
    tendencies = tendency(
        slice_array(values, STATE_BEFORE_POSITIONS),
        slice_array(values, STATE_AFTER_POSITIONS),
        grid,
    )
    return {
        "x": _nulls_as_nan(slice_array(values, INPUT_POSITIONS)),
        "targets": concat(
            tendencies, transform(slice_array(values, SCALARS_AFTER_POSITIONS), or_nan)
        ),
    }


def with_day(df: DataFrame) -> DataFrame:
    """Add a ``day`` column derived from ``hour_index``."""
    return df.withColumn("day", day_index(col("hour_index")))


def with_times(df: DataFrame) -> DataFrame:
    """Add ``sim_hour`` and ``sim_month`` columns derived from ``hour_index``."""
    with_hour = df.withColumn("sim_hour", sim_hour(col("hour_index")))
    return with_hour.withColumn("sim_month", sim_month(col("sim_hour")))


def assemble_samples(classified: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per complete sample, with its time columns, ``col_id`` and raw ``x`` and ``targets``."""
    return (
        with_times(get_complete_samples(classified))
        .withColumns(sample_columns(col("strung"), grid))
        .drop("strung")
    )


def compute_state_tendencies(classified: DataFrame, grid: Grid) -> DataFrame:
    """Compute the tendency of each state profile with both input and output values, even in incomplete samples.

    The deduplication shuffle also co-locates the input and output profiles, so values are shuffled only once.
    """
    variable = col("slot") % len(INPUT_SLOTS)
    sides = col("sides")
    return (
        get_latest_profiles(
            classified.filter(col("var_name").isin(*STATE_PROFILES)), STATE_SLOT_NUMBERS
        )
        .groupBy("hour_index", "col_id", variable.alias("variable"))
        .agg(sort_array(collect_list(struct("slot", "vals"))).alias("sides"))
        .filter(array_size(sides) == 2)
        .select(
            sim_hour(col("hour_index")).alias("sim_hour"),
            "col_id",
            literal_array(STATE_PROFILES, "string")[col("variable")].alias("var_name"),
            tendency(sides[0].vals, sides[1].vals, grid).alias("tendency"),
        )
    )


def count_complete_samples_by_day(coverage: DataFrame, grid: Grid) -> DataFrame:
    """Count complete samples per ``sim_month`` and ``day`` as ``size``, omitting days that have none."""
    complete = with_times(with_day(coverage.filter(has_all_slots(ALL_SLOTS_MASK))))
    daily_counts = complete.groupBy("sim_month", "day").agg(count("*").alias("size"))
    return materialise_small(daily_counts, len(grid.catalogue.hours) // HOURS_PER_DAY)


def grid_records(
    classified: DataFrame, days: DataFrame, scaling: Scaling, grid: Grid
) -> DataFrame:
    """Standardise the complete samples of whole months and assign them round-robin to each month's two shards.

    ``days`` is derived from slab coverage alone and determines each day's offset within its month. A single
    shuffle of the final float arrays, partitioned by runs of adjacent days, therefore serves both row numbering
    and the subsequent write. Each record also includes its NaN counts before and after cleaning.
    """
    year, month = (
        split_part("sim_month", lit("-"), lit(part)).cast("int") for part in (1, 2)
    )
    day_offsets = compute_bucket_offsets(days, ["sim_month"], ["day"]).select(
        "day",
        "start",
        first_monthly_shard(year, month).alias("first_shard"),
        floor(col("start") / SAMPLES_PER_RUN).alias("run"),
    )
    day_window = Window.partitionBy(*day_offsets.columns).orderBy(
        "hour_index", "col_id"
    )
    n_nan = count_equal("scaled", math.nan)
    cleaned = scaling.to_floats(
        when(n_nan > 0, transform("scaled", or_zero)).otherwise(col("scaled"))
    )
    scaled = assemble_samples(classified, grid).withColumn(
        "scaled", scaling.standardise(concat("x", "targets"))
    )
    records = with_day(
        scaled.select(
            "hour_index", "col_id", cleaned.alias("record"), n_nan.alias("n_nan_before")
        )
    )
    return (
        with_times(cluster_by(records.join(day_offsets, "day"), "first_shard", "run"))
        .withColumn("place", col("start") + row_number().over(day_window) - 1)
        .withColumns(
            assign_round_robin(col("place"), col("first_shard"), SHARDS_PER_MONTH)
        )
        .select(
            record_id().alias("record_id"),
            "sim_hour",
            "col_id",
            "shard",
            "idx",
            slice_array("record", INPUT_POSITIONS).alias("x"),
            slice_array("record", range(N_INPUTS, N_COLUMNS)).alias("targets"),
            "n_nan_before",
            count_equal("record", math.nan).alias("n_nan_after"),
        )
    )


def _scaled_cells(samples: DataFrame, scaling: Scaling) -> DataFrame:
    cells = samples.select(
        "sim_month", posexplode(concat("x", "targets")).alias("pos", "raw")
    )
    return cells.withColumn("z", scaling.standardise_value(col("raw"), col("pos")))


def audit_non_finite_values(samples: DataFrame, scaling: Scaling) -> DataFrame:
    """Count NaNs before and after scaling, and infinite scaled values, per month and column group."""
    return (
        _scaled_cells(samples, scaling)
        .groupBy("sim_month", column_group(col("pos")).alias("grp"))
        .agg(
            count("*").alias("n_values"),
            count_if(isnan("raw")).alias("n_nan_raw"),
            count_if(isnan("z")).alias("n_nan_scaled"),
            count_if(F.abs(col("z").cast("float")) == math.inf).alias("n_infinite"),
        )
    )


def compute_monthly_drift(samples: DataFrame, scaling: Scaling) -> DataFrame:
    """Compute the mean and std of finite z-scores per month and column. Mean 0 and std 1 indicate no drift."""
    z = col("z")
    finite = _scaled_cells(samples, scaling).withColumn("z", when(is_finite(z), z))
    return finite.groupBy("sim_month", "pos").agg(
        count(z).alias("n_values"),
        exact_mean(z).alias("z_mean"),
        exact_std(z).alias("z_std"),
    )
