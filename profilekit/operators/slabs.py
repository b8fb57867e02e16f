"""Validate snapshot slabs, compute their coverage, and deduplicate them to the latest values.

A slab holds one variable of one snapshot file for a contiguous range of grid columns, in level-major order.
A sample is one grid column in one hour and requires 39 variables. Each variable has a ``slot``: first the 25
from before the model step, in input order, then the 14 from after it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    bit_and,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    getbit,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from profilekit.functions.catalogue import (
    CATALOGUE,
    INPUT_SIDE,
    OUTPUT_SIDE,
    Catalogue,
    path_side,
    sim_hour,
)
from profilekit.functions.vectors import (
    inline_struct,
    explode_range,
    has_length,
    literal_array,
)
from profilekit.layout import (
    GAS_PROFILES,
    GRID_COLUMNS,
    INPUT_PROFILES,
    INPUT_SCALARS,
    LEVELS,
    STATE_PROFILES,
    STEP_SECONDS,
    TARGET_SCALARS,
)
from profilekit.operators.distribution import first_per_key
from profilekit.sources.outputs import materialise

INPUT_SLOTS = tuple(
    f"{INPUT_SIDE}:{name}" for name in STATE_PROFILES + INPUT_SCALARS + GAS_PROFILES
)
OUTPUT_SLOTS = tuple(
    f"{OUTPUT_SIDE}:{name}" for name in STATE_PROFILES + TARGET_SCALARS
)
SLOTS = INPUT_SLOTS + OUTPUT_SLOTS
STATE_SLOT_NUMBERS = tuple(
    slot
    for slot, label in enumerate(SLOTS)
    if label.partition(":")[2] in STATE_PROFILES
)

# Sets of slots as bit masks.
ALL_SLOTS_MASK = (1 << len(SLOTS)) - 1
INPUT_SLOTS_MASK = (1 << len(INPUT_SLOTS)) - 1
OUTPUT_SLOTS_MASK = ALL_SLOTS_MASK - INPUT_SLOTS_MASK

PROFILE_KEY = ("hour_index", "col_id", "slot")


@dataclass(frozen=True)
class Grid:
    """Configuration of the source simulation: file catalogue, number of grid columns and time step."""

    catalogue: Catalogue = CATALOGUE
    grid_columns: int = GRID_COLUMNS
    step_seconds: float = STEP_SECONDS


GRID = Grid()


def slot_label(slot: Column) -> Column:
    """Return the ``<side>:<var_name>`` label of a slot."""
    return literal_array(SLOTS, "string")[slot]


def classify(slabs: DataFrame, grid: Grid = GRID) -> DataFrame:
    """Add ``hour_index``, ``slot`` and ``fault`` (the first failed validation check, or null for a valid slab)."""
    path = concat("folder", lit("/"), "file_name")
    label = concat(path_side(path), lit(":"), "var_name")
    slot = (array_position(literal_array(SLOTS, "string"), label) - 1).cast("int")
    first_col = col("first_col").cast("bigint")
    n_cols = col("n_cols").cast("bigint")
    in_bounds = (
        (first_col >= 0) & (n_cols >= 1) & (first_col + n_cols <= grid.grid_columns)
    )
    n_levels = when(col("var_name").isin(*INPUT_PROFILES), LEVELS).otherwise(1)
    validation_error = (
        when(col("hour_index").isNull(), "bad_path")
        .when(col("slot").isNull() | (col("slot") < 0), "bad_variable")
        .when(~in_bounds.eqNullSafe(True), "bad_columns")
        .when(~has_length("vals", n_levels * n_cols), "bad_length")
    )
    key_columns = inline_struct(
        struct(grid.catalogue.hour_index(path).alias("hour_index"), slot.alias("slot"))
    )
    return slabs.select("*", key_columns).withColumn("fault", validation_error)


def slab_ledger(classified: DataFrame) -> DataFrame:
    """Materialise the classified slabs, keeping values only for malformed ones, so reports can share one scan."""
    malformed_values = when(col("fault").isNotNull(), col("vals"))
    return materialise(classified.withColumn("vals", malformed_values), "slab-ledger")


def filter_well_formed_slabs(classified: DataFrame) -> DataFrame:
    """Return the slabs that passed validation."""
    return classified.filter("fault IS NULL")


def filter_malformed_slabs(classified: DataFrame) -> DataFrame:
    """Return the slabs that failed validation, with their original columns and the error as ``verdict``."""
    return (
        classified.filter("fault IS NOT NULL")
        .drop("hour_index", "slot")
        .withColumnRenamed("fault", "verdict")
    )


def _explode_grid_columns(slabs: DataFrame) -> DataFrame:
    first_col = col("first_col")
    return slabs.withColumn(
        "col_id", explode_range(first_col, first_col + col("n_cols") - 1)
    )


def _explode_profiles(classified: DataFrame) -> DataFrame:
    """Explode each well-formed slab into one row per grid column, with that column's values by level.

    A slab is transposed before it is exploded, so that its values are not copied once per grid column.
    """
    vals, n_cols = col("vals"), col("n_cols")

    def extract_profile(offset: Column) -> Column:
        return transform(
            sequence(offset, array_size(vals) - 1, n_cols), lambda index: vals[index]
        )

    offsets = sequence(lit(0), n_cols - 1)
    transposed = when(n_cols == 1, array(vals)).otherwise(
        transform(offsets, extract_profile)
    )
    return (
        filter_well_formed_slabs(classified)
        .select("*", posexplode(transposed).alias("offset", "profile"))
        .selectExpr(
            "hour_index",
            "first_col + offset AS col_id",
            "slot",
            "written_at",
            "slab_id",
            "profile AS vals",
        )
    )


def get_latest_profiles(classified: DataFrame, slots: Sequence[int] = ()) -> DataFrame:
    """Return the profile from the latest well-formed slab for each hour, grid column and slot.

    If a small set of ``slots`` is given, only those are kept, and each sample's rows share a partition.
    """
    version_cols = ["written_at", "slab_id"]
    return first_per_key(
        _explode_profiles(classified),
        PROFILE_KEY,
        version_cols,
        descending=True,
        last_key_in=slots,
    )


def get_complete_samples(classified: DataFrame) -> DataFrame:
    """Concatenate the latest slot values into ``strung`` for each hour and grid column that has all slots.

    A single aggregation selects the latest version of each slot, so values are shuffled once and each task emits
    at most one row per sample, regardless of how many duplicates or corrections a slab has.
    """
    slot_exprs = (
        f"max(if(slot = {slot}, struct(written_at, slab_id, vals), NULL)).vals"
        for slot in range(len(SLOTS))
    )
    concatenated = expr(f"concat({', '.join(slot_exprs)})").alias("strung")
    return (
        _explode_profiles(classified)
        .groupBy("hour_index", "col_id")
        .agg(concatenated)
        .filter("strung IS NOT NULL")
    )


def slab_verdicts(classified: DataFrame) -> DataFrame:
    """Label each distinct slab with its validation error, ``current`` or ``superseded``. No values are shuffled."""
    latest_slab_ids = (
        _explode_grid_columns(filter_well_formed_slabs(classified))
        .groupBy(*PROFILE_KEY)
        .agg(F.max(struct("written_at", "slab_id")).alias("newest"))
        .selectExpr("newest.slab_id", "NULL AS fault", "true AS supplies")
    )
    n_current_cols = count_if("supplies")
    status = when(n_current_cols > 0, "current").otherwise("superseded")
    return (
        latest_slab_ids.union(classified.selectExpr("slab_id", "fault", "false"))
        .groupBy("slab_id", "fault")
        .agg(
            coalesce("fault", status).alias("verdict"),
            (F.count("*") - n_current_cols).alias("n_copies"),
            n_current_cols.cast("int").alias("n_current_cols"),
        )
        .drop("fault")
    )


def sample_coverage(classified: DataFrame) -> DataFrame:
    """Compute the bit mask of ``covered`` slots for each hour and grid column present in a well-formed slab."""
    exploded = _explode_grid_columns(filter_well_formed_slabs(classified))
    return exploded.groupBy("hour_index", "col_id").agg(
        expr("bit_or(shiftleft(1L, slot))").alias("covered")
    )


def has_all_slots(mask: int) -> Column:
    """Check whether ``covered`` includes every slot in the mask."""
    return col("covered").bitwiseAND(mask) == mask


def _missing_slot_labels(covered: Column) -> Column:
    labels = F.filter(
        literal_array(SLOTS, "string"), lambda _, slot: getbit(covered, slot) == 0
    )
    return array_join(sort_array(labels), ",")


def incomplete_samples(coverage: DataFrame) -> DataFrame:
    """Return partially covered samples, with their missing variables listed in ``lacking``."""
    return coverage.filter(~has_all_slots(ALL_SLOTS_MASK)).select(
        sim_hour(col("hour_index")).alias("sim_hour"),
        "col_id",
        _missing_slot_labels(col("covered")).alias("lacking"),
    )


def hour_coverage(coverage: DataFrame) -> DataFrame:
    """Count grid columns with complete inputs, outputs or both per hour, and list the missing variables."""
    counts = {
        "cols_seen": F.count("*"),
        "cols_with_inputs": count_if(has_all_slots(INPUT_SLOTS_MASK)),
        "cols_with_outputs": count_if(has_all_slots(OUTPUT_SLOTS_MASK)),
        "cols_complete": count_if(has_all_slots(ALL_SLOTS_MASK)),
    }
    hourly_counts = coverage.groupBy("hour_index").agg(
        *(count.cast("int").alias(name) for name, count in counts.items()),
        bit_and("covered").alias("common"),
    )
    return hourly_counts.select(
        sim_hour(col("hour_index")).alias("sim_hour"),
        *counts,
        _missing_slot_labels(col("common")).alias("lacking"),
    )
