"""Target weights and the per-column statistics used to standardise samples."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    first,
    greatest,
    lit,
    nanvl,
    when,
)

from profilekit.functions.aggregates import exact_mean, exact_std
from profilekit.functions.columns import (
    column_group,
    column_name,
    target_group,
    target_name,
)
from profilekit.functions.scaling import Scaling
from profilekit.functions.vectors import literal_array, or_nan, pack
from profilekit.layout import (
    COLUMN_GROUPS,
    N_COLUMNS,
    N_INPUTS,
    N_TARGETS,
    POSITIONS,
    TARGET_NAMES,
)
from profilekit.operators.cells import cells, fill_missing_keys
from profilekit.operators.chunks import Chunking
from profilekit.sources.outputs import collect_at_most, create_local_dataframe

ALL_POSITIONS = range(N_COLUMNS)
TARGET_POSITIONS = range(N_INPUTS, N_COLUMNS)

# Minimum standard deviation per column group, for the six state profiles and the three gas profiles.
STD_FLOORS = {**dict.fromkeys(range(0, 6), 1e-6), **dict.fromkeys(range(7, 10), 1e-7)}
# Liquid water is rare at these levels, so its tendency uses a fixed standard deviation there.
FIXED_STD = 1e-10
FIXED_STD_POSITIONS = (POSITIONS["ptend_q0002_12"], POSITIONS["ptend_q0002_28"])

logger = logging.getLogger(__name__)


def first_template_row(template: DataFrame) -> DataFrame:
    """Return the targets of the lowest ``row_id``. The id is collected first so the scan can prune row groups."""
    min_row_id = template.select("row_id").agg(F.min("row_id")).first()[0]
    return template.filter(col("row_id") == lit(min_row_id)).select(pack(TARGET_NAMES))


def _first_template_values(template: DataFrame) -> list[float | None]:
    return [value for row in first_template_row(template).take(1) for value in row[0]]


def get_column_weights(template: DataFrame) -> list[float]:
    """Return the weights of all 924 columns: 1 for inputs, and the template's first row for targets."""
    weights = [
        math.nan if weight is None else weight
        for weight in _first_template_values(template)
    ]
    weights = weights or [math.nan] * N_TARGETS
    if n_missing := sum(map(math.isnan, weights)):
        logger.warning(
            "the template gives no weight for %d targets; they will count as missing",
            n_missing,
        )
    return [1.0] * N_INPUTS + weights


def count_weight_mismatches(template: DataFrame) -> DataFrame:
    """Return each target's weight and the number of template rows that differ from it (``n_differing``)."""
    rows = [
        {"pos": pos, "weight": weight}
        for pos, weight in enumerate(_first_template_values(template), N_INPUTS)
    ]
    weights = broadcast(
        create_local_dataframe(template.sparkSession, rows, "pos int, weight double")
    )
    target_idx = col("pos") - N_INPUTS
    return (
        cells(template, TARGET_POSITIONS)
        .join(weights, "pos")
        .groupBy("pos")
        .agg(
            first("weight").alias("weight"),
            count_if(~col("value").eqNullSafe(col("weight"))).alias("n_differing"),
        )
        .select(
            target_idx.alias("target_idx"),
            target_name(target_idx).alias("col_name"),
            target_group(target_idx).alias("grp"),
            "weight",
            "n_differing",
        )
    )


def _adjusted_std(pos: Column, raw_std: Column) -> Column:
    floor = literal_array(STD_FLOORS.get(grp, 0.0) for grp in COLUMN_GROUPS)[pos]
    return when(pos.between(*FIXED_STD_POSITIONS), FIXED_STD).otherwise(
        greatest(raw_std, floor)
    )


def fit_stats(
    train: DataFrame,
    chunking: Chunking,
    weights: Sequence[float],
    positions: range = ALL_POSITIONS,
) -> DataFrame:
    """Compute the mean and standard deviation of the weighted columns at ``positions``, one row per column.

    The first chunk holds the validation shards and is excluded. Missing values are skipped, and columns with
    too few values get NaN. ``raw_std`` is unadjusted; ``std`` has ``STD_FLOORS`` and ``FIXED_STD`` applied.
    """
    pos, value = col("pos"), col("value")
    moments = (
        cells(train.filter(~chunking.in_first(1)), positions)
        .withColumn("value", nanvl(value * literal_array(weights)[pos], lit(None)))
        .groupBy("pos")
        .agg(
            count(value).alias("n_values"),
            exact_mean(value).alias("mean"),
            exact_std(value).alias("std"),
        )
    )
    raw_std = or_nan(col("std"))
    return fill_missing_keys(moments, "pos", positions, ["n_values"]).select(
        "pos",
        column_name(pos).alias("col_name"),
        column_group(pos).alias("grp"),
        "n_values",
        or_nan(col("mean")).alias("mean"),
        raw_std.alias("raw_std"),
        _adjusted_std(pos, raw_std).alias("std"),
    )


def load_scaling(stats: DataFrame, weights: Sequence[float] | None = None) -> Scaling:
    """Load a ``Scaling`` from a statistics table, which must have exactly one row for each of the 924 positions."""
    rows = sorted(
        collect_at_most(stats.select("pos", "mean", "std"), N_COLUMNS),
        key=lambda row: row.pos,
    )
    if [row.pos for row in rows] != list(ALL_POSITIONS):
        raise ValueError(
            f"the statistics must have one row for each pos from 0 to {N_COLUMNS - 1}"
        )
    return Scaling([row.mean for row in rows], [row.std for row in rows], weights)
