"""Unpivot wide tables to one row per cell so that Spark can aggregate hundreds of columns efficiently."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, posexplode_outer, when

from profilekit.functions.vectors import is_finite, pack
from profilekit.layout import COLUMN_NAMES

# Maximum column positions per task. This stays below the 128-group threshold at which Spark falls back
# from hash-based to sort-based aggregation for sketches.
COLUMNS_PER_SCAN = 116
# Cap the task count: each task emits one partial aggregate per column, and a quantile sketch takes 100 KB.
MAX_TASKS_PER_SCAN = 4000


def cells(
    wide_df: DataFrame, positions: range, keep: Sequence[Column] = ()
) -> DataFrame:
    """Unpivot the columns at ``positions`` to ``pos`` and ``value``, retaining each row's ``keep`` expressions.

    The table is read in several scans over disjoint columns. The scans read no data twice, run in
    parallel and share generated code, making this about twice as fast as a single full scan.
    Partial aggregation by ``pos`` runs in the scan task, so individual cells are never shuffled.
    """

    def scan_columns(scan_positions: Sequence[int]) -> DataFrame:
        values = pack([COLUMN_NAMES[pos] for pos in scan_positions]).alias("run")
        return wide_df.select(
            *keep, lit(scan_positions[0]).alias("first_pos"), values
        ).coalesce(MAX_TASKS_PER_SCAN)

    scans = map(scan_columns, batched(positions, COLUMNS_PER_SCAN))
    exploded = reduce(DataFrame.union, scans).select(
        "*", posexplode_outer("run").alias("pos", "value")
    )
    return exploded.withColumn("pos", col("first_pos") + col("pos")).drop(
        "first_pos", "run"
    )


def finite_cells(
    wide_df: DataFrame, positions: range, keep: Sequence[Column] = ()
) -> DataFrame:
    """Unpivot like ``cells``, replacing NaN and infinite values with null so that aggregates skip them."""
    value = col("value")
    return cells(wide_df, positions, keep).withColumn(
        "value", when(is_finite(value), value)
    )


def fill_missing_keys(
    summary: DataFrame, key: str, key_range: range, count_cols: Sequence[str]
) -> DataFrame:
    """Reindex a summary with a unique ``key`` to ``key_range``, filling ``count_cols`` with 0 for missing keys."""
    range_df = summary.sparkSession.range(
        key_range.start, key_range.stop, numPartitions=1
    )
    all_keys = range_df.select(col("id").cast("int").alias(key))
    return all_keys.join(broadcast(summary), key, "left").fillna(0, list(count_cols))
