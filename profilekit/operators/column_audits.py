"""Column profiling reports for the wide tables. Each report shuffles one partial aggregate per task and column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    isnan,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from profilekit.functions.aggregates import (
    all_equal,
    approx_distinct,
    approx_quantiles,
    exact_mean,
    exact_std,
    r_squared,
)
from profilekit.functions.columns import column_name, target_name
from profilekit.functions.constraints import depletion_tendency, is_overridden
from profilekit.functions.vectors import is_finite, pack, total
from profilekit.layout import N_COLUMNS, N_INPUTS, TARGET_NAMES, WATER, WATER_NAMES
from profilekit.operators.cells import cells, finite_cells, fill_missing_keys
from profilekit.operators.chunks import N_CHUNKS, Chunking
from profilekit.sources.outputs import materialise_small

COLUMN_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
DEPLETION_TOLERANCE = 0.01


def _with_column_name(summary: DataFrame) -> DataFrame:
    return summary.select(
        "pos", column_name(col("pos")).alias("col_name"), *summary.columns[1:]
    )


def _moments(value: Column) -> list[Column]:
    return [
        F.count(value).alias("n_values"),
        exact_mean(value).alias("mean"),
        exact_std(value).alias("std"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]


def missing_values(wide_df: DataFrame, positions: range) -> DataFrame:
    """Count null, NaN, infinite and finite values per column, and report the finite minimum and maximum."""
    value = col("value")
    finite_value = when(is_finite(value), value)
    counts = {
        "n_null": count_if(value.isNull()),
        "n_nan": count_if(isnan(value)),
        "n_infinite": count_if(F.abs(value) == float("inf")),
        "n_finite": F.count(finite_value),
    }
    summary = (
        cells(wide_df, positions)
        .groupBy("pos")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )
    return _with_column_name(fill_missing_keys(summary, "pos", positions, counts))


def compute_column_moments(train: DataFrame) -> DataFrame:
    """Compute the count, mean and standard deviation of each column's finite values in one aggregation.

    The aggregation is the final step, so this also works as a streaming query with 924 rows of state.
    """
    value = col("value")
    return (
        finite_cells(train, range(N_COLUMNS))
        .groupBy("pos")
        .agg(
            F.count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_skipped"),
            exact_mean(value).alias("mean"),
            exact_std(value).alias("std"),
        )
    )


def estimate_column_quantiles(wide_df: DataFrame, positions: range) -> DataFrame:
    """Estimate the median, quartiles, and 1st and 99th percentiles of each column's finite values."""
    value = col("value")
    finite_df = cells(wide_df, positions).filter(is_finite(value))
    summary = finite_df.groupBy("pos").agg(
        F.count("*").alias("n_values"), *approx_quantiles(value, COLUMN_QUANTILES)
    )
    return _with_column_name(fill_missing_keys(summary, "pos", positions, ["n_values"]))


def estimate_distinct_counts(wide_df: DataFrame, positions: range) -> DataFrame:
    """Estimate the number of distinct finite values per column and flag constant columns."""
    value = col("value")
    summary = (
        finite_cells(wide_df, positions)
        .groupBy("pos")
        .agg(
            F.count(value).alias("n_values"),
            all_equal(value).alias("is_constant"),
            approx_distinct(value).alias("n_distinct"),
        )
    )
    filled_summary = fill_missing_keys(
        summary, "pos", positions, ["n_values", "n_distinct"]
    )
    return _with_column_name(filled_summary.fillna(False, ["is_constant"]))


def compare_chunks_to_rest(train: DataFrame, chunking: Chunking) -> DataFrame:
    """Compare each column's moments within a chunk to its moments over all other rows.

    The table is scanned once. The ``rest_*`` statistics are pooled from the other chunks and the leftover
    rows; subtracting the chunk from a grand total would cause catastrophic cancellation with outliers.
    """
    chunk_moments = (
        finite_cells(train, range(N_COLUMNS), keep=[chunking.chunk().alias("chunk")])
        .groupBy("chunk", "pos")
        .agg(*_moments(col("value")))
    )
    all_chunks = collect_list(struct(*chunk_moments.columns)).over(
        Window.partitionBy("pos")
    )
    rest = col("rest")
    rest_n = col("rest_n")
    rest_mean = col("rest_mean")
    is_constant = array_min(rest.low) == array_max(rest.high)
    pooled_mean = try_divide(
        total(transform(rest, lambda stats: stats.n_values * stats.mean)), rest_n
    )

    def sum_squared_deviations(stats: Column) -> Column:
        within_chunk = coalesce(stats.std * stats.std * (stats.n_values - 1), lit(0.0))
        return within_chunk + stats.n_values * F.pow(stats.mean - rest_mean, 2)

    pooled_std = sqrt(
        try_divide(total(transform(rest, sum_squared_deviations)), rest_n - 1)
    )
    return (
        chunk_moments.withColumn("rest", all_chunks)
        .filter(col("chunk") < N_CHUNKS)
        .withColumn(
            "rest",
            F.filter(
                rest, lambda stats: (stats.chunk != col("chunk")) & (stats.n_values > 0)
            ),
        )
        .withColumn("rest_n", total(rest.n_values).cast("bigint"))
        .withColumn(
            "rest_mean", when(is_constant, array_min(rest.low)).otherwise(pooled_mean)
        )
        .withColumn(
            "rest_std", when(rest_n > 1, when(is_constant, 0.0).otherwise(pooled_std))
        )
        .select(
            "chunk", "pos", "n_values", "mean", "std", "rest_n", "rest_mean", "rest_std"
        )
    )


def compute_input_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Measure each input column's drift from ``train`` to ``test`` as a mean shift and out-of-range counts."""
    positions, value = range(N_INPUTS), col("value")
    train_moments = finite_cells(train, positions).groupBy("pos").agg(*_moments(value))
    train_stats = materialise_small(
        fill_missing_keys(train_moments, "pos", positions, []), N_INPUTS
    )
    test_stats = (
        finite_cells(test, positions)
        .join(broadcast(train_stats), "pos")
        .groupBy("pos")
        .agg(
            exact_mean(value).alias("test_mean"),
            exact_std(value).alias("test_std"),
            count_if(value < col("low")).alias("n_below"),
            count_if(value > col("high")).alias("n_above"),
        )
    )
    joined = train_stats.join(broadcast(test_stats), "pos", "left").fillna(
        0, ["n_below", "n_above"]
    )
    return _with_column_name(
        joined.selectExpr(
            "pos",
            "mean AS train_mean",
            "test_mean",
            "std AS train_std",
            "test_std",
            "try_divide(test_mean - mean, std) AS mean_shift",
            "n_below",
            "n_above",
        )
    )


def evaluate_depletion_fit(train: DataFrame) -> DataFrame:
    """Measure how well full water depletion in one time step explains each true moisture tendency."""
    tendencies = pack(TARGET_NAMES[WATER.start : WATER.stop])
    pairs = arrays_zip(pack(WATER_NAMES).alias("water"), tendencies.alias("tendency"))
    water = col("pair.water")
    tendency = col("pair.tendency")
    target_idx = col("target_idx")
    error = tendency - depletion_tendency(water)
    summary = (
        train.select(posexplode(pairs).alias("offset", "pair"))
        .filter(is_finite(water) & is_finite(tendency))
        .groupBy((col("offset") + WATER.start).alias("target_idx"))
        .agg(
            F.count("*").alias("n_rows"),
            count_if(
                F.abs(error) <= DEPLETION_TOLERANCE * F.abs(depletion_tendency(water))
            ).alias("n_close"),
            r_squared(error, tendency).alias("r2"),
        )
    )
    return fill_missing_keys(
        summary, "target_idx", WATER, ["n_rows", "n_close"]
    ).select(
        "target_idx",
        target_name(target_idx).alias("col_name"),
        is_overridden(target_idx).alias("overridden"),
        "n_rows",
        "n_close",
        "r2",
    )
