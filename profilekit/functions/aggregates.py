"""Aggregates that are exact for constant columns, and approximate aggregates backed by mergeable sketches."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from profilekit.functions.vectors import is_finite

# A KLL sketch of this size has a normalised rank error below 0.07% at 99% confidence.
QUANTILE_SKETCH_SIZE = 4096
# 2**13 HyperLogLog registers give a standard error of 1.2%.
DISTINCT_SKETCH_BITS = 13


def all_equal(value: Column) -> Column:
    """Check whether all values in the group are equal. Returns null if there are no non-null values."""
    return F.min(value) == F.max(value)


def exact_mean(value: Column) -> Column:
    """Compute the mean, avoiding floating-point summation error when all values are equal."""
    return when(all_equal(value), F.min(value)).otherwise(avg(value))


def exact_std(value: Column) -> Column:
    """Compute the sample standard deviation: null for fewer than two values, exactly 0 if all are equal.

    A rounding error of 1e-17 instead of 0 would scale a constant column to values of order 1. If squaring
    finite values overflows, the result is infinity regardless of partitioning.
    """
    std = stddev_samp(value)
    all_are_finite = is_finite(F.min(value)) & is_finite(F.max(value))
    corrected_std = (
        when(all_equal(value), 0.0)
        .when(all_are_finite, nanvl(std, lit(math.inf)))
        .otherwise(std)
    )
    return when(count(value) > 1, corrected_std)


def r_squared(error: Column, y_true: Column) -> Column:
    """Compute the coefficient of determination (R squared), or null if ``y_true`` is constant."""
    return when(~all_equal(y_true), 1 - try_divide(avg(error * error), var_pop(y_true)))


def approx_quantiles(value: Column, probabilities: Mapping[str, float]) -> list[Column]:
    """Estimate one named quantile per probability from a single KLL sketch. Each estimate is an observed value."""
    sketch = kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)
    return [
        kll_sketch_get_quantile_double(sketch, lit(probability)).alias(name)
        for name, probability in probabilities.items()
    ]


def approx_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values. Adding 0.0 normalises -0.0 before hashing."""
    hashed = when(value.isNotNull(), xxhash64(value + 0.0))
    return hll_sketch_estimate(hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS))
