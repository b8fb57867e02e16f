"""Expressions along the level axis. A record's levels sit in one array, so nothing is shuffled."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    array_size,
    forall,
    isnull,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from profilekit.functions.vectors import pack, total
from profilekit.layout import (
    LEVELS,
    NORM_EPSILON,
    PROFILE_STARTS,
    SCALAR_POSITIONS,
    WINDOW_OFFSETS,
)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, not once per element of a lambda that uses it."""
    return aggregate(array(), value, lambda held, _: held, body)


def channels_at(x: Column, level: Column) -> list[Column]:
    """The 25 channels of the profile view of ``x`` at one level."""
    return [x[level + start] for start in PROFILE_STARTS] + [
        x[pos] for pos in SCALAR_POSITIONS
    ]


def _is_constant(values: Column) -> Column:
    return array_min(values) == array_max(values)


def add_mean(values: Column) -> Column:
    """A struct of the array's ``level_mean`` and ``vals``, the array with that mean added."""

    def result(mean: Column, shifted: Column) -> Column:
        return struct(mean.alias("level_mean"), shifted.alias("vals"))

    length = array_size(values)
    constant = result(values[0], array_repeat(values[0] * 2, length))
    varying = _bind_once(
        total(values) / length,
        lambda mean: result(mean, transform(values, lambda v: v + mean)),
    )
    return when(_is_constant(values), constant).otherwise(varying)


def normalise(values: Column) -> Column:
    """A struct of the array's ``mean``, its population ``variance`` and ``vals``, its standard scores.

    A constant array gives exact zeros, and gives them without a pass over its elements.
    """

    def result(mean: Column, variance: Column, scores: Column) -> Column:
        return struct(
            mean.alias("mean"), variance.alias("variance"), scores.alias("vals")
        )

    def scores(mean: Column, variance: Column) -> Column:
        return _bind_once(
            sqrt(variance + NORM_EPSILON),
            lambda std: transform(values, lambda v: (v - mean) / std),
        )

    def around(mean: Column) -> Column:
        squares = aggregate(
            values, lit(0.0), lambda so_far, v: so_far + (v - mean) * (v - mean)
        )
        return _bind_once(
            squares / length,
            lambda variance: result(mean, variance, scores(mean, variance)),
        )

    length = array_size(values)
    constant = result(values[0], lit(0.0), array_repeat(lit(0.0), length))
    return when(_is_constant(values), constant).otherwise(
        _bind_once(total(values) / length, around)
    )


def compiled_array(formulas: Sequence[str]) -> Column:
    """An array with a SQL formula of its own for each element: ten times faster than ``transform``.

    Whole-stage code generation would put all formulas into one method, too long for the JVM to compile.
    It leaves alone any projection with a lambda, so the condition, always true, gets them short methods.
    """
    return when(forall(array(), isnull), pack(formulas))


def window_sum(
    profile: str, weights: Sequence[float], offsets: Sequence[int] = WINDOW_OFFSETS
) -> Column:
    """For each level of a profile, the weighted sum of its neighbours at ``offsets``; zeros lie beyond the ends."""

    def formula(level: int) -> str:
        terms = (
            (
                f"{float(weight)}D * {profile}[{level + offset}]"
                if 0 <= level + offset < LEVELS
                else "0D"
            )
            for weight, offset in zip(weights, offsets, strict=True)
        )
        return " + ".join(terms)

    return compiled_array([formula(level) for level in range(LEVELS)])
