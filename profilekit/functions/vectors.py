"""Expressions on numbers and arrays of numbers."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_remove,
    array_size,
    coalesce,
    explode,
    expr,
    inline,
    lit,
    nanvl,
    sequence,
    split,
)


def literal_array(values: Iterable, element_type: str = "double") -> Column:
    """A constant, non-empty array. It reaches the JVM as one string and is folded into one literal."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def pack(names: Sequence[str]) -> Column:
    """The named columns, or SQL expressions, as one array. Plans over arrays stay small."""
    return expr(f"array({', '.join(names)})")


def unpack(array_name: str, names: Sequence[str]) -> list[str]:
    """Expressions for ``selectExpr`` that turn an array back into named columns."""
    return [f"{array_name}[{index}] AS {name}" for index, name in enumerate(names)]


def slice_array(values: Column | str, indices: range) -> Column:
    """The elements at a run of indices, counted from 0."""
    return F.slice(values, indices.start + 1, len(indices))


def explode_range(first: Column | int, last: Column | int) -> Column:
    """One row for each integer from ``first`` to ``last``, both included."""
    return explode(sequence(lit(first), lit(last)))


def inline_struct(struct: Column) -> Column:
    """The fields of a struct as columns. As a generator's output they are not copied into later filters."""
    return inline(array(struct))


def or_nan(value: Column) -> Column:
    """The value, with NaN for null."""
    return coalesce(value, lit(math.nan))


def or_zero(value: Column) -> Column:
    """The value, with 0 for null and NaN. Infinities stay."""
    return coalesce(nanvl(value, lit(0.0)), lit(0.0))


def is_finite(value: Column) -> Column:
    """True for a finite number, false for NaN and the infinities, null for null."""
    return F.abs(value) < math.inf


def has_length(values: Column | str, length: Column | int) -> Column:
    """Whether the array has exactly ``length`` elements; false for null."""
    return coalesce(array_size(values) == length, lit(False))


def all_finite(values: Column | str) -> Column:
    """Whether an array of floats holds finite numbers only; false for null.

    NaN sorts above infinity, so the maximum finds both, and ``array_contains`` turns null if an
    element is null. Unlike ``forall``, the two stay inside whole-stage code generation.
    """
    lowest = lit(-math.inf).cast("float")
    return coalesce(
        (array_max(values) < math.inf) & ~array_contains(values, lowest), lit(False)
    )


def count_equal(values: Column | str, number: float) -> Column:
    """How many elements equal ``number``; NaN equals NaN."""
    return array_size(values) - array_size(array_remove(values, number))


def total(values: Column | str) -> Column:
    """The sum of an array, in double."""
    return aggregate(values, lit(0.0), lambda so_far, value: so_far + value)
