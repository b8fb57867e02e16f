"""Array standardisation using per-column statistics, and its inverse transform."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import lit, transform, when

from profilekit.functions.vectors import is_finite, literal_array, or_nan, or_zero
from profilekit.layout import N_INPUTS


@dataclass(frozen=True)
class Scaling:
    """Per-column mean, standard deviation and optional weight for a contiguous range of columns.

    The statistics are embedded in the query plan as literals, so scaling needs no join and also works on streams.
    """

    mean: Sequence[float]
    std: Sequence[float]
    weights: Sequence[float] | None = None
    zero_infinities: bool = False

    def __getitem__(self, columns: slice) -> Self:
        weights = None if self.weights is None else self.weights[columns]
        return replace(
            self, mean=self.mean[columns], std=self.std[columns], weights=weights
        )

    @property
    def inputs(self) -> Self:
        """The input slice of a full-sample scaling. Inputs are unweighted."""
        return replace(self, weights=None)[:N_INPUTS]

    @property
    def targets(self) -> Self:
        """The target slice of a full-sample scaling."""
        return self[N_INPUTS:]

    def standardise_value(self, value: Column, index: Column) -> Column:
        """Compute ``(value * weight - mean) / std`` for the column at ``index``, with IEEE 754 semantics.

        Spark does not allow division by zero, so columns with zero std are multiplied by infinity instead.
        The result is equivalent: NaN for a zero numerator and signed infinity otherwise.
        """
        if self.weights is not None:
            value = value * literal_array(self.weights)[index]
        scaled = (value - literal_array(self.mean)[index]) / literal_array(
            std or 1.0 for std in self.std
        )[index]
        if all(self.std):
            return scaled
        return (
            scaled * literal_array(1.0 if std else math.inf for std in self.std)[index]
        )

    def restore_value(self, value: Column, index: Column) -> Column:
        """Compute ``value * std + mean`` for the column at ``index``. The result remains weighted."""
        return value * literal_array(self.std)[index] + literal_array(self.mean)[index]

    def standardise(self, values: Column | str) -> Column:
        """Standardise an array for scoring, returning doubles with NaN for missing values."""
        return transform(
            values, lambda value, index: or_nan(self.standardise_value(value, index))
        )

    def to_record(self, values: Column | str) -> Column:
        """Standardise an array for training, returning floats with null and NaN replaced by 0."""
        return self.to_floats(
            transform(
                values,
                lambda value, index: or_zero(self.standardise_value(value, index)),
            )
        )

    def to_floats(self, values: Column) -> Column:
        """Cast a NaN-free array to floats, then replace infinities with 0 if ``zero_infinities`` is set."""
        floats = values.cast("array<float>")
        zero = lit(0).cast("float")
        if not self.zero_infinities:
            return floats
        return transform(
            floats, lambda value: when(is_finite(value), value).otherwise(zero)
        )

    def restore(self, values: Column | str) -> Column:
        """Convert a standardised array back to weighted physical units."""
        return transform(values, lambda value, index: self.restore_value(value, index))
