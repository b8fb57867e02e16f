"""Physical constraints on predicted moisture tendencies.

Two rules replace a prediction with the tendency that fully depletes the layer's water in one time step:

* override: always applies to liquid water at levels where it never persists beyond one step;
* clamp: applies wherever a prediction would remove more water than the layer contains.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    get,
    lit,
    transform,
    try_divide,
    when,
    zip_with,
)

from profilekit.functions.vectors import literal_array, or_nan, slice_array
from profilekit.layout import STEP_SECONDS, TARGET_NAMES, WATER

# Inclusive bounds of the target indices covered by the override.
OVERRIDDEN_TARGETS = (
    TARGET_NAMES.index("ptend_q0002_12"),
    TARGET_NAMES.index("ptend_q0002_27"),
)


def depletion_tendency(water: Column) -> Column:
    """Return the tendency that removes all water in one time step, or NaN if ``water`` is missing."""
    return or_nan(-water / STEP_SECONDS)


def is_overridden(target_idx: Column) -> Column:
    """Check whether the override applies to the target."""
    return target_idx.between(*OVERRIDDEN_TARGETS)


def depletes_water(water: Column, tendency: Column) -> Column:
    """Check whether the tendency depletes the water before the time step ends. False for null and NaN."""
    seconds_to_depletion = try_divide(-water, tendency)
    return coalesce(
        (seconds_to_depletion > 0) & (seconds_to_depletion < STEP_SECONDS), lit(False)
    )


def is_replaced(target_idx: Column, water: Column, tendency: Column) -> Column:
    """Check whether the override or the clamp replaces a moisture prediction."""
    return is_overridden(target_idx) | depletes_water(water, tendency)


def rescale_water(
    water: Column, step_seconds: float, weights: Sequence[float] | None
) -> Column:
    """Rescale the water inputs so the constraints hold for a different time step or for weighted targets."""
    if weights is None and step_seconds == STEP_SECONDS:
        return water
    factors = literal_array(
        (weights[index] if weights else 1) * STEP_SECONDS / step_seconds
        for index in WATER
    )
    return zip_with(water, factors, lambda amount, factor: amount * factor)


def apply_constraints(targets_col: str, water_col: str) -> Column:
    """Apply the override and the clamp to the 368 predictions in ``targets_col``.

    ``water_col`` contains the sample's 180 raw water inputs. Both columns are in physical units.
    """

    def constrain_tendency(tendency: Column, target_idx: Column) -> Column:
        amount = get(water_col, target_idx - WATER.start)
        should_replace = target_idx.between(WATER[0], WATER[-1]) & is_replaced(
            target_idx, amount, tendency
        )
        return when(should_replace, depletion_tendency(amount)).otherwise(tendency)

    return transform(targets_col, constrain_tendency)


def count_clamped(targets_col: str, water_col: str) -> Column:
    """Count the clamped predictions, excluding overridden targets."""

    def is_clamped(tendency: Column, index: Column) -> Column:
        return ~is_overridden(index + WATER.start) & depletes_water(
            get(water_col, index), tendency
        )

    return array_size(F.filter(slice_array(targets_col, WATER), is_clamped))
