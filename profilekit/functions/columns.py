"""Lookups from sample positions and target indices to column names and groups."""

from pyspark.sql import Column

from profilekit.functions.vectors import literal_array
from profilekit.layout import COLUMN_GROUPS, COLUMN_NAMES, N_INPUTS


def column_name(pos: Column) -> Column:
    """Return the wide-format column name at ``pos``."""
    return literal_array(COLUMN_NAMES, "string")[pos]


def column_group(pos: Column) -> Column:
    """Return the group index (0 to 16) of the column at ``pos``."""
    return literal_array(COLUMN_GROUPS, "int")[pos]


def target_name(target_idx: Column) -> Column:
    """Return the wide-format column name of a target."""
    return column_name(target_idx + N_INPUTS)


def target_group(target_idx: Column) -> Column:
    """Return the group index (10 to 16) of a target."""
    return column_group(target_idx + N_INPUTS)
