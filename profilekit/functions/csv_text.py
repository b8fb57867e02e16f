"""Expressions for parsing and validating raw CSV lines. Every comma is a delimiter; quoting is not supported."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    left,
    length,
    lit,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from profilekit.functions.vectors import literal_array, or_nan
from profilekit.layout import NAMES_BY_KIND

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Strict numeric format. Spark's cast also accepts surrounding whitespace, hex floats and "2.5f".
NUMBER_PATTERN = r"[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:nan|infinity|inf))"
VALID_CELL_PATTERN = rf"\A(?:{NUMBER_PATTERN})?\z"
COMMA_BEFORE_INVALID_CELL_PATTERN = rf",(?!(?:{NUMBER_PATTERN})?+(?:,|\z))"


def file_kind(file_name: Column) -> Column:
    """Return the file's top-level directory if it is ``train``, ``test`` or ``template``, otherwise null."""
    top_dir = substring_index(file_name, "/", 1)
    return when(top_dir.isin(*NAMES_BY_KIND) & file_name.contains("/"), top_dir)


def strip_carriage_return(line: Column) -> Column:
    """Strip one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def clean_header(line: Column) -> Column:
    """Strip one leading byte order mark (BOM) and one trailing carriage return, if present."""
    return strip_carriage_return(
        when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)
    )


def _case_by_kind(
    kind: Column, build_expr: Callable[[Sequence[str]], Column], otherwise: Column
) -> Column:
    for name, value_names in NAMES_BY_KIND.items():
        otherwise = when(
            kind == name, build_expr(("sample_id", *value_names))
        ).otherwise(otherwise)
    return otherwise


def expected_fields(kind: Column) -> Column:
    """Return the expected header fields for a file kind, or an empty array if ``kind`` is null."""
    return _case_by_kind(
        kind,
        lambda fields: literal_array(fields, "string"),
        array().cast("array<string>"),
    )


def is_right_header(line: Column, kind: Column) -> Column:
    """Check whether the line exactly matches the expected header for the file kind.

    Comparing against the four allowed variants (optional BOM and carriage return) is very cheap for data lines.
    """

    def matches_header(fields: Sequence[str]) -> Column:
        return line.isin(
            [
                bom + ",".join(fields) + cr
                for bom in ("", BYTE_ORDER_MARK)
                for cr in ("", "\r")
            ]
        )

    return _case_by_kind(kind, matches_header, lit(False))


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving empty ones."""
    return split(line, ",", -1)


def line_validation_error(line: Column, kind: Column) -> Column:
    """Return a data line's validation error (``field_count`` or ``not_a_number``), or null if it is valid."""
    field_count_mismatch = array_size(split_fields(line)) != array_size(
        expected_fields(kind)
    )
    return when(field_count_mismatch, "field_count").when(
        line.rlike(COMMA_BEFORE_INVALID_CELL_PATTERN), "not_a_number"
    )


def is_invalid_cell(cell: Column) -> Column:
    """Check whether a field is neither empty nor numeric."""
    return ~cell.rlike(VALID_CELL_PATTERN)


def parse_cells(cells: Column) -> Column:
    """Cast validated fields to double, or null if empty. Only signed NaNs fail Spark's cast; they become NaN."""
    return transform(
        cells, lambda cell: when(cell != "", or_nan(cell.try_cast("double")))
    )
