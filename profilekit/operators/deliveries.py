"""Validate and parse delivered CSV files, represented as one row per line.

A single file may contain most of the lines, so no step moves a whole file into one task: per-file
statistics use partial aggregation, and lines are numbered in buckets.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    col,
    count,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    transform,
    when,
    zip_with,
)

from profilekit.functions.csv_text import (
    expected_fields,
    file_kind,
    clean_header,
    is_invalid_cell,
    is_right_header,
    strip_carriage_return,
    line_validation_error,
    parse_cells,
    split_fields,
)
from profilekit.layout import NAMES_BY_KIND
from profilekit.operators.distribution import (
    broadcast_or_salted_join,
    broadcast_if_small,
    cluster_by,
)
from profilekit.operators.numbering import with_row_number
from profilekit.sources.outputs import materialise


class IngestResult(NamedTuple):
    """The parsed rows of a delivery, plus the rejected files and lines with their rejection ``reason``."""

    rows: DataFrame
    refused_files: DataFrame
    bad_lines: DataFrame


def header_report(lines: DataFrame) -> DataFrame:
    """Return one row per file comparing its first line to the expected header for its kind."""
    fields = col("fields")
    expected = col("expected")
    unknown = col("unknown")
    n_repeated = array_size(fields) - array_size(array_distinct(fields))
    # Counting field by field is slow, and only needed if an unknown name might be duplicated.
    unknown_fields = when(col("n_repeated") == 0, unknown).otherwise(
        F.filter(fields, lambda field: array_contains(unknown, field))
    )
    mismatches = zip_with(
        fields,
        expected,
        lambda field, expected_field: ~field.eqNullSafe(expected_field),
    )
    # Identify headers from the narrow columns to avoid sorting or shuffling the text of other lines.
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_id").alias("line_id"), (count("*") - 1).alias("n_data_lines")
    )
    headers = lines.join(
        broadcast_if_small(materialise(first_lines.drop("file_name"), "first-lines")),
        "line_id",
    )
    return (
        cluster_by(headers.withColumnRenamed("line_text", "header"), "file_name")
        .withColumn("kind", file_kind(col("file_name")))
        .withColumn("fields", split_fields(clean_header(col("header"))))
        .withColumn("expected", expected_fields(col("kind")))
        .withColumns(
            {"unknown": array_except(fields, expected), "n_repeated": n_repeated}
        )
        .select(
            "file_name",
            "kind",
            array_size(fields).alias("n_fields"),
            array_size(array_except(expected, fields)).alias("n_missing"),
            array_size(unknown_fields).alias("n_unknown"),
            "n_repeated",
            when(fields != expected, array_position(mismatches, True) - 1)
            .cast("int")
            .alias("first_difference"),
            (fields == expected).alias("accepted"),
            "n_data_lines",
        )
    )


def _filter_by_kinds(lines: DataFrame, kinds: Collection[str]) -> DataFrame:
    return lines.filter(
        " OR ".join(f"startswith(file_name, '{kind}/')" for kind in kinds)
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Flag valid headers, blank lines and invalid lines in a materialised table. Only invalid lines keep their text."""
    kind = file_kind(col("file_name"))
    text = col("line_text")
    validated = lines.withColumns(
        {
            "is_right_header": is_right_header(text, kind),
            "is_blank": text.isin("", "\r"),
            "reason": line_validation_error(strip_carriage_return(text), kind),
        }
    )
    return materialise(
        validated.withColumn("line_text", when(isnotnull("reason"), text)),
        "line-verdicts",
    )


def _get_header_status(validated: DataFrame) -> DataFrame:
    return validated.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        min_by("is_right_header", "line_id").alias("accepted"),
    )


def _get_data_lines(validated: DataFrame) -> DataFrame:
    """Return the validation results for the data lines of files with a valid header."""
    with_header = broadcast_or_salted_join(
        validated, _get_header_status(validated), "file_name", salt_by="line_id"
    )
    return with_header.filter("accepted AND line_id > header_id").drop(
        "accepted", "header_id", "is_right_header"
    )


def ingest(
    lines: DataFrame, kind: str, *, strict: bool, number_by_file: bool = False
) -> IngestResult:
    """Parse files of one kind into ``line_id``, ``file_name``, ``row_no``, ``sample_id`` and ``values``.

    Files with an invalid header are rejected, and invalid lines are quarantined. If ``strict``, blank lines are
    skipped and any other invalid line rejects the whole file. ``row_no`` is assigned across all files in
    file name order, or restarts for each file if ``number_by_file`` is set.
    """
    lines = _filter_by_kinds(lines, [kind])
    validated = _validate_lines(lines)
    data_lines = (
        _get_data_lines(validated)
        .filter(~(lit(strict) & col("is_blank")))
        .drop("is_blank")
    )
    valid = data_lines.filter("reason IS NULL").select("file_name", "line_id")
    invalid = data_lines.filter("reason IS NOT NULL")
    invalid_headers = _get_header_status(validated).filter("NOT accepted")
    rejected_files = invalid_headers.selectExpr(
        "file_name", "header_id AS line_id", "'wrong_header' AS reason"
    )
    if strict:
        first_errors = invalid.groupBy("file_name").agg(
            F.min("line_id").alias("fault_id"),
            min_by("reason", "line_id").alias("fault"),
        )
        rejected_files = rejected_files.union(first_errors)
        valid = broadcast_or_salted_join(
            valid, first_errors, "file_name", salt_by="line_id"
        ).filter("fault IS NULL")
    partition_cols, leading_sort_cols = (
        (["file_name"], []) if number_by_file else ([], ["file_name"])
    )
    numbered = with_row_number(
        valid, "line_id", "row_no", within=partition_cols, after=leading_sort_cols
    )

    # The hint builds the hash table from the narrow side and keeps the text from being broadcast.
    joined = lines.join(numbered.hint("shuffle_hash"), ["file_name", "line_id"])
    fields = col("fields")
    parsed = joined.withColumn(
        "fields", split_fields(strip_carriage_return(col("line_text")))
    ).select(
        "line_id",
        "file_name",
        "row_no",
        when(fields[0] != "", fields[0]).alias("sample_id"),
        parse_cells(F.slice(fields, 2, len(NAMES_BY_KIND[kind]))).alias("values"),
    )
    return IngestResult(parsed, rejected_files, invalid)


def cast_errors(lines: DataFrame) -> DataFrame:
    """Report field count mismatches and non-numeric cells in files with a valid header."""
    data_lines = _get_data_lines(
        _validate_lines(_filter_by_kinds(lines, NAMES_BY_KIND))
    )
    invalid = with_row_number(
        data_lines, "line_id", "place", within=["file_name"]
    ).filter("reason IS NOT NULL AND NOT is_blank")

    def build_cell_struct(field_no: Column, cell: Column) -> Column:
        return struct(field_no.alias("field_no"), cell.alias("cell_text"))

    fields = col("fields")
    field_no = col("field_no")
    numbered_cells = transform(
        fields, lambda cell, index: build_cell_struct(index, cell)
    )
    cell_errors = F.filter(
        numbered_cells,
        lambda cell: (cell.field_no > 0) & is_invalid_cell(cell.cell_text),
    )
    line_error = array(build_cell_struct(lit(0), lit(None).cast("string")))
    return (
        invalid.withColumn(
            "fields", split_fields(strip_carriage_return(col("line_text")))
        )
        .withColumn("n_fields", array_size(fields))
        .select(
            "*",
            inline(
                when(col("reason") == "field_count", line_error).otherwise(cell_errors)
            ),
        )
        .select(
            "line_id",
            "field_no",
            "file_name",
            (col("place") + 2).alias("line_no"),
            "n_fields",
            "reason",
            when(
                field_no > 0, expected_fields(file_kind(col("file_name")))[field_no]
            ).alias("col_name"),
            "cell_text",
        )
    )
