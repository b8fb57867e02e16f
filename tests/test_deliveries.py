"""Tests for ingesting delivered CSV files into typed rows."""

import re

import pyarrow.parquet as pq
import pytest

from profilekit.layout import NAMES_BY_KIND
from profilekit.operators import distribution
from profilekit.plans import deliveries
from tests.brute_force import group_by_key
from tests.compare import EXACT_TOLERANCE, assert_rows

NUMBER = re.compile(
    r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)", re.ASCII | re.IGNORECASE
)


def parse_accepted_files(tables, kind):
    """Yield the name and (line ID, fields) data rows of each file with a valid header, in byte order of file name."""
    header = ",".join(("sample_id", *NAMES_BY_KIND[kind]))
    files = group_by_key(tables.rows("csv_lines"), lambda line: line["file_name"])
    for name in sorted(files, key=str.encode):
        (_, first_line), *data_lines = (
            (line["line_id"], line["line_text"].removesuffix("\r"))
            for line in files[name]
        )
        if (
            name.startswith(f"{kind}/")
            and first_line.removeprefix("\N{BYTE ORDER MARK}") == header
        ):
            yield name, [(line_id, text.split(",")) for line_id, text in data_lines]


def is_valid_row(fields, n_values):
    return len(fields) == 1 + n_values and all(
        cell == "" or NUMBER.fullmatch(cell) for cell in fields[1:]
    )


def parse_floats(cells):
    return [float(cell) if cell else None for cell in cells]


def read_rejection_reasons(path):
    return sorted(
        (row["file_name"], row["reason"]) for row in pq.read_table(path).to_pylist()
    )


def test_valid_train_lines_are_parsed_and_numbered_across_files(spark, tables):
    valid_lines = [
        (name, *line)
        for name, lines in parse_accepted_files(tables, "train")
        for line in lines
        if is_valid_row(line[1], 924)
    ]
    expected = [
        (
            line_id,
            name,
            row_no,
            fields[0] or None,
            parse_floats(fields[1:557]),
            parse_floats(fields[557:]),
        )
        for row_no, (name, line_id, fields) in enumerate(valid_lines)
    ]
    assert_rows(
        deliveries.ingest_train_csv(spark, tables.folder), expected, **EXACT_TOLERANCE
    )


@pytest.mark.parametrize("broadcast_limit", [distribution.MAX_BROADCAST_KEYS, 0])
def test_rejects_entire_test_file_with_malformed_line(
    spark, tables, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_KEYS", broadcast_limit)
    files = {
        name: [line for line in lines if line[1] != [""]]
        for name, lines in parse_accepted_files(tables, "test")
    }
    expected = [
        (line_id, name, row_no, fields[0] or None, parse_floats(fields[1:]))
        for name, lines in files.items()
        if all(is_valid_row(fields, 556) for _, fields in lines)
        for row_no, (line_id, fields) in enumerate(lines)
    ]
    assert_rows(
        deliveries.ingest_test_csv(spark, tables.folder), expected, **EXACT_TOLERANCE
    )


def test_quarantine_includes_reasons_and_reruns_are_idempotent(
    spark, odd_tables, out_dir
):
    assert [
        deliveries.ingest_train_csv(spark, odd_tables.folder, out_dir=out_dir).count()
        for _ in range(2)
    ] == [6, 6]
    assert read_rejection_reasons(f"{out_dir}/quarantine/train_files") == [
        (f"train/{name}.csv", "wrong_header")
        for name in ("header_too_late", "swapped", "two_marks")
    ]
    rejected_lines = read_rejection_reasons(f"{out_dir}/quarantine/train_lines")
    assert [reason for name, reason in rejected_lines if name == "train/b.csv"] == [
        "field_count"
    ] * 2 + ["not_a_number"]
    assert len(rejected_lines) == 8

    deliveries.ingest_test_csv(spark, odd_tables.folder, out_dir=out_dir)
    assert read_rejection_reasons(f"{out_dir}/quarantine/test_files") == [
        ("test/bad_cell.csv", "not_a_number"),
        ("test/repeats.csv", "wrong_header"),
        ("test/wrong_kind.csv", "wrong_header"),
    ]
