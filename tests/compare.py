"""Test helpers for comparing DataFrames with expected rows and inspecting job output."""

import csv
import json
import re
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

FLOAT_TOLERANCE = {"rtol": 1e-6, "atol": 1e-6}
EXACT_TOLERANCE = {"rtol": 0, "atol": 0}
UNSCALABLE_PLAN_NODES = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|Exchange SinglePartition"
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*args, **kwargs):
    raise SimulatedJobFailure


def fail_after(n_calls: int, func):
    """Wrap ``func`` so that it runs normally ``n_calls`` times and then raises ``SimulatedJobFailure``."""
    call_counter = count()
    return lambda *args, **kwargs: (func if next(call_counter) < n_calls else stop)(
        *args, **kwargs
    )


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples and assert that the physical plan has no unscalable nodes."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    assert not UNSCALABLE_PLAN_NODES.search(physical_plan(df))
    return rows


def _in_utc(row) -> tuple:
    return tuple(
        (
            value.replace(tzinfo=value.tzinfo or UTC)
            if isinstance(value, datetime)
            else value
        )
        for value in row
    )


def _assert_value(actual, expected, context: str, rtol: float, atol: float) -> None:
    if isinstance(actual, float | list) and expected is not None:
        actual = np.asarray(actual)
        expected = np.asarray(expected)
        assert actual.shape == expected.shape, context
        if object in (actual.dtype, expected.dtype):
            assert (np.equal(actual, None) == np.equal(expected, None)).all(), context
        actual = actual.astype(float)
        expected = expected.astype(float)
        if not np.allclose(actual, expected, rtol, atol, equal_nan=True):
            np.testing.assert_allclose(actual, expected, rtol, atol, err_msg=context)
    else:
        assert (actual is None) == (
            expected is None
        ) and actual == expected, f"{context}: {actual!r} != {expected!r}"


def assert_rows(
    df: DataFrame, expected, key: int = 1, rtol: float = 1e-9, atol: float = 0.0
) -> None:
    """Assert that ``df`` has the expected rows, in any order. The first ``key`` columns identify a row.

    Null and NaN are treated as distinct, including inside arrays.
    """
    actual_rows, expected_rows = (
        sorted(map(_in_utc, rows), key=lambda row: row[:key])
        for rows in (rows_of(df), expected)
    )
    assert [row[:key] for row in actual_rows] == [row[:key] for row in expected_rows]
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for name, actual_value, expected_value in zip(
            df.columns, actual_row, expected_row, strict=True
        ):
            _assert_value(
                actual_value,
                expected_value,
                f"{name} of {actual_row[:key]}",
                rtol,
                atol,
            )


def read_report(path: str) -> dict:
    return json.loads(Path(path).read_text())


def data_files(directory: str) -> set[Path]:
    """Return all part files under a directory. Spark never reuses a name, so equal sets mean nothing was rewritten."""
    return set(Path(directory).rglob("part-*"))


def read_submission(directory: str) -> tuple[list[str], list[list[str]]]:
    """Return the header and data rows of a submission, reading its part files in order."""
    headers, rows = [], []
    for part_file in sorted(data_files(directory)):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *data = csv.reader(csv_file)
        headers.append(header)
        rows += data
    assert all(header == headers[0] for header in headers)
    return headers[0], rows


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def full_plan(df: DataFrame) -> str:
    untruncated_settings = {
        "spark.sql.maxMetadataStringLength": 100_000,
        "spark.sql.debug.maxToStringFields": 1000,
    }
    with sql_settings(df.sparkSession, untruncated_settings):
        return physical_plan(df)


@contextmanager
def spark_jobs(spark: SparkSession):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    group_id, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


def assert_quantiles(estimates, probabilities, values: np.ndarray) -> None:
    """Assert that each quantile estimate is one of the values and has a rank error of at most 0.2%."""
    if not len(values):
        assert set(estimates) == {None}
        return
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert (values < estimate).sum() <= (probability + 0.002) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - 0.002) * len(values) - 1


@contextmanager
def sql_settings(spark: SparkSession, settings: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
