"""Tests for per-column audit reports on the wide tables."""

import numpy as np

from profilekit.layout import COLUMN_NAMES, TARGET_NAMES
from profilekit.plans import audits
from tests.brute_force import finite_moments
from tests.compare import assert_quantiles, assert_rows, rows_of


def finite(column):
    return column[np.isfinite(column)]


def test_holdout_stats_compare_each_chunk_with_remaining_rows(spark, tables):
    chunks = np.arange(len(tables.train)) // tables.chunk_rows
    expected = [
        (
            chunk,
            pos,
            *finite_moments(column[chunks == chunk]),
            *finite_moments(column[chunks != chunk]),
        )
        for chunk in set(chunks[chunks < 10].tolist())
        for pos, column in enumerate(tables.train.T)
    ]
    assert_rows(
        audits.holdout_chunk_stats(spark, tables.folder), expected, key=2, rtol=1e-7
    )


def test_reports_feature_drift_between_train_and_test(spark, tables):
    expected = []
    for pos in range(556):
        train = finite(tables.train[:, pos])
        test = finite(tables.test[:, pos])
        (_, train_mean, train_std), (_, test_mean, test_std) = finite_moments(
            train
        ), finite_moments(test)
        shift = (
            (test_mean - train_mean) / train_std if train_std and len(test) else None
        )
        out_of_range = (
            ((test < train.min()).sum(), (test > train.max()).sum())
            if len(train)
            else (0, 0)
        )
        expected.append(
            (
                pos,
                COLUMN_NAMES[pos],
                train_mean,
                test_mean,
                train_std,
                test_std,
                shift,
                *out_of_range,
            )
        )
    assert_rows(audits.compare_test_to_train(spark, tables.folder), expected, rtol=1e-7)


def test_evaluates_depletion_rule_against_true_tendencies(spark, tables):
    expected = []
    for index in range(60, 240):
        pairs = tables.train[:, [index, 556 + index]]
        water, y_true = pairs[np.isfinite(pairs).all(axis=1)].T
        y_pred = -water / 1200
        r2 = (
            1 - ((y_true - y_pred) ** 2).sum() / ((y_true - y_true.mean()) ** 2).sum()
            if len(set(y_true)) > 1
            else None
        )
        n_close = (abs(y_true - y_pred) <= 0.01 * abs(y_pred)).sum()
        expected.append(
            (index, TARGET_NAMES[index], 132 <= index <= 147, len(y_true), n_close, r2)
        )
    assert_rows(audits.check_depletion_rule(spark, tables.folder), expected)


def test_column_quantiles_are_within_rank_tolerance(spark, tables):
    rows = sorted(rows_of(audits.approx_column_quantiles(spark, tables.folder)))
    assert [row[:2] for row in rows] == list(enumerate(COLUMN_NAMES))
    for (_, _, n_values, *estimates), column in zip(
        rows, map(finite, tables.train.T), strict=True
    ):
        assert n_values == len(column)
        assert_quantiles(estimates, (0.01, 0.25, 0.5, 0.75, 0.99), column)


def test_distinct_counts_are_within_tolerance_and_exact_for_constant_columns(
    spark, tables
):
    rows = sorted(rows_of(audits.approx_distinct_values(spark, tables.folder)))
    assert [row[:2] for row in rows] == list(enumerate(COLUMN_NAMES))
    for (_, _, n_values, is_constant, estimate), column in zip(
        rows, map(finite, tables.train.T), strict=True
    ):
        n_distinct = len(set(column))
        assert (n_values, is_constant) == (len(column), n_distinct == 1)
        assert abs(estimate - n_distinct) <= (
            max(2, n_distinct / 10) if n_distinct > 1 else 0
        )
