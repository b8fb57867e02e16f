"""Tests for the linear baselines against reference fits computed directly from the records."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from profilekit.operators import regression
from profilekit.plans import baselines, training
from tests import handmade
from tests.brute_force import (
    TRAIN_SHARDS,
    Tables,
    linear_mse,
    profile,
    ridge,
    shift_levels,
    standardise,
)
from tests.compare import assert_rows, rows_of, sql_settings

TOLERANCE = {"rtol": 1e-7, "atol": 1e-10}


def test_gram_moments_match_reference(spark, tables):
    x, targets = tables.cases()
    design = np.hstack([x, np.ones((len(x), 1))])
    expected = (
        zip(range(557), design.T @ design, design.T @ targets, strict=True)
        if len(x)
        else []
    )
    assert_rows(baselines.gram_moments(spark, tables.folder), expected, atol=1e-10)


def test_ridge_coefficients_are_fitted_and_saved(spark, tables, out_dir):
    x, targets = tables.cases()
    result_df = baselines.fit_ridge_coefficients(
        spark, tables.folder, out_dir=out_dir, trial="t1"
    )
    if not len(x):
        assert result_df.isEmpty()
        return
    weights, intercepts = fit = ridge(x, targets, 0.1)
    expected = zip(
        range(368),
        intercepts,
        weights.T,
        linear_mse(fit, x, targets, axis=0),
        strict=True,
    )
    assert_rows(result_df, expected, **TOLERANCE)
    saved_weights = np.array(
        pq.read_table(f"{out_dir}/ridge/t1")["coefficients"].to_pylist()
    )
    assert (
        saved_weights.shape == (368, 556)
        and not saved_weights[:, np.ptp(x, axis=0) == 0].any()
    )


def test_only_the_penalty_with_the_lowest_validation_error_is_saved(
    spark, tables, out_dir
):
    train = tables.cases()
    valid = tables.cases(range(8))
    fits = {
        penalty: ridge(*train, penalty)
        for penalty in (0.001, 0.01, 0.1, 1, 10)
        if len(train[0]) and len(valid[0])
    }
    errors = [
        (penalty, linear_mse(fit, *train), linear_mse(fit, *valid))
        for penalty, fit in fits.items()
    ]
    selected_penalties = {row[0] for row in sorted(errors, key=lambda row: row[2])[:1]}
    result_df = baselines.select_ridge_penalty(spark, tables.folder, out_dir=out_dir)
    assert_rows(
        result_df, [(*row, row[0] in selected_penalties) for row in errors], **TOLERANCE
    )
    assert (
        set(pq.read_table(f"{out_dir}/ridge/001")["penalty"].to_pylist())
        == selected_penalties
    )


def test_ties_are_broken_by_smallest_penalty(spark, tmp_path):
    data_dir = handmade.write_tables(
        tmp_path, shard_records=handmade.make_learnable_records([0, 1, 8])
    )
    assert [
        row[0]
        for row in rows_of(baselines.select_ridge_penalty(spark, data_dir))
        if row[3]
    ] == [0.001]


def test_ridge_scores_test_set_in_physical_units(spark, tables):
    expected = []
    if len(tables.cases()[0]):
        weights, intercepts = ridge(*tables.cases(), 0.1)
        for row_id, sample_id, inputs in tables.test_inputs:
            x = standardise(inputs, *tables.saved)
            pred = (
                x @ weights + intercepts
                if np.isfinite(x).all()
                else np.full(368, np.nan)
            )
            expected.append((row_id, sample_id, tables.restored(pred)))
    assert_rows(
        baselines.score_test_with_ridge(spark, tables.folder), expected, rtol=1e-6
    )


def test_training_modes_are_compared_on_the_same_validation_records(spark, tables):
    expected = []
    for mode, shards in TRAIN_SHARDS.items():
        train = tables.cases(shards)
        valid = tables.cases(range(8))
        fit = ridge(*train, 0.1) if len(train[0]) else None
        expected.append(
            (
                mode,
                len(train[0]),
                fit and linear_mse(fit, *train),
                fit and linear_mse(fit, *valid),
            )
        )
    assert_rows(
        baselines.compare_training_modes(spark, tables.folder), expected, **TOLERANCE
    )


def test_mse_is_null_for_empty_splits(spark, tmp_path):
    data_dir = handmade.write_tables(
        tmp_path, shard_records=handmade.make_learnable_records([50, 50, 60])
    )
    metrics_by_mode = {
        row[0]: row[1:]
        for row in rows_of(baselines.compare_training_modes(spark, data_dir))
    }
    assert (
        metrics_by_mode["12files"] == metrics_by_mode["additional"] == (0, None, None)
    )
    assert (
        metrics_by_mode["table"][0] == 3
        and metrics_by_mode["table"][1] > 0
        and metrics_by_mode["table"][2] is None
    )
    assert baselines.select_ridge_penalty(spark, data_dir).isEmpty()


def test_fitted_kernel_is_shared_across_levels(spark, tables):
    x, targets = tables.cases()
    expected = []
    if len(x):
        features = np.vstack(
            [
                np.hstack(
                    [shift_levels(profile(row), offset) for offset in (-1, 0, 1, 2)]
                )
                for row in x
            ]
        )
        level_targets = np.array(
            [row[level:360:60] for row in targets for level in range(60)]
        )
        weights, biases = fit = ridge(features, level_targets, 0.001)
        errors = linear_mse(fit, features, level_targets, axis=0)
        expected = [
            (
                out_channel,
                feature_idx // 25 - 1,
                feature_idx % 25,
                weight,
                biases[out_channel],
                errors[out_channel],
            )
            for (feature_idx, out_channel), weight in np.ndenumerate(weights)
        ]
    assert_rows(
        baselines.fit_level_kernel(spark, tables.folder), expected, key=3, **TOLERANCE
    )


def fit_reference_ridge(x, targets, penalty):
    """Fit ridge regression with NumPy least squares, augmenting the centred data with one penalty row per weight."""
    features = np.vstack([x - x.mean(axis=0), np.sqrt(penalty * len(x)) * np.eye(556)])
    weights = np.linalg.lstsq(
        features,
        np.vstack([targets - targets.mean(axis=0), np.zeros((556, 368))]),
        1e-15,
    )[0]
    return weights, targets.mean(axis=0) - x.mean(axis=0) @ weights


@pytest.mark.parametrize(
    "cells, shift",
    [
        (np.s_[:, 3], 4e6),
        (np.s_[:, 560], 1e7),
        (np.s_[70, 60:120], 1e9),
        (np.s_[:, 556:], 1e7),
    ],
    ids=["one input", "one target", "one profile of one record", "all targets"],
)
def test_fits_are_numerically_stable_for_large_values(
    spark, tmp_path, out_dir, cells, shift
):
    values = np.random.default_rng(0).normal(size=(700, 924))
    values[:, 556:] = 0.8 * values[:, :368] + 0.1 * values[:, 556:]
    values[cells] += shift
    records = [
        {
            "record_id": record_id,
            "shard": 8 * (record_id >= 50),
            "x": row[:556],
            "targets": row[556:],
        }
        for record_id, row in enumerate(values.tolist())
    ]
    tables = Tables(handmade.write_tables(tmp_path, shard_records=records))
    weights, _ = fit = fit_reference_ridge(*tables.cases(), 0.1)
    expected = zip(
        range(368), weights.T, linear_mse(fit, *tables.cases(), axis=0), strict=True
    )
    coefficients_df = baselines.fit_ridge_coefficients(spark, tables.folder)
    assert_rows(coefficients_df.drop("intercept"), expected, rtol=1e-5, atol=1e-6)

    history = training.train_best_model(
        spark, tables.folder, out_dir=out_dir, epochs=5
    ).collect()
    saved_params = pq.read_table(f"{out_dir}/models/linear/001")["coefficients"][-1]
    best_params = np.reshape(saved_params.as_py(), (557, 368))
    best_mse = min(row.val_mse for row in history)
    assert linear_mse(
        (best_params[:-1], best_params[-1]), *tables.cases(range(8))
    ) == pytest.approx(best_mse, rel=1e-6)


def test_factors_are_tree_reduced_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(regression, "FACTORS_PER_MERGE", 2)
    handmade.write(tmp_path, "shard_records", handmade.shard_records(), n_files=7)
    with sql_settings(spark, {"spark.sql.files.minPartitionNum": 16}):
        test_training_modes_are_compared_on_the_same_validation_records(
            spark, Tables(str(tmp_path))
        )
