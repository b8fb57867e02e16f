"""Tests for evaluating saved models and logged predictions."""

import numpy as np
import pytest

from profilekit.layout import TARGET_NAMES
from profilekit.operators import scoring
from profilekit.operators.evaluation import compute_mse_by_run
from profilekit.plans import evaluation
from tests import handmade
from tests.brute_force import (
    GROUP_BY_POSITION,
    constrained,
    group_by_key,
    model_mse,
    to_float_array,
    replaced,
)
from tests.compare import assert_quantiles, assert_rows, rows_of


def stack_field(pairs, name):
    return np.array([pair[name] for pair in pairs])


@pytest.mark.parametrize("models_per_pass", [64, 2])
def test_saved_models_are_ranked_by_validation_error(
    spark, tables, monkeypatch, models_per_pass
):
    monkeypatch.setattr(scoring, "MODELS_PER_PASS", models_per_pass)
    models, (x, targets) = tables.rows("saved_models"), tables.cases(range(8))
    errors = {
        model["model_id"]: model_mse(model, x, targets) for model in models if len(x)
    }
    ranks = {
        model_id: rank
        for rank, model_id in enumerate(sorted(errors, key=errors.get), 1)
    }
    trials = {model["model_id"]: model["trial"] for model in models}
    expected = [
        (key, trial, len(x), errors.get(key), ranks.get(key))
        for key, trial in trials.items()
    ]
    assert_rows(evaluation.rank_saved_models(spark, tables.folder), expected)


def test_epoch_flags_match_keep_best_checkpointing(spark, tables):
    losses = {
        run: (stack_field(pairs, "error") ** 2).mean()
        for run, pairs in sorted(tables.pairs.items())
    }
    checkpoints = [
        run
        for run in losses
        if all(
            losses[run] < losses[other]
            for other in losses
            if other[0] == run[0] and other < run
        )
    ]
    n_valid = len(tables.cases(range(8))[0])
    expected = [
        (
            *run,
            len(pairs),
            n_valid - len(pairs),
            losses[run],
            run in checkpoints,
            run in dict(checkpoints).items(),
        )
        for run, pairs in tables.pairs.items()
    ]
    assert_rows(
        evaluation.validation_loss_by_epoch(spark, tables.folder), expected, key=2
    )


def test_computes_bias_mse_and_r2_per_target(spark, tables):
    expected = []
    for run, pairs in tables.pairs.items():
        by_target = zip(
            stack_field(pairs, "error").T, stack_field(pairs, "targets").T, strict=True
        )
        for index, (errors, y_true) in enumerate(by_target):
            mse = (errors**2).mean()
            r2 = 1 - mse / y_true.var() if np.ptp(y_true) else None
            expected.append(
                (*run, index, TARGET_NAMES[index], len(pairs), errors.mean(), mse, r2)
            )
    assert_rows(
        evaluation.skill_per_target(spark, tables.folder), expected, key=3, atol=1e-12
    )


def test_lists_top_20_records_by_mse_per_epoch(spark, tables):
    expected = []
    for run, pairs in tables.pairs.items():
        scored = [
            (
                pair["record_id"],
                (pair["error"] ** 2).mean(),
                abs(pair["error"]).argmax(),
            )
            for pair in pairs
        ]
        total_loss = sum(mse for _, mse, _ in scored)
        for rank, (record_id, mse, worst_target) in enumerate(
            sorted(scored, key=lambda row: (-row[1], row[0]))[:20], 1
        ):
            expected.append(
                (
                    *run,
                    rank,
                    record_id,
                    mse,
                    mse / total_loss if total_loss else None,
                    worst_target,
                )
            )
    assert_rows(
        evaluation.worst_predicted_records(spark, tables.folder), expected, key=3
    )


def test_error_quantiles_are_within_rank_tolerance(spark, tables):
    rows = rows_of(evaluation.approx_error_quantiles(spark, tables.folder))
    assert sorted(row[:3] for row in rows) == sorted(
        (*run, grp) for run in tables.pairs for grp in range(10, 17)
    )
    for trial, epoch, grp, n_values, max_error, *estimates in rows:
        errors = abs(
            stack_field(tables.pairs[trial, epoch], "error")[
                :, GROUP_BY_POSITION[556:] == grp
            ]
        ).ravel()
        assert (n_values, max_error) == (len(errors), errors.max())
        assert_quantiles(estimates, (0.5, 0.9, 0.99), errors)


def test_measures_constraint_effect_per_moisture_group(spark, tables):
    mean, std = tables.saved
    expected = []
    for run, pairs in tables.pairs.items():
        x = stack_field(pairs, "x") * std[:556] + mean[:556]
        y_pred, y_true = (
            tables.restored(stack_field(pairs, name)) for name in ("pred", "targets")
        )
        is_replaced, corrected = (
            np.array(list(map(rule, x, y_pred))) for rule in (replaced, constrained)
        )
        for grp in (11, 12, 13):
            if (mask := (GROUP_BY_POSITION[556:] == grp) & (std[556:] != 0)).any():
                errors = (
                    (values - y_true)[:, mask] / std[556:][mask]
                    for values in (y_pred, corrected)
                )
                expected.append(
                    (
                        *run,
                        grp,
                        is_replaced[:, mask].size,
                        is_replaced[:, mask].sum(),
                        *((e**2).mean() for e in errors),
                    )
                )
    assert_rows(
        evaluation.constraint_effect_on_error(spark, tables.folder), expected, key=3
    )


def test_checkpoints_on_any_improvement_but_not_on_tie(spark, tmp_path):
    record = {"record_id": 1, "shard": 0, "x": [0.0] * 556, "targets": [0.0] * 368}
    common_fields = {
        "trial": "t",
        "record_id": 1,
        "written_at": handmade.may_timestamp(1),
    }
    last_errors = enumerate([1e-5, 0.0, 0.0], 1)
    outputs = [
        {**common_fields, "output_id": n, "epoch": n, "pred": [1.0] * 367 + [error]}
        for n, error in last_errors
    ]
    folder = handmade.write_tables(
        tmp_path, shard_records=[record], valid_outputs=outputs
    )
    flags_df = evaluation.validation_loss_by_epoch(spark, folder).select(
        "epoch", "saved", "best"
    )
    assert sorted(rows_of(flags_df)) == [
        (1, True, False),
        (2, True, True),
        (3, False, False),
    ]


def test_mean_loss_is_independent_of_row_order(spark):
    rng = np.random.default_rng(0)
    losses = [0.0, *np.exp(rng.normal(0, 3, 2000))]
    rows = [
        ("t", epoch, loss)
        for epoch in range(8)
        for loss in rng.permutation(losses).tolist()
    ]
    mse_df = compute_mse_by_run(
        spark.createDataFrame(
            rows, "trial string, epoch int, record_mse double"
        ).repartition(5)
    )
    assert list({row[2:] for row in rows_of(mse_df)}) == [
        (2001, pytest.approx(np.mean(losses), rel=1e-14))
    ]


def expected_backtest(tables):
    records = (
        tables.grid_records(tables.saved) if tables.rows("submission_template") else []
    )
    for key, group in group_by_key(
        records, lambda record: (int(record[0][5:7]), record[1])
    ).items():
        finite_rows = to_float_array(
            [values for *_, values in group if np.isfinite(values).all()]
        ).reshape(-1, 924)
        x, targets = np.hsplit(finite_rows, [556])
        errors = (
            (model_mse(tables.newest_model, x, targets), (targets**2).mean())
            if len(x)
            else (None, None)
        )
        yield *key, len(x), len(group) - len(x), *errors


@pytest.mark.also_on("sf0.01")
def test_snapshots_are_scored_by_season_and_grid_column(spark, tables):
    assert_rows(
        evaluation.backtest_on_snapshots(spark, tables.folder),
        expected_backtest(tables),
        key=2,
    )


def test_backtest_is_empty_without_submission_weights(spark, tmp_path):
    folder = handmade.write_tables(
        tmp_path,
        "snapshot_slabs",
        "saved_stats",
        "saved_models",
        submission_template=[],
    )
    assert evaluation.backtest_on_snapshots(spark, folder).isEmpty()
