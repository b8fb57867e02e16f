"""Tests for test-set scoring, inverse scaling and physical constraints."""

import numpy as np
import pytest

from profilekit.functions.constraints import apply_constraints
from profilekit.layout import TARGET_NAMES
from profilekit.operators.scoring import predict
from profilekit.plans import prediction
from tests import handmade
from tests.brute_force import constrained, model_outputs, replaced, standardise
from tests.compare import EXACT_TOLERANCE, assert_rows
from tests.handmade import INF, NAN


def rows_with_outputs(tables):
    outputs = tables.current_outputs("test_outputs", "sample_id")
    return [
        (row_id, sample_id, x, tables.restored(outputs[(sample_id,)]["pred"]))
        for row_id, sample_id, x in tables.test_inputs
        if (sample_id,) in outputs
    ]


def standardised_rows(tables):
    return [
        (row_id, sample_id, standardise(x, *tables.saved))
        for row_id, sample_id, x in tables.test_inputs
    ]


def test_standardises_test_rows_without_imputation(spark, tables):
    expected = [
        (*row, (~np.isfinite(row[2])).sum()) for row in standardised_rows(tables)
    ]
    assert_rows(
        prediction.standardise_test_rows(spark, tables.folder),
        expected,
        **EXACT_TOLERANCE
    )


def test_latest_model_scores_every_test_row(spark, tables):
    expected = [
        (*ids, model_outputs(tables.newest_model, x))
        for *ids, x in standardised_rows(tables)
    ]
    assert_rows(
        prediction.score_saved_model(spark, tables.folder), expected, atol=1e-12
    )


def test_custom_predictor_overrides_saved_model(spark, odd_tables):
    rows = standardised_rows(odd_tables)
    expected = [
        (*ids, 2 * x[:368] if np.isfinite(x).all() else [NAN] * 368) for *ids, x in rows
    ]
    assert_rows(
        prediction.score_saved_model(
            spark, odd_tables.folder, predictor=lambda x: 2 * x[:, :368]
        ),
        expected,
    )


def test_predict_respects_batch_size(spark):
    df = spark.range(10, numPartitions=1).selectExpr("id", "array_repeat(0D, 556) AS x")
    batch_sizes = predict(df.x, lambda x: np.full((len(x), 368), len(x)), batch_size=4)
    assert_rows(df.select("id", batch_sizes[0]), enumerate([4] * 8 + [2] * 2))


def test_rejects_model_with_truncated_weights(spark, tmp_path):
    truncated_models = [
        model | {"conv_w": model["conv_w"][:-1]} for model in handmade.saved_models()
    ]
    folder = handmade.write_tables(
        tmp_path, "test_rows", "saved_stats", saved_models=truncated_models
    )
    with pytest.raises(ValueError, match="conv_w must hold 16384 finite weights"):
        prediction.score_saved_model(spark, folder)


def test_destandardises_latest_outputs_to_physical_units(spark, tables):
    outputs = tables.current_outputs("test_outputs", "sample_id")
    expected = [
        (*key, output["output_id"], tables.restored(output["pred"]))
        for key, output in outputs.items()
    ]
    assert_rows(
        prediction.destandardise_outputs(spark, tables.folder),
        expected,
        **EXACT_TOLERANCE
    )


def test_constrains_logged_predictions_using_per_row_water_content(spark, tables):
    expected = [
        (*ids, constrained(x, pred), replaced(x, pred).sum() - 16)
        for *ids, x, pred in rows_with_outputs(tables)
    ]
    assert_rows(
        prediction.apply_physical_constraints(spark, tables.folder),
        expected,
        **EXACT_TOLERANCE
    )


def test_constraint_hits_are_counted_per_target(spark, tables):
    rows = [
        (replaced(x, pred), abs(constrained(x, pred) - pred))
        for _, _, x, pred in rows_with_outputs(tables)
    ]
    expected = []
    for index in range(60, 240):
        changes = np.array(
            [change[index] for hit_mask, change in rows if hit_mask[index]]
        )
        mean_change = (
            changes[np.isfinite(changes)].mean() if np.isfinite(changes).any() else None
        )
        rule = "override" if 132 <= index <= 147 else "clamp"
        expected.append(
            (index, TARGET_NAMES[index], rule, len(rows), len(changes), mean_change)
        )
    assert_rows(prediction.count_constraint_hits(spark, tables.folder), expected)


def test_clamp_and_override_match_hand_computed_values(spark):
    cases = [
        (1.2, -0.01, -0.001),
        (1.2, -0.001, -0.001),
        (1.2, -0.0001, -0.0001),
        (1.2, 0.5, 0.5),
        (0.0, -0.5, -0.5),
        (1.2, 0.0, 0.0),
        (-1.2, 0.01, 0.001),
        (NAN, -1.0, -1.0),
        (None, -1.0, -1.0),
        (INF, -1.0, -1.0),
        (1.2, NAN, NAN),
    ]
    rows, expected = [], []
    for case_id, (water, predicted, clamped) in enumerate(cases):
        overridden = NAN if water is None else -water / 1200
        rows.append((case_id, [water] * 180, [predicted] * 368))
        expected.append(
            (
                case_id,
                np.repeat(
                    [predicted, clamped, overridden, clamped, predicted],
                    [60, 72, 16, 92, 128],
                ),
            )
        )
    df = spark.createDataFrame(
        rows, "case int, water array<double>, targets array<double>"
    )
    assert_rows(df.select("case", apply_constraints("targets", "water")), expected)
