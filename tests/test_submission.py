"""Tests for submission generation, including the end-to-end pipeline from raw tables."""

import csv
import io
from pathlib import Path

import numpy as np
import pytest

from profilekit.layout import TARGET_NAMES
from profilekit.plans import end_to_end, submission, train_table
from profilekit.plans.inputs import ModelChoice
from tests import handmade
from tests.brute_force import (
    TRAIN_SHARDS,
    Tables,
    constrained,
    linear_mse,
    model_mse,
    model_outputs,
    to_float_array,
    ridge,
    standardise,
)
from tests.compare import (
    EXACT_TOLERANCE,
    SimulatedJobFailure,
    assert_rows,
    data_files,
    read_report,
    read_submission,
    sql_settings,
    stop,
)


def template_ids(tables):
    return [
        (row["row_id"], row["sample_id"]) for row in tables.rows("submission_template")
    ]


def assert_file_matches(result_df, submission_dir):
    """Assert that the file contains the result's IDs and targets in template order, with missing values left empty."""
    header, csv_rows = read_submission(submission_dir)
    assert header == ["sample_id", *TARGET_NAMES]
    for (sample_id, *cells), row in zip(
        csv_rows, result_df.orderBy("row_id").collect(), strict=True
    ):
        assert sample_id == (row.sample_id or "")
        expected = [
            None if np.isnan(value) else value
            for value in row.targets or [np.nan] * 368
        ]
        assert [float(cell) if cell else None for cell in cells] == expected


def expected_from_raw_tables(tables, mode="table"):
    records = [
        record[-3:]
        for record in tables.table_records + tables.grid_records(tables.fitted)
    ]

    def get_features_and_targets(shards):
        finite_rows = [
            values
            for shard, _, values in records
            if shard in shards and np.isfinite(values).all()
        ]
        return np.hsplit(to_float_array(finite_rows).reshape(-1, 924), [556])

    train_data = get_features_and_targets(TRAIN_SHARDS[mode])
    val_data = get_features_and_targets(range(8))
    if not (len(train_data[0]) and len(val_data[0])):
        return []
    best_penalty = min(
        (0.001, 0.01, 0.1, 1, 10),
        key=lambda penalty: linear_mse(ridge(*train_data, penalty), *val_data),
    )
    coefficients, intercepts = ridge(*train_data, best_penalty)

    def predict_targets(inputs):
        x = standardise(inputs, *tables.fitted)
        pred = (
            x @ coefficients + intercepts
            if np.isfinite(x).all()
            else np.full(368, np.nan)
        )
        return constrained(inputs, tables.restored(pred, tables.fitted))

    predictions = {
        sample_id: predict_targets(inputs)
        for sample_id, inputs in tables.first_test_inputs.items()
    }
    return [
        (*ids, ids[1] in predictions, best_penalty, predictions.get(ids[1]))
        for ids in template_ids(tables)
    ]


@pytest.fixture
def scorable_tables(tmp_path):
    """Build tables where every feature has a usable scale, so predictions are not NaN."""
    rng = np.random.default_rng(0)
    column_names = [
        *(f"state_t_{level}" for level in range(9)),
        "pbuf_SOLIN",
        "pbuf_LHFLX",
        "pbuf_ozone_24",
    ]
    column_names += [
        name
        for name in TARGET_NAMES
        if name.startswith("ptend_t") or name == "ptend_q0001_4"
    ]
    train_rows = [
        row | {name: rng.normal() for name in column_names}
        for row in handmade.train_rows()
    ]
    default_tables = ("test_rows", "submission_template", "snapshot_slabs")
    return Tables(
        handmade.write_tables(tmp_path, *default_tables, train_rows=train_rows)
    )


def test_predict_submission_fills_template_from_saved_model(spark, tables, out_dir):
    predictions = {
        sample_id: tables.network_targets(x)
        for sample_id, x in tables.first_test_inputs.items()
    }
    expected = [
        (*ids, ids[1] in predictions, predictions.get(ids[1]))
        for ids in template_ids(tables)
    ]
    result_df = submission.predict_submission(
        spark, tables.folder, out_dir=out_dir, trial="t7"
    )
    assert_rows(result_df, expected, rtol=1e-7)
    assert_file_matches(result_df, f"{out_dir}/submission_t7")
    report = read_report(f"{out_dir}/reports/sample_ids_t7.json")
    assert report["template_rows_without_test_row"] == sum(
        not row[2] for row in expected
    )


def unconstrained(tables, model, x, stats=None):
    return tables.restored(model_outputs(model, standardise(x, *tables.saved)), stats)


def expected_from_checkpoint(tables, model):
    model_metadata = (
        model["model_id"],
        model["trial"],
        model_mse(model, *tables.cases(range(8))),
    )
    predictions = {
        key: constrained(x, unconstrained(tables, model, x))
        for key, x in tables.first_test_inputs.items()
    }
    return [
        (
            row_id,
            row_no,
            sample_id,
            *model_metadata,
            sample_id in predictions,
            predictions.get(sample_id),
        )
        for row_no, (row_id, sample_id) in enumerate(template_ids(tables))
    ]


def test_best_checkpoint_part_files_concatenate_into_single_csv(spark, tables, out_dir):
    with sql_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result_df = submission.submit_best_checkpoint(
            spark, tables.folder, out_dir=out_dir
        )
    if not len(tables.cases(range(8))[0]):
        assert result_df.isEmpty()
        return
    best_model = min(
        tables.rows("saved_models"),
        key=lambda model: model_mse(model, *tables.cases(range(8))),
    )
    assert_rows(result_df, expected_from_checkpoint(tables, best_model), rtol=1e-7)
    part_files = sorted(
        Path(f"{out_dir}/submission_{best_model['trial']}").glob("[!.]*")
    )
    header, *csv_rows = csv.reader(
        io.StringIO("".join(path.read_text() for path in part_files))
    )
    assert header == ["sample_id", *TARGET_NAMES] and len(part_files) > 3
    assert [row[0] for row in csv_rows] == [
        sample_id or "" for _, sample_id in template_ids(tables)
    ]
    report = read_report(
        f"{out_dir}/reports/checkpoint_of_submission_{best_model['trial']}.json"
    )
    assert report["model_id"] == best_model["model_id"]


def test_selects_checkpoint_by_id_and_rejects_unknown_id(spark, odd_tables):
    result_df = submission.submit_best_checkpoint(
        spark, odd_tables.folder, model=ModelChoice(model_id=5)
    )
    assert_rows(
        result_df,
        expected_from_checkpoint(odd_tables, odd_tables.rows("saved_models")[1]),
        rtol=1e-7,
    )
    with pytest.raises(ValueError, match="no saved model with model_id 6"):
        submission.submit_best_checkpoint(
            spark, odd_tables.folder, model=ModelChoice(model_id=6)
        )


def test_supports_refreshed_stats_and_weighted_constraints_with_custom_timestep(
    spark, odd_tables, out_dir
):
    refreshed_stats = sorted(
        train_table.refresh_target_stats(
            spark, odd_tables.folder, out_dir=out_dir
        ).collect()
    )
    stats = tuple(to_float_array(refreshed_stats)[:, 1:3].T)
    weights = np.pad(odd_tables.weights[556:], (0, 188))
    predictions = {
        sample_id: constrained(
            2 * x * weights,
            unconstrained(odd_tables, odd_tables.newest_model, x, stats),
        )
        for sample_id, x in odd_tables.first_test_inputs.items()
    }
    settings = {
        "refreshed_in": out_dir,
        "constraints": submission.Constraints(600, weigh_constraints=True),
    }
    expected = [
        (*ids, ids[1] in predictions, predictions.get(ids[1]))
        for ids in template_ids(odd_tables)
    ]
    assert_rows(
        submission.predict_submission(spark, odd_tables.folder, **settings),
        expected,
        rtol=1e-7,
    )


def test_fills_template_from_logged_predictions(spark, tables, out_dir):
    outputs = tables.current_outputs("test_outputs", "sample_id")
    inputs = tables.first_test_inputs

    def get_status_and_targets(sample_id):
        if sample_id not in inputs or (sample_id,) not in outputs:
            return "no_output" if sample_id in inputs else "no_test_row", None
        return "filled", constrained(
            inputs[sample_id], tables.restored(outputs[(sample_id,)]["pred"])
        )

    result_df = submission.fill_submission_template(
        spark, tables.folder, out_dir=out_dir
    )
    assert_rows(
        result_df,
        [(*ids, *get_status_and_targets(ids[1])) for ids in template_ids(tables)],
        **EXACT_TOLERANCE,
    )
    assert_file_matches(result_df, f"{out_dir}/submission_001")


def test_strict_mode_rejects_invalid_rows_and_valid_rerun_overwrites_output(
    spark, odd_tables, tmp_path, out_dir
):
    submission.fill_submission_template(spark, odd_tables.folder, out_dir=out_dir)
    non_strict_files = data_files(out_dir)
    with pytest.raises(ValueError, match=r"5 unfilled row\(s\), 2 repeated id\(s\)"):
        submission.fill_submission_template(
            spark, odd_tables.folder, out_dir=out_dir, strict=True
        )
    assert data_files(out_dir) == non_strict_files

    aligned_tables = {
        "test_rows": handmade.make_prediction_input_rows()[:4],
        "submission_template": handmade.submission_template()[:4],
    }
    input_dir = handmade.write_tables(
        tmp_path, "test_outputs", "saved_stats", **aligned_tables
    )
    submission.fill_submission_template(spark, input_dir, out_dir=out_dir, strict=True)
    assert [row[0] for row in read_submission(f"{out_dir}/submission_001")[1]] == [
        f"test_{n}" for n in (0, 1, 3, 2)
    ]


def test_reports_rows_with_missing_sample_id(spark, odd_tables, out_dir):
    submission.check_submission_alignment(spark, odd_tables.folder, out_dir=out_dir)
    report = read_report(f"{out_dir}/reports/rows_without_sample_id.json")
    assert report == {"submission_template": 1, "test_rows": 1, "test_outputs": 1}


def test_builds_submission_from_raw_tables(spark, tables):
    assert_rows(
        end_to_end.train_to_submission(spark, tables.folder),
        expected_from_raw_tables(tables),
        rtol=1e-5,
    )


def test_restart_after_each_stage_skips_completed_stages(
    spark, scorable_tables, out_dir, monkeypatch
):
    written_files = set()
    for failing_stage in ("write_table_shards", "save_best_ridge", "write_predictions"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(end_to_end, failing_stage, stop)
            end_to_end.train_to_submission(
                spark, scorable_tables.folder, out_dir=out_dir
            )
        assert written_files < data_files(out_dir)
        written_files = data_files(out_dir)

    end_to_end.train_to_submission(spark, scorable_tables.folder, out_dir=out_dir)
    completed_files = data_files(out_dir)
    result_df = end_to_end.train_to_submission(
        spark, scorable_tables.folder, out_dir=out_dir
    )
    assert written_files < completed_files == data_files(out_dir)
    expected = expected_from_raw_tables(scorable_tables)
    assert np.isfinite(expected[0][4][:300]).all()
    assert_rows(result_df, expected, rtol=1e-5)
    assert_file_matches(result_df, f"{out_dir}/submission_001")

    additional_mode_df = end_to_end.train_to_submission(
        spark,
        scorable_tables.folder,
        out_dir=out_dir,
        trial="002",
        train_mode="additional",
    )
    assert_rows(
        additional_mode_df,
        expected_from_raw_tables(scorable_tables, "additional"),
        rtol=1e-4,
    )
    assert completed_files < data_files(out_dir)


@pytest.mark.parametrize(
    "settings", [{"train_mode": "everything"}, {"trial": "../up"}, {"trial": ""}]
)
def test_rejects_invalid_settings_before_writing(spark, odd_tables, out_dir, settings):
    with pytest.raises(ValueError):
        end_to_end.train_to_submission(
            spark, odd_tables.folder, out_dir=out_dir, **settings
        )
    assert not Path(out_dir).exists()
