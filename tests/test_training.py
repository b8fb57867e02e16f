"""Tests for the training loop, best-model checkpointing and resuming after a failure."""

import math
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from profilekit.models.networks import WEIGHT_SHAPES, Network
from profilekit.models.optimiser import Schedule, TrainingState, adam_step, init_adam
from profilekit.operators import linear_training
from profilekit.operators.network_training import NetworkLearner, WorkerConfig
from profilekit.operators.training import run_epochs
from profilekit.plans import evaluation, prediction, training
from profilekit.plans.inputs import ModelChoice, read_well_formed_records
from profilekit.sources import checkpoints
from tests import handmade
from tests.brute_force import (
    TRAIN_SHARDS,
    Tables,
    linear_mse,
    model_mse,
    model_outputs,
    to_float_array,
    profile,
    standardise,
)
from tests.compare import (
    SimulatedJobFailure,
    assert_rows,
    read_report,
    rows_of,
    spark_jobs,
    sql_settings,
    stop,
    fail_after,
)


def cosine_decay_lr(progress):
    return 8e-4 * (0.01 + 0.495 * (1 + math.cos(math.pi * progress)))


def assert_saves_best_checkpoint(history):
    previous_best_mses = accumulate(
        (row.val_mse for row in history), min, initial=math.inf
    )
    assert [row.saved for row in history] == [
        row.val_mse < best_mse for row, best_mse in zip(history, previous_best_mses)
    ]


def init_weights():
    """Return Glorot-initialised weights with a scaled-down output head."""
    rng, weights = np.random.default_rng(1), {}
    for name, shape in WEIGHT_SHAPES.items():
        limit = math.sqrt(6 / sum(shape)) * (0.1 if name == "head_w" else 1)
        values = (
            rng.uniform(-1, 1, math.prod(shape)) * limit
            if len(shape) == 2
            else np.full(shape, "gain" in name)
        )
        weights[name] = values.astype(np.float32)
    return weights


def read_train_val_split(spark, input_dir):
    return read_well_formed_records(
        spark, input_dir, range(8, 100)
    ), read_well_formed_records(spark, input_dir, range(8))


def read_latest_checkpoint(model_dir):
    return (
        pq.read_table(model_dir)
        .sort_by([("model_id", "descending")])
        .slice(0, 1)
        .to_pylist()[0]
    )


def run_reference_adam(tables, batch_size):
    """Yield per-epoch training metrics for the level map, computing gradients and losses directly from the records."""

    def compute_residuals(weights, features, targets):
        outputs = features @ weights
        profiles = outputs[:, :, :6].transpose(0, 2, 1).reshape(-1, 360)
        return np.hstack([profiles, outputs[:, :, 6:].mean(axis=1)]) - targets

    def compute_mse(weights, features, targets):
        return (
            (compute_residuals(weights, features, targets) ** 2).mean()
            if len(features)
            else None
        )

    (features, targets), val_data = (
        (np.array([np.hstack([profile(row), np.ones((60, 1))]) for row in x]), y)
        for x, y in (tables.cases(), tables.cases(range(8)))
    )
    n_batches = math.ceil(len(features) / batch_size)
    warmup_rates = np.linspace(1e-5, 8e-4, 2 * n_batches, endpoint=False)
    learning_rates = [
        *warmup_rates,
        *(cosine_decay_lr(step / (48 * n_batches)) for step in range(48 * n_batches)),
    ]
    weights, m, v = np.zeros((3, 26, 14))
    for step, lr in enumerate(learning_rates):
        epoch, batch_idx = divmod(step, n_batches)
        batch = slice(batch_idx * batch_size, (batch_idx + 1) * batch_size)
        output_grad = (
            compute_residuals(weights, features[batch], targets[batch])
            * 2
            / targets[batch].size
        )
        profile_grad = np.einsum(
            "nlc,nkl->ck", features[batch], output_grad[:, :360].reshape(-1, 6, 60)
        )
        gradient = np.hstack(
            [profile_grad, features[batch].mean(axis=1).T @ output_grad[:, 360:]]
        )
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        weights -= (
            lr
            * math.sqrt(1 - 0.999 ** (step + 1))
            / (1 - 0.9 ** (step + 1))
            * m
            / (v**0.5 + 1e-7)
        )
        if batch_idx == n_batches - 1:
            yield epoch + 1, learning_rates[epoch * n_batches], compute_mse(
                weights, features, targets
            ), compute_mse(weights, *val_data)


def test_saves_linear_model_with_lowest_validation_mse(spark, tables, out_dir):
    (x, targets), val_data = tables.cases(), tables.cases(range(8))
    history = training.train_best_model(
        spark, tables.folder, out_dir=out_dir, trial="t2"
    ).collect()
    n_records = sum(0 <= row["shard"] <= 99 for row in tables.rows("shard_records"))
    assert read_report(f"{out_dir}/reports/records_t2.json")[
        "unsound_records"
    ] == n_records - len(x) - len(val_data[0])
    if not (len(x) and len(val_data[0])):
        assert not history
        return
    assert [row[:3] for row in history] == [
        (epoch, len(x), len(val_data[0])) for epoch in range(1, 51)
    ]
    assert history[0].baseline_mse == pytest.approx(
        ((val_data[1] - targets.mean(axis=0)) ** 2).mean()
    )
    assert_saves_best_checkpoint(history)
    weights = to_float_array(
        read_latest_checkpoint(f"{out_dir}/models/linear/t2")["coefficients"]
    ).reshape(557, 368)
    assert linear_mse((weights[:-1], weights[-1]), *val_data) == pytest.approx(
        min(row.val_mse for row in history), rel=1e-9
    )


def test_model_trained_on_1000_records_outperforms_baseline(spark, tmp_path, out_dir):
    input_dir = handmade.write_tables(
        tmp_path,
        shard_records=handmade.make_learnable_records([3] * 50 + [9, 301, 50] * 500),
    )
    history = training.train_best_model(
        spark, input_dir, out_dir=out_dir, train_mode="additional", epochs=8
    ).collect()
    best_mse = min(row.val_mse for row in history)
    assert history[0].train_records == 1000 and best_mse < 0.2 * history[0].baseline_mse
    ranked_df = evaluation.rank_saved_models(
        spark, input_dir, model_dir=f"{out_dir}/models/linear/001"
    )
    assert ranked_df.filter("model_rank = 1").first().val_mse == pytest.approx(
        best_mse, rel=1e-9
    )


def test_level_map_training_matches_reference_adam(spark, tables):
    assert_rows(
        training.train_level_map_adam(spark, tables.folder),
        run_reference_adam(tables, 4096),
    )


def test_minibatch_training_resumes_after_failure_with_same_result(
    spark, odd_tables, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(checkpoints, "publish", fail_after(7, checkpoints.publish))
        training.train_level_map_adam(
            spark, odd_tables.folder, out_dir=out_dir, schedule=Schedule(batch_size=10)
        )
    # Allow only the remaining 43 checkpoint writes, so restarting from epoch 1 would fail.
    monkeypatch.setattr(checkpoints, "publish", fail_after(43, checkpoints.publish))
    history_df = training.train_level_map_adam(
        spark, odd_tables.folder, out_dir=out_dir, schedule=Schedule(batch_size=10)
    )
    assert_rows(history_df, run_reference_adam(odd_tables, 10))


def test_streams_batches_in_order_with_one_job_per_fetch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(linear_training, "BATCHES_PER_FETCH", 4)
    tables = Tables(
        handmade.write_tables(
            tmp_path, shard_records=handmade.make_learnable_records([60, 9] * 6)
        )
    )
    with spark_jobs(spark) as job_ids:
        history_df = training.train_level_map_adam(
            spark, tables.folder, schedule=Schedule(batch_size=2)
        )
    assert_rows(history_df, run_reference_adam(tables, 2))
    assert len(job_ids) < 50 * 2 + 20


def test_fetches_over_1000_batches_only_once(spark, tmp_path):
    input_dir = handmade.write_tables(
        tmp_path, shard_records=handmade.make_learnable_records([9] * 1100)
    )
    with spark_jobs(spark) as job_ids:
        training.train_level_map_adam(
            spark, input_dir, schedule=Schedule(epochs=10, batch_size=1)
        )
    assert len(job_ids) < 20


@pytest.mark.parametrize("schedule", [Schedule(), Schedule(4, 5, 1.5, 0.0, 2.0, 0.25)])
def test_planned_learning_rates_match_training_schedule(spark, tables, schedule):
    expected = []
    for mode, shards in TRAIN_SHARDS.items():
        n_batches = math.ceil(len(tables.cases(shards)[0]) / schedule.batch_size)
        for step in range(schedule.epochs * n_batches):
            cosine_decay = (
                1 + math.cos(math.pi * step / n_batches / schedule.epochs)
            ) / 2
            resume_lr = schedule.peak_rate * (
                cosine_decay + schedule.final_share * (1 - cosine_decay)
            )
            expected.append(
                (
                    mode,
                    step,
                    step // n_batches + 1,
                    step % n_batches,
                    schedule.rate(step / n_batches),
                    resume_lr,
                )
            )
    assert_rows(
        training.plan_learning_rates(spark, tables.folder, schedule=schedule),
        expected,
        key=2,
    )


def assert_resumed(tables, history, initial_model, last_epoch, model_dir):
    train_data = tables.cases()
    val_data = tables.cases(range(8))
    assert [row.epoch for row in history] == list(
        range(initial_model["trained_epochs"] + 1, last_epoch + 1)
    )
    assert [row.learning_rate for row in history] == pytest.approx(
        [cosine_decay_lr((row.epoch - 1) / 50) for row in history]
    )
    assert history[-1][2:4] == pytest.approx(
        (model_mse(initial_model, *train_data), model_mse(initial_model, *val_data))
    )
    assert history[-1].train_mse < history[-1].start_train_mse
    assert_saves_best_checkpoint(history)
    checkpoint = read_latest_checkpoint(model_dir)
    best_row = min(history, key=lambda row: row.val_mse)
    assert (checkpoint["trial"], checkpoint["trained_epochs"]) == (
        initial_model["trial"],
        best_row.epoch,
    )
    assert checkpoint["model_id"] > initial_model["model_id"]
    assert (best_row.train_mse, best_row.val_mse) == pytest.approx(
        (model_mse(checkpoint, *train_data), model_mse(checkpoint, *val_data))
    )
    return checkpoint


def test_resumes_latest_model_for_remaining_epochs(spark, tables, out_dir):
    history = training.resume_training(spark, tables.folder, out_dir=out_dir).collect()
    if len(tables.cases()[0]) and len(tables.cases(range(8))[0]):
        assert_resumed(
            tables,
            history,
            tables.newest_model,
            50,
            f"{out_dir}/models/block/{tables.newest_model['trial']}",
        )
    else:
        assert not history


def test_resumes_by_model_id_then_from_new_checkpoint(spark, odd_tables, out_dir):
    model_dir = f"{out_dir}/models/block/b"
    settings = {
        "out_dir": out_dir,
        "model": ModelChoice(model_id=5),
        "schedule": Schedule(epochs=5),
    }
    assert [
        row.epoch
        for row in training.resume_training(
            spark, odd_tables.folder, **settings
        ).collect()
    ] == [4, 5]
    checkpoint = read_latest_checkpoint(model_dir)
    assert all(
        checkpoint[name] != odd_tables.rows("saved_models")[1][name]
        for name in WEIGHT_SHAPES
    )

    settings |= {"model": ModelChoice(model_dir), "schedule": Schedule(epochs=6)}
    (row,) = training.resume_training(spark, odd_tables.folder, **settings).collect()
    assert (row.epoch, row.start_val_mse) == (
        6,
        pytest.approx(model_mse(checkpoint, *odd_tables.cases(range(8)))),
    )
    assert (
        checkpoint in pq.read_table(model_dir).to_pylist()
        and read_latest_checkpoint(model_dir)["trained_epochs"] == 6
    )


def test_interrupted_resume_gives_same_result_regardless_of_partitioning(
    spark, tmp_path, monkeypatch
):
    def resume_run(run_name, n_files):
        if not (tmp_path / run_name).exists():
            handmade.write(
                handmade.write_tables(tmp_path / run_name, "saved_models"),
                "shard_records",
                records,
                n_files,
            )
        run_dir = str(tmp_path / run_name)
        schedule = Schedule(epochs=47, batch_size=8)
        return training.resume_training(
            spark,
            run_dir,
            out_dir=run_dir,
            schedule=schedule,
            workers=WorkerConfig(2, 3),
        )

    records = handmade.shard_records()
    uninterrupted_history = rows_of(resume_run("at_once", 1))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with sql_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        },
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            patch.setattr(
                NetworkLearner, "train_epoch", fail_after(1, NetworkLearner.train_epoch)
            )
            resume_run("stopped", 4)
        monkeypatch.setattr(
            NetworkLearner, "train_epoch", fail_after(2, NetworkLearner.train_epoch)
        )
        assert_rows(resume_run("stopped", 4), uninterrupted_history, rtol=1e-12)


def test_best_model_is_preserved_after_shorter_rerun_and_training_another_architecture(
    spark, odd_tables, out_dir
):
    history = training.train_best_model(
        spark, odd_tables.folder, out_dir=out_dir, trial="a", epochs=6
    ).collect()
    best_row = min(history, key=lambda row: row.val_mse)
    training.train_best_model(
        spark, odd_tables.folder, out_dir=out_dir, trial="a", epochs=1
    )
    training.resume_training(
        spark, odd_tables.folder, out_dir=out_dir, schedule=Schedule(epochs=45)
    )
    checkpoint = read_latest_checkpoint(f"{out_dir}/models/linear/a")
    assert checkpoint["trained_epochs"] == best_row.epoch > 1

    x = standardise(odd_tables.test[0], *odd_tables.saved)
    coefficients = to_float_array(checkpoint["coefficients"])
    expected = {
        "linear": np.append(x, 1) @ coefficients.reshape(557, 368),
        "block": model_outputs(read_latest_checkpoint(f"{out_dir}/models/block/a"), x),
    }
    for architecture, outputs in expected.items():
        model = ModelChoice(f"{out_dir}/models/{architecture}/a")
        scored_df = prediction.score_saved_model(spark, odd_tables.folder, model=model)
        assert min(rows_of(scored_df))[2] == pytest.approx(outputs)


def test_resuming_fully_trained_model_runs_no_epochs(spark, tmp_path):
    input_dir = handmade.write_tables(
        tmp_path, "shard_records", saved_models=handmade.saved_models()[:1]
    )
    assert training.resume_training(spark, input_dir).isEmpty()


def test_single_worker_with_single_batch_matches_adam_step(spark, odd_tables):
    network = Network()
    schedule = Schedule(warmup_epochs=0)
    initial_state = init_adam(init_weights())
    learner = NetworkLearner(
        *read_train_val_split(spark, odd_tables.folder),
        network,
        schedule,
        WorkerConfig(1),
    )
    trained_state = learner.train_epoch(initial_state, 1)
    gradients = network.gradients(initial_state.weights, *odd_tables.cases())
    for name, values in adam_step(initial_state, gradients, 8e-4).arrays().items():
        np.testing.assert_allclose(trained_state.arrays()[name], values, atol=1e-5)


def test_epoch_shuffles_once_and_writes_no_intermediate_parquet(
    spark, odd_tables, monkeypatch
):
    schedule = Schedule(batch_size=8)
    worker_config = WorkerConfig(2, steps_per_round=2)
    learner = NetworkLearner(
        *read_train_val_split(spark, odd_tables.folder),
        Network(),
        schedule,
        worker_config,
    )
    assert schedule.steps_per_epoch(learner.n_train) == 5
    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with spark_jobs(spark) as job_ids:
        learner.train_epoch(init_adam(init_weights()), 1)
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # One shuffle stage partitions the records, then each of the three averaging rounds runs one training stage.
    assert (
        sum(
            tracker.getStageInfo(stage_id).numCompletedTasks > 0
            for stage_id in stage_ids
        )
        <= 1 + 3
    )


@pytest.mark.parametrize(
    "n_workers",
    [3, 12],
    ids=["several batches a worker", "some workers without records"],
)
def test_each_record_is_used_once_in_hash_assigned_round_and_worker(
    spark, odd_tables, n_workers
):
    network = Network()
    schedule = Schedule(batch_size=8, warmup_epochs=0)
    train_df, val_df = read_train_val_split(spark, odd_tables.folder)
    hashed_rows = sorted(
        rows_of(train_df.selectExpr("xxhash64(record_id, 42, 7)", "x", "targets"))
    )
    expected_state, worker_batch_size = init_adam(init_weights()), math.ceil(
        8 / n_workers
    )
    trained_state = NetworkLearner(
        train_df, val_df, network, schedule, WorkerConfig(n_workers, 2)
    ).train_epoch(expected_state, 7)

    for round_idx, steps in enumerate([(0, 1), (2, 3), (4,)]):
        round_rows = [row for row in hashed_rows if (row[0] >> 32) % 3 == round_idx]
        partitions, worker_states = [
            [row for row in round_rows if row[0] % n_workers == worker]
            for worker in range(n_workers)
        ], []
        for partition in partitions:
            state = expected_state
            for batch_idx, start in enumerate(
                range(0, len(partition), worker_batch_size)
            ):
                _, x, targets = zip(*partition[start : start + worker_batch_size])
                gradients = network.gradients(
                    state.weights, np.float32(x), np.float32(targets)
                )
                state = adam_step(
                    state,
                    gradients,
                    schedule.rate(6 + steps[min(batch_idx, len(steps) - 1)] / 5),
                )
            worker_states.append(state.arrays())
        partition_sizes = [len(partition) for partition in partitions]
        expected_state = TrainingState.from_arrays(
            {
                name: np.average(
                    [state[name] for state in worker_states],
                    axis=0,
                    weights=partition_sizes,
                ).astype(values.dtype)
                for name, values in expected_state.arrays().items()
            }
        )
    for name, values in expected_state.arrays().items():
        np.testing.assert_allclose(trained_state.arrays()[name], values, atol=1e-6)


def test_model_averaging_converges_nearly_as_well_as_single_worker(spark, tmp_path):
    input_dir = handmade.write_tables(
        tmp_path, shard_records=handmade.make_learnable_records([0] * 40 + [8] * 400)
    )
    network = Network()
    schedule = Schedule(epochs=2, batch_size=16, warmup_epochs=0, peak_rate=5e-3)

    def compute_initial_and_final_mse(worker_config):
        learner = NetworkLearner(
            *read_train_val_split(spark, input_dir), network, schedule, worker_config
        )
        history = run_epochs(learner, init_adam(init_weights()), range(1, 3))
        return learner.errors(init_weights())["val_mse"], history[-1]["val_mse"]

    initial_mse, single_worker_mse = compute_initial_and_final_mse(WorkerConfig(1))
    _, multi_worker_mse = compute_initial_and_final_mse(
        WorkerConfig(4, steps_per_round=10)
    )
    assert initial_mse - multi_worker_mse > 0.9 * (initial_mse - single_worker_mse)
    assert multi_worker_mse < 0.5 * Tables(input_dir).cases([0])[1].var(axis=0).mean()


@pytest.mark.parametrize(
    "job",
    [
        training.train_best_model,
        training.train_level_map_adam,
        training.resume_training,
    ],
)
def test_rejects_unknown_train_mode(spark, odd_tables, job):
    with pytest.raises(ValueError, match="unknown training mode"):
        job(spark, odd_tables.folder, train_mode="13files")
