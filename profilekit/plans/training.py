"""Model training jobs. Each returns one row per epoch.

Jobs that track the best model save a checkpoint whenever the validation error improves, so the latest checkpoint
is the best. Checkpoints are written to ``out_dir/models/<architecture>/<trial>``.
"""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from profilekit.functions.rates import learning_rate
from profilekit.models.networks import Network, validate_weights
from profilekit.models.optimiser import Schedule, init_adam
from profilekit.operators.linear_training import LevelMapLearner, LinearLearner
from profilekit.operators.network_training import NetworkLearner, WorkerConfig
from profilekit.operators.records import (
    TRAIN_MODES,
    VALID_SHARDS,
    train_shards,
    get_used_shards,
)
from profilekit.operators.training import run_epochs
from profilekit.plans.inputs import (
    ModelChoice,
    read_well_formed_records,
    load_saved_model,
)
from profilekit.plans.settings import (
    DEFAULT_MODE,
    DEFAULT_TRIAL,
    validate_trial_name,
    model_path,
    trial_folder,
)
from profilekit.sources.checkpoints import LEVEL_MAP, LINEAR, NETWORK, CheckpointFolder
from profilekit.sources.files import new_work_path, write_report
from profilekit.sources.outputs import (
    collect_at_most,
    create_local_dataframe,
    scratch_tables,
)
from profilekit.sources.restart import fingerprint
from profilekit.sources.tables import read_table

BEST_MODEL_HISTORY_SCHEMA = """
    epoch int, train_records bigint, valid_records bigint, baseline_mse double, val_mse double, saved boolean
"""
LEVEL_MAP_HISTORY_SCHEMA = (
    "epoch int, learning_rate double, train_mse double, val_mse double"
)
RESUMED_HISTORY_SCHEMA = """
    epoch int, learning_rate double, start_train_mse double, start_val_mse double,
    train_mse double, val_mse double, saved boolean
"""


def _with_learning_rates(
    history: list[dict], schedule: Schedule, **extra_metrics: float
) -> list[dict]:
    return [
        {**entry, "learning_rate": schedule.rate(entry["epoch"] - 1), **extra_metrics}
        for entry in history
    ]


def _read_train_and_validation(
    spark: SparkSession, data_dir: str, train_mode: str
) -> list[DataFrame]:
    return [
        read_well_formed_records(spark, data_dir, shards)
        for shards in (train_shards(train_mode), VALID_SHARDS)
    ]


def _state_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    architecture: str,
    trial: str,
    *settings: object,
) -> CheckpointFolder:
    """Return the training state folder, keyed by input records and settings so that changing either starts a new run."""
    run_fingerprint = fingerprint(
        [read_table(spark, data_dir, "shard_records")], architecture, *settings
    )
    return CheckpointFolder(
        spark,
        f"{out_dir}/training_state/{trial_folder(trial)}/{run_fingerprint}",
        architecture,
        trial,
    )


def train_best_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    trial: str = DEFAULT_TRIAL,
    train_mode: str = DEFAULT_MODE,
    epochs: int = Schedule.epochs,
) -> DataFrame:
    """Train a linear regression from the 556 inputs to the 368 targets, and checkpoint its best epoch.

    Selecting the best epoch is what prevents this model from overfitting. ``baseline_mse`` is the validation
    error of predicting the training means. Returns no rows if the training or validation set is empty.
    """
    out_dir = out_dir or new_work_path(spark, "train-best-model")
    best_models = CheckpointFolder(
        spark, model_path(out_dir, LINEAR, validate_trial_name(trial)), LINEAR, trial
    )
    learner = LinearLearner(
        read_table(spark, data_dir, "shard_records"), train_shards(train_mode)
    )
    run_metrics = {"train_records": learner.n_train, "valid_records": learner.n_valid}
    write_report(
        spark,
        f"{out_dir}/reports/records_{trial}.json",
        {**run_metrics, "unsound_records": learner.n_unsound},
    )
    if not (learner.n_train and learner.n_valid):
        return create_local_dataframe(spark, [], BEST_MODEL_HISTORY_SCHEMA)
    initial_state = learner.start()
    run_metrics["baseline_mse"] = learner.errors(initial_state.weights)["val_mse"]
    history = run_epochs(
        learner, initial_state, range(1, epochs + 1), best_models=best_models
    )
    return create_local_dataframe(
        spark, [entry | run_metrics for entry in history], BEST_MODEL_HISTORY_SCHEMA
    )


@scratch_tables()
def train_level_map_adam(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    trial: str = DEFAULT_TRIAL,
    train_mode: str = DEFAULT_MODE,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Train a linear map shared by all levels using mini-batch Adam with warm-up and cosine decay.

    Weights are initialised to zero and batches are not shuffled, so training is reproducible. The state is
    checkpointed after each epoch, and a restart with the same ``out_dir`` resumes from the last completed epoch.
    """
    train_df, val_df = _read_train_and_validation(spark, data_dir, train_mode)
    out_dir = out_dir or new_work_path(spark, "train-level-map-adam")
    states = _state_folder(
        spark,
        data_dir,
        out_dir,
        LEVEL_MAP,
        validate_trial_name(trial),
        train_mode,
        schedule,
    )
    learner = LevelMapLearner(train_df, val_df, schedule)
    if not learner.n_train:
        return create_local_dataframe(spark, [], LEVEL_MAP_HISTORY_SCHEMA)
    history = run_epochs(
        learner, learner.start(), schedule.epochs_after(0), states=states
    )
    return create_local_dataframe(
        spark, _with_learning_rates(history, schedule), LEVEL_MAP_HISTORY_SCHEMA
    )


@scratch_tables()
def resume_training(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model: ModelChoice = ModelChoice(),
    train_mode: str = DEFAULT_MODE,
    schedule: Schedule = Schedule(),
    workers: WorkerConfig = WorkerConfig(),
) -> DataFrame:
    """Load a saved network and train all its weights for the remaining epochs, resuming the learning rate decay.

    The source checkpoint is not modified, and new checkpoints can also be resumed. The state is checkpointed after
    each epoch, and a restart with the same ``out_dir`` resumes from the last completed epoch. The result depends
    on ``workers`` but not on the cluster; use one worker per available core.
    """
    train_df, val_df = _read_train_and_validation(spark, data_dir, train_mode)
    network = Network(model.activation)
    schedule = schedule.resumed
    checkpoint = load_saved_model(spark, data_dir, model)
    validate_weights(checkpoint.arrays)
    out_dir = out_dir or new_work_path(spark, "resume-training")
    checkpoint_key = (
        hashlib.sha256(b"".join(checkpoint.arrays.values())).hexdigest(),
        checkpoint.trained_epochs,
    )
    settings = checkpoint_key, network, train_mode, schedule, workers
    states = _state_folder(
        spark, data_dir, out_dir, NETWORK, checkpoint.trial, *settings
    )
    path = model_path(out_dir, NETWORK, checkpoint.trial)
    best_models = CheckpointFolder(
        spark, path, NETWORK, checkpoint.trial, checkpoint.model_id + 1
    )

    learner = NetworkLearner(train_df, val_df, network, schedule, workers)
    if not (learner.n_train and learner.n_valid):
        return create_local_dataframe(spark, [], RESUMED_HISTORY_SCHEMA)
    initial_metrics = {
        f"start_{name}": error
        for name, error in learner.errors(checkpoint.arrays).items()
    }
    epochs = schedule.epochs_after(checkpoint.trained_epochs)
    history = run_epochs(
        learner,
        init_adam(checkpoint.arrays),
        epochs,
        best_models=best_models,
        states=states,
    )
    return create_local_dataframe(
        spark,
        _with_learning_rates(history, schedule, **initial_metrics),
        RESUMED_HISTORY_SCHEMA,
    )


def plan_learning_rates(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = Schedule()
) -> DataFrame:
    """Compute the per-step learning rate in each training mode, for both fresh and resumed runs.

    A mode with no well-formed training records has no steps.
    """
    shards = get_used_shards(TRAIN_MODES)
    shard_sizes = dict(
        collect_at_most(
            read_well_formed_records(spark, data_dir, shards).groupBy("shard").count(),
            len(shards),
        )
    )

    def build_steps(mode: str) -> DataFrame:
        n_batches = schedule.steps_per_epoch(
            sum(shard_sizes.get(shard, 0) for shard in train_shards(mode))
        )
        step = col("id")
        steps_per_epoch = max(n_batches, 1)
        return spark.range(schedule.epochs * n_batches).select(
            lit(mode).alias("train_mode"),
            step.alias("step_no"),
            (floor(step / steps_per_epoch) + 1).cast("int").alias("epoch"),
            (step % steps_per_epoch).alias("batch_id"),
            learning_rate(schedule, step / steps_per_epoch).alias("fresh_rate"),
            learning_rate(schedule.resumed, step / steps_per_epoch).alias(
                "resumed_rate"
            ),
        )

    return reduce(DataFrame.union, map(build_steps, TRAIN_MODES))
