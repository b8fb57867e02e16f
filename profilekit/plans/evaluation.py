"""Jobs that evaluate saved models and logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count_if,
    isnull,
    lit,
    substring_index,
)

from profilekit.operators import evaluation
from profilekit.operators.distribution import cluster_by
from profilekit.operators.records import VALID_SHARDS
from profilekit.operators.samples import assemble_samples
from profilekit.operators.scoring import rank_models, record_errors
from profilekit.operators.slabs import GRID, Grid
from profilekit.plans.inputs import (
    ModelChoice,
    read_models,
    read_slabs,
    read_well_formed_records,
    load_saved_predictor,
    load_saved_scaling,
    load_weighted_scaling,
)
from profilekit.sources.outputs import create_local_dataframe
from profilekit.sources.tables import read_sample_ids, read_table


def rank_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    activation: str = "gelu",
) -> DataFrame:
    """Rank the saved checkpoints by their error on the validation shards, for model selection."""
    validation_records = read_well_formed_records(spark, data_dir, VALID_SHARDS)
    rows = rank_models(
        read_models(spark, data_dir, model_dir), validation_records, activation
    )
    return create_local_dataframe(
        spark,
        rows,
        "model_id bigint, trial string, n_records bigint, val_mse double, model_rank int",
    )


def backtest_on_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelChoice = ModelChoice(),
    grid: Grid = GRID,
) -> DataFrame:
    """Backtest a saved model on all complete snapshot samples, breaking its error down by location and season.

    Returns one row per calendar month and grid column, with the standardised MSE of the model and of a baseline
    that predicts the saved means. Samples with an infinite value are skipped and counted. An empty template
    provides no weights, so the result is empty.
    """
    has_weights = not read_sample_ids(spark, data_dir, "submission_template").isEmpty()
    samples = assemble_samples(
        read_slabs(spark, data_dir, grid).filter(lit(has_weights)), grid
    )
    record = load_weighted_scaling(spark, data_dir).to_record(concat("x", "targets"))
    month = substring_index("sim_month", "-", -1).cast("int").alias("month_no")
    records = cluster_by(
        samples.select(month, "hour_index", "col_id", record.alias("record")),
        "hour_index",
        "col_id",
    )
    errors = record_errors(col("record"), load_saved_predictor(spark, data_dir, model))
    return (
        records.withColumn("errors", errors)
        .groupBy("month_no", "col_id")
        .agg(
            F.count("errors.mse").alias("n_scored"),
            count_if(isnull("errors.mse")).alias("n_skipped"),
            *(avg(f"errors.{name}").alias(name) for name in ("mse", "baseline_mse")),
        )
    )


def _read_validation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs, records = (
        read_table(spark, data_dir, name) for name in ("valid_outputs", "shard_records")
    )
    return evaluation.join_validation_records(outputs, records)


def validation_loss_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's validation loss per epoch, and flag the checkpoints a keep-best policy would save."""
    return evaluation.compute_epoch_losses(
        _read_validation_pairs(spark, data_dir),
        read_well_formed_records(spark, data_dir, VALID_SHARDS).count(),
    )


def skill_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics per target, to show which variables and levels are predicted well."""
    return evaluation.compute_target_metrics(_read_validation_pairs(spark, data_dir))


def worst_predicted_records(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the validation records with the highest error for each trial and epoch."""
    return evaluation.get_highest_error_records(
        _read_validation_pairs(spark, data_dir), count
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the validation error per trial, epoch and target group."""
    return evaluation.estimate_error_quantiles(_read_validation_pairs(spark, data_dir))


def constraint_effect_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether the physical constraints reduce the validation error of the moisture targets."""
    return evaluation.compute_constraint_effect(
        _read_validation_pairs(spark, data_dir), load_saved_scaling(spark, data_dir)
    )
