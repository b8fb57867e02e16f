"""Stateless streaming jobs that process each row independently, using the same operators as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from profilekit.operators.blocks import standardise_rows
from profilekit.operators.scoring import pack_inputs, predict_targets
from profilekit.plans.inputs import (
    ModelChoice,
    load_saved_predictor,
    load_saved_scaling,
    load_weighted_scaling,
)
from profilekit.sources.files import new_work_path
from profilekit.sources.tables import read_stream
from profilekit.streaming.runner import FILES_PER_BATCH, append_to_table


def stream_standardise_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Standardise incoming train rows with the saved statistics, and append them as training records."""
    train_stream = read_stream(spark, data_dir, "train_rows", files_per_batch)
    path = (
        f"{out_dir or new_work_path(spark, 'stream-standardise-rows')}/streamed_records"
    )
    return append_to_table(
        standardise_rows(train_stream, load_weighted_scaling(spark, data_dir)),
        path,
        every,
    )


def stream_predict_test_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    model: ModelChoice = ModelChoice(),
) -> DataFrame:
    """Score incoming test rows with a saved model, apply the constraints and append the predictions."""
    test_stream = pack_inputs(
        read_stream(spark, data_dir, "test_rows", files_per_batch)
    )
    predictions_df = predict_targets(
        test_stream,
        load_saved_scaling(spark, data_dir),
        load_saved_predictor(spark, data_dir, model),
    )
    path = f"{out_dir or new_work_path(spark, 'stream-predict-test-rows')}/streamed_predictions"
    return append_to_table(predictions_df, path, every)
