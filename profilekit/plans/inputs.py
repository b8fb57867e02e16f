"""Readers and loaders for inputs shared across jobs."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from profilekit.functions.scaling import Scaling
from profilekit.operators.records import filter_well_formed_records
from profilekit.operators.scoring import Predictor, checkpoint_predictor, load_model
from profilekit.operators.slabs import Grid, classify
from profilekit.operators.statistics import load_scaling, get_column_weights
from profilekit.sources.checkpoints import Checkpoint
from profilekit.sources.tables import read_table
from profilekit.sources.versioned import VersionedTable


def _read_stats(
    spark: SparkSession, data_dir: str, refresh_dir: str | None
) -> DataFrame:
    return (
        refreshed_stats(spark, refresh_dir).read()
        if refresh_dir
        else read_table(spark, data_dir, "saved_stats")
    )


def refreshed_stats(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the versioned statistics table that ``refresh_target_stats`` maintains in ``out_dir``."""
    return VersionedTable(
        spark,
        f"{out_dir}/refreshed_stats",
        "pos int, mean double, std double, refreshed boolean",
    )


def load_saved_scaling(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> Scaling:
    """Load the scaling for inputs and for targets that are already weighted.

    Uses the statistics that ``refresh_target_stats`` wrote to ``refresh_dir`` if given, otherwise ``saved_stats``.
    """
    return load_scaling(_read_stats(spark, data_dir, refresh_dir))


def load_weighted_scaling(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None
) -> Scaling:
    """Load the saved scaling with the submission template's weights, for use on raw samples."""
    weights = get_column_weights(read_table(spark, data_dir, "submission_template"))
    return load_scaling(_read_stats(spark, data_dir, refresh_dir), weights)


def read_slabs(spark: SparkSession, data_dir: str, grid: Grid) -> DataFrame:
    """Read and classify the rows of ``snapshot_slabs``."""
    return classify(read_table(spark, data_dir, "snapshot_slabs"), grid)


def read_well_formed_records(
    spark: SparkSession, data_dir: str, shards: Collection[int] | None = None
) -> DataFrame:
    """Read the well-formed rows of ``shard_records``, optionally filtered to the given shards."""
    return filter_well_formed_records(
        read_table(spark, data_dir, "shard_records"), shards
    )


def read_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Read model checkpoints from a training job's ``model_dir`` if given, otherwise from ``saved_models``."""
    return (
        spark.read.parquet(model_dir)
        if model_dir
        else read_table(spark, data_dir, "saved_models")
    )


@dataclass(frozen=True)
class ModelChoice:
    """The checkpoint to load (the latest by default) and the activation it was trained with."""

    model_dir: str | None = None
    model_id: int | None = None
    activation: str = "gelu"


def load_saved_model(
    spark: SparkSession, data_dir: str, model: ModelChoice = ModelChoice()
) -> Checkpoint:
    """Load the selected checkpoint, raising an error if it does not exist."""
    return load_model(read_models(spark, data_dir, model.model_dir), model.model_id)


def load_saved_predictor(
    spark: SparkSession, data_dir: str, model: ModelChoice = ModelChoice()
) -> Predictor:
    """Build a predictor from the selected checkpoint."""
    return checkpoint_predictor(
        load_saved_model(spark, data_dir, model), model.activation
    )
