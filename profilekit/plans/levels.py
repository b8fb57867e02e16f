"""Jobs that reshape well-formed records into profiles and transform them along the level and channel axes."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from profilekit.functions.levels import add_mean, normalise, window_sum
from profilekit.functions.vectors import inline_struct
from profilekit.models.networks import Network, validate_weights, embed
from profilekit.operators.distribution import repartition_if_small
from profilekit.operators.levels import (
    explode_channels,
    explode_levels,
    compute_level_features,
    normalise_channels,
)
from profilekit.plans.inputs import read_well_formed_records, load_saved_model

SMOOTHING_WEIGHTS = (0.1, 0.4, 0.3, 0.2)


def _read_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_well_formed_records(spark, data_dir).select("record_id", "x"), "record_id"
    )


def _transform_channels(
    spark: SparkSession, data_dir: str, profile_expr: Column
) -> DataFrame:
    return explode_channels(_read_inputs(spark, data_dir)).select(
        "record_id", "channel", profile_expr
    )


def records_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each record's 556 inputs into 60 level rows of 25 channels."""
    return explode_levels(read_well_formed_records(spark, data_dir))


def pool_level_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average every input channel over the levels, and add that mean back to each level."""
    return _transform_channels(spark, data_dir, inline_struct(add_mean(col("profile"))))


def level_window_sum(
    spark: SparkSession, data_dir: str, *, weights: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Smooth every input channel with a zero-padded window from one level above to two levels below."""
    return _transform_channels(
        spark, data_dir, window_sum("profile", weights).alias("vals")
    )


def normalise_over_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each channel of each record along its 60 levels, to mean 0 and unit variance."""
    return _transform_channels(
        spark, data_dir, inline_struct(normalise(col("profile")))
    )


def normalise_over_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the 25 channels at each level of each record, to mean 0 and unit variance."""
    return normalise_channels(explode_levels(_read_inputs(spark, data_dir)))


def _compute_saved_model_features(
    spark: SparkSession, data_dir: str, feature_fn: Callable
) -> DataFrame:
    weights = load_saved_model(spark, data_dir).arrays
    validate_weights(weights)
    return compute_level_features(
        _read_inputs(spark, data_dir), partial(feature_fn, weights)
    )


def map_level_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the 25 channels at every level to 64 features using the latest saved model's embedding."""
    return _compute_saved_model_features(spark, data_dir, embed)


def convolve_level_residual(
    spark: SparkSession, data_dir: str, *, activation: str = "relu"
) -> DataFrame:
    """Extract 64 features per level using the latest saved model's residual convolution block."""
    return _compute_saved_model_features(spark, data_dir, Network(activation).features)
