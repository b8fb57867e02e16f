"""Explode records by level or channel, and aggregate per-level model output into target predictions."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    bool_and,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    get,
    raise_error,
    sort_array,
    sqrt,
    struct,
    when,
)

from profilekit.functions.levels import channels_at, compiled_array
from profilekit.functions.vectors import explode_range, has_length, literal_array
from profilekit.layout import (
    CHANNELS,
    LEVELS,
    N_INPUTS,
    N_OUTPUT_CHANNELS,
    NORM_EPSILON,
    PROFILE_STARTS,
    SCALAR_POSITIONS,
    TARGET_PROFILES,
)
from profilekit.models.shapes import (
    N_PROFILE_OUTPUTS,
    split_batches,
    to_lists,
    to_matrix,
)

FEATURE_BLOCK_SIZE = 64


def explode_levels(records: DataFrame) -> DataFrame:
    """Return one row per record and level ``lev``, with a column for each of the 25 channels."""
    levels_df = records.select(
        "record_id", "x", explode_range(0, LEVELS - 1).alias("lev")
    )
    channels = channels_at(col("x"), col("lev"))
    return levels_df.select("record_id", "lev", *channels).toDF(
        "record_id", "lev", *CHANNELS
    )


def explode_channels(records: DataFrame) -> DataFrame:
    """Return one row per record and ``channel``, with its ``profile`` of 60 doubles."""
    channel, x = col("channel"), col("x")
    pos = literal_array(PROFILE_STARTS + SCALAR_POSITIONS, "int")[channel]
    has_levels = channel < len(PROFILE_STARTS)
    profile = when(has_levels, F.slice(x, pos + 1, LEVELS)).otherwise(
        array_repeat(x[pos], LEVELS)
    )
    return (
        records.select("record_id", x.cast("array<double>"))
        .withColumn("channel", explode_range(0, len(CHANNELS) - 1))
        .select("record_id", "channel", profile.alias("profile"))
    )


def normalise_channels(levels_df: DataFrame) -> DataFrame:
    """Compute the channel ``mean``, population ``variance`` and z-scores ``vals`` for each ``explode_levels`` row."""

    def average(terms: Iterable[str]) -> Column:
        return expr(" + ".join(terms)) / len(CHANNELS)

    return (
        levels_df.withColumn("mean", average(f"double({name})" for name in CHANNELS))
        .selectExpr(
            "record_id",
            "lev",
            "mean",
            *(f"{name} - mean AS {name}" for name in CHANNELS),
        )
        .withColumn("variance", average(f"{name} * {name}" for name in CHANNELS))
        .withColumn("scale", 1 / sqrt(col("variance") + NORM_EPSILON))
        .withColumn("vals", compiled_array([f"{name} * scale" for name in CHANNELS]))
        .select("record_id", "lev", "mean", "variance", "vals")
    )


def compute_level_features(
    records: DataFrame, feature_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``feature_fn`` to ``x`` and return one row of ``features`` per record and level ``lev``."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, FEATURE_BLOCK_SIZE):
            features = feature_fn(to_matrix(block["x"], N_INPUTS))
            yield pa.record_batch(
                {
                    "record_id": np.repeat(block["record_id"].to_numpy(), LEVELS),
                    "lev": np.tile(np.arange(LEVELS, dtype=np.int32), len(block)),
                    "features": to_lists(features.reshape(-1, features.shape[2])),
                }
            )

    return records.select("record_id", "x").mapInArrow(
        extract_features, "record_id bigint, lev int, features array<double>"
    )


def aggregate_level_predictions(levels_df: DataFrame) -> DataFrame:
    """Aggregate rows of ``record_id``, ``lev`` and 14 ``channels`` into one ``pred`` of 368 values per record.

    The first six channels become profiles, and the other eight are averaged over the levels. Input order
    does not matter. The job fails unless every record has each level exactly once, with 14 channels.

    Only the six profile channels are shuffled per level; the others are pre-aggregated to sums and counts.
    """
    levels = col("levels")
    profile_channels = (
        get("channels", k).alias(name) for k, name in enumerate(TARGET_PROFILES)
    )
    aggregated_df = levels_df.groupBy("record_id").agg(
        sort_array(collect_list(struct("lev", *profile_channels))).alias("levels"),
        bool_and(has_length("channels", N_OUTPUT_CHANNELS)).alias("has_channels"),
        array(
            *(
                avg(get("channels", k))
                for k in range(N_PROFILE_OUTPUTS, N_OUTPUT_CHANNELS)
            )
        ).alias("means"),
    )
    profiles = (levels[name].cast("array<double>") for name in TARGET_PROFILES)
    is_complete = col("has_channels") & (
        levels.lev == literal_array(range(LEVELS), "int")
    )
    error_message = format_string(
        f"record %d lacks {LEVELS} levels of {N_OUTPUT_CHANNELS} channels", "record_id"
    )
    pred = when(is_complete, concat(*profiles, "means")).otherwise(
        raise_error(error_message)
    )
    return aggregated_df.select("record_id", pred.alias("pred"))
