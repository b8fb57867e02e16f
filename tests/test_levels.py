"""Tests for reshaping and computations along the level axis."""

import re

import numpy as np
import pytest
from pyspark.errors import PySparkException

from profilekit.operators.levels import aggregate_level_predictions
from profilekit.plans import levels
from tests.brute_force import embed_inputs, normalised_conv_block, profile, shift_levels
from tests.compare import EXACT_TOLERANCE, assert_rows, full_plan, rows_of

LEVEL_SCHEMA = "record_id bigint, lev int, channels array<double>"


def explode_records(tables, to_rows):
    return [
        (record["record_id"], index, *row)
        for record in tables.sound
        for index, row in enumerate(to_rows(record["x"]))
    ]


def normalised(values):
    return (
        values.mean(),
        values.var(),
        (values - values.mean()) / np.sqrt(values.var() + 1e-6),
    )


def test_explodes_records_into_60_levels_of_25_channels(spark, tables):
    profiles_df = levels.records_to_profiles(spark, tables.folder)
    assert profiles_df.columns[7:12] == [
        "state_v",
        "pbuf_ozone",
        "pbuf_CH4",
        "pbuf_N2O",
        "state_ps",
    ]
    assert sorted(rows_of(profiles_df)) == sorted(
        explode_records(tables, lambda x: profile(x).tolist())
    )


def test_pooling_adds_level_mean_to_each_value(spark, tables):
    expected = explode_records(
        tables, lambda x: [(v.mean(), v + v.mean()) for v in profile(x).T]
    )
    assert_rows(
        levels.pool_level_means(spark, tables.folder), expected, key=2, atol=1e-12
    )


def test_window_sum_uses_zero_padding(spark, tables):
    def smooth(x):
        return sum(
            weight * shift_levels(profile(x), offset)
            for offset, weight in enumerate((0.1, 0.4, 0.3, 0.2), -1)
        )

    expected = explode_records(tables, lambda x: zip(smooth(x).T))
    assert_rows(
        levels.level_window_sum(spark, tables.folder),
        expected,
        key=2,
        **EXACT_TOLERANCE,
    )


def test_normalises_each_channel_over_levels(spark, tables):
    result_df = levels.normalise_over_levels(spark, tables.folder)
    assert_rows(
        result_df,
        explode_records(tables, lambda x: map(normalised, profile(x).T)),
        key=2,
        atol=1e-12,
    )
    assert result_df.filter(
        "channel >= 9 AND (variance != 0 OR vals != array_repeat(0D, 60))"
    ).isEmpty()


def test_normalises_each_level_over_channels(spark, tables):
    expected = explode_records(tables, lambda x: map(normalised, profile(x)))
    assert_rows(
        levels.normalise_over_channels(spark, tables.folder),
        expected,
        key=2,
        atol=1e-12,
    )


def test_embeds_each_level_with_latest_model(spark, tables):
    expected = explode_records(
        tables, lambda x: zip(embed_inputs(tables.newest_model, x))
    )
    assert_rows(
        levels.map_level_channels(spark, tables.folder), expected, key=2, atol=1e-12
    )


def test_computes_conv_block_features_with_latest_model(spark, tables):
    expected = explode_records(
        tables,
        lambda x: zip(np.maximum(normalised_conv_block(tables.newest_model, x), 0)),
    )
    assert_rows(
        levels.convolve_level_residual(spark, tables.folder),
        expected,
        key=2,
        atol=1e-12,
    )


def test_aggregates_levels_into_targets_regardless_of_row_order(spark):
    outputs = np.random.default_rng(0).normal(size=(2, 60, 14))
    rows = [
        (record, level, outputs[record, level].tolist())
        for level in reversed(range(60))
        for record in range(2)
    ]
    expected = [
        (record, [*values.T[:6].ravel(), *values[:, 6:].mean(axis=0)])
        for record, values in enumerate(outputs)
    ]
    assert_rows(
        aggregate_level_predictions(spark.createDataFrame(rows, LEVEL_SCHEMA)), expected
    )


@pytest.mark.parametrize(
    "level_numbers, width",
    [(range(59), 14), ([0, *range(59)], 14), (range(1, 61), 14), (range(60), 13)],
)
def test_aggregation_rejects_invalid_levels_or_channel_count(
    spark, level_numbers, width
):
    df = spark.createDataFrame(
        [(7, level, [0.0] * width) for level in level_numbers], LEVEL_SCHEMA
    )
    with pytest.raises(
        PySparkException, match="record 7 lacks 60 levels of 14 channels"
    ):
        aggregate_level_predictions(df).collect()


def test_aggregation_shuffles_per_level_values_only_for_profile_channels(spark):
    pre_shuffle_plan = full_plan(
        aggregate_level_predictions(spark.createDataFrame([], LEVEL_SCHEMA))
    ).partition("Exchange")[2]
    collect_list_args = re.search(
        r"partial_collect_list\((.*?)\), partial_", pre_shuffle_plan
    )[1]
    assert re.findall(r"channels#\d+(\[\d+])?", collect_list_args) == [
        f"[{channel}]" for channel in range(6)
    ]


def test_aggregation_preserves_missing_values_and_null_id(spark):
    outputs = [[float(level)] * 14 for level in range(60)]
    outputs[0][0], outputs[1][5], outputs[2][3], outputs[59][6], outputs[4][7] = (
        None,
        np.nan,
        np.inf,
        None,
        np.nan,
    )
    df = spark.createDataFrame(
        [(None, level, [*row[:13], None]) for level, row in enumerate(outputs)],
        LEVEL_SCHEMA,
    )
    profiles = [row[channel] for channel in range(6) for row in outputs]
    assert_rows(
        aggregate_level_predictions(df),
        [(None, [*profiles, 29.0, np.nan, *[29.5] * 5, None])],
        **EXACT_TOLERANCE,
    )
    assert_rows(aggregate_level_predictions(df.filter("lev < 0")), [])


@pytest.mark.parametrize(
    "last_rows",
    [
        [(59, None)],
        [(59, [])],
        [(59, [0.0] * 15)],
        [(None, [0.0] * 14)],
        [(59, [0.0] * 14), (None, [0.0] * 14)],
        [(level, [0.0] * 14) for level in (59, *range(60))],
    ],
)
def test_aggregation_rejects_malformed_rows_and_duplicate_records(spark, last_rows):
    rows = [(7, level, [0.0] * 14) for level in range(59)] + [
        (7, *row) for row in last_rows
    ]
    with pytest.raises(
        PySparkException, match="record 7 lacks 60 levels of 14 channels"
    ):
        aggregate_level_predictions(spark.createDataFrame(rows, LEVEL_SCHEMA)).collect()
