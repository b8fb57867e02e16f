"""Tests for row numbering, lookup joins and sums under data skew and on code paths used only for large inputs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import (
    bround,
    col,
    desc,
    exp,
    randn,
    spark_partition_id,
    when,
)

from profilekit.functions.aggregates import approx_distinct, approx_quantiles
from profilekit.models.shapes import split_batches
from profilekit.operators import distribution, numbering, sums
from profilekit.operators.distribution import first_per_key, salted_left_join
from profilekit.operators.numbering import with_row_number
from tests.brute_force import group_by_key
from tests.compare import assert_quantiles, physical_plan, rows_of, sql_settings


def largest_task_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = np.bincount(df.withColumn("task", spark_partition_id()).toArrow()["task"])
    return sizes.max() / sizes.sum()


@pytest.mark.parametrize("broadcast_limit", [numbering.MAX_BROADCAST_BUCKETS, 3])
@pytest.mark.parametrize("within, after", [([], []), (["name"], []), ([], ["name"])])
def test_row_numbers_match_sort_order(
    spark, monkeypatch, broadcast_limit, within, after
):
    monkeypatch.setattr(numbering, "MAX_BROADCAST_BUCKETS", broadcast_limit)
    rng = np.random.default_rng(0)
    keys = np.unique(
        [-(2**63), 2**63 - 1, *range(-3000, 9000), *rng.integers(-(2**62), 2**62, 500)]
    )
    names = rng.choice(
        ["b", "", "B", "\N{FULLWIDTH TILDE}", "\N{CLOUD WITH RAIN}"],
        len(keys),
        p=[0.6] + [0.1] * 4,
    )
    df = spark.createDataFrame(
        pa.table({"name": names, "key": rng.permutation(keys)})
    ).repartition(5)
    sorted_rows = sorted(rows_of(df), key=lambda row: row if after else row[1])
    groups = group_by_key(sorted_rows, lambda row: row[0] if within else None).values()
    with sql_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_rows = rows_of(
            with_row_number(df, "key", "place", within=within, after=after)
        )
    assert sorted(numbered_rows) == sorted(
        (*row, row_no) for group in groups for row_no, row in enumerate(group)
    )


def test_row_numbering_distributes_skewed_group_across_tasks(spark):
    df = spark.range(300_000).withColumn(
        "name", when(col("id") % 100 > 0, "hot").otherwise("other")
    )
    assert (
        largest_task_share(with_row_number(df, "id", "place", within=["name"])) < 0.25
    )


def test_row_numbering_raises_on_null_key(spark):
    with pytest.raises(Exception, match="null in key cannot be numbered"):
        with_row_number(
            spark.range(5).selectExpr("nullif(id, 3) AS key"), "key", "place"
        )


@pytest.mark.parametrize(
    "rows_per_salt, listed_keys", [(50, distribution.MAX_SALTED_KEYS), (1, 120)]
)
def test_salting_hot_and_null_keys_preserves_join_result(
    spark, monkeypatch, rows_per_salt, listed_keys
):
    monkeypatch.setattr(distribution, "ROWS_PER_SALT", rows_per_salt)
    monkeypatch.setattr(distribution, "MAX_SALTED_KEYS", listed_keys)
    keys = ["hot", None, "missing"] + [f"k{n}" for n in range(200)]
    key_indices = np.random.default_rng(0).choice(
        len(keys), 6000, p=[0.45, 0.35, 0.1] + [0.0005] * 200
    )
    df = spark.createDataFrame(
        pa.table(
            {
                "name": [keys[index] for index in key_indices],
                "id": range(len(key_indices)),
            }
        )
    )
    lookup = {key: index for index, key in enumerate(keys) if key != "missing"}
    with sql_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = salted_left_join(
            df,
            spark.createDataFrame(lookup.items(), "name string, value int"),
            "name",
            salt_by="id",
        )
        assert largest_task_share(joined_df) < 0.25
    expected = [
        (name, row_id, lookup.get(name) if name else None)
        for name, row_id in rows_of(df)
    ]
    assert sorted(rows_of(joined_df), key=lambda row: row[1]) == expected


def test_first_per_key_deduplicates_before_shuffle(spark):
    deduped_df = first_per_key(
        spark.range(1000).withColumn("key", col("id") % 2), ["key"], [desc("id")]
    )
    assert "Partial" in physical_plan(deduped_df).partition("Exchange")[2]
    assert sorted(rows_of(deduped_df)) == [(998, 0), (999, 1)]


@pytest.mark.parametrize("descending", [False, True])
def test_last_key_in_matches_post_filter_and_avoids_extra_shuffle(spark, descending):
    df = spark.range(1000).selectExpr(
        "id", "nullif(id % 3, 0) AS key", "id % 4 AS part", "nullif(id % 7, 0) AS day"
    )
    keys = ["key", "part"]
    order_by = ["day", "id"]
    parts = [1, 3, 9]
    expected_df = first_per_key(df, keys, order_by, descending=descending).filter(
        col("part").isin(parts)
    )
    result_df = first_per_key(
        df, keys, order_by, descending=descending, last_key_in=parts
    )
    assert result_df.count() == 6 and sorted(rows_of(result_df)) == sorted(
        rows_of(expected_df)
    )
    assert physical_plan(result_df.groupBy("key").count()).count("Exchange") == 1


@pytest.mark.parametrize("held_bytes", [sums.MAX_HELD_BYTES, 100_000])
def test_sums_vectors_by_key_regardless_of_flush_frequency(
    spark, monkeypatch, held_bytes
):
    monkeypatch.setattr(sums, "MAX_HELD_BYTES", held_bytes)
    base_vector = np.arange(2.5 * sums.PART_LENGTH)

    def summarise(batches):
        return (
            (row_id % 3, row_id * base_vector)
            for batch in batches
            for row_id in batch["id"].to_pylist()
        )

    totals = sums.collect_sums(spark.range(30, numPartitions=4), summarise)
    assert list(totals) == [0, 1, 2]
    assert all(
        (total == sum(range(key, 30, 3)) * base_vector).all()
        for key, total in totals.items()
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark):
    def fail_first_attempt(items):
        for index, item in enumerate(items):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("stands for a lost executor")
            yield item

    def summarise(batches):
        for batch in fail_first_attempt(split_batches(batches, 100)):
            ids = batch["id"].to_numpy()
            row_numbers = batch["place"].to_numpy()
            yield 0, np.array([len(batch), (ids == 3 * row_numbers).sum()])

    df = spark.range(0, 60_000, 3, 2).mapInArrow(
        lambda batches: fail_first_attempt(split_batches(batches, 100)), "id bigint"
    )
    assert sums.collect_sums(with_row_number(df, "id", "place"), summarise)[
        0
    ].tolist() == [20_000, 20_000]


def test_sketches_remain_accurate_after_compression(spark):
    df = spark.range(400_000, numPartitions=16).select(
        bround(exp(randn(1)), 4).alias("value")
    )
    probabilities = {"low": 0.01, "middle": 0.5, "high": 0.99}
    estimates_df = df.agg(
        approx_distinct(df.value), *approx_quantiles(df.value, probabilities)
    )
    n_distinct, *estimates = estimates_df.first()
    values = df.toArrow()["value"].to_numpy()
    assert_quantiles(estimates, probabilities.values(), values)
    assert n_distinct == pytest.approx(len(set(values)), rel=0.05)
