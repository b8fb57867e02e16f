"""Deduplication, join and partitioning helpers that keep tasks balanced even when keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from profilekit.functions.vectors import explode_range, literal_array
from profilekit.session import SHUFFLE_PARTITIONS
from profilekit.sources.outputs import collect_at_most, create_local_dataframe

MAX_BROADCAST_KEYS = 50_000
MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 1_000
MAX_SALTED_KEYS = 100_000
MAX_SALTS = 100_000


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    descending: bool = False,
    last_key_in: Sequence[int] = (),
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (largest values first if ``descending``).

    Spark applies this rank filter both before and after the shuffle, so each task emits at most
    one row per key regardless of the number of duplicates.

    ``last_key_in`` restricts the last key to a few values and requires ``order_by`` to contain column names.
    An aggregation then selects the row for each value, also before and after the shuffle. It partitions by
    the other keys only, so the result can be grouped by them without another shuffle.
    """
    if last_key_in:
        *group_keys, last_key = keys
        row = struct(*order_by, *rows.drop(*group_keys, *order_by).columns)
        agg_fn = F.max if descending else F.min
        first_rows = array(
            *(agg_fn(when(col(last_key) == value, row)) for value in last_key_in)
        )
        aggregated = rows.groupBy(*group_keys).agg(
            array_compact(first_rows).alias("_firsts")
        )
        return aggregated.select(*group_keys, inline("_firsts")).select(*rows.columns)
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(
            *(map(desc, order_by) if descending else order_by)
        )
    )
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def hint_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint. Spark estimates arrays at one element and could otherwise broadcast gigabytes."""
    return rows.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small, else sort-merge. Expects a narrow, fixed-width, materialised table."""
    return (
        broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else hint_sort_merge_join(df)
    )


def _get_hot_key_salt_counts(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to the number of salt buckets needed to spread its rows.

    The target bucket size is the larger of ``ROWS_PER_SALT`` and the row count divided by ``MAX_SALTED_KEYS``.
    Fewer than ``MAX_SALTED_KEYS`` keys can exceed that size, so every hot key is included.
    """
    counts = rows.groupBy(key_hash.alias("hash")).agg(count("*").alias("n_rows"))
    bucket_size = ROWS_PER_SALT
    hot_keys = counts.filter(col("n_rows") > bucket_size).take(MAX_SALTED_KEYS + 1)
    if len(hot_keys) > MAX_SALTED_KEYS:
        bucket_size = math.ceil(rows.count() / MAX_SALTED_KEYS)
        hot_keys = collect_at_most(
            counts.filter(col("n_rows") > bucket_size), MAX_SALTED_KEYS
        )
    return {
        row.hash: min(math.ceil(row.n_rows / bucket_size), MAX_SALTS)
        for row in hot_keys
    }


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join narrow ``rows`` to a ``lookup`` table that has one or a few rows per ``key``.

    Adaptive query execution detects skew from join input size, so it misses keys whose small input
    fans out into many wide rows. All hot keys, including null, are therefore salted using the ``salt_by``
    column. Salting redistributes rows across tasks and never changes the result.
    """
    key_hash = xxhash64(key)
    salt_counts = _get_hot_key_salt_counts(rows, key_hash)
    if not salt_counts:
        return rows.join(hint_sort_merge_join(lookup), key, "left")
    entries = arrays_zip(
        literal_array(salt_counts, "bigint"), literal_array(salt_counts.values(), "int")
    )
    salts = broadcast(
        rows.sparkSession.range(1, numPartitions=1).select(
            inline(entries).alias("_hash", "_salts")
        )
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salts, key_hash == col("_hash"), "left")
            .withColumn("_salt", salt)
            .drop("_hash", "_salts")
        )

    salted_rows = cluster_by(
        add_salt(rows, pmod(F.hash(salt_by), n_salts)), key, "_salt"
    )
    salted_lookup = add_salt(lookup, explode_range(0, n_salts - 1))
    return salted_rows.join(
        hint_sort_merge_join(salted_lookup), [key, "_salt"], "left"
    ).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join to a narrow ``lookup`` table, broadcasting it if small and otherwise using ``salted_left_join``."""
    head = lookup.take(MAX_BROADCAST_KEYS + 1)
    if len(head) > MAX_BROADCAST_KEYS:
        return salted_left_join(rows, lookup, key, salt_by)
    return rows.join(
        broadcast(
            create_local_dataframe(
                rows.sparkSession, map(Row.asDict, head), lookup.schema
            )
        ),
        key,
        "left",
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def cluster_by(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Repartition by ``columns`` into the session's configured number of shuffle partitions.

    Without an explicit count, adaptive query execution coalesces partitions by size. That reduces
    parallelism for expensive work on small data, such as writing one file per shard.
    """
    return rows.repartition(get_shuffle_partitions(rows), *columns)


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan by a unique key to parallelise expensive work; leave large scans unchanged.

    A scan is small if it has no more partitions than cores. All its rows may then be in a single row group.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.select(key).rdd.getNumPartitions() > cores
        else rows.repartition(cores, key)
    )
