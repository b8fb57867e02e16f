"""Assign exact row numbers without moving a whole table or a large group into a single task.

The sort key is a unique integer, so a bucket of 4,096 consecutive key values holds at most 4,096
rows regardless of skew. Rows are numbered within their bucket, and a cumulative sum of the bucket
sizes gives each bucket's offset. A row's bucket depends only on its key, so the numbering is
deterministic across task retries.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    raise_error,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from profilekit.operators.distribution import (
    cluster_by,
    first_per_key,
    get_shuffle_partitions,
)
from profilekit.sources.outputs import (
    collect_at_most,
    create_local_dataframe,
    materialise,
)

BUCKET_BITS = 12
MAX_BROADCAST_BUCKETS = 50_000


def _broadcast_offsets(
    sizes_df: DataFrame,
    rows: list[Row],
    within: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    running_totals, offsets = Counter(), []
    for row in sorted(rows, key=lambda row: [row[name] for name in order_cols]):
        group = tuple(row[name] for name in within)
        offsets.append({**row.asDict(), "start": running_totals[group]})
        running_totals[group] += row["size"]
    return broadcast(
        create_local_dataframe(
            sizes_df.sparkSession,
            offsets,
            sizes_df.withColumnRenamed("size", "start").schema,
        )
    )


def _range_carry_offsets(ranged_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Compute each range partition's carry-over offset. Only a partition's last group can continue into the next."""
    sizes_df = ranged_df.groupBy("range", *within).agg(F.sum("size").alias("carried"))
    last_groups_df = first_per_key(
        sizes_df, ["range"], [desc(name) for name in ("range", *within)]
    )
    last_groups = sorted(
        collect_at_most(last_groups_df, get_shuffle_partitions(ranged_df)),
        key=lambda row: row["range"],
    )
    running_totals, offsets = Counter(), []
    for current_row, next_row in pairwise(last_groups):
        group = tuple(current_row[name] for name in within)
        running_totals[group] += current_row["carried"]
        offsets.append(
            {
                **current_row.asDict(),
                "range": next_row["range"],
                "carried": running_totals[group],
            }
        )
    return broadcast(
        create_local_dataframe(ranged_df.sparkSession, offsets, sizes_df.schema)
    )


def _distributed_offsets(
    sizes_df: DataFrame, within: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialise the partitioning before deriving anything from it.
    ranged_df = sizes_df.repartitionByRange(
        get_shuffle_partitions(sizes_df), *within, *order_cols
    )
    ranged_df = materialise(
        ranged_df.withColumn("range", spark_partition_id()), "bucket-sizes"
    )
    running_window = (
        Window.partitionBy("range", *within)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        coalesce("carried", lit(0)) + F.sum("size").over(running_window) - col("size")
    )
    joined_df = ranged_df.join(
        _range_carry_offsets(ranged_df, within), ["range", *within], "left"
    )
    return joined_df.select(*within, *order_cols, offset.alias("start"))


def compute_bucket_offsets(
    sizes_df: DataFrame, within: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Compute each bucket's ``start`` offset: the total ``size`` of the preceding buckets in its ``within`` group.

    Small inputs are summed on the driver and broadcast. Large ones are summed per range partition, with no join hint.
    """
    head = sizes_df.take(MAX_BROADCAST_BUCKETS + 1)
    if len(head) <= MAX_BROADCAST_BUCKETS:
        return _broadcast_offsets(sizes_df, head, within, order_cols)
    return _distributed_offsets(sizes_df, within, order_cols)


def with_row_number(
    rows: DataFrame,
    key: str,
    name: str,
    *,
    within: Sequence[str] = (),
    after: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number column ``name``, ordered by the ``after`` columns and then by ``key``.

    Numbering restarts for each ``within`` group. ``key`` must be an integer column that is unique within a
    group. A null in any of these columns raises an error. The input is evaluated twice, once just for the bucket
    sizes, so materialise it first if it is expensive to compute. Buckets are never split across output partitions.
    """
    bucket_cols = [*within, *after, "bucket"]
    bucketed_df = rows.withColumn(
        "bucket", shiftright(col(key).cast("bigint"), BUCKET_BITS)
    )
    null_error = raise_error(
        f"rows with a null in {', '.join([*within, *after, key])} cannot be numbered"
    )
    size = (
        when(reduce(or_, map(isnull, bucket_cols)), null_error)
        .otherwise(count("*"))
        .alias("size")
    )
    offsets_df = compute_bucket_offsets(
        bucketed_df.groupBy(*bucket_cols).agg(size), within, [*after, "bucket"]
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(*bucket_cols).orderBy(key)) - 1
    )
    numbered_df = (
        cluster_by(bucketed_df, *bucket_cols)
        .withColumn(name, index_in_bucket)
        .join(offsets_df, bucket_cols)
    )
    return numbered_df.select(*rows.columns, (col("start") + col(name)).alias(name))
