"""Record ordering and batch assignment.

Every ordering is determined by ``record_id``, ``shard`` and a seed, regardless of the input's physical layout.
The operators require only these two columns.
"""

import heapq
import math
import random
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from profilekit.functions.vectors import explode_range
from profilekit.models.optimiser import Schedule
from profilekit.operators.distribution import cluster_by
from profilekit.operators.numbering import with_row_number
from profilekit.operators.records import MONTHLY_SHARDS, TABLE_SHARDS
from profilekit.sources.outputs import collect_at_most, create_local_dataframe

BATCH_SIZE = Schedule.batch_size
SEED = 42
OPEN_SHARDS = 10
BLOCK_RECORDS = 1000
SHUFFLE_PASSES = 3


def _batch_columns(rank: Column, batch_size: int) -> dict[str, Column]:
    return {
        "batch_id": floor(rank / batch_size),
        "batch_pos": (rank % batch_size).cast("int"),
    }


def batches_in_shard_order(
    records: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``batch_id`` and ``batch_pos`` ordered by shard and ``record_id``, keeping the final partial batch."""
    ranked = with_row_number(records, "record_id", "rank", after=["shard"])
    return ranked.withColumns(_batch_columns(col("rank"), batch_size)).drop("rank")


def _permute_ranks(ranked: DataFrame, n_records: int, seed: int) -> DataFrame:
    """Map ``rank`` through a pseudo-random permutation of 0..n-1, with one permutation per ``epoch``.

    Ranks are arranged in a near-square grid whose last row may be incomplete. Rows and columns are
    alternately rotated by a hash of their index. This is a Feistel network (Luby and Rackoff, 1988),
    and since rotations stay within the grid, no cycle walking is needed to keep ranks below n.
    """
    width = math.isqrt(n_records)
    n_full_rows, remainder = divmod(n_records, width)
    row_idx, col_idx = col("line"), col("column")
    lengths = {
        "column": when(row_idx < n_full_rows, width).otherwise(remainder),
        "line": when(col_idx < remainder, n_full_rows + 1).otherwise(n_full_rows),
    }
    grid = ranked.withColumns(
        {"line": expr(f"rank DIV {width}"), "column": col("rank") % width}
    )
    for step, (axis, fixed_idx) in enumerate(
        [("column", row_idx), ("line", col_idx)] * SHUFFLE_PASSES
    ):
        offset = shiftright(xxhash64(lit(seed), lit(step), "epoch", fixed_idx), 1)
        grid = grid.withColumn(axis, pmod(col(axis) + offset, lengths[axis]))
    return grid.withColumn("rank", row_idx * width + col_idx).drop("line", "column")


def shuffled_batches(
    ids: DataFrame, epochs: int, batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Assign each record a ``batch_id`` and ``batch_pos``, using a separate pseudo-random order per epoch.

    Records are numbered once and each epoch's permutation is computed row by row, so additional
    epochs require no extra sort or shuffle.
    """
    ranked = cluster_by(
        with_row_number(ids.select("record_id"), "record_id", "rank"), "record_id"
    )
    permuted = _permute_ranks(
        ranked.withColumn("epoch", explode_range(1, epochs)), max(ids.count(), 1), seed
    )
    batched = permuted.withColumns(_batch_columns(col("rank"), batch_size))
    return batched.select("epoch", "record_id", "batch_id", "batch_pos")


def _schedule_shards(
    shard_sizes: Mapping[int, int], open_shards: int, block_records: int, seed: int
) -> list[dict]:
    """Return each shard's rank in a seeded random order and the visit at which it is assigned a reader slot.

    Visits are numbered round-robin across all slots. A shard occupies its slot for one visit per full
    block, plus a final visit for any remaining records.
    """
    shard_order = sorted(shard_sizes)
    random.Random(seed).shuffle(shard_order)
    slot_free_at = list(range(open_shards))
    schedule = []
    for shard_rank, shard in enumerate(shard_order):
        duration = (shard_sizes[shard] // block_records + 1) * open_shards
        first_visit = heapq.heapreplace(slot_free_at, slot_free_at[0] + duration)
        schedule.append(
            {"shard": shard, "shard_rank": shard_rank, "first_visit": first_visit}
        )
    return schedule


def interleave(
    ids: DataFrame,
    open_shards: int = OPEN_SHARDS,
    block_records: int = BLOCK_RECORDS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the read order ``read_pos`` by interleaving blocks round-robin from the open shards."""
    shard_sizes = dict(
        collect_at_most(
            ids.groupBy("shard").count(), len(TABLE_SHARDS + MONTHLY_SHARDS)
        )
    )
    shard_schedule = create_local_dataframe(
        ids.sparkSession,
        _schedule_shards(shard_sizes, open_shards, block_records, seed),
        "shard int, shard_rank int, first_visit bigint",
    )
    visit = col("first_visit") + col("block_no") * open_shards
    scheduled = (
        with_row_number(ids, "record_id", "rank", within=["shard"])
        .join(broadcast(shard_schedule), "shard")
        .withColumn("block_no", floor(col("rank") / block_records))
        .withColumn("moment", visit * block_records + col("rank") % block_records)
    )
    return with_row_number(scheduled, "moment", "read_pos").select(
        "record_id", "shard", col("block_no").cast("int"), "shard_rank", "read_pos"
    )
