"""Tests for dataset splits, read order and batching."""

from collections import deque
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from profilekit.operators.batches import interleave, shuffled_batches
from profilekit.plans import records
from tests.brute_force import group_by_key
from tests.compare import rows_of


def create_record_ids_df(spark, shard_sizes):
    """Create shuffled, non-contiguous record IDs in shards of the given sizes, starting at shard 8."""
    shards = np.repeat(np.arange(8, 8 + len(shard_sizes), dtype=np.int32), shard_sizes)
    ids = np.random.default_rng(0).permutation(len(shards)) * 37 - 1000
    return spark.createDataFrame(pa.table({"record_id": ids, "shard": shards}))


def training_ids(tables):
    return [
        (record["record_id"], record["shard"])
        for record in tables.sound
        if 8 <= record["shard"] <= 99
    ]


def assert_interleaved(rows, ids):
    """Assert that the result matches a simulated round-robin block read using the result's own shard order."""
    shard_order = sorted({(shard_rank, shard) for _, shard, _, shard_rank, _ in rows})
    by_shard = group_by_key(sorted(ids), lambda record: record[1])
    assert [shard_rank for shard_rank, _ in shard_order] == list(range(len(by_shard)))
    pending_shards, slots, expected = deque(shard_order), [None] * 10, []
    for slot in cycle(range(10)):
        if not pending_shards and not any(slots):
            break
        if slots[slot] is None and pending_shards:
            slots[slot] = (*pending_shards.popleft(), 0)
        if slots[slot]:
            shard_rank, shard, block_no = slots[slot]
            block = by_shard[shard][1000 * block_no : 1000 * (block_no + 1)]
            expected += [(*record, block_no, shard_rank) for record in block]
            slots[slot] = (
                (shard_rank, shard, block_no + 1) if len(block) == 1000 else None
            )
    assert sorted(rows, key=lambda row: row[4]) == [
        (*record, read_pos) for read_pos, record in enumerate(expected)
    ]


def epoch_ranks(rows, ids, batch_size=4096):
    """Return ranks as [epoch, record], with records sorted by shard and ID. Assert each epoch is a permutation."""
    ranks = {
        (epoch, record_id): batch * batch_size + pos
        for epoch, record_id, batch, pos in rows
    }
    assert len(rows) == 50 * len(ids) and all(0 <= row[3] < batch_size for row in rows)
    sorted_ids = sorted(ids, key=lambda record: record[::-1])
    rank_matrix = np.array(
        [
            [ranks[epoch, record_id] for record_id, _ in sorted_ids]
            for epoch in range(1, 51)
        ]
    )
    assert (np.sort(rank_matrix, axis=1) == np.arange(len(ids))).all()
    return rank_matrix


def test_interleaves_training_shards(spark, tables):
    assert_interleaved(
        rows_of(records.interleave_shard_blocks(spark, tables.folder)),
        training_ids(tables),
    )


def test_multi_block_shards_keep_slots_until_short_read(spark):
    ids_df = create_record_ids_df(
        spark,
        [1000, 2500, 1, 999, 2000, 1001, 7000, 3, 1000, 40, 3000, 1500, 2, 2001, 1000],
    )
    rows = rows_of(interleave(ids_df))
    assert_interleaved(rows, rows_of(ids_df))
    assert sorted(rows_of(interleave(ids_df.repartition(5)))) == sorted(rows)


def test_each_epoch_contains_every_training_record_once(spark, tables):
    epoch_ranks(
        rows_of(records.shuffle_training_batches(spark, tables.folder)),
        training_ids(tables),
    )


def test_epoch_order_is_independent_of_storage_order_and_other_epochs(spark):
    ids_df = create_record_ids_df(spark, [400, 100, 500])
    rows = rows_of(shuffled_batches(ids_df, 50, batch_size=64))
    ranks = epoch_ranks(rows, rows_of(ids_df), batch_size=64)
    correlations = np.corrcoef(np.vstack([np.arange(1000), ranks]))
    assert abs(correlations - np.eye(51)).max() < 0.15
    # With random shuffling, on average two of an epoch's 999 adjacent pairs stay adjacent in the next epoch.
    still_adjacent = (
        abs(np.diff(np.take_along_axis(ranks[1:], np.argsort(ranks[:-1]), axis=1))) == 1
    )
    assert still_adjacent.sum(axis=1).mean() < 3
    assert sorted(
        rows_of(shuffled_batches(ids_df.repartition(3), 50, batch_size=64))
    ) == sorted(rows)
    assert sorted(
        rows_of(shuffled_batches(ids_df, 50, batch_size=64, seed=1))
    ) != sorted(rows)


def test_validation_batches_span_shards_and_keep_remainder(spark, odd_tables):
    rows = sorted(
        rows_of(records.cut_validation_batches(spark, odd_tables.folder, batch_size=8)),
        key=lambda r: r[2:4],
    )
    assert [row[0] for row in rows] == [
        record["record_id"] for record in odd_tables.sound if 0 <= record["shard"] < 8
    ]
    assert [row[2:] for row in rows] == [
        (*divmod(rank, 8), 8 if rank < 24 else 4) for rank in range(28)
    ]


def test_quarantines_invalid_records_with_reason(spark, odd_tables, out_dir):
    records.validate_record_shards(spark, odd_tables.folder, out_dir=out_dir)
    reasons = pq.read_table(f"{out_dir}/quarantine/records")["reason"].to_pylist()
    assert sorted(reasons) == ["bad_length"] * 3 + ["not_finite"] * 6


def test_rejects_unknown_training_mode(spark, odd_tables):
    with pytest.raises(ValueError, match="unknown training mode 'all'"):
        records.split_records_by_mode(
            spark, odd_tables.folder, train_modes=["table", "all"]
        )
