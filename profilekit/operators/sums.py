"""Distributed summation of NumPy vectors.

Each task computes partial sums per key and splits them into parts. The parts are shuffled, so the final
aggregation is also distributed and no machine sees more than one total per key.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

Summarise = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[int, np.ndarray]]]

PART_SCHEMA = "key bigint, part bigint, task bigint, payload binary"
PART_LENGTH = 4096
# A task flushes and resets its partial sums once they exceed this much memory.
MAX_HELD_BYTES = 64 << 20
# The input is coalesced to at most this many tasks, which bounds the partial sums a reducer merges per part.
MAX_SUMMING_TASKS = 20_000


def _encode(key: int, parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    task_id = TaskContext.get().partitionId()
    rows = [
        {"key": key, "part": part, "task": task_id, "payload": values.tobytes()}
        for part, values in parts.items()
    ]
    return pa.RecordBatch.from_pylist(rows)


def _sum_by_key(
    vectors: Iterable[tuple[int, np.ndarray]],
) -> Iterator[tuple[int, np.ndarray]]:
    partial_sums = {}
    for key, vector in vectors:
        partial_sums[key] = (
            partial_sums[key] + vector if key in partial_sums else vector
        )
        if len(partial_sums) * vector.nbytes > MAX_HELD_BYTES:
            yield from partial_sums.items()
            partial_sums = {}
    yield from partial_sums.items()


def sum_vectors(
    rows: DataFrame, summarise: Summarise, part_length: int = PART_LENGTH
) -> DataFrame:
    """Sum by key the vectors that ``summarise`` yields from each task's record batches.

    The result has one row per ``key`` and ``part`` of ``part_length`` elements, serialised as bytes in
    ``payload``. Partial sums are merged in task order, so reruns give bit-identical results.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, total in _sum_by_key(summarise(batches)):
            parts = np.split(
                total.astype(np.float64, copy=False),
                range(part_length, len(total), part_length),
            )
            yield _encode(int(key), dict(enumerate(parts)))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (row for batch in batches for row in batch.to_pylist())
        for key, key_rows in groupby(partial_sums, lambda row: row["key"]):
            parts = {
                part: reduce(
                    np.add, (np.frombuffer(row["payload"]) for row in part_rows)
                )
                for part, part_rows in groupby(key_rows, lambda row: row["part"])
            }
            yield _encode(key, parts)

    return (
        rows.coalesce(MAX_SUMMING_TASKS)
        .mapInArrow(compute_partial_sums, PART_SCHEMA)
        .repartition("key", "part")
        .sortWithinPartitions("key", "part", "task")
        .mapInArrow(merge_partial_sums, PART_SCHEMA)
        .drop("task")
    )


def _concat_parts(parts: Iterable[Row]) -> dict[int, np.ndarray]:
    """Reassemble rows collected from ``sum_vectors`` into full vectors, in ascending key order."""
    sorted_parts = sorted(parts, key=lambda row: (row.key, row.part))
    return {
        key: np.frombuffer(b"".join(row.payload for row in key_rows))
        for key, key_rows in groupby(sorted_parts, lambda row: row.key)
    }


def collect_sums(rows: DataFrame, summarise: Summarise) -> dict[int, np.ndarray]:
    """Collect the per-key sums to the driver. The number of keys from ``summarise`` must not depend on the data."""
    return _concat_parts(sum_vectors(rows, summarise).collect())
