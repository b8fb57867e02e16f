"""A lookup table of frequent keys, used for map-side joins with each task's texts.

Arrow's built-in lookup rehashes the whole table on every call, which costs more than searching a chunk of texts.
This index is built once per worker process.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from profilekit.llm.text import GOLDEN, hash_strings

SLOTS_PER_KEY = 4


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Hash the keys. Integer hashes are collision-free; string hashes may collide."""
    return (
        keys.to_numpy().view(np.uint64) * GOLDEN
        if keys.type == pa.int64()
        else hash_strings(keys)
    )


class KeyTable:
    """Maps distinct bigint or string keys to numeric ``values``. Each array ends with a default of 0 for missing keys."""

    def __init__(self, table: pa.Table, value_cols: Sequence[str]):
        sorted_table = table.sort_by("occurrences")
        self._keys = sorted_table["key"].combine_chunks()
        self._slot_bits = (SLOTS_PER_KEY * len(table)).bit_length()
        self.values = {
            name: np.append(sorted_table[name].to_numpy(), 0) for name in value_cols
        }

    def __len__(self) -> int:
        return len(self._keys)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._slot_bits).view(np.int64)

    @cached_property
    def _index(self) -> tuple[np.ndarray, ...]:
        """Build the index: row hashes, each slot's most frequent row, sorted hashes and their row indices."""
        hashes = _hash_keys(self._keys)
        slot_rows = np.zeros(1 << self._slot_bits, np.int32)
        np.maximum.at(
            slot_rows, self._slots(hashes), np.arange(len(self), dtype=np.int32)
        )
        sorted_rows = np.argsort(hashes)
        return hashes, slot_rows, hashes[sorted_rows], sorted_rows.astype(np.int32)

    def rows_of(self, keys: pa.Array) -> np.ndarray:
        """Return each key's row index into ``values``, or ``len(self)`` if the key is missing."""
        if not len(self):
            return np.zeros(len(keys), np.int32)
        (row_hashes, slot_rows, sorted_hashes, sorted_rows), hashes = (
            self._index,
            _hash_keys(keys),
        )
        rows = slot_rows.take(self._slots(hashes))
        # A few keys share a slot with a more frequent key. Fall back to binary search, which is faster on sorted queries.
        misses = np.flatnonzero(row_hashes.take(rows) != hashes)
        misses = misses[np.argsort(hashes[misses])]
        positions = np.searchsorted(sorted_hashes, hashes[misses]) % len(self)
        rows[misses] = np.where(
            sorted_hashes[positions] == hashes[misses],
            sorted_rows[positions],
            len(self),
        )
        if keys.type != pa.int64():
            is_mismatch = pc.not_equal(
                self._keys.take(pa.array(rows, mask=rows == len(self))), keys
            )
            if len(collisions := pc.indices_nonzero(is_mismatch).to_numpy()):
                rows[collisions] = (
                    pc.index_in(keys.take(collisions), self._keys)
                    .fill_null(len(self))
                    .to_numpy()
                )
        return rows
