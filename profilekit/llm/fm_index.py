"""A compressed full-text index (Ferragina and Manzini, 2000) over one shard's texts, with batched queries.

Texts are sequences of positive integers, each terminated by ``SEPARATOR``. The index discards the texts and suffix
array, storing only the Burrows-Wheeler transform in a wavelet tree: 1.5 bits per symbol per alphabet bit.
"""

import numpy as np

SEPARATOR = 0


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    Separators are ranked by position, so comparisons stop at a separator and short texts need few iterations.
    """
    is_separator = symbols == SEPARATOR
    keys = np.where(
        is_separator, np.cumsum(is_separator), symbols.astype(np.int64) + len(symbols)
    )
    ranks = np.empty(len(symbols), np.int64)
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == len(symbols):
            return order
        keys = ranks * (len(symbols) + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        prefix_length *= 2


class WaveletTree:
    """A wavelet tree in wavelet matrix layout: each level's nodes are concatenated into one bit vector.

    Levels run from the least to the most significant bit, and each stably partitions the symbols, zeros first.
    This is a radix sort, so the symbols are fully sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = symbols >> bit & 1 == 1
            blocks = np.packbits(
                np.pad(is_one, (0, 64 - len(symbols) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = np.cumulative_sum(
                np.bitwise_count(blocks), dtype=np.int32, include_initial=True
            )
            self._levels.append(
                (blocks, ones_before, len(symbols) - int(ones_before[-1]))
            )
            symbols = np.concatenate(
                [np.compress(~is_one, symbols), np.compress(is_one, symbols)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller stored symbols plus its own occurrences before the given position."""
        low_bit_masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - 1
        for bit, (blocks, ones_before, n_zeros) in enumerate(self._levels):
            block = positions >> 6
            ones = ones_before.take(block) + np.bitwise_count(
                blocks.take(block) & low_bit_masks.take(positions & 63)
            )
            zeros = positions - ones
            positions = zeros + (symbols >> bit & 1) * (n_zeros + ones - zeros)
        return positions


class FMIndex:
    """Counts the occurrences of a phrase by backward search, one symbol at a time."""

    def __init__(self, symbols: np.ndarray):
        self._size = len(symbols)
        self._largest = symbols.max()
        self._transform = WaveletTree(symbols[build_suffix_array(symbols) - 1])

    def matching_statistics(
        self, symbols: np.ndarray, ends: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest phrase ending at each of ``ends`` with at least ``min_counts`` matches.

        ``symbols`` holds the query texts, encoded in the same way as the indexed texts.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        suffix_ranges = np.repeat([[0], [self._size]], len(ends), axis=1)
        while len(active):
            prev_symbols = symbols[ends[active] - lengths[active]]
            suffix_ranges = self._transform.sorted_rank(prev_symbols, suffix_ranges)
            found = (suffix_ranges[1] - suffix_ranges[0] >= min_counts[active]) & (
                prev_symbols != SEPARATOR
            )
            found &= prev_symbols <= self._largest
            active = active[found]
            suffix_ranges = suffix_ranges.compress(found, axis=1)
            lengths[active] += 1
        return lengths
