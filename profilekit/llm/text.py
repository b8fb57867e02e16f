"""Vectorised word splitting and hashing on the buffers of Arrow string arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 3 << 20
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment, given the segment sizes."""
    segment_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - sizes_to_offsets(sizes)[segment_indices],
    )


def segment_sums(
    values: np.ndarray, sizes: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum consecutive segments of ``values`` along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(sizes), *values.shape[1:]), dtype or values.dtype)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each list."""
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)


def build_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` into consecutive segments of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``strings_to_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def strings_to_padded_bytes(
    strings: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``strings_to_bytes``, but add ``prefix`` and ``suffix`` to each string."""
    padded = pc.binary_join_element_wise(prefix, strings.cast(pa.binary()), suffix, b"")
    return strings_to_bytes(padded.view(pa.string()))


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group whole texts into chunks of at most ``max_bytes``, excluding each chunk's first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    boundaries = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1))
    return [
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(texts)])
    ]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column to bound downstream memory use."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def classify_bytes(data: np.ndarray, classify_char: Callable[[str], int]) -> np.ndarray:
    """Label each UTF-8 byte with its character's class. ``classify_char`` is called once per distinct character."""
    ascii_classes = bytes(classify_char(chr(code_point)) for code_point in range(128))
    classes = np.frombuffer(
        bytearray(data).translate(ascii_classes.ljust(256)), np.uint8
    )
    non_ascii_indices = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    non_ascii_classes = np.array(
        [classify_char(chr(code_point)) for code_point in unique_code_points], np.uint8
    )[inverse]
    classes[non_ascii_indices] = non_ascii_classes[
        np.cumsum(is_character_start(data[non_ascii_indices])) - 1
    ]
    return classes


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a character."""
    return data & 0xC0 != 0x80


def locate_words(
    texts: pa.Array, in_word: Callable[[str], bool] | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Return the list of words in each text and the byte offset of each word within its text.

    A word is a run of characters for which ``in_word`` is true. By default, that is every character except ASCII
    whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
    """
    data, offsets = strings_to_padded_bytes(texts, b"", b" ")
    is_word_byte = (
        classify_bytes(data, in_word).view(bool)
        if in_word
        else (data != 32) & ((data < 9) | (data > 13))
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    sizes = np.diff(np.searchsorted(starts, offsets))
    word_lists = build_list_array(
        bytes_to_strings(data[is_word_byte], sizes_to_offsets(stops - starts)), sizes
    )
    return word_lists, starts - np.repeat(offsets[:-1], sizes)


def split_words(
    texts: pa.Array, in_word: Callable[[str], bool] | None = None
) -> pa.Array:
    """Split each text into a list of words, as defined by ``locate_words``."""
    return locate_words(texts, in_word)[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_1
    values ^= values >> 27
    values *= MIX_2
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end of the data."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each string."""
    data, offsets = strings_to_bytes(strings)
    blocks = uint64_windows(data)
    lengths = np.diff(offsets)
    hashes = (
        blocks[offsets[:-1]] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64) * GOLDEN
    long_indices = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_indices] - 1) // 8
    parents, positions = ragged_indices(n_tail_blocks)
    block_offsets = 8 * (positions + 1)
    tail_blocks = (
        blocks[offsets[long_indices][parents] + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[long_indices][parents] - block_offsets, 8)]
    )
    hashes[long_indices] += segment_sums(
        mix64(tail_blocks + block_offsets.view(np.uint64) * GOLDEN), n_tail_blocks
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position, zero-padding past the end."""
    padded = np.append(hashes, np.zeros(width, np.uint64))
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN
        combined += padded[step : step + len(hashes)]
    return mix64(combined)


def shingle_ranges(
    sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and exclusive stop word index of each shingle, and the number of shingles per text.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    counts = np.maximum(sizes - width + 1, sizes > 0)
    text_indices, positions = ragged_indices(counts)
    starts = sizes_to_offsets(sizes)[text_indices] + positions
    return starts, starts + np.minimum(sizes, width)[text_indices], counts


def join_word_ranges(
    words: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    """Join the words in each ``[start, stop)`` range with single spaces."""
    data, offsets = strings_to_padded_bytes(words, b"", b" ")
    joined = data.tobytes()
    return (
        joined[start:stop]
        for start, stop in zip(offsets[starts].tolist(), (offsets[stops] - 1).tolist())
    )
