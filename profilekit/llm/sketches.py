"""Scaled document sketches (FracMinHash), which keep all shingle hashes below a fixed fraction of the hash range.

A fixed-size sketch samples a smaller fraction of a longer text, so the sketches of a page and the book containing
it barely overlap. A scaled sketch samples the same shingles from both. Containment can therefore be estimated
between texts of any size, and the sketch of a union is the union of the sketches.

If a text is so short that no hash falls below the threshold, it falls back to keeping all hashes, negated to mark
them. Two such texts are compared exactly. Fallback hashes are dropped as soon as a merge includes a sampled hash.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from profilekit.llm.frames import map_texts, text_or_empty
from profilekit.llm.text import (
    hash_strings,
    hash_windows,
    list_sizes,
    build_list_array,
    segment_sums,
    shingle_ranges,
    split_words,
)
from profilekit.operators.distribution import repartition_if_small

SHINGLE_WORDS = 5
SCALE = 8


def _compute_sketches(texts: pa.Array, shingle_words: int, scale: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    word_counts = list_sizes(words)
    starts, _, shingle_counts = shingle_ranges(word_counts, shingle_words)
    row_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    # Zero-pad between texts so that a short text's only shingle does not extend into the next text.
    padded = np.insert(
        hash_strings(words.flatten()),
        np.repeat(np.cumsum(word_counts), shingle_words),
        0,
    )
    hashes = (
        hash_windows(padded, shingle_words)[starts + row_indices * shingle_words] >> 1
    ).view(np.int64)

    is_sampled = hashes <= np.iinfo(np.int64).max // scale
    is_fallback = np.repeat(
        segment_sums(is_sampled, shingle_counts, np.int64) == 0, shingle_counts
    )
    row_indices = np.append(row_indices[is_sampled], row_indices[is_fallback])
    hashes = np.append(hashes[is_sampled], -hashes[is_fallback])
    order = np.lexsort([hashes, row_indices])
    row_indices = row_indices[order]
    hashes = hashes[order]
    is_new = (np.diff(row_indices, prepend=-1) != 0) | (hashes != np.roll(hashes, 1))
    return build_list_array(
        hashes[is_new], np.bincount(row_indices[is_new], minlength=len(texts))
    )


def sketch(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return sorted, distinct shingle hashes sampled at a rate of ``1 / scale``, after ASCII lowercasing.

    A text shorter than ``shingle_words`` forms a single shingle. Null texts and texts without words have no hashes.
    """
    if shingle_words < 1 or scale < 1:
        raise ValueError("shingle_words and scale must be positive")
    return map_texts(
        text,
        partial(_compute_sketches, shingle_words=shingle_words, scale=scale),
        "array<bigint>",
    )


def merge(left: Column, right: Column) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    union = sort_array(array_union(left, right))
    sampled = F.filter(union, lambda value: value >= 0)
    return when(size(sampled) > 0, sampled).otherwise(union)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is too short to estimate."""
    estimate = size(array_intersect(query, reference)) / size(query)
    return when(query == reference, 1.0).when(get(query, 0) >= 0, estimate)


def _tokenize_lowercase(text: Column | str) -> Column:
    lowercased = translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(r"[^\x20\x09-\x0D]+"), 0)


def short_text_containment(
    query: Column | str, reference: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the exact fraction of ``query`` shingles in ``reference`` from raw text; null if ``query`` has no words.

    Use this when ``containment`` is null. ``reference`` is scanned once per shingle, so ``query`` should be short.
    """

    def join_and_pad(words: Column) -> Column:
        return concat(lit(" "), array_join(words, " "), lit(" "))

    def compute_containment(pair: Column) -> Column:
        starts = sequence(lit(1), greatest(size(pair.part) - shingle_words + 1, lit(1)))
        shingles = array_distinct(
            transform(
                starts, lambda pos: join_and_pad(F.slice(pair.part, pos, shingle_words))
            )
        )
        matches = F.filter(shingles, lambda shingle: pair.whole.contains(shingle))
        return when(size(pair.part) > 0, size(matches) / size(shingles))

    # Bind the texts to a lambda argument so that each is tokenized once rather than once per shingle.
    tokenized = struct(
        _tokenize_lowercase(query).alias("part"),
        join_and_pad(_tokenize_lowercase(reference)).alias("whole"),
    )
    return transform(array(tokenized), compute_containment)[0]


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate shingle Jaccard similarity from two sketches, returning 1 if neither text has words."""
    union_size = size(array_union(left, right))
    return coalesce(try_divide(size(left) + size(right), union_size) - 1, lit(1.0))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Return ``doc_id`` and ``sketch`` for each row.

    Texts are not truncated, so sketch size grows with text length. Null and empty texts have empty sketches.
    Duplicate rows and rows with null or duplicate ids are preserved. Other columns are ignored. Empty input
    produces empty output.
    """
    return repartition_if_small(docs, "doc_id").select(
        "doc_id", sketch("text", shingle_words, scale).alias("sketch")
    )


def merge_sketches_by(sketches: DataFrame, group_col: str) -> DataFrame:
    """Merge sketches per group, returning one row per ``hash`` since a large source's sketch won't fit in an array."""
    return (
        sketches.select(group_col, explode("sketch").alias("hash"))
        .filter(col("hash") >= 0)
        .distinct()
    )
