"""Exact substring deduplication: remove long repeated word sequences from a corpus using an FM-index per shard.

Querying every shard with every document would take quadratic time, so the corpus is sharded by content:

1. The *anchor* of a window of words is its minimizer, the smallest hash among its n-grams. Identical windows
   have the same anchor. Consecutive windows that share an anchor form a *passage*.
2. A passage with a unique anchor cannot contain a repeat and is not indexed. The remaining passages are
   deduplicated, extracted with their copy counts and sharded by anchor. If an anchor is skewed (it has too many
   distinct passages), its passages are split into individual windows, each sharded by its own hash.
3. Each shard builds an FM-index of its passages and queries it with those same passages. Matching statistics give
   the longest phrase ending at each word that also occurs elsewhere; matches at least a window long are reported.
4. The matched spans are joined back to all copies of the passage, and from there to the documents.

Copies of a passage are identified by their anchor and a second 64-bit hash; the index compares the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from profilekit.llm.fm_index import SEPARATOR, FMIndex
from profilekit.llm.frames import (
    KEY_TYPE,
    SMALL_CHUNK_BYTES,
    select_keyed_texts,
    repartition_keyed_texts,
    materialise_step,
)
from profilekit.llm.text import (
    strings_to_bytes,
    hash_strings,
    hash_windows,
    iter_text_chunks,
    join_word_ranges,
    list_sizes,
    build_list_array,
    locate_words,
    sizes_to_offsets,
    ragged_indices,
    segment_sums,
    split_words,
    bytes_to_strings,
)
from profilekit.operators.distribution import (
    cluster_by,
    salted_left_join,
    hint_sort_merge_join,
)
from profilekit.sources.outputs import scratch_tables

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
MAX_PASSAGES_PER_ANCHOR = 1_000
WORDS_PER_SHARD = 200_000
SPANS_TYPE = "array<struct<start: int, stop: int>>"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _locate_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position, length, anchor and digest of each passage.

    A passage also ends when its anchor n-gram slides out of the window, even if the window contains another
    occurrence of it. This caps a passage at ``ngrams_per_window`` windows and ensures that identical windows of
    periodic text never share a passage.
    """
    ngrams_per_window = max(window - ANCHOR_WORDS, 0) + 1
    for chunk in iter_text_chunks(batches, 4 * SMALL_CHUNK_BYTES):
        word_lists = split_words(chunk["text"])
        words = word_lists.flatten()
        sizes = list_sizes(word_lists)
        row_indices, positions = ragged_indices(np.maximum(sizes - window + 1, 0))
        if not len(row_indices):
            continue
        window_starts = sizes_to_offsets(sizes)[row_indices] + positions
        ngram_hashes = hash_windows(hash_strings(words), window - ngrams_per_window + 1)
        anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts]
        boundaries = np.flatnonzero(
            (positions == 0)
            | (anchors != np.roll(anchors, 1))
            | (anchors == ngram_hashes[window_starts - 1])
        )
        n_words = np.diff(boundaries, append=len(window_starts)) + window - 1
        digests = map(
            xxhash.xxh3_64_intdigest,
            join_word_ranges(
                words, window_starts[boundaries], window_starts[boundaries] + n_words
            ),
        )
        columns = {
            "row_key": chunk["row_key"].take(row_indices[boundaries]),
            "first": positions[boundaries].astype(np.int32),
            "n_words": n_words.astype(np.int32),
            "anchor": anchors[boundaries].view(np.int64),
            "digest": np.fromiter(digests, np.uint64, len(boundaries)).view(np.int64),
        }
        yield pa.record_batch(columns)


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 4 * SMALL_CHUNK_BYTES):
        word_lists = split_words(chunk["text"])
        passages = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        starts = (
            np.repeat(
                sizes_to_offsets(list_sizes(word_lists))[:-1],
                list_sizes(chunk["wanted"]),
            )
            + passages["first"].to_numpy()
        )
        texts = join_word_ranges(
            word_lists.flatten(), starts, starts + passages["n_words"].to_numpy()
        )
        yield passages.drop_columns("first").append_column(
            "text", pa.array(texts, pa.string())
        )


def _find_repeated_spans(shard: pa.Table, window: int) -> pa.Table:
    """Return the maximal repeated ``spans`` of at least ``window`` words for each piece in the shard that has any."""
    word_lists = split_words(shard["text"].combine_chunks())
    sizes = list_sizes(word_lists)
    symbols = np.insert(
        word_lists.flatten().dictionary_encode().indices.to_numpy() + 1,
        np.cumsum(sizes),
        SEPARATOR,
    )
    index = FMIndex(symbols)
    piece_offsets = sizes_to_offsets(sizes + 1)
    # Every piece matches itself in the index; a self-match is only a repeat if the piece has multiple copies.
    min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)

    def find_match_starts(piece_indices: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return stops - index.matching_statistics(
            symbols,
            piece_offsets[piece_indices] + stops - 1,
            min_occurrences[piece_indices],
        )

    # A match covering the whole piece contains all other matches, so its earlier positions can be skipped.
    suffix_starts = find_match_starts(np.arange(len(sizes)), sizes)
    piece_indices, offsets_from_end = ragged_indices(
        np.where(suffix_starts == 0, 1, sizes - window + 1)
    )
    starts = suffix_starts[piece_indices]
    stops = sizes[piece_indices] - offsets_from_end
    needs_search = offsets_from_end > 0
    starts[needs_search] = find_match_starts(
        piece_indices[needs_search], stops[needs_search]
    )
    is_maximal_repeat = (stops - starts >= window) & (
        ~needs_search | (starts != np.roll(starts, 1))
    )
    spans = pa.StructArray.from_arrays(
        [bounds[is_maximal_repeat].astype(np.int32) for bounds in (starts, stops)],
        ["start", "stop"],
    )
    matched_indices, n_spans = np.unique(
        piece_indices[is_maximal_repeat], return_counts=True
    )
    return pa.table(
        {
            "piece": shard["piece"].take(matched_indices),
            "spans": build_list_array(spans, n_spans),
        }
    )


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return every copy of the passages whose anchor occurs more than once."""
    schema = f"row_key {KEY_TYPE}, first int, n_words int, anchor bigint, digest bigint"
    passages = materialise_step(
        repartition_keyed_texts(docs).mapInArrow(
            partial(_locate_passages, window=window), schema
        ),
        "passages",
    )
    repeated_anchors = materialise_step(
        passages.groupBy("anchor").count().filter(col("count") > 1).select("anchor"),
        "anchors",
    )
    candidates = passages.join(
        hint_sort_merge_join(repeated_anchors), "anchor", "left_semi"
    )
    passage_key = struct("anchor", "digest").alias("passage")
    return materialise_step(
        candidates.select(passage_key, "row_key", "first", "n_words"), "copies"
    )


def _split_passages(
    texts: DataFrame, candidates: DataFrame, window: int, max_per_anchor: int
) -> DataFrame:
    """Extract each distinct passage, split it into windows if its anchor is skewed, and add the ``piece`` shard key."""
    location = F.min(struct("row_key", "first", "n_words")).alias("place")
    passages = candidates.groupBy("passage").agg(count("*").alias("copies"), location)
    passages = materialise_step(
        passages.select("passage", "passage.anchor", "copies", "place.*"),
        "distinct-passages",
    )
    skewed_anchors = (
        passages.groupBy("anchor")
        .agg((count("*") > max_per_anchor).alias("crowded"))
        .filter("crowded")
    )
    flagged_passages = salted_left_join(
        passages, skewed_anchors, "anchor", "passage"
    ).fillna(False, "crowded")
    passage_list = collect_list(
        struct("passage", "copies", "crowded", "n_words", "first")
    ).alias("wanted")
    source_texts = texts.join(
        hint_sort_merge_join(flagged_passages.groupBy("row_key").agg(passage_list)),
        "row_key",
    ).select("text", "wanted")
    schema = "passage struct<anchor: bigint, digest: bigint>, copies bigint, crowded boolean, n_words int, text string"
    passage_texts = source_texts.mapInArrow(_extract_passages, schema)

    is_skewed = col("crowded")
    offset = explode(
        sequence(lit(0), when(is_skewed, col("n_words") - window).otherwise(0))
    )
    window_text = array_join(
        F.slice(split("text", " "), col("offset") + 1, window), " "
    )
    pieces = passage_texts.withColumn("offset", offset).withColumn(
        "text", when(is_skewed, window_text).otherwise(col("text"))
    )
    window_key = struct(
        xxhash64("text").alias("anchor"),
        xxhash64("passage.anchor", "text").alias("digest"),
    )
    piece_columns = {
        "piece": when(is_skewed, window_key).otherwise(col("passage")),
        "n_words": when(is_skewed, window).otherwise(col("n_words")),
    }
    return materialise_step(pieces.withColumns(piece_columns), "pieces")


def _find_repeats_by_shard(
    pieces: DataFrame, window: int, words_per_shard: int
) -> DataFrame:
    """Return each ``passage`` with its repeated ``spans``, computed from the matching statistics of its pieces."""
    n_shards = (pieces.agg(F.sum("n_words")).first()[0] or 0) // words_per_shard + 1
    distinct_windows = (
        pieces.filter("crowded")
        .groupBy("piece", "text")
        .agg(F.sum("copies").alias("copies"))
    )
    distinct_pieces = (
        pieces.filter(~col("crowded"))
        .select(*distinct_windows.columns)
        .union(distinct_windows)
    )
    shards = cluster_by(
        distinct_pieces.withColumn(
            "shard", pmod(xxhash64("piece.anchor"), lit(n_shards))
        ),
        "shard",
    )
    schema = f"piece struct<anchor: bigint, digest: bigint>, spans {SPANS_TYPE}"
    piece_spans = shards.groupBy("shard").applyInArrow(
        lambda shard: _find_repeated_spans(shard, window), schema
    )
    pieces_with_spans = salted_left_join(
        pieces.select("piece", "passage", "offset"), piece_spans, "piece", "passage"
    )
    return _aggregate_spans(pieces_with_spans, "passage", "offset")


def _aggregate_spans(df: DataFrame, key_col: str, offset_col: str) -> DataFrame:
    """Shift ``spans`` by their row's offset and collect the distinct spans per key (at most one per window)."""
    exploded = df.select(key_col, offset_col, inline("spans"))
    shifted_span = struct(
        *((col(bound) + col(offset_col)).alias(bound) for bound in ("start", "stop"))
    )
    return exploded.groupBy(key_col).agg(collect_set(shifted_span).alias("spans"))


def _mask_to_spans(mask: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Convert a flattened word mask to maximal spans of true values per text, given each text's word count."""
    offsets = sizes_to_offsets(sizes)
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    stops = np.flatnonzero(mask & ~continues_span[1:]) + 1
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    bounds = [
        (positions - offsets[row_indices]).astype(np.int32)
        for positions in (starts, stops)
    ]
    return build_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "stop"]),
        np.bincount(row_indices, minlength=len(sizes)),
    )


def _remove_words(
    texts: pa.Array,
    sizes: np.ndarray,
    word_byte_offsets: np.ndarray,
    keep_mask: np.ndarray,
) -> pa.Array:
    """Remove the words where ``keep_mask`` is false and their trailing whitespace, leaving the rest unchanged."""
    data, offsets = strings_to_bytes(texts)
    first_word_indices = sizes_to_offsets(sizes)[:-1]
    # Each text's leading whitespace is an extra segment that is always kept.
    starts = np.insert(
        np.repeat(offsets[:-1], sizes) + word_byte_offsets,
        first_word_indices,
        offsets[:-1],
    )
    segment_mask = np.insert(keep_mask, first_word_indices, True)
    lengths = np.diff(starts, append=len(data))
    return bytes_to_strings(
        data[np.repeat(segment_mask, lengths)],
        sizes_to_offsets(segment_sums(lengths * segment_mask, sizes + 1)),
    )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], keep_layout: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 4 * SMALL_CHUNK_BYTES):
        (word_lists, word_byte_offsets), spans = (
            locate_words(chunk["text"]),
            chunk["spans"].flatten(),
        )
        words, sizes = word_lists.flatten(), list_sizes(word_lists)
        doc_offsets = sizes_to_offsets(sizes)[
            pc.list_parent_indices(chunk["spans"]).to_numpy()
        ]
        start_counts, stop_counts = (
            np.bincount(doc_offsets + bounds.to_numpy(), minlength=len(words) + 1)
            for bounds in spans.flatten()
        )
        keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
        n_kept = segment_sums(keep_mask, sizes, np.int64)
        if keep_layout:
            text = _remove_words(chunk["text"], sizes, word_byte_offsets, keep_mask)
        else:
            text = pc.binary_join(
                build_list_array(words.filter(keep_mask), n_kept), " "
            )
        counts = {
            "doc_id": chunk["doc_id"],
            "n_words": sizes,
            "n_removed": sizes - n_kept,
        }
        yield pa.record_batch(
            counts | {"text": text, "removed": _mask_to_spans(~keep_mask, sizes)}
        )


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    *,
    keep_layout: bool = False,
    words_per_shard: int = WORDS_PER_SHARD,
    max_passages_per_anchor: int = MAX_PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined
    by single spaces) and ``removed`` (sorted, zero-based ``[start, stop)`` word spans). All occurrences are removed,
    including the first, and repeats within a document count. With ``keep_layout``, each remaining word retains its
    trailing whitespace, so line breaks and indentation are preserved and a text without repeats is unchanged.
    ``words_per_shard`` and ``max_passages_per_anchor`` only tune sharding and never affect the result.

    Null texts have no words, texts shorter than a window lose no words, and long texts are not truncated. Rows
    with null or duplicate ids are preserved; duplicate rows count as copies of each other. Other columns are
    ignored. Empty input produces empty output.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = select_keyed_texts(docs)
    with scratch_tables() as retain:
        candidates = _find_candidate_passages(docs, window_words)
        pieces = _split_passages(
            texts, candidates, window_words, max_passages_per_anchor
        )
        repeats = salted_left_join(
            candidates,
            _find_repeats_by_shard(pieces, window_words, words_per_shard),
            "passage",
            "row_key",
        )
        spans = retain(
            materialise_step(
                _aggregate_spans(repeats, "row_key", "first"), "repeated-spans"
            )
        )
    texts_with_spans = texts.join(
        hint_sort_merge_join(spans), "row_key", "left"
    ).select("row_key.doc_id", "text", "spans")
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, text string, removed {SPANS_TYPE}"
    return texts_with_spans.mapInArrow(
        partial(_remove_spans, keep_layout=keep_layout), schema
    )
