"""Count keys (words, pre-tokens, byte sequences) across a corpus and sum their values per document.

Keys follow Zipf's law, so a plain join of documents to a key table would shuffle the whole corpus with heavy
skew. Instead, the most frequent keys are joined map-side against a size-limited broadcast. Only the remaining
keys are shuffled, as per-document frequencies, and each of them is rare by construction.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    sequence,
    xxhash64,
)

from profilekit.llm.frames import SMALL_CHUNK_BYTES, broadcast_model, select_keyed_texts
from profilekit.llm.key_table import KeyTable
from profilekit.llm.text import (
    strings_to_bytes,
    iter_text_chunks,
    list_sizes,
    segment_sums,
)
from profilekit.operators.distribution import hint_sort_merge_join

KeyExtractor = Callable[[pa.Array], pa.Array]

MAX_HELD_BYTES = 24 << 20
MAX_BROADCAST_BYTES = 16 << 20
BANDS_PER_OCTAVE = 4


def _count_keys(keys: pa.Array) -> pa.Array:
    """Count each distinct key. Integer keys are counted by sorting, which is several times faster than hashing."""
    if keys.type != pa.int64():
        return pc.value_counts(keys)
    return pa.StructArray.from_arrays(
        np.unique(keys.to_numpy(), return_counts=True), ["values", "counts"]
    )


def _merge_counts(counts: Sequence[pa.Array]) -> pa.RecordBatch:
    combined = pa.concat_arrays(counts)
    keys = combined.field("values").dictionary_encode()
    totals = np.bincount(keys.indices.to_numpy(), combined.field("counts").to_numpy())
    return pa.record_batch(
        {"key": keys.dictionary, "occurrences": totals.astype(np.int64)}
    )


def partial_counts(
    texts: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Return ``key`` and ``occurrences``, pre-aggregated within tasks. ``extract_keys`` lists each text's keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_text_chunks(batches):
            buffer.append(_count_keys(extract_keys(chunk["text"]).flatten()))
            if sum(counts.nbytes for counts in buffer) > MAX_HELD_BYTES:
                yield _merge_counts(buffer)
                buffer = []
        if buffer:
            yield _merge_counts(buffer)

    return texts.select("text").mapInArrow(
        count_partition, f"key {key_type}, occurrences bigint"
    )


def training_counts(
    docs: DataFrame, training_filter: Column, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count each ``key`` in all documents (``occurrences``) and in those matching ``training_filter`` (``learned``)."""
    is_training = training_filter.eqNullSafe(True)
    splits = (
        select_keyed_texts(docs.filter(condition))
        for condition in (is_training, ~is_training)
    )
    training, held_out = (
        partial_counts(texts, extract_keys, key_type) for texts in splits
    )
    combined = training.withColumn("learned", col("occurrences")).union(
        held_out.withColumn("learned", lit(0))
    )
    return combined.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "learned"))
    )


def split_by_frequency(
    table: DataFrame, value_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialised table into the most frequent keys that fit in a broadcast with their values, and the rest."""
    bucket = floor(BANDS_PER_OCTAVE * log2("occurrences"))
    key_bytes = (
        octet_length("key") + 4 if dict(table.dtypes)["key"] == "string" else lit(8)
    )
    # Counts are below 2^63, so this collects at most 252 frequency buckets.
    bucket_sizes = (
        table.groupBy(bucket).agg(F.sum(key_bytes + 8 * len(value_cols))).collect()
    )
    remaining_bytes = MAX_BROADCAST_BYTES
    max_rare_bucket = -1
    for bucket_id, size in sorted(bucket_sizes, reverse=True):
        remaining_bytes -= size
        if remaining_bytes < 0:
            max_rare_bucket = bucket_id
            break
    return table.filter(bucket > max_rare_bucket), table.filter(
        bucket <= max_rare_bucket
    )


def _join_frequent_keys(
    chunk: pa.RecordBatch, extract_keys: KeyExtractor, frequent_keys: KeyTable
) -> Iterator[pa.RecordBatch]:
    """Yield a summary row per document with its sums over frequent keys, then a row per document and unmatched key."""
    key_lists = extract_keys(chunk["text"])
    keys = key_lists.flatten()
    sizes = list_sizes(key_lists)
    lookup_indices = frequent_keys.rows_of(keys)
    sums = {
        name: segment_sums(values.take(lookup_indices), sizes)
        for name, values in frequent_keys.values.items()
    }
    sums = {
        "copies": np.ones_like(sizes),
        "n_bytes": np.diff(strings_to_bytes(chunk["text"])[1]),
        "n_keys": sizes,
        **sums,
    }
    null_key_columns = {
        "key": pa.nulls(len(chunk), keys.type),
        "frequency": np.zeros_like(sizes),
    }
    yield pa.record_batch({"row_key": chunk["row_key"], **null_key_columns, **sums})

    unmatched_indices = np.flatnonzero(lookup_indices == len(frequent_keys))
    if len(unmatched_indices):
        rare_keys = keys.take(unmatched_indices).dictionary_encode()
        doc_indices = np.searchsorted(np.cumsum(sizes), unmatched_indices, side="right")
        pairs, frequency = np.unique(
            doc_indices * len(rare_keys.dictionary) + rare_keys.indices.to_numpy(),
            return_counts=True,
        )
        doc_indices, key_indices = np.divmod(pairs, len(rare_keys.dictionary))
        columns = {
            "row_key": chunk["row_key"].take(doc_indices),
            "key": rare_keys.dictionary.take(key_indices),
            "frequency": frequency,
        }
        yield pa.record_batch(
            columns | {name: np.zeros(len(pairs), sums[name].dtype) for name in sums}
        )


def partial_sums(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    value_cols: Sequence[str],
) -> DataFrame:
    """Join each text's keys to a materialised table of ``key``, ``occurrences`` and numeric ``value_cols``.

    ``sum_per_document`` aggregates the result into ``n_bytes``, ``n_keys`` and the sum of each value column over
    all keys of a text, including repeats. Keys missing from the table contribute 0.
    """
    frequent_keys, rare_keys = split_by_frequency(table, value_cols)
    frequent_table = frequent_keys.select("key", "occurrences", *value_cols).toArrow()
    broadcast_lookup = broadcast_model(
        texts.sparkSession, KeyTable(frequent_table, value_cols)
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, SMALL_CHUNK_BYTES):
            yield from _join_frequent_keys(chunk, extract_keys, broadcast_lookup.value)

    types = dict(table.dtypes + texts.dtypes)
    columns = [
        "row_key",
        "key",
        "frequency",
        "copies",
        "n_bytes",
        "n_keys",
        *value_cols,
    ]
    partials = texts.mapInArrow(
        join_partition,
        ", ".join(f"{name} {types.get(name, 'bigint')}" for name in columns),
    )
    # Salt the summary rows' null keys so they don't all shuffle to one task. Any key is safe, as their frequency is 0.
    salted_key = coalesce(partials["key"], xxhash64("row_key").cast(types["key"]))
    joined = partials.withColumn("key", salted_key).join(
        hint_sort_merge_join(rare_keys.select("key", *value_cols)), "key", "left"
    )
    sums = [
        (
            partials[name] + partials["frequency"] * coalesce(rare_keys[name], lit(0))
        ).alias(name)
        for name in value_cols
    ]
    return joined.select("row_key", "copies", "n_bytes", "n_keys", *sums)


def sum_per_document(partials: DataFrame) -> DataFrame:
    """Aggregate partial sums into one row per original document row, with its ``doc_id``."""
    value_cols = [
        name for name in partials.columns if name not in ("row_key", "copies")
    ]
    totals = partials.groupBy("row_key").agg(
        *(F.sum(name).alias(name) for name in ("copies", *value_cols))
    )
    per_copy_sums = [
        (col(name) / col("copies")).cast(totals.schema[name].dataType).alias(name)
        for name in value_cols
    ]
    exploded = totals.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded.select("row_key.doc_id", *per_copy_sums)
