"""Near-duplicate detection using 64-bit SimHash and a meet-in-the-middle search over Hamming balls.

Two fingerprints are within distance ``r`` only if their Hamming balls of half that radius intersect. Each distinct
fingerprint is exploded into the points of its ball, rows are shuffled by point, and colliding fingerprints are
verified. Fingerprints are deduplicated first, which bounds the number of rows per point by the size of a ball.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    size,
    struct,
    transform,
)

from profilekit.llm.components import connected_components
from profilekit.llm.frames import (
    map_texts,
    row_key,
    repartition_keyed_texts,
    materialise_step,
)
from profilekit.llm.text import (
    join_word_ranges,
    list_sizes,
    segment_sums,
    shingle_ranges,
    split_words,
)
from profilekit.operators.distribution import (
    cluster_by,
    salted_left_join,
    hint_sort_merge_join,
)

HASH_SEED = 42


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    starts, stops, counts = shingle_ranges(list_sizes(words), shingle_words)
    shingles = join_word_ranges(words.flatten(), starts, stops)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = segment_sums(hashes >> bit & 1, counts).view(np.int64)
        fingerprints |= (2 * votes > counts).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a bigint SimHash from the bits set in more than half of a text's XXH64 shingle hashes.

    ASCII letters are lowercased, and duplicate shingles count each time. A text shorter than ``shingle_words``
    forms a single shingle. Null texts and texts without words return 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def _hamming_ball_masks(radius: int) -> np.ndarray:
    bit_combinations = (
        bits for n_bits in range(radius + 1) for bits in combinations(range(64), n_bits)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def find_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return verified edges (``a``, ``b``) that transitively connect all fingerprints within ``max_distance``.

    At each point, only the nearest fingerprint is paired with the others. This preserves connectivity: any two
    fingerprints within ``max_distance`` share a point at most ``max_distance // 2`` from one of them. The
    nearest fingerprint is no farther from that point, so it is within ``max_distance`` of both.
    """
    exploded = cluster_by(distinct_fingerprints, "fingerprint").withColumn(
        "mask", explode(lit(_hamming_ball_masks((max_distance + 1) // 2)))
    )
    ball_points = exploded.select(
        col("fingerprint").bitwiseXOR(col("mask")).alias("point"), "mask"
    )
    buckets = (
        cluster_by(ball_points, "point")
        .groupBy("point")
        .agg(collect_list("mask").alias("masks"))
    )
    nearest = array_min(
        transform("masks", lambda mask: struct(bit_count(mask), mask.alias("mask")))
    )["mask"]
    collisions = buckets.filter(size("masks") > 1).select(
        "point", nearest.alias("a"), "masks"
    )
    pairs = collisions.withColumn("b", explode("masks"))
    a, b = (col(endpoint).bitwiseXOR(col("point")) for endpoint in "ab")
    candidates = pairs.select(
        least(a, b).alias("a"), greatest(a, b).alias("b")
    ).distinct()
    return candidates.filter(
        bit_count(col("a").bitwiseXOR(col("b"))).between(1, max_distance)
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``fingerprint`` and a lookup from fingerprint to its group's canonical row key, ``first``."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive, and max_distance not negative"
        )
    hashed = repartition_keyed_texts(docs).select(
        "row_key", simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialise_step(hashed, "simhashes")
    nulls_last_key = struct(isnull("row_key.doc_id").alias("unnamed"), "row_key")
    distinct = materialise_step(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("own")),
        "distinct-simhashes",
    )

    roots = connected_components(
        find_fingerprint_edges(distinct.select("fingerprint"), max_distance)
    )
    linked = materialise_step(
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint"),
        "linked",
    )
    canonical_by_root = linked.groupBy("root").agg(F.min("own").alias("first"))
    canonical_lookup = salted_left_join(
        linked.select("fingerprint", "root"), canonical_by_root, "root", "fingerprint"
    )
    canonical_key = coalesce("first", "own")["row_key"].alias("first")
    return fingerprints, distinct.join(canonical_lookup, "fingerprint", "left").select(
        "fingerprint", canonical_key
    )


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Each Hamming ball has 65 points up to distance 2, and 2,081 up to 4.

    Null and empty texts have fingerprint 0 and are linked as usual. A tied vote yields a 0 bit. Long texts are
    not truncated. Duplicate rows and ids are preserved. A null ``doc_id`` is linked as usual, but becomes the
    ``component_id`` only if the group has no other id. Other columns are ignored. Empty input produces empty output.
    """
    fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    grouped = salted_left_join(fingerprints, groups, "fingerprint", "row_key")
    return grouped.select(
        "row_key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, with all its columns.

    Ties on ``doc_id`` are broken by a hash of the text. If both match, an arbitrary row is kept.
    """
    _, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = groups.select(col("first").alias("row_key")).distinct()
    keyed_docs = docs.select(row_key(docs).alias("row_key"), struct("*").alias("row"))
    return (
        keyed_docs.join(hint_sort_merge_join(canonical_keys), "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )
