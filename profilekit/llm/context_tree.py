"""Language model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. For each decision, every context of up to ``depth`` preceding
bytes mixes its Krichevsky-Trofimov estimate with the mixture of its longer contexts, weighted by their likelihoods
on the training data. Both depend only on counts, not on text order, so the tree is exact for the whole corpus and
can be computed from a table of *grams*: byte n-grams consisting of a target byte and its full context.

A gram is packed into an integer, with the oldest context byte in the lowest position and the target in the highest.

The tree is weighted bottom-up, in tiers of three levels. A subtree within a tier has at most 256 ** 3 grams,
which bounds the work per task regardless of tree depth and corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    log2,
    pmod,
    shiftright,
    xxhash64,
)

from profilekit.llm.frames import repartition_keyed_texts, materialise_step
from profilekit.llm.tallies import (
    KeyExtractor,
    partial_sums,
    sum_per_document,
    training_counts,
)
from profilekit.llm.text import (
    LOW_BYTE_MASKS,
    uint64_windows,
    strings_to_padded_bytes,
    build_list_array,
)
from profilekit.operators.distribution import cluster_by, hint_sort_merge_join
from profilekit.sources.outputs import scratch_tables

# This byte never occurs in UTF-8. It pads the initial context and is predicted once as the end-of-text marker.
BOUNDARY_BYTE = b"\xff"
DEPTH, MAX_DEPTH = 5, 6
# Contexts shorter than this form the top of the tree, which has at most 256 ** 2 grams and is weighted on the driver.
TRUNK_DEPTH = 2
DEPTHS_PER_TIER = 3
GRAMS_PER_TASK = 100_000
COUNTS = ("occurrences", "learned")
BY_DECISION = ("own", "passed", "shares")
TIER_SCHEMA = "key bigint, occurrences bigint, learned bigint, own array<double>, passed array<double>, shares array<double>"
LOG_2 = math.log(2)


def byte_grams(texts: pa.Array, depth: int) -> pa.Array:
    """Return a list of grams for each text: one per byte, plus one for the end-of-text marker."""
    data, offsets = strings_to_padded_bytes(texts, BOUNDARY_BYTE * depth, BOUNDARY_BYTE)
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
    grams = uint64_windows(data)[:-1][within_text]
    grams &= LOW_BYTE_MASKS[depth + 1]
    return build_list_array(grams.view(np.int64), np.diff(offsets) - depth)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[
        np.searchsorted(distinct, values)
    ]


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a binary sequence with the given counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _weight_contexts(
    grams: np.ndarray,
    counts: np.ndarray,
    depth: int,
    min_depth: int,
    child_shares: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Mix the contexts bottom-up from ``depth`` to ``min_depth``, for each of a gram's eight binary decisions.

    Yields ``own``, ``passed`` and ``shares``. A decision has probability ``own + passed * p``, where ``p`` is its
    probability under contexts longer than ``depth``. The shares of a node's grams sum to its weighted log probability.
    ``child_shares`` holds the shares of the longer contexts, indexed by gram and decision, or is None at the leaves.
    """
    symbols, contexts = np.divmod(grams, 1 << 8 * depth)
    for decision in range(8):
        bit_prefixes = (symbols | 256) >> 8 - decision
        bits = symbols >> 7 - decision & 1
        own = 0.0
        passed = 1.0
        shares = None if child_shares is None else child_shares[:, decision]
        for dropped_bytes in range(depth - min_depth + 1):
            _, nodes = np.unique(
                contexts >> 8 * dropped_bytes << 8 | bit_prefixes, return_inverse=True
            )
            total = np.bincount(nodes, counts)
            ones = np.bincount(nodes, counts * bits)
            kt_log_prob = _kt_log_probability(total - ones, ones)
            if shares is None:
                weighted_log_prob = kt_log_prob
                kt_weight = np.ones(len(grams))
            else:
                weighted_log_prob = (
                    np.logaddexp(kt_log_prob, np.bincount(nodes, shares)) - LOG_2
                )
                kt_weight = np.exp(kt_log_prob - LOG_2 - weighted_log_prob)[nodes]
            bit_prob = (np.where(bits, ones[nodes], (total - ones)[nodes]) + 0.5) / (
                total[nodes] + 1
            )
            own = kt_weight * bit_prob + (1 - kt_weight) * own
            passed = (1 - kt_weight) * passed
            shares = (weighted_log_prob / np.bincount(nodes))[nodes]
        yield own, passed, shares


def _stack_decisions(columns: tuple[np.ndarray, ...]) -> pa.Array:
    return build_list_array(
        np.stack(columns, axis=1).ravel(), np.full(len(columns[0]), 8)
    )


def _weight_subtrees(grams: pa.Table, depth: int, min_depth: int) -> pa.Table:
    """Apply ``_weight_contexts`` to complete subtrees. Non-leaf grams carry the ``shares`` of their longer contexts."""
    child_shares = None
    if "shares" in grams.column_names:
        child_shares = (
            grams["shares"].combine_chunks().flatten().to_numpy().reshape(-1, 8)
        )
    weighted = zip(
        *_weight_contexts(
            grams["key"].to_numpy(),
            grams["learned"].to_numpy(),
            depth,
            min_depth,
            child_shares,
        )
    )
    passthrough_cols = {name: grams[name] for name in ("key", *COUNTS)}
    return pa.table(
        passthrough_cols | dict(zip(BY_DECISION, map(_stack_decisions, weighted)))
    )


def _weight_tier(grams: DataFrame, depth: int, min_depth: int) -> DataFrame:
    """Weight a tier's subtrees in parallel. Contexts in a subtree share their last ``min_depth`` bytes."""
    subtree_key = shiftright("key", 8 * (depth - min_depth)) % (1 << 8 * min_depth)
    bucketed = grams.withColumn(
        "bucket", pmod(xxhash64(subtree_key), lit(grams.count() // GRAMS_PER_TASK + 1))
    )
    buckets = cluster_by(bucketed, "bucket").groupBy("bucket")
    return materialise_step(
        buckets.applyInArrow(
            lambda table: _weight_subtrees(table, depth, min_depth), TIER_SCHEMA
        ),
        "tier",
    )


def _compute_context_mixtures(grams: DataFrame, depth: int) -> DataFrame:
    """Compute ``own`` and ``passed`` for each gram, combined over all its contexts from ``depth`` to the root."""
    if depth < TRUNK_DEPTH:
        return grams.sparkSession.createDataFrame(
            _weight_subtrees(grams.toArrow(), depth, 0)
        )
    min_depth = max(depth - DEPTHS_PER_TIER + 1, TRUNK_DEPTH)
    tier = _weight_tier(grams, depth, min_depth).withColumn(
        "short", shiftright("key", 8 * (depth - min_depth + 1))
    )
    shares = array(*(F.sum(col("shares")[n]) for n in range(8))).alias("shares")
    parent_grams = tier.groupBy(col("short").alias("key")).agg(
        *(F.sum(name).alias(name) for name in COUNTS), shares
    )

    parents = _compute_context_mixtures(parent_grams, min_depth - 1).selectExpr(
        "key AS short", "own AS given", "passed AS open"
    )
    joined = tier.join(
        (
            broadcast(parents)
            if min_depth == TRUNK_DEPTH
            else hint_sort_merge_join(parents)
        ),
        "short",
    )
    own = array(*(col("given")[n] + col("open")[n] * col("own")[n] for n in range(8)))
    passed = array(*(col("open")[n] * col("passed")[n] for n in range(8)))
    return joined.select("key", "occurrences", own.alias("own"), passed.alias("passed"))


def gram_code_lengths(
    docs: DataFrame, train_filter: Column, extract_grams: KeyExtractor, depth: int
) -> DataFrame:
    """Materialise a table of each gram (``key``) in the documents, its ``occurrences`` and its code length in ``bits``."""
    if not TRUNK_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {TRUNK_DEPTH} to {MAX_DEPTH}")
    with scratch_tables() as keep:
        counts = materialise_step(
            training_counts(docs, train_filter, extract_grams, "bigint"), "gram-counts"
        )
        bits = -sum(log2(col("own")[n]) for n in range(8))
        code_lengths = _compute_context_mixtures(counts, depth).select(
            "key", "occurrences", bits.alias("bits")
        )
        return keep(materialise_step(code_lengths, "gram-code-lengths"))


def compute_code_lengths(
    docs: DataFrame, train_filter: Column, depth: int = DEPTH
) -> DataFrame:
    """Return ``doc_id``, ``bits`` and ``bits_per_byte`` per row, using a tree trained on rows matching ``train_filter``.

    The end-of-text marker counts as one extra byte, and is the only byte of a null or empty text. Long texts are
    not truncated. Rows with null or duplicate ids are preserved, and training rows are not deduplicated.
    With no training rows, every byte costs 8 bits. Other columns are ignored; empty input gives empty output.
    """
    extract_grams = partial(byte_grams, depth=depth)
    code_lengths = gram_code_lengths(docs, train_filter, extract_grams, depth)
    sums = sum_per_document(
        partial_sums(
            repartition_keyed_texts(docs), extract_grams, code_lengths, ["bits"]
        )
    )
    return sums.select(
        "doc_id", "bits", (col("bits") / col("n_keys")).alias("bits_per_byte")
    )
