"""Toxicity scoring with logistic regression trained by FTRL-proximal (McMahan et al., 2013).

Features are hashed word n-grams and skip-grams. Word stems are included too, so the model generalises across
inflections of an insult. Features are binary and are not normalised by text length, so a single insult in a long
text is not diluted. A long text gets the maximum score of its passages; otherwise, weak signals across a long,
non-toxic document would accumulate into a false positive.

Each feature has its own learning rate, and L1 regularisation keeps most weights at exactly 0. During training,
features are scaled using their log-count ratio (Wang and Manning, 2012) so that common words do not dominate rare
ones, and features that occur in only one text are dropped. The final weights are multiplied by the scale factors.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from profilekit.llm.frames import (
    SMALL_CHUNK_BYTES,
    broadcast_model,
    map_texts,
    sample_per_class,
    materialise_step,
    text_or_empty,
    limit_bytes_per_class,
)
from profilekit.llm.text import (
    GOLDEN,
    hash_strings,
    iter_text_chunks,
    list_sizes,
    mix64,
    sizes_to_offsets,
    ragged_indices,
    split_words,
)
from profilekit.operators.distribution import repartition_if_small
from profilekit.sources.outputs import materialise_small, scratch_tables

TOXICITY_THRESHOLD = 0.7
INTERCEPT = -1
LOG_RATIO_SMOOTHING = 12


@dataclass(frozen=True)
class ToxicitySettings:
    """Feature extraction and training settings.

    Each pattern lists word offsets relative to a feature's first word: ``()`` is a unigram, ``(1,)`` a bigram and
    ``(2,)`` a bigram that skips one word. Stems are word prefixes with the lengths in ``stem_letters``, so they are
    language-independent. Passages are sliding windows of ``2 * passage_step`` words with stride ``passage_step``.

    The model is trained on a sample of whole texts, limited to ``sample_rows`` rows and about ``sample_bytes``
    bytes per class. The L1 penalty per pass is ``l1`` times the square root of the sample size, which matches how
    the accumulated gradient of an uninformative feature grows.
    """

    patterns: tuple[tuple[int, ...], ...] = ((), (1,), (2,), (3,))
    stem_letters: tuple[int, ...] = (3, 5, 7)
    passage_step: int = 250
    hash_bits: int = 24
    sample_rows: int = 3_000
    sample_bytes: int = 12 << 20
    passes: int = 5
    rate: float = 0.3
    rate_smoothing: float = 2.0
    l1: float = 0.008
    l2: float = 0.0
    seed: int = 42


def _extract_positional_features(
    texts: pa.Array, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count per text, each feature's start index in the flattened words, and the feature hashes."""
    word_lists = split_words(pc.utf8_lower(texts), str.isalnum)
    words = word_lists.flatten()
    word_counts = list_sizes(word_lists)
    hashes = hash_strings(words)
    rows = np.repeat(np.arange(len(texts)), word_counts)
    starts, features = [], []
    for pattern in settings.patterns:
        max_offset = max(pattern, default=0)
        n_windows = max(len(hashes) - max_offset, 0)
        ngram_hashes = hashes[:n_windows]
        for offset in pattern:
            ngram_hashes = mix64(
                (ngram_hashes + offset) * GOLDEN + hashes[offset : offset + n_windows]
            )
        starts.append(np.flatnonzero(rows[:n_windows] == rows[max_offset:]))
        features.append(ngram_hashes[starts[-1]])
    for stem_length in settings.stem_letters:
        stem_hashes = hash_strings(pc.utf8_slice_codeunits(words, 0, stem_length))
        starts.append(np.flatnonzero(stem_hashes != hashes))
        features.append(stem_hashes[starts[-1]])
    return (
        word_counts,
        np.concatenate(starts),
        (np.concatenate(features) >> 64 - settings.hash_bits).view(np.int64),
    )


def extract_hashed_features(
    texts: pa.Array, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every n-gram, skip-gram and stem of the lower-cased alphanumeric words."""
    word_counts, starts, features = _extract_positional_features(texts, settings)
    return np.repeat(np.arange(len(texts)), word_counts)[starts], features


def _deduplicate_features(
    rows: np.ndarray, features: np.ndarray, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << hash_bits | features)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> hash_bits, pairs & (1 << hash_bits) - 1


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def ftrl_proximal(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    feature_values: np.ndarray,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Fit logistic regression weights with FTRL-proximal.

    Each example lists the indices of its active features, whose values come from ``feature_values``. Feature 0
    is the intercept and has no L1 penalty. Class weights are balanced, so scores do not depend on how rare toxic
    rows are in the sample.
    """
    linear_accum = np.zeros(len(feature_values))
    squared_accum = np.zeros(len(feature_values))
    l1_penalties = np.append(
        0, np.full(len(feature_values) - 1, settings.l1 * math.sqrt(len(examples)))
    )
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])

    def compute_weights(features: np.ndarray | slice, passes_done: float) -> np.ndarray:
        thresholded = np.maximum(
            np.abs(linear_accum[features])
            - l1_penalties[features] * max(passes_done, 1),
            0,
        )
        denominator = (
            settings.rate_smoothing + np.sqrt(squared_accum[features])
        ) / settings.rate + settings.l2
        return -np.copysign(thresholded, linear_accum[features]) / denominator

    rng = np.random.default_rng(settings.seed)
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.passes)]
    )
    for step, row in enumerate(order):
        features = examples[row]
        weights = compute_weights(features, step / len(examples))
        old_accum = squared_accum[features]
        error = _sigmoid(weights @ feature_values[features]) - labels[row]
        gradient = sample_weights[row] * error * feature_values[features]
        squared_accum[features] = new_accum = old_accum + gradient**2
        linear_accum[features] += (
            gradient
            - (np.sqrt(new_accum) - np.sqrt(old_accum)) / settings.rate * weights
        )
    return compute_weights(slice(None), settings.passes)


def _squared_log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's squared log-count ratio (toxic to clean), or 0 unless it is more common in toxic texts."""
    counts = np.zeros((2, n_features))
    for features, label in zip(examples, labels):
        counts[label, features] += 1
    class_priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    clean, toxic = counts / class_priors[:, None] + LOG_RATIO_SMOOTHING
    return np.maximum(np.log(toxic / clean), 0) ** 2


def _fit_sample(
    batches: Iterator[pa.RecordBatch], settings: ToxicitySettings
) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    seen, repeated = np.zeros((2, 1 << settings.hash_bits), bool)
    for chunk in iter_text_chunks(batches, SMALL_CHUNK_BYTES):
        rows, features = _deduplicate_features(
            *extract_hashed_features(chunk["text"], settings), settings.hash_bits
        )
        for example in np.split(
            features.astype(np.int32),
            sizes_to_offsets(np.bincount(rows, minlength=len(chunk)))[1:-1],
        ):
            repeated[example], seen[example] = seen[example], True
            examples.append(example)
        labels += chunk["toxic"].to_pylist()
    if examples:
        feature_ids = np.append(INTERCEPT, np.flatnonzero(repeated))
        labels = np.array(labels)
        examples = [
            np.append(0, np.searchsorted(feature_ids, example[repeated[example]]))
            for example in examples
        ]
        scales = np.append(
            1, _squared_log_count_ratios(examples, labels, len(feature_ids))[1:]
        )
        weights = scales * ftrl_proximal(
            [example[scales[example] > 0] for example in examples],
            labels,
            scales,
            settings,
        )
        yield pa.record_batch(
            {"feature": feature_ids[weights != 0], "weight": weights[weights != 0]}
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model storing the features with non-zero weights in ascending order (at most ``2 ** hash_bits``)."""

    settings: ToxicitySettings
    intercept: float
    features: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the maximum passage score for each text. The passages cover every word."""
        word_counts, starts, features = _extract_positional_features(
            texts, self.settings
        )
        # Prefilter with a small lookup table of the low 16 bits to cheaply discard most zero-weight features.
        candidates = np.flatnonzero(
            np.isin(features & 0xFFFF, self.features & 0xFFFF, kind="table")
        )
        matches = candidates[np.isin(features[candidates], self.features, kind="sort")]
        rows, positions = (
            indices[starts[matches]] for indices in ragged_indices(word_counts)
        )

        stride = self.settings.passage_step
        n_passages = np.maximum((word_counts - 1) // stride, 1)
        passage_offsets = sizes_to_offsets(n_passages)
        containing_passages = passage_offsets[rows] + np.clip(
            [positions // stride - 1, positions // stride], 0, n_passages[rows] - 1
        )
        passages, features = _deduplicate_features(
            containing_passages.ravel(),
            np.tile(features[matches], 2),
            self.settings.hash_bits,
        )
        margins = np.bincount(
            passages,
            self.weights[np.searchsorted(self.features, features)],
            passage_offsets[-1],
        )
        return pa.array(
            _sigmoid(
                self.intercept + np.maximum.reduceat(margins, passage_offsets[:-1])
            )
        )

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a column of scores from 0 to 1. Null or empty text is scored using only the intercept."""
        model_broadcast = broadcast_model(spark, self)
        return map_texts(
            text, lambda texts: model_broadcast.value.predict(texts), "double"
        )


@scratch_tables()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The sample is drawn from the labels to avoid shuffling the corpus, and training runs in a single task. Null
    labels and labels with a null or unknown ID are ignored. A document with conflicting labels is treated as toxic.
    Duplicate rows count once. If there are no labelled documents, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = materialise_step(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled-ids"
    )
    sampled_labels = materialise_small(
        sample_per_class(matched_labels, "toxic", settings.sample_rows),
        2 * settings.sample_rows,
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", text_or_empty())
    )
    sample = limit_bytes_per_class(texts.distinct(), "toxic", settings.sample_bytes)
    sorted_sample = sample.repartition(1).sortWithinPartitions("draw", "text")
    weights_df = sorted_sample.mapInArrow(
        lambda batches: _fit_sample(batches, settings), "feature bigint, weight double"
    )
    features, weights = (column.to_numpy() for column in weights_df.toArrow().columns)
    is_text_feature = features != INTERCEPT
    return ToxicityModel(
        settings,
        float(weights[~is_text_feature].sum()),
        features[is_text_feature],
        weights[is_text_feature],
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    Long texts are not truncated and get their maximum passage score. Null text is treated as empty. Duplicate rows
    and rows with null or duplicate IDs are preserved. Other columns are ignored. Empty input gives empty output.
    """
    scored = repartition_if_small(docs, "doc_id").select(
        "doc_id", model.score(docs.sparkSession, "text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` classifies as toxic, keeping all columns."""
    return repartition_if_small(docs, "doc_id").filter(
        model.score(docs.sparkSession, "text") < threshold
    )
