"""Word-level language identification with a linear-chain conditional random field (Lafferty et al., 2001).

A word is a run of letters. Its features are its affixes, byte trigrams and membership in frequent-word lexicons.
Learned transition weights use neighbouring words to disambiguate words shared by several languages.
Corpora only have document-level labels, so training sequences simulate code-switched text by concatenating
random spans of labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from profilekit.llm.chain import forward_backward
from profilekit.llm.frames import (
    MAX_CLASSES,
    broadcast_model,
    sample_per_class,
    materialise_step,
    text_or_empty,
    limit_bytes_per_class,
)
from profilekit.llm.text import (
    GOLDEN,
    LOW_BYTE_MASKS,
    strings_to_bytes,
    uint64_windows,
    strings_to_padded_bytes,
    hash_strings,
    iter_text_chunks,
    list_sizes,
    build_list_array,
    locate_words,
    mix64,
    is_character_start,
    ragged_indices,
    segment_sums,
    split_words,
)
from profilekit.operators.distribution import repartition_if_small
from profilekit.sources.outputs import collect_at_most, scratch_tables

UNDETERMINED = "und"
FEATURE_BITS = 17
AFFIX_BYTES = (1, 3, 4)
LEXICON_MIN_COUNT = 5
MEAN_SPAN_WORDS = 40
WORDS_PER_STEP = 8_000
MIN_STEPS = 40
LEARNING_RATE = 0.1
L2_PENALTY = 1e-5
# Divided by the number of languages to get the chunk size, since a chunk's arrays have one entry per word and language.
LABELLED_BYTES = 2 << 20
SCHEMA = "doc_id bigint, lang_pred string, score double, spans array<struct<start: int, stop: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: weights per language and hashed feature, transition weights and lexicons.

    ``lexicon`` holds the sorted hashes of frequent words, and ``listed_in`` a hash of each word's set of languages.
    """

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    listed_in: np.ndarray

    def _lexicons_of(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.lexicon, hashes)
        word_hashes, language_hashes = (
            np.pad(column, (0, 1))[indices] for column in (self.lexicon, self.listed_in)
        )
        return np.where(word_hashes == hashes, language_hashes, 0)

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract hashed features as parallel arrays of word indices and feature indices."""
        words = pc.utf8_lower(words)
        data, offsets = strings_to_padded_bytes(words, b"<", b">")
        windows = uint64_windows(data)
        lengths = np.diff(offsets) - 2
        word_ids = np.arange(len(words))
        feature_groups = [self._lexicons_of(hash_strings(words))]
        for size in (np.minimum(lengths, n_bytes) for n_bytes in AFFIX_BYTES):
            feature_groups += [
                windows[offsets[:-1] + 1] & LOW_BYTE_MASKS[size],
                windows[offsets[1:] - 1 - size] & LOW_BYTE_MASKS[size],
            ]
        trigram_word_ids, positions = ragged_indices(lengths)
        trigrams = windows[offsets[trigram_word_ids] + positions] & LOW_BYTE_MASKS[3]
        keys = np.concatenate(
            [
                trigrams,
                *(
                    values ^ np.uint64(i + 1 << 56)
                    for i, values in enumerate(feature_groups)
                ),
            ]
        )
        return np.concatenate([trigram_word_ids, *[word_ids] * len(feature_groups)]), (
            keys * GOLDEN >> 64 - FEATURE_BITS
        ).view(np.int64)

    def evidence(self, word_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Compute the emission potential of each language for each word from its features."""
        scores = np.array(
            [np.bincount(word_ids, weights[features]) for weights in self.weights],
            np.float64,
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), -50))

    def label(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Predict ``lang_pred``, ``score`` and ``spans`` for each text."""
        word_lists, start_bytes = locate_words(texts, str.isalpha)
        words = word_lists.flatten().dictionary_encode()
        word_counts = list_sizes(word_lists)
        rows, positions = ragged_indices(word_counts)
        emissions = self.evidence(*self.features(words.dictionary)).take(
            words.indices.to_numpy(), axis=1
        )
        marginals, _ = forward_backward(
            emissions, positions == 0, np.exp(self.transitions)
        )
        proportions = (
            segment_sums(marginals.T, word_counts) / np.maximum(word_counts, 1)[:, None]
        )
        names = pa.array([*self.languages, UNDETERMINED])

        predictions = marginals.argmax(axis=0)
        span_starts = np.flatnonzero(
            (positions == 0) | (predictions != np.roll(predictions, 1))
        )
        span_ends = np.append(span_starts, len(predictions))[1:] - 1
        stop_bytes = (
            start_bytes[span_ends]
            + pc.binary_length(word_lists.flatten().take(span_ends)).to_numpy()
        )
        bounds = [
            _to_code_point_offsets(texts, rows[span_starts], offsets)
            for offsets in (start_bytes[span_starts], stop_bytes)
        ]
        spans = pa.StructArray.from_arrays(
            [*bounds, names.take(predictions[span_starts])], ["start", "stop", "lang"]
        )
        return {
            "lang_pred": names.take(
                np.where(
                    word_counts > 0, proportions.argmax(axis=1), len(self.languages)
                )
            ),
            "score": pa.array(
                np.minimum(proportions.max(axis=1), self.languages != [UNDETERMINED])
            ),
            "spans": build_list_array(
                spans, np.bincount(rows[span_starts], minlength=len(texts))
            ),
        }


def _to_code_point_offsets(
    texts: pa.Array, rows: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    data, offsets = strings_to_bytes(texts)
    continuations = np.flatnonzero(~is_character_start(data))
    n_before_text, n_before_offset = np.searchsorted(
        continuations, [offsets[rows], offsets[rows] + byte_offsets]
    )
    return (byte_offsets - (n_before_offset - n_before_text)).astype(np.int32)


def _build_lexicons(
    words: pa.Array, labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    encoded = pc.utf8_lower(words).dictionary_encode()
    pairs, counts = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * n_languages + labels,
        return_counts=True,
    )
    word_ids, language_ids = np.divmod(pairs[counts >= LEXICON_MIN_COUNT], n_languages)
    word_ids, language_counts = np.unique(word_ids, return_counts=True)
    hashes = hash_strings(encoded.dictionary.take(word_ids))
    order = np.argsort(hashes)
    return (
        hashes[order],
        segment_sums(mix64(language_ids.astype(np.uint64) + 1), language_counts)[order],
    )


def _generate_training_sequences(
    n_words: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield training sequences of word indices indefinitely. Each pass uses every word once."""
    while True:
        span_ids = np.cumsum(rng.random(n_words) < 1 / MEAN_SPAN_WORDS)
        shuffled = np.argsort(
            rng.permutation(span_ids[-1] + 1)[span_ids], kind="stable"
        )
        yield from np.array_split(shuffled, n_words // WORDS_PER_STEP + 1)


def _train(
    model: LanguageModel, words: pa.Array, labels: np.ndarray, passes: int, seed: int
) -> None:
    """Maximise the conditional likelihood with AdaGrad. The gradient is observed minus expected counts."""
    grad_sq_sums = [
        np.full_like(params, 1e-8) for params in (model.weights, model.transitions)
    ]
    sequences = _generate_training_sequences(len(words), np.random.default_rng(seed))
    for _, indices in zip(
        range(max(passes * len(words) // WORDS_PER_STEP, MIN_STEPS)), sequences
    ):
        word_ids, features = model.features(words.take(indices))
        is_start = np.arange(len(indices)) == 0
        marginals, expected = forward_backward(
            model.evidence(word_ids, features), is_start, np.exp(model.transitions)
        )
        targets = np.eye(len(model.languages))[:, labels[indices]]
        feature_grad = np.array(
            [
                np.bincount(features, residual[word_ids], 1 << FEATURE_BITS)
                for residual in targets - marginals
            ]
        )
        gradients = (
            feature_grad - L2_PENALTY * len(indices) * model.weights,
            targets[:, :-1] @ targets[:, 1:].T - expected,
        )
        for params, gradient, grad_sq_sum, rate in zip(
            (model.weights, model.transitions),
            gradients,
            grad_sq_sums,
            (LEARNING_RATE, 1),
        ):
            grad_sq_sum += gradient**2
            params += rate * gradient / np.sqrt(grad_sq_sum)


@scratch_tables()
def fit_language_model(
    docs: DataFrame,
    *,
    sample_rows: int = 300,
    sample_bytes: int = 2 << 20,
    passes: int = 1,
    seed: int = 42,
) -> LanguageModel:
    """Fit a model on a sample of complete texts: up to ``sample_rows`` per ``lang`` and about ``sample_bytes`` in total.

    Rows with a null language or no letters in the text are ignored, and duplicate rows count once. If no rows
    remain, the model's only language is ``und``. More than 500 languages raises an error.
    """
    df = docs.select(
        "doc_id", col("lang").cast("string"), text_or_empty().alias("text")
    )
    valid_docs = df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sampled_docs = materialise_step(
        sample_per_class(valid_docs, "lang", sample_rows), "language-sample"
    )
    languages = sorted(
        row.lang
        for row in collect_at_most(sampled_docs.select("lang").distinct(), MAX_CLASSES)
    )
    languages = languages or [UNDETERMINED]
    sample = limit_bytes_per_class(
        sampled_docs, "lang", sample_bytes // len(languages)
    ).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in ("lang", "draw", "text")])

    word_lists = split_words(sample["text"].combine_chunks(), str.isalpha)
    language_ids = np.array(
        [languages.index(name) for name in sample["lang"].to_pylist()], np.int64
    )
    words = word_lists.flatten()
    labels = np.repeat(language_ids, list_sizes(word_lists))
    weights = np.zeros((len(languages), 1 << FEATURE_BITS), np.float32)
    transitions = np.zeros((len(languages),) * 2)
    model = LanguageModel(
        languages, weights, transitions, *_build_lexicons(words, labels, len(languages))
    )
    if len(words):
        _train(model, words, labels, passes, seed)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and language ``spans`` for each row.

    ``lang_pred`` is the language with the highest expected proportion of words, and ``score`` is that proportion.
    Ties are broken alphabetically. A span is a run of words with the same most likely language, given as
    zero-based code point offsets from ``start`` (inclusive) to ``stop`` (exclusive).

    Null texts and texts with no letters are labelled ``und`` with score 0. Long texts are not truncated. Duplicate
    rows and null or duplicate ids are preserved. Other columns are ignored; empty input gives empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(
            batches, LABELLED_BYTES // len(model_broadcast.value.languages)
        ):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **model_broadcast.value.label(chunk["text"]),
                }
            )

    texts = repartition_if_small(docs, "doc_id").select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(label_batches, SCHEMA)
