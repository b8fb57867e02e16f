"""Score document probabilities with a context-tree model and a word-level unigram baseline."""

import math
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from profilekit.llm.context_tree import DEPTH, byte_grams, gram_code_lengths
from profilekit.llm.frames import repartition_keyed_texts, materialise_step
from profilekit.llm.tallies import partial_sums, sum_per_document, training_counts
from profilekit.llm.text import split_words

SMOOTHING = 0.1


def _tokenize(texts: pa.Array) -> pa.Array:
    return split_words(pc.ascii_lower(texts))


def _token_grams(texts: pa.Array, depth: int) -> pa.Array:
    return byte_grams(pc.binary_join(_tokenize(texts), " "), depth)


def score_documents(
    docs: DataFrame, train_filter: Column, depth: int = DEPTH
) -> DataFrame:
    """Score every row using models trained on the rows matching ``train_filter``.

    Both models lowercase A-Z, split the text into words and append an end-of-text marker. The context tree
    predicts the bytes of the words joined by single spaces, giving ``score`` (a log10 probability) and
    ``bits_per_byte``. The unigram baseline uses additive smoothing of 0.1, with one extra type for all
    out-of-vocabulary tokens, giving ``base_score``. ``n_known`` is how many of a text's ``n_tokens`` occur in
    the training data, and ``train_tokens`` is the total number of training tokens.

    A null or empty text has only the end-of-text marker. Other edge cases are handled as in ``compute_code_lengths``.
    """
    texts = repartition_keyed_texts(docs)
    extract_grams = partial(_token_grams, depth=depth)
    word_counts = materialise_step(
        training_counts(docs, train_filter, _tokenize, "string"), "word-counts"
    )
    n_train_docs = docs.filter(train_filter).count()
    n_words, n_distinct = word_counts.agg(
        coalesce(F.sum("learned"), lit(0)), count_if(col("learned") > 0)
    ).first()
    train_tokens = n_words + n_train_docs
    vocab_size = n_distinct + (n_train_docs > 0) + 1
    log_total = math.log10(train_tokens + SMOOTHING * vocab_size)

    train_count = col("learned")
    value_cols = {
        "n_known": (train_count > 0).cast("bigint"),
        "base": log10(train_count + SMOOTHING) - log_total,
    }
    word_sums = partial_sums(
        texts, _tokenize, word_counts.withColumns(value_cols), list(value_cols)
    )
    byte_sums = partial_sums(
        texts,
        extract_grams,
        gram_code_lengths(docs, train_filter, extract_grams, depth),
        ["bits"],
    )
    byte_sums = byte_sums.select("row_key", "bits", col("n_keys").alias("n_symbols"))
    return sum_per_document(
        word_sums.unionByName(byte_sums, allowMissingColumns=True)
    ).select(
        "doc_id",
        (col("n_keys") + 1).alias("n_tokens"),
        (col("n_known") + int(n_train_docs > 0)).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("base") + (math.log10(n_train_docs + SMOOTHING) - log_total)).alias(
            "base_score"
        ),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_symbols")).alias("bits_per_byte"),
    )
