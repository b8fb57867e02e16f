"""Compute exact token counts per document without materialising token ids."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from profilekit.llm.frames import repartition_keyed_texts, materialise_step
from profilekit.llm.tallies import partial_counts, partial_sums, sum_per_document
from profilekit.llm.tokenizing import (
    encode_each,
    load_tokenizer,
    get_pre_token_splitter,
)
from profilekit.operators.distribution import cluster_by


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, tokenizing without added tokens.

    Each distinct pre-token in the corpus is encoded once, and only its token count is stored. That lookup table
    is joined to each document's pre-tokens, and the token counts are summed, weighted by frequency.

    Null or empty texts have 0 bytes and 0 tokens, and long texts are not truncated. Duplicate rows and rows with
    a null or duplicate ``doc_id`` each get their own output row. Other columns are ignored. Empty input produces
    empty output.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    texts = repartition_keyed_texts(docs)
    split_pre_tokens = get_pre_token_splitter(tokenizer)

    @arrow_udf("bigint")
    def count_tokens_udf(strings: pa.Array) -> pa.Array:
        return pa.array(
            map(len, encode_each(broadcast_tokenizer.value, strings)), pa.int64()
        )

    partials = cluster_by(partial_counts(texts, split_pre_tokens, "string"), "key")
    pre_token_counts = partials.groupBy("key").agg(
        F.sum("occurrences").alias("occurrences")
    )
    lookup_table = materialise_step(
        pre_token_counts.withColumn("n_tokens", count_tokens_udf("key")),
        "pre-token-pieces",
    )
    return sum_per_document(
        partial_sums(texts, split_pre_tokens, lookup_table, ["n_tokens"])
    ).select("doc_id", "n_bytes", "n_tokens")
