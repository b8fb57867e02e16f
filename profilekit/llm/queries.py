"""Jobs that each apply one operator to the ``documents``, ``labels`` and ``benchmark`` tables in a data directory.

Jobs that train a model hold out one fold of the documents, assigned by a checksum of ``doc_id``, so that the
model can be evaluated on unseen rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, sha2

from profilekit.llm.decontamination import find_contamination
from profilekit.llm.frames import read
from profilekit.llm.language_id import fit_language_model, identify_languages
from profilekit.llm.lm_scoring import score_documents
from profilekit.llm.mixing import plan_mixture
from profilekit.llm.simhash import find_near_duplicate_groups
from profilekit.llm.sketches import sketch_documents
from profilekit.llm.substring_dedup import WINDOW_WORDS, remove_repeated_windows
from profilekit.llm.token_counts import count_tokens
from profilekit.llm.token_files import read_token_files, write_token_files
from profilekit.llm.toxicity import fit_toxicity, score_toxicity
from profilekit.sources.files import new_work_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _with_held_out(result: DataFrame, held_out: Column) -> DataFrame:
    return result.select("doc_id", held_out.alias("held_out"), *result.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model trained on the labels of two thirds of them."""
    docs = read(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    return _with_held_out(score_toxicity(docs, model), held_out)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a context tree and a unigram baseline, both trained on 90% of them."""
    held_out = in_fold(10, 0)
    return _with_held_out(score_documents(read(spark, data_dir), ~held_out), held_out)


def mixture_plan(
    spark: SparkSession, data_dir: str, *, token_share: float = 0.5
) -> DataFrame:
    """Compute sampling probabilities that rebalance sources, languages and topics, and flag the selected documents."""
    return plan_mixture(read(spark, data_dir), token_share=token_share)


def write_and_checksum_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_file: str = TRAINING_TOKENIZER
) -> DataFrame:
    """Write token files, then read back each document's ``start``, ``n_tokens`` and the CRC-32 of its token ids.

    The new files supersede those from an earlier run in the same folder.
    """
    spark = docs.sparkSession
    folder = folder or new_work_path(spark, "tokens")
    write_token_files(docs, folder, tokenizer_file, end_id=EOS_TOKEN_ID, supersede=True)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_file: str = TRAINING_TOKENIZER
) -> DataFrame:
    """Write all documents as Arrow files of token sequences and return a digest of the output."""
    return write_and_checksum_tokens(read(spark, data_dir), out_dir, tokenizer_file)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run word-level language identification on all documents with a model trained on 75% of them."""
    docs = read(spark, data_dir)
    held_out = in_fold(4, 2)
    return _with_held_out(
        identify_languages(docs, fit_language_model(docs.filter(~held_out))), held_out
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str = COUNTING_TOKENIZER,
    limit: int = 1024
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the token limit."""
    return count_tokens(read(spark, data_dir), tokenizer_file).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def repeated_window_digests(
    spark: SparkSession, data_dir: str, *, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate word windows from all documents and return the SHA-256 of each remaining text."""
    cleaned = remove_repeated_windows(read(spark, data_dir), window_words)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents with scaled sketches."""
    return sketch_documents(read(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking SimHash fingerprints (output as 16 hex digits) within Hamming distance 2."""
    groups = find_near_duplicate_groups(read(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return find_contamination(read(spark, data_dir), read(spark, data_dir, "benchmark"))
