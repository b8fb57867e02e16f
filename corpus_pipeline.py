"""Corpus pipeline that filters, deduplicates, decontaminates, samples and tokenises raw documents.

    python corpus_pipeline.py DATA_DIR OUT_DIR

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage takes the session, the
previous stage's output and that directory. Every stage but the last filters rows and preserves the schema.
See the underlying operators for how nulls, duplicates and other edge cases are handled.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from profilekit.llm.decontamination import drop_contaminated
from profilekit.llm.frames import read, releasing_shuffles
from profilekit.llm.mixing import sample_mixture
from profilekit.llm.queries import write_and_checksum_tokens
from profilekit.llm.simhash import drop_near_duplicates
from profilekit.llm.toxicity import drop_toxic, fit_toxicity
from profilekit.session import build_session
from profilekit.sources.files import new_work_path
from profilekit.sources.outputs import scratch_tables, write_table
from profilekit.sources.restart import fingerprint, run_stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop any document scoring >= 0.7. No-op without labels."""
    return drop_toxic(docs, fit_toxicity(docs, read(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest ``doc_id`` per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item's five-word shingles."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to at most half the total word count to better balance sources, languages and topics."""
    return sample_mixture(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's offset, length and checksum."""
    return write_and_checksum_tokens(docs, token_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def _write(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, path: str
) -> None:
    with scratch_tables(), releasing_shuffles(docs.sparkSession):
        write_table(stage(docs.sparkSession, docs, sf_dir), path)


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``out_dir/<stage>`` for the next stage to read.

    Token files are written to ``out_dir/tokens``. Rerunning on the same input files skips completed stages.
    """
    out_dir = out_dir or new_work_path(spark, "corpus-pipeline")
    input_hash = fingerprint(
        read(spark, sf_dir, name) for name in ("documents", "labels", "benchmark")
    )
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        stage_fn = (
            partial(stage, token_dir=f"{out_dir}/tokens")
            if stage is write_tokens
            else stage
        )
        run_stage(
            spark,
            f"{out_dir}/{name}",
            input_hash,
            partial(_write, stage_fn, docs, sf_dir, f"{out_dir}/{name}"),
        )
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of raw documents into token files."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "out_dir", help="the folder for every stage's result and for the token files"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir).show()
