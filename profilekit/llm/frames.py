"""Spark helpers shared by the operators: document keys, materialisation and bounded sampling."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from profilekit.llm.text import chunk_slices
from profilekit.operators.distribution import repartition_if_small
from profilekit.sources.outputs import materialise, materialise_small
from profilekit.sources.tables import table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
MAX_CLASSES = 500
# Operations that need no vocabulary run fastest on chunks whose arrays fit in the CPU cache.
SMALL_CHUNK_BYTES = 256 << 10


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(text: Column | str = "text") -> Column:
    """Normalise text for the operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_key(docs: DataFrame) -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or shared by different texts.

    The fields are nullable to match a materialised key. Otherwise, a join would cast the key and lose its partitioning.
    """
    return struct(docs["doc_id"], xxhash64(text_or_empty(docs["text"]))).cast(KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``row_key`` and ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(row_key(docs).alias("row_key"), text_or_empty().alias("text"))


def repartition_keyed_texts(docs: DataFrame) -> DataFrame:
    """Like ``select_keyed_texts``, but repartition small inputs so that expensive operations use all cores."""
    return select_keyed_texts(repartition_if_small(docs, "doc_id"))


def map_texts(
    text: Column | str, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``function`` to a text column as an Arrow UDF, in small chunks of complete texts."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]) for rows in chunk_slices(texts, SMALL_CHUNK_BYTES)]
        )

    return arrow_udf(apply, result_type)(text_or_empty(text))


class _PickledByValue:
    def __init__(self, value: object):
        self._content = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._content,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with its class definition, since this package may not be installed on the executors."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each query finishes.

    The files would otherwise use disk space until the next full garbage collection.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)


def materialise_step(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame in the shared work directory and release its shuffle files, which are no longer needed."""
    with releasing_shuffles(df.sparkSession):
        return materialise(df, label)


def sample_per_class(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows per class, taking those with the lowest ``draw`` (a hash of ``doc_id``).

    Each class is first downsampled to about twice that size, to avoid sorting a large class in full.
    """
    class_sizes = materialise_small(
        df.groupBy(label_col).agg(count("*").alias("class_size")), MAX_CLASSES
    )
    with_draw = df.withColumn("draw", deterministic_uniform(col("doc_id"))).join(
        broadcast(class_sizes), label_col
    )
    downsampled = (
        with_draw.filter(col("draw") * col("class_size") < 2 * max_rows + 20)
        .drop("class_size")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(label_col).orderBy("draw", *df.columns)
    )
    return (
        downsampled.withColumn("place", row_number)
        .filter(col("place") <= max_rows)
        .drop("place")
    )


def limit_bytes_per_class(
    sample: DataFrame, label_col: str, max_bytes: int
) -> DataFrame:
    """Keep sampled rows whose ``text`` starts within the first ``max_bytes`` of their class, without truncating it."""
    window = (
        Window.partitionBy(label_col)
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start_byte = F.sum(octet_length("text") + 1).over(window) - octet_length("text")
    return (
        sample.withColumn("before", start_byte)
        .filter(col("before") <= max_bytes)
        .drop("before")
    )


def deterministic_uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform value in [0, 1), so that task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
