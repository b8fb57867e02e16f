"""Spark session configuration tuned for very wide rows."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
WIDE_ROW_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A sample takes 7 KB and a full slab 184 KB, so the default batch sizes are too large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    # Generated code for 900 columns is slow to compile and does not fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # List up to this many shard directories on the driver, without launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Query plans for wide tables are expensive to render and retain.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    # The jobs ship no custom classes, and a per-session class loader slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, deferring to ``spark-submit`` if ``master`` is not set.

    The settings only affect speed and memory usage. Every job returns the same rows in any other session.
    """
    builder = SparkSession.builder.appName("profilekit").config(
        map={**WIDE_ROW_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        SHUFFLE_PARTITIONS
    ):
        spark.conf.set(SHUFFLE_PARTITIONS, 4 * spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
