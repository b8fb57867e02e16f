"""Streaming aggregations whose state is bounded by the number of sample columns or catalogue hours.

They need no watermark and never drop late rows. The summary table is overwritten after each micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from profilekit.functions.catalogue import CATALOGUE, Catalogue
from profilekit.operators.archive import (
    arrivals_per_clock_hour,
    first_successful_fetches,
)
from profilekit.operators.column_audits import compute_column_moments
from profilekit.sources.files import new_work_path
from profilekit.sources.tables import read_stream
from profilekit.sources.versioned import VersionedTable
from profilekit.streaming.runner import FILES_PER_BATCH, update_table


def stream_column_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain running counts, means and standard deviations of all 924 columns as train rows arrive."""
    path = f"{out_dir or new_work_path(spark, 'stream-column-stats')}/column_stats"
    table = VersionedTable(
        spark,
        path,
        "pos int, n_values bigint, n_skipped bigint, mean double, std double",
    )
    moments_df = compute_column_moments(
        read_stream(spark, data_dir, "train_rows", files_per_batch)
    )
    update_table(moments_df, path, lambda df, _: table.replace(df), "complete", every)
    return table.read()


def stream_archive_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    catalogue: Catalogue = CATALOGUE,
) -> DataFrame:
    """Stream the fetch log and count file arrivals and newly ready pairs per wall-clock hour."""
    path = (
        f"{out_dir or new_work_path(spark, 'stream-archive-progress')}/archive_progress"
    )
    table = VersionedTable(
        spark, path, "window_start timestamp, files_arrived bigint, pairs_ready bigint"
    )
    arrivals_df = first_successful_fetches(
        read_stream(spark, data_dir, "archive_files", files_per_batch), catalogue
    )
    update_table(
        arrivals_df,
        path,
        lambda df, _: table.replace(arrivals_per_clock_hour(df)),
        "complete",
        every,
    )
    return table.read()
