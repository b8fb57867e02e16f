"""Jobs for the archive of hourly snapshot files. They read the fetch log and do not download anything."""

from pyspark.sql import DataFrame, SparkSession

from profilekit.functions.catalogue import CATALOGUE, Catalogue
from profilekit.operators import archive
from profilekit.sources.files import new_work_path
from profilekit.sources.outputs import scratch_tables, write_table
from profilekit.sources.tables import read_table


@scratch_tables()
def plan_archive_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    catalogue: Catalogue = CATALOGUE,
) -> DataFrame:
    """List every catalogue file in fetch order with its status, and queue the files still to be downloaded.

    The queue is written in order to ``out_dir/fetch_queue``, overwriting any existing queue.
    """
    out_dir = out_dir or new_work_path(spark, "plan-archive-fetch")
    queue = archive.fetch_queue(read_table(spark, data_dir, "archive_files"), catalogue)
    return archive.fetch_plan(
        write_table(queue.orderBy("queue_pos"), f"{out_dir}/fetch_queue"), catalogue
    )


def parse_archive_paths(
    spark: SparkSession, data_dir: str, *, catalogue: Catalogue = CATALOGUE
) -> DataFrame:
    """Parse the side and model time from each logged path. Paths not in the catalogue get a null ``hour_index``."""
    return archive.parsed_paths(read_table(spark, data_dir, "archive_files"), catalogue)


def archive_month_completeness(
    spark: SparkSession, data_dir: str, *, catalogue: Catalogue = CATALOGUE
) -> DataFrame:
    """Report whether all file pairs needed to build each month's shards have been fetched."""
    return archive.month_completeness(
        read_table(spark, data_dir, "archive_files"), catalogue
    )


def archive_gap_runs(
    spark: SparkSession, data_dir: str, *, catalogue: Catalogue = CATALOGUE
) -> DataFrame:
    """Find ranges of consecutive hours for which the archive is missing a file pair."""
    return archive.gap_runs(read_table(spark, data_dir, "archive_files"), catalogue)
