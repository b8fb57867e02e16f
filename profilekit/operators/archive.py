"""Reconcile the fetch log with the catalogue of snapshot files.

The log is unbounded and may contain any number of rows per path. Map-side aggregation first reduces it to
one row per catalogue hour in each task, so all later stages are bounded by the size of the catalogue.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    window,
)

from profilekit.functions.catalogue import (
    SIDES,
    Catalogue,
    path_side,
    sim_hour,
    sim_month,
)
from profilekit.functions.vectors import inline_struct, literal_array
from profilekit.operators.numbering import with_row_number
from profilekit.sources.outputs import materialise

FILE_COLUMNS = ("file_path", "sim_hour", "side", "fetch_order")


def _match_catalogue_rows(fetch_log: DataFrame, catalogue: Catalogue) -> DataFrame:
    path = col("file_path")
    catalogue_key = struct(
        catalogue.hour_index(path).alias("hour_index"), path_side(path).alias("side")
    )
    return fetch_log.select("*", inline_struct(catalogue_key))


def _generate_catalogue_hours(spark: SparkSession, catalogue: Catalogue) -> DataFrame:
    return spark.range(catalogue.hours.start, catalogue.hours.stop).select(
        col("id").cast("int").alias("hour_index")
    )


def _files(hours: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Explode each hour into two file rows with ``side``, ``fetch_order``, ``sim_hour`` and ``file_path``."""
    hour_index = col("hour_index")
    return (
        hours.withColumn("sim_hour", sim_hour(hour_index))
        .select(
            "*", posexplode(literal_array(SIDES, "string")).alias("side_no", "side")
        )
        .withColumn(
            "fetch_order",
            (hour_index - catalogue.hours.start) * len(SIDES) + col("side_no"),
        )
        .withColumn("file_path", catalogue.path(col("sim_hour"), col("side")))
    )


def hour_status(fetch_log: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return one row per catalogue hour, with ``mli`` and ``mlo`` set to ``present``, ``failed`` or ``absent``."""
    is_fetched = coalesce(col("size_bytes") > 0, lit(False))
    logged_hours = (
        _match_catalogue_rows(fetch_log, catalogue)
        .groupBy("hour_index")
        .agg(
            *(
                F.max(when(col("side") == side, is_fetched)).alias(side)
                for side in SIDES
            )
        )
    )
    status_columns = {
        side: when(col(side), "present").when(~col(side), "failed").otherwise("absent")
        for side in SIDES
    }
    hours = _generate_catalogue_hours(fetch_log.sparkSession, catalogue)
    return hours.join(broadcast(logged_hours), "hour_index", "left").withColumns(
        status_columns
    )


def fetch_queue(fetch_log: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the failed or absent catalogue files with their ``status``, numbered by ``queue_pos`` in fetch order."""
    files = _files(hour_status(fetch_log, catalogue), catalogue).withColumn(
        "status", array(*SIDES)[col("side_no")]
    )
    pending = materialise(
        files.filter("status != 'present'").select(*FILE_COLUMNS, "status"),
        "pending-files",
    )
    return with_row_number(pending, "fetch_order", "queue_pos")


def fetch_plan(queue: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return every catalogue file with its status and queue position (null if the file is present)."""
    queued = queue.select("fetch_order", "status", col("queue_pos").cast("int"))
    files = _files(
        _generate_catalogue_hours(queue.sparkSession, catalogue), catalogue
    ).join(broadcast(queued), "fetch_order", "left")
    return files.fillna("present", ["status"]).select(
        *FILE_COLUMNS, "status", "queue_pos"
    )


def parsed_paths(fetch_log: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return each distinct logged path with its parsed side and time, catalogue hour (if any) and log row count."""
    path = col("file_path")
    return (
        fetch_log.groupBy("file_path")
        .agg(count("*").alias("n_log_rows"))
        .withColumn("parsed", catalogue.parse(path))
        .select(
            "file_path",
            "parsed.*",
            catalogue.hour_index(path).alias("hour_index"),
            "n_log_rows",
        )
    )


def month_completeness(fetch_log: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Count each catalogue month's hours by which sides are present, and flag months where every hour is paired."""
    has_input, has_output = (col(side) == "present" for side in SIDES)
    return (
        hour_status(fetch_log, catalogue)
        .groupBy(sim_month(sim_hour(col("hour_index"))).alias("sim_month"))
        .agg(
            count("*").cast("int").alias("hours_expected"),
            count_if(has_input & has_output).cast("int").alias("hours_paired"),
            count_if(has_input & ~has_output).cast("int").alias("hours_input_only"),
            count_if(~has_input & has_output).cast("int").alias("hours_output_only"),
            count_if(~has_input & ~has_output).cast("int").alias("hours_absent"),
            bool_and(has_input & has_output).alias("ready"),
        )
    )


def gap_runs(fetch_log: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the maximal runs of consecutive hours that lack a complete file pair.

    Uses the gaps-and-islands technique: the hour index minus its row number among the gap hours is constant
    within a run, so it serves as the grouping key.
    """
    n_missing = sum((col(side) != "present").cast("int") for side in SIDES)
    gaps = (
        hour_status(fetch_log, catalogue)
        .select("hour_index", n_missing.alias("n_missing"))
        .filter("n_missing > 0")
    )
    return (
        with_row_number(materialise(gaps, "gap-hours"), "hour_index", "gap_no")
        .groupBy((col("hour_index") - col("gap_no")).alias("run"))
        .agg(
            sim_hour(F.min("hour_index")).alias("first_hour"),
            sim_hour(F.max("hour_index")).alias("last_hour"),
            count("*").cast("int").alias("n_hours"),
            F.sum("n_missing").cast("int").alias("n_files_missing"),
        )
        .drop("run")
    )


def first_successful_fetches(fetch_log: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the earliest successful fetch time of each side (``mli`` and ``mlo``) per catalogue hour."""
    successful_fetches = _match_catalogue_rows(fetch_log, catalogue).filter(
        "size_bytes > 0 AND fetched_at IS NOT NULL"
    )
    return (
        successful_fetches.filter("hour_index IS NOT NULL")
        .groupBy("hour_index")
        .agg(
            *(
                F.min(when(col("side") == side, col("fetched_at"))).alias(side)
                for side in SIDES
            )
        )
    )


def arrivals_per_clock_hour(arrivals: DataFrame) -> DataFrame:
    """Count file arrivals and completed pairs per one-hour tumbling window."""
    sorted_arrival_times = sort_array(array_compact(array(*SIDES)))
    return (
        arrivals.select(posexplode(sorted_arrival_times).alias("place", "arrived_at"))
        .groupBy(window("arrived_at", "1 hour"))
        .agg(
            count("*").alias("files_arrived"),
            count_if(col("place") == 1).alias("pairs_ready"),
        )
        .select(
            col("window.start").alias("window_start"), "files_arrived", "pairs_ready"
        )
    )
