"""A persistent table of assembled samples, with upserts for late-arriving and corrected slabs."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    sort_array,
    struct,
    substring_index,
    when,
)

from profilekit.functions.catalogue import HOURS_PER_DAY, sim_hour
from profilekit.operators.distribution import cluster_by
from profilekit.operators.samples import sample_columns, with_day, with_times
from profilekit.operators.slabs import (
    GRID,
    SLOTS,
    Grid,
    get_latest_profiles,
    filter_well_formed_slabs,
)
from profilekit.sources.outputs import collect_at_most
from profilekit.sources.versioned import VersionedTable

SCHEMA = """
    sim_day string, hour_index int, col_id int, last_written_at timestamp, completed_by bigint, changed_by bigint,
    profiles array<struct<slot: int, written_at: timestamp, slab_id: bigint, vals: array<double>>>
"""


class SampleTable:
    """Samples keyed by hour and grid column, and partitioned by model day (``YYYY-MM-DD``).

    Each row stores its latest ``profiles`` with their source slab ids, and incomplete samples are stored
    too, so a merge reads only the new slabs and the affected partitions. The latest slab takes precedence
    for each profile, so reordering or replaying loads does not change the values.
    """

    def __init__(self, spark: SparkSession, path: str, grid: Grid = GRID):
        self._table = VersionedTable(spark, path, SCHEMA, partition_by="sim_day")
        self._grid = grid

    @property
    def is_empty(self) -> bool:
        """True if no slab has been merged yet."""
        return not self._table.version

    def samples(self, months: Collection[str] | None = None) -> DataFrame:
        """Return the complete samples, with the loads that they were ``completed_by`` and last ``changed_by``.

        If ``months`` (``YYYY-MM``) is given, only the partitions for those months are read.
        """
        days = [
            day
            for day in self._table.partitions
            if months is None or day.rpartition("-")[0] in months
        ]
        complete_df = with_times(
            self._table.read(days).filter("completed_by IS NOT NULL")
        )
        flattened_df = complete_df.withColumn("profiles", flatten("profiles.vals"))
        return flattened_df.withColumns(
            sample_columns(col("profiles"), self._grid)
        ).drop("hour_index", "profiles")

    def merge(
        self,
        classified_df: DataFrame,
        load: int,
        affected_days_df: DataFrame | None = None,
    ) -> None:
        """Upsert the samples affected by the well-formed slabs. ``load`` must increase with each merge.

        Pass ``affected_days_df`` to avoid an extra scan of the slabs. It must have a row for every ``day`` they cover.
        """
        if affected_days_df is None:
            affected_days_df = (
                with_day(filter_well_formed_slabs(classified_df))
                .select("day")
                .distinct()
            )
        sim_days_df = affected_days_df.select(_sim_day(col("day") * HOURS_PER_DAY))
        days = [
            row.sim_day
            for row in collect_at_most(
                sim_days_df, len(self._grid.catalogue.hours) // HOURS_PER_DAY
            )
        ]
        if days:
            day = _sim_day(col("hour_index"))
            profile = struct("slot", "written_at", "slab_id", "vals").alias("arrived")
            incoming_df = get_latest_profiles(classified_df).select(
                day, "hour_index", "col_id", profile
            )
            combined_df = self._table.read(days).unionByName(
                incoming_df, allowMissingColumns=True
            )
            self._table.replace(
                _merge_profiles(cluster_by(combined_df, "sim_day"), load)
            )


def _sim_day(hour_index: Column) -> Column:
    return substring_index(sim_hour(hour_index), "-", 3).alias("sim_day")


def _merge_profiles(combined_df: DataFrame, load: int) -> DataFrame:
    """Merge each sample's existing row with its incoming profiles (at most 39), keeping the latest per slot."""
    aggregated_df = combined_df.groupBy("sim_day", "hour_index", "col_id").agg(
        flatten(collect_list("profiles")).alias("stored"),
        collect_list("arrived").alias("arrived"),
        F.max("completed_by").alias("completed_by"),
        F.max("changed_by").alias("changed_by"),
    )
    latest_profiles = F.filter(
        "versions",
        lambda version, index: ~version.slot.eqNullSafe(
            get("versions", index + 1).slot
        ),
    )
    is_complete = array_size("profiles") == len(SLOTS)
    has_changed = col("profiles.slab_id") != col("stored.slab_id")
    return (
        aggregated_df.withColumn("versions", sort_array(concat("stored", "arrived")))
        .withColumn("profiles", latest_profiles)
        .withColumns(
            {
                "last_written_at": array_max("profiles.written_at"),
                "completed_by": coalesce("completed_by", when(is_complete, load)),
                "changed_by": when(has_changed, load).otherwise(col("changed_by")),
            }
        )
    )
