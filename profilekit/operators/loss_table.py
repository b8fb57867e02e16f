"""A persistent table of validation losses, updated incrementally from newly logged predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, pmod, shiftright, xxhash64

from profilekit.operators.distribution import hint_sort_merge_join
from profilekit.operators.evaluation import (
    RUN_KEYS,
    current_outputs,
    latest_per_key,
    record_mse,
)
from profilekit.operators.records import VALID_SHARDS, filter_well_formed_records
from profilekit.sources.outputs import collect_at_most, read_with_schema_of, write_table
from profilekit.sources.restart import fingerprint, run_stage
from profilekit.sources.versioned import VersionedTable

LOSS_SCHEMA = "trial string, epoch int, n_records bigint, val_mse double, last_written_at timestamp"
RECORD_LOSS_SCHEMA = """
    part bigint, trial string, epoch int, record_id bigint, written_at timestamp, output_id bigint, record_mse double
"""
# Trial names are free text and unsafe in paths, so per-record losses are partitioned by a hash of trial and epoch.
RECORD_LOSS_PARTITIONS = 256
TARGET_BUCKETS = 4096
ID_RANGE_BITS = 16


class ValidationTargets:
    """The targets of the well-formed validation records, written once and bucketed by record id range."""

    def __init__(self, records: DataFrame, path: str):
        self._bucket = pmod(
            xxhash64(shiftright("record_id", ID_RANGE_BITS)), TARGET_BUCKETS
        ).alias("bucket")
        targets_df = filter_well_formed_records(records, VALID_SHARDS).select(
            "record_id", "targets", self._bucket
        )
        write_targets = partial(
            write_table, targets_df.hint("rebalance", "bucket"), path, ["bucket"]
        )
        run_stage(records.sparkSession, path, fingerprint([records]), write_targets)
        self._targets = read_with_schema_of(targets_df, path)

    def pairs(self, outputs_df: DataFrame) -> DataFrame:
        """Join each current output to its record's targets, reading only the buckets these outputs fall in."""
        bucket_rows = collect_at_most(
            outputs_df.select(self._bucket).distinct(), TARGET_BUCKETS
        )
        targets_df = self._targets.filter(
            col("bucket").isin([row.bucket for row in bucket_rows])
        )
        return current_outputs(outputs_df, [*RUN_KEYS, "record_id"]).join(
            hint_sort_merge_join(targets_df), "record_id"
        )


class LossTable:
    """The validation loss for each trial and epoch.

    A companion table stores the loss of each record, so that a later retry can replace it.
    The latest output takes precedence, which makes merges idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._losses = VersionedTable(spark, path, LOSS_SCHEMA)
        self._shares = VersionedTable(
            spark, f"{path}_shares", RECORD_LOSS_SCHEMA, partition_by="part"
        )

    def losses(self) -> DataFrame:
        """Return one row per trial and epoch."""
        return self._losses.read()

    def merge(self, pairs_df: DataFrame) -> None:
        """Upsert the losses of the trials and epochs affected by these prediction-target pairs."""
        if affected_parts := self._merge_shares(pairs_df):
            losses_df = (
                self._shares.read(affected_parts)
                .groupBy(*RUN_KEYS)
                .agg(
                    count("*").alias("n_records"),
                    avg("record_mse").alias("val_mse"),
                    F.max("written_at").alias("last_written_at"),
                )
            )
            self._losses.upsert(losses_df, RUN_KEYS)

    def _merge_shares(self, pairs_df: DataFrame) -> list[int]:
        scored_df = pairs_df.withColumns(
            {
                "record_mse": record_mse(),
                "part": pmod(xxhash64(*RUN_KEYS), RECORD_LOSS_PARTITIONS),
            }
        )
        incoming_df = scored_df.select(*self._shares.columns).persist()
        try:
            affected_parts = [
                row.part
                for row in collect_at_most(
                    incoming_df.select("part").distinct(), RECORD_LOSS_PARTITIONS
                )
            ]
            if affected_parts:
                latest_df = latest_per_key(
                    self._shares.read(affected_parts).union(incoming_df),
                    [*RUN_KEYS, "record_id"],
                )
                self._shares.replace(latest_df.hint("rebalance", "part"))
            return affected_parts
        finally:
            incoming_df.unpersist()
