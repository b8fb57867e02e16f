"""Jobs that validate, split, order and batch the shard records."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    when,
)

from profilekit.models.optimiser import Schedule
from profilekit.operators.batches import (
    BATCH_SIZE,
    SEED,
    batches_in_shard_order,
    interleave,
    shuffled_batches,
)
from profilekit.operators.records import (
    TRAIN_MODES,
    VALID_SHARDS,
    record_rejection_reason,
    shard_health,
    build_shard_lookup,
    source_name,
    train_shards,
    get_used_shards,
)
from profilekit.plans.inputs import read_well_formed_records
from profilekit.plans.settings import DEFAULT_MODE
from profilekit.sources.files import new_work_path
from profilekit.sources.outputs import materialise, write_table
from profilekit.sources.tables import read_table


def validate_record_shards(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Check for incorrect array lengths, non-finite values, and missing or unexpected shards before training.

    Malformed records are copied to ``out_dir/quarantine/records`` with a reason.
    """
    out_dir = out_dir or new_work_path(spark, "validate-record-shards")
    records = read_table(spark, data_dir, "shard_records")
    malformed_records = records.withColumn("reason", record_rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    return shard_health(
        records, write_table(malformed_records, f"{out_dir}/quarantine/records")
    )


def split_records_by_mode(
    spark: SparkSession, data_dir: str, *, train_modes: Sequence[str] = TRAIN_MODES
) -> DataFrame:
    """List the well-formed records in the training and validation splits of each training mode."""
    records = read_well_formed_records(spark, data_dir, get_used_shards(train_modes))
    return records.join(
        broadcast(build_shard_lookup(spark, train_modes)), "shard"
    ).select(
        "train_mode",
        "record_id",
        "shard",
        source_name(col("shard")).alias("source"),
        "split",
    )


def count_steps_per_epoch(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count the records and batches per epoch for each training mode and split."""
    shard_sizes = (
        read_well_formed_records(spark, data_dir, get_used_shards(TRAIN_MODES))
        .groupBy("shard")
        .count()
    )
    n_records = col("n_records")
    last_batch_rows = when(n_records > 0, (n_records - 1) % batch_size + 1).otherwise(0)
    # Safe to broadcast: only the listed shards were read, so shard_sizes has at most 246 rows.
    return (
        build_shard_lookup(spark, TRAIN_MODES)
        .join(broadcast(shard_sizes), "shard", "left")
        .groupBy("train_mode", "split")
        .agg(
            count("*").cast("int").alias("shards_listed"),
            count_if(isnull("count")).cast("int").alias("shards_empty"),
            coalesce(F.sum("count"), lit(0)).alias("n_records"),
        )
        .withColumns(
            {
                "n_steps": ceil(n_records / batch_size),
                "last_batch_rows": last_batch_rows.cast("int"),
            }
        )
    )


def _materialise_well_formed_ids(
    spark: SparkSession, data_dir: str, shards: Collection[int]
) -> DataFrame:
    """Materialise the IDs of the well-formed records so the wide records are scanned only once."""
    return materialise(
        read_well_formed_records(spark, data_dir, shards).select("record_id", "shard"),
        "record-ids",
    )


def interleave_shard_blocks(
    spark: SparkSession,
    data_dir: str,
    *,
    train_mode: str = DEFAULT_MODE,
    seed: int = SEED,
) -> DataFrame:
    """Interleave the training records round-robin from ten shards at a time, in blocks of 1000."""
    return interleave(
        _materialise_well_formed_ids(spark, data_dir, train_shards(train_mode)),
        seed=seed,
    )


def shuffle_training_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    train_mode: str = DEFAULT_MODE,
    epochs: int = Schedule.epochs,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Deterministically reshuffle all training records for each epoch and split them into batches."""
    return shuffled_batches(
        _materialise_well_formed_ids(spark, data_dir, train_shards(train_mode)),
        epochs,
        batch_size,
        seed,
    )


def cut_validation_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split the validation records into batches, unshuffled and in shard order."""
    ids = _materialise_well_formed_ids(spark, data_dir, VALID_SHARDS)
    batch_rows = least(lit(batch_size), ids.count() - col("batch_id") * batch_size)
    return batches_in_shard_order(ids, batch_size).withColumn(
        "batch_rows", batch_rows.cast("int")
    )
