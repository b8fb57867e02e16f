"""Data quality checks for training records, and the train/validation shard split for each training mode."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    shiftleft,
    when,
)

from profilekit.functions.catalogue import CATALOGUE
from profilekit.functions.columns import column_group
from profilekit.functions.vectors import all_finite, has_length, is_finite
from profilekit.layout import N_INPUTS, N_TARGETS
from profilekit.operators.chunks import N_CHUNKS, SHARDS_PER_CHUNK
from profilekit.sources.outputs import create_local_dataframe

SHARDS_PER_MONTH = 2


def first_monthly_shard[Number: (int, Column)](year: Number, month: Number) -> Number:
    """Return the first of a month's two shards: 301 for January of year 3, 303 for February, and so on."""
    return 100 * year + SHARDS_PER_MONTH * (month - 1) + 1


TABLE_SHARDS = tuple(range(N_CHUNKS * SHARDS_PER_CHUNK))
MONTHLY_SHARDS = tuple(
    first_monthly_shard(CATALOGUE.first_year + index // 12, index % 12 + 1) + offset
    for index in range(CATALOGUE.n_months)
    for offset in range(SHARDS_PER_MONTH)
)
VALID_SHARDS = TABLE_SHARDS[:8]
# The "additional" training mode uses only this many table shards, including the validation shards.
N_ADDITIONAL_TABLE_SHARDS = 28
TRAIN_SHARDS_BY_MODE = {
    "table": TABLE_SHARDS[8:],
    "12files": TABLE_SHARDS[8:20],
    "additional": TABLE_SHARDS[8:N_ADDITIONAL_TABLE_SHARDS] + MONTHLY_SHARDS,
}
TRAIN_MODES = tuple(TRAIN_SHARDS_BY_MODE)


def train_shards(train_mode: str) -> Sequence[int]:
    """Return the training shards for a mode, or raise ``ValueError`` if the mode is unknown."""
    if train_mode not in TRAIN_SHARDS_BY_MODE:
        raise ValueError(
            f"unknown training mode {train_mode!r}; choose from {', '.join(TRAIN_MODES)}"
        )
    return TRAIN_SHARDS_BY_MODE[train_mode]


def in_shards(shards: Collection[int]) -> Column:
    """Build a ``shard IN (...)`` predicate that allows partition and row group pruning."""
    return expr(f"shard IN ({', '.join(map(str, shards))})")


def record_id() -> Column:
    """Build an id from ``shard`` and ``idx`` that is unique across shards and consecutive within each one."""
    return shiftleft(col("shard").cast("bigint"), 48) + col("idx")


def split_name(shard: Column) -> Column:
    """Return ``valid`` for a validation shard and ``train`` otherwise."""
    return when(shard.isin(*VALID_SHARDS), "valid").otherwise("train")


def source_name(shard: Column) -> Column:
    """Return ``table`` for a shard of the wide file and ``grid`` for a monthly shard."""
    return when(shard <= TABLE_SHARDS[-1], "table").otherwise("grid")


def _has_expected_lengths() -> Column:
    return has_length("x", N_INPUTS) & has_length("targets", N_TARGETS)


def _is_finite() -> Column:
    return all_finite("x") & all_finite("targets")


def record_rejection_reason() -> Column:
    """Return why a record is excluded from training (``bad_length`` or ``not_finite``), or null if well-formed."""
    return when(~_has_expected_lengths(), "bad_length").when(
        ~_is_finite(), "not_finite"
    )


def filter_well_formed_records(
    records: DataFrame, shards: Collection[int] | None = None
) -> DataFrame:
    """Keep the records with 556 finite inputs and 368 finite targets, optionally restricted to ``shards``."""
    selected_df = records if shards is None else records.filter(in_shards(shards))
    return selected_df.filter(_has_expected_lengths() & _is_finite())


def build_shard_lookup(spark: SparkSession, train_modes: Sequence[str]) -> DataFrame:
    """Build a lookup table from training mode and shard to split. It has a few hundred rows at most."""
    rows = [
        {"train_mode": mode, "split": split, "shard": shard}
        for mode in train_modes
        for split, shards in (("train", train_shards(mode)), ("valid", VALID_SHARDS))
        for shard in shards
    ]
    return create_local_dataframe(
        spark, rows, "train_mode string, split string, shard int"
    )


def get_used_shards(train_modes: Sequence[str]) -> list[int]:
    """Return all shards that any of the modes uses for training or validation."""
    return sorted(set(VALID_SHARDS).union(*map(train_shards, train_modes)))


def shard_health(records: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Count the total, rejected (by ``reason``) and well-formed records in every expected or observed shard."""
    expected_rows = [
        {"shard": shard, "kind": "expected"} for shard in TABLE_SHARDS + MONTHLY_SHARDS
    ]
    kind = col("kind")
    return (
        create_local_dataframe(
            records.sparkSession, expected_rows, "shard int, kind string"
        )
        .union(records.select("shard", lit("record")))
        .union(rejected_df.select("shard", "reason"))
        .groupBy("shard")
        .agg(
            bool_or(kind == "expected").alias("expected"),
            count_if(kind == "record").alias("n_records"),
            count_if(kind == "bad_length").alias("n_bad_length"),
            count_if(kind == "not_finite").alias("n_not_finite"),
        )
        .withColumn("n_sound", expr("n_records - n_bad_length - n_not_finite"))
    )


def build_shard_manifest(records: DataFrame) -> DataFrame:
    """Compute the record count, non-finite count and mean square of the finite values per shard and column group."""
    value = col("value").cast("double")
    pos = col("pos")
    exploded_df = records.select(
        "shard", posexplode(concat("x", "targets")).alias("pos", "value")
    )
    stats_df = exploded_df.groupBy("shard", column_group(pos).alias("grp")).agg(
        (count("*") / (F.max(pos) - F.min(pos) + 1)).cast("bigint").alias("n_records"),
        count_if(~is_finite(value)).alias("n_infinite"),
        avg(when(is_finite(value), value * value)).alias("mean_square"),
    )
    return stats_df.select(
        "shard", "grp", source_name(col("shard")).alias("source"), *stats_df.columns[2:]
    )
