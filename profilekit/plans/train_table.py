"""Jobs that prepare the wide train table: weights, statistics, standardised blocks and shards."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, format_string, lit, when

from profilekit.functions.scaling import Scaling
from profilekit.layout import N_TARGETS
from profilekit.operators.blocks import (
    BLOCK_SCHEMA,
    TABLE_RECORD_SCHEMA,
    unpivot_groups,
    table_records,
    to_blocks,
)
from profilekit.operators.chunks import (
    N_CHUNKS,
    Chunking,
    chunk_length,
    assign_chunk_shards,
)
from profilekit.operators.numbering import with_row_number
from profilekit.operators.records import split_name
from profilekit.operators.statistics import (
    TARGET_POSITIONS,
    fit_stats,
    load_scaling,
    get_column_weights,
    count_weight_mismatches,
)
from profilekit.plans.inputs import refreshed_stats
from profilekit.plans.settings import blocks_path, shards_path, stats_path
from profilekit.sources.files import new_work_path, write_report
from profilekit.sources.outputs import collect_at_most, materialise_small, write_table
from profilekit.sources.restart import (
    ROWS_PER_WRITE_BATCH,
    ProgressTracker,
    WorkUnitStats,
    fingerprint,
    run_stage,
    write_units,
)
from profilekit.sources.tables import read_sample_ids, read_table


def read_target_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's weight from the first template row, with a count of mismatching rows."""
    return count_weight_mismatches(read_table(spark, data_dir, "submission_template"))


def fit_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mean and standard deviation of all 924 weighted columns, excluding the first chunk."""
    train = read_table(spark, data_dir, "train_rows")
    return fit_stats(
        train,
        Chunking.of(train),
        get_column_weights(read_table(spark, data_dir, "submission_template")),
    )


def refresh_target_stats(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Refit the target statistics after a weight change and upsert them into the statistics table.

    The table is stored in ``out_dir/refreshed_stats`` and initialised from ``saved_stats``. Only the target
    columns of the train table are read. The previous version stays readable until the new one is complete.
    To use the table in other jobs, pass this ``out_dir`` as ``refreshed_in``.
    """
    stats_table = refreshed_stats(
        spark, out_dir or new_work_path(spark, "refresh-target-stats")
    )
    if not stats_table.version:
        saved_df = read_table(spark, data_dir, "saved_stats")
        stats_table.replace(
            saved_df.withColumns(
                {"pos": col("pos").cast("int"), "refreshed": lit(False)}
            )
        )
    train = read_table(spark, data_dir, "train_rows")
    weights = get_column_weights(read_table(spark, data_dir, "submission_template"))
    refitted_df = fit_stats(train, Chunking.of(train), weights, TARGET_POSITIONS)
    stats_table.upsert(
        materialise_small(
            refitted_df.selectExpr("pos", "mean", "std", "true AS refreshed"), N_TARGETS
        ),
        ["pos"],
    )
    return stats_table.read()


def write_stats(
    train: DataFrame, chunking: Chunking, template: DataFrame, out_dir: str
) -> Scaling:
    """Fit the statistics, write them to ``out_dir`` and return them as a ``Scaling`` with the template weights."""
    weights = get_column_weights(template)
    stats_df = fit_stats(train, chunking, weights).withColumn(
        "pos", col("pos").cast("bigint")
    )
    return load_scaling(write_table(stats_df, stats_path(out_dir)), weights)


def write_blocks(
    train: DataFrame, template: DataFrame, out_dir: str, zero_infinities: bool = False
) -> DataFrame:
    """Write the statistics, the blocks and a report on remainder rows to ``out_dir``, and return the blocks."""
    chunking = Chunking.of(train)
    scaling = replace(
        write_stats(train, chunking, template, out_dir), zero_infinities=zero_infinities
    )
    blocks_df = write_table(
        to_blocks(train, chunking, scaling), blocks_path(out_dir), ["chunk"]
    )
    report = {
        "rows": chunking.n_rows,
        "rows_per_chunk": chunk_length(chunking.n_rows),
        "rows_past_last_chunk": chunking.n_left_over,
    }
    write_report(train.sparkSession, f"{out_dir}/reports/chunks.json", report)
    return blocks_df


def standardise_train_table(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Weight and standardise the train table into float blocks by column group and chunk.

    The table is scanned twice, to fit and to transform, and is never shuffled. ``out_dir/blocks`` is partitioned
    by chunk with one column per group, allowing both partition and column pruning. A rerun overwrites the blocks
    and the statistics. Returns one row per train row and group.
    """
    out_dir = out_dir or new_work_path(spark, "standardise-train-table")
    train, template = (
        read_table(spark, data_dir, name)
        for name in ("train_rows", "submission_template")
    )
    blocks_df = write_blocks(train, template, out_dir)
    ProgressTracker(spark, blocks_path(out_dir), fingerprint([train, template])).mark()
    return unpivot_groups(blocks_df)


def write_table_shards(
    spark: SparkSession,
    out_dir: str,
    inputs: str,
    rows_per_wave: int = ROWS_PER_WRITE_BATCH,
) -> DataFrame:
    """Write the blocks in ``out_dir`` as shards, skipping chunks already completed for the same input fingerprint."""
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(blocks_path(out_dir))
    chunk_stats = {
        chunk: WorkUnitStats(n_rows)
        for chunk, n_rows in collect_at_most(
            blocks_df.groupBy("chunk").count(), N_CHUNKS
        )
    }

    def build_records(chunks: list[int]) -> DataFrame:
        return table_records(blocks_df.filter(col("chunk").isin(chunks)))

    write_units(
        spark,
        shards_path(out_dir, "table"),
        "shard",
        inputs,
        chunk_stats,
        build_records,
        rows_per_wave,
    )
    return spark.read.schema(TABLE_RECORD_SCHEMA).parquet(shards_path(out_dir, "table"))


def build_table_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rows_per_wave: int = ROWS_PER_WRITE_BATCH,
) -> DataFrame:
    """Partition the standardised train rows into 100 shards of training records, ten per chunk.

    The blocks are written first, unless ``out_dir`` already has them for the same input files, and are read back
    from storage. Progress is checkpointed roughly every ``rows_per_wave`` rows, so a restarted job can resume.
    """
    out_dir = out_dir or new_work_path(spark, "build-table-shards")
    train, template = (
        read_table(spark, data_dir, name)
        for name in ("train_rows", "submission_template")
    )
    input_fingerprint = fingerprint([train, template])
    run_stage(
        spark,
        blocks_path(out_dir),
        input_fingerprint,
        lambda: write_blocks(train, template, out_dir),
    )
    records_df = write_table_shards(spark, out_dir, input_fingerprint, rows_per_wave)
    shard_name = format_string("train_data_%03d", "shard").alias("shard_name")
    return records_df.select("row_id", "shard", "idx", shard_name, "x", "targets")


def assign_chunks_and_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each train row its chunk, shard, index and split, and flag the rows used to fit the statistics."""
    ids_df = read_sample_ids(spark, data_dir, "train_rows")
    chunk_size = chunk_length(ids_df.count())
    row_no = col("row_no")
    retained_row_no = when(row_no < N_CHUNKS * chunk_size, row_no)
    return (
        with_row_number(ids_df, "row_id", "row_no")
        .withColumn("chunk", floor(retained_row_no / chunk_size).cast("int"))
        .withColumns(assign_chunk_shards(col("chunk"), retained_row_no % chunk_size))
        .withColumn(
            "split",
            when(retained_row_no.isNull(), "dropped").otherwise(
                split_name(col("shard"))
            ),
        )
        .withColumn("in_fit", row_no >= chunk_size)
    )
