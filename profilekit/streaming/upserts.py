"""Streaming upserts for rows whose corrections can arrive arbitrarily late.

A watermark could never evict this state, so it is kept in partitioned tables rather than on the executors.
Each micro-batch reads and rewrites only the affected partitions, keeping the latest version of each row.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, when

from profilekit.functions.catalogue import day_index
from profilekit.operators.loss_table import LossTable, ValidationTargets
from profilekit.operators.sample_table import SampleTable
from profilekit.operators.slabs import GRID, Grid, classify, filter_malformed_slabs
from profilekit.sources.files import new_work_path
from profilekit.sources.outputs import create_local_dataframe, write_table
from profilekit.sources.tables import read_stream, read_table
from profilekit.streaming.runner import FILES_PER_BATCH, update_table


def _quarantine_malformed(classified_df: DataFrame, path: str) -> DataFrame:
    """Write malformed slabs to ``path`` and return each distinct ``day`` of the valid slabs, in a single pass.

    The catalogue bounds the number of days. They are observed downstream of any cache, so retried tasks report them again.
    """
    observation = Observation()
    valid_days = collect_set(when(col("fault").isNull(), day_index(col("hour_index"))))
    write_table(
        filter_malformed_slabs(
            classified_df.observe(observation, valid_days.alias("days"))
        ),
        path,
    )
    return create_local_dataframe(
        classified_df.sparkSession,
        ({"day": day} for day in observation.get["days"]),
        "day int",
    )


def stream_assemble_grid_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    grid: Grid = GRID,
) -> DataFrame:
    """Assemble samples from incoming slabs, waiting for both sides of each snapshot pair and applying corrections.

    Malformed slabs are written to ``out_dir/quarantine/streamed_slabs``, partitioned by micro-batch.
    """
    out_dir = out_dir or new_work_path(spark, "stream-assemble-grid-rows")
    path = f"{out_dir}/streamed_samples"
    table = SampleTable(spark, path, grid)

    def upsert_batch(slabs_df: DataFrame, batch_id: int) -> None:
        classified_df = classify(slabs_df, grid).persist()
        try:
            affected_days_df = _quarantine_malformed(
                classified_df, f"{out_dir}/quarantine/streamed_slabs/batch={batch_id}"
            )
            table.merge(classified_df, batch_id, affected_days_df)
        finally:
            classified_df.unpersist()

    update_table(
        read_stream(spark, data_dir, "snapshot_slabs", files_per_batch),
        path,
        upsert_batch,
        "append",
        every,
    )
    return table.samples().select(
        "sim_hour", "col_id", "last_written_at", "x", "targets"
    )


def stream_validation_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain the validation loss per trial and epoch as predictions are logged and retried."""
    path = (
        f"{out_dir or new_work_path(spark, 'stream-validation-loss')}/validation_loss"
    )
    table = LossTable(spark, path)
    targets = ValidationTargets(
        read_table(spark, data_dir, "shard_records"), f"{path}_targets"
    )
    predictions_stream = read_stream(spark, data_dir, "valid_outputs", files_per_batch)
    update_table(
        predictions_stream,
        path,
        lambda df, _: table.merge(targets.pairs(df)),
        "append",
        every,
    )
    return table.losses()
