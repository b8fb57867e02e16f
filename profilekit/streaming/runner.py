"""Checkpointed query execution and the sinks shared by the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from profilekit.sources.outputs import read_with_schema_of

FILES_PER_BATCH = 1000


def _run_query(
    writer: DataStreamWriter, path: str, trigger_interval: str | None
) -> None:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer.option("checkpointLocation", f"{path}_checkpoint").trigger(
        **trigger
    ).start().awaitTermination()


def append_to_table(
    stream: DataFrame, path: str, trigger_interval: str | None
) -> DataFrame:
    """Append the stream to a Parquet table and return the table.

    The file sink logs which files belong to each micro-batch, so a restart neither loses nor duplicates rows.
    """
    _run_query(
        stream.writeStream.format("parquet").option("path", path),
        path,
        trigger_interval,
    )
    return read_with_schema_of(stream, path)


def update_table(
    stream: DataFrame,
    path: str,
    batch_fn: Callable[[DataFrame, int], None],
    output_mode: str,
    trigger_interval: str | None,
) -> None:
    """Call ``batch_fn(batch_df, batch_id)`` on each micro-batch to update the table at ``path``.

    The last micro-batch may be replayed after a restart, so ``batch_fn`` must be idempotent.
    """
    _run_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn),
        path,
        trigger_interval,
    )
