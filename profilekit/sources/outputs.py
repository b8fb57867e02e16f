"""Utilities for writing tables and transferring size-limited results between Spark and Python."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from profilekit.sources.files import ScratchFolder, claim_output_path

_scratch_folders: ContextVar[dict[DataFrame, ScratchFolder]] = ContextVar("scratch")


def read_with_schema_of(frame: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path`` with the schema and column order of ``frame``, even if it has no data files."""
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any previous run's output, and read it back from storage."""
    claim_output_path(frame.sparkSession, path)
    writer = frame.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return read_with_schema_of(frame, path)


def materialise(
    frame: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise a DataFrame in the shared work directory, so it is computed once and survives executor loss."""
    folder = ScratchFolder(frame.sparkSession, label)
    frame.write.parquet(folder.path, partitionBy=list(partition_by))
    materialised_df = read_with_schema_of(frame, folder.path)
    _scratch_folders.get({})[materialised_df] = folder
    return materialised_df


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialised within this context on exit.

    Yields a function that retains a table by transferring its ownership to the enclosing context, if any.
    """
    parent_scope = _scratch_folders.get({})
    current_scope = {}

    def retain_table(materialised_df: DataFrame) -> DataFrame:
        parent_scope[materialised_df] = current_scope.pop(materialised_df)
        return materialised_df

    token = _scratch_folders.set(current_scope)
    try:
        yield retain_table
    finally:
        _scratch_folders.reset(token)
        for folder in current_scope.values():
            folder.remove()


def collect_at_most(frame: DataFrame, max_rows: int) -> list[Row]:
    """Collect all rows to the driver, raising instead of truncating if there are more than ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {frame.columns}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def materialise_small(frame: DataFrame, max_rows: int) -> DataFrame:
    """Materialise a small DataFrame on the driver, so reusing it does not rescan the source."""
    return create_local_dataframe(
        frame.sparkSession,
        map(Row.asDict, collect_at_most(frame, max_rows)),
        frame.schema,
    )
