"""Schemas and batch and streaming readers for the input tables.

Table ``name`` is stored as the Parquet file or directory ``<data_dir>/<name>.parquet``.
"""

import posixpath
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from profilekit.layout import NAMES_BY_KIND
from profilekit.sources.files import is_file

WIDE_TABLES = {
    "train": "train_rows",
    "test": "test_rows",
    "template": "submission_template",
}
MODEL_WEIGHTS = (
    "embed_w",
    "embed_b",
    "conv_w",
    "conv_b",
    "norm_gain",
    "norm_shift",
    "head_w",
    "head_b",
)
MAX_ERRORS_SHOWN = 5


def _wide_column_types(names: Sequence[str]) -> dict[str, str]:
    return {"row_id": "bigint", "sample_id": "string", **dict.fromkeys(names, "double")}


COLUMN_TYPES = {
    **{
        table: _wide_column_types(NAMES_BY_KIND[kind])
        for kind, table in WIDE_TABLES.items()
    },
    "csv_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "archive_files": {
        "file_path": "string",
        "size_bytes": "bigint",
        "fetched_at": "timestamp",
    },
    "snapshot_files": {
        "file_id": "bigint",
        "file_path": "string",
        "content": "binary",
        "written_at": "timestamp",
    },
    "snapshot_slabs": {
        "slab_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "var_name": "string",
        "first_col": "int",
        "n_cols": "int",
        "vals": "array<double>",
        "written_at": "timestamp",
    },
    "shard_records": {
        "record_id": "bigint",
        "shard": "int",
        "x": "array<float>",
        "targets": "array<float>",
    },
    "saved_stats": {"pos": "bigint", "mean": "double", "std": "double"},
    "saved_models": {
        "model_id": "bigint",
        "trial": "string",
        "trained_epochs": "int",
        **dict.fromkeys(MODEL_WEIGHTS, "array<float>"),
    },
    "valid_outputs": {
        "output_id": "bigint",
        "trial": "string",
        "epoch": "int",
        "record_id": "bigint",
        "pred": "array<float>",
        "written_at": "timestamp",
    },
    "test_outputs": {
        "output_id": "bigint",
        "sample_id": "string",
        "pred": "array<float>",
        "written_at": "timestamp",
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def table_schema(name: str) -> str:
    """Return the declared schema of a table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMN_TYPES[name].items()
    )


def check_columns(df: DataFrame, name: str) -> None:
    """Raise ``ValueError`` if a declared column is missing or, for wide tables, has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {data_type}"
        for column, data_type in COLUMN_TYPES[name].items()
        if column not in actual_types
        or (name in WIDE_TABLES.values() and actual_types[column] != data_type)
    ]
    if errors:
        raise ValueError(
            f"{name} has {len(errors)} wrong column(s): {'; '.join(errors[:MAX_ERRORS_SHOWN])}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    If the table has files, their columns are validated first. A missing column would otherwise be read as
    nulls, which would be silently filled with zeros or cause a join to drop every row.
    """
    path = table_path(data_dir, name)
    try:
        inferred_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    else:
        check_columns(inferred_df, name)
        if inferred_df.dtypes == list(COLUMN_TYPES[name].items()):
            return inferred_df
    return (
        spark.read.schema(table_schema(name)).parquet(path).select(*COLUMN_TYPES[name])
    )


def read_sample_ids(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read only ``row_id`` and ``sample_id`` from a wide table, keeping its other columns out of the query plan."""
    return spark.read.schema("row_id bigint, sample_id string").parquet(
        table_path(data_dir, name)
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, with the same schema validation as ``read_table``."""
    path = table_path(data_dir, name)
    read_table(spark, data_dir, name)
    if is_file(spark, path):
        # The file source requires a directory or a glob pattern, so pass a single file as a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(table_schema(name))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
