"""Readers that load raw CSV and snapshot files as the jobs' input tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from profilekit.functions.catalogue import CATALOGUE, Catalogue
from profilekit.functions.csv_text import file_kind
from profilekit.layout import NAMES_BY_KIND
from profilekit.operators.numbering import compute_bucket_offsets
from profilekit.sources.files import qualified_uri

UNKNOWN_KIND = "unknown"
CSV_SEARCH = {"pathGlobFilter": "*.csv*", "recursiveFileLookup": True}
LINE_IDS_PER_BYTE = 1 << 12
MAX_LINES_PER_TASK = 1 << 33


@dataclass(frozen=True)
class CsvPaths:
    """The file or directory path for each kind of CSV, relative to the input directory."""

    train_path: str = "train.csv"
    test_path: str = "test.csv"
    template_path: str = "sample_submission.csv"

    def kind_of(self, relative_path: Column) -> Column:
        """Infer a file's kind from the configured paths, falling back to the names of its parent directories."""
        paths = {
            "train": self.train_path,
            "test": self.test_path,
            "template": self.template_path,
        }
        delimited_path = concat(lit("/"), relative_path, lit("/"))
        prefix_matches = (
            when(delimited_path.startswith(f"/{path.strip('/')}/"), kind)
            for kind, path in paths.items()
        )
        directory_matches = (
            when(delimited_path.contains(f"/{kind}/"), kind) for kind in NAMES_BY_KIND
        )
        return coalesce(
            *prefix_matches,
            file_kind(relative_path),
            *directory_matches,
            lit(UNKNOWN_KIND),
        )


def list_csv_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Recursively list the CSV files in a directory, with their ``length`` in bytes."""
    return spark.read.load(csv_dir, "binaryFile", **CSV_SEARCH)


def read_csv_lines(
    spark: SparkSession, csv_dir: str, paths: CsvPaths = CsvPaths()
) -> DataFrame:
    """Read all CSV files under a directory, compressed or not, as a ``csv_lines`` table.

    ``file_name`` has the form ``<kind>/<relative path>``. Large files are split across tasks, and each file has
    its own ID range. Within that range, a line's ID is the scaled byte offset of its split plus its row index in
    the task, so IDs are unique and increase within a file without a sort. IDs depend on how the files were
    split, so materialise the result before reusing it.
    """
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    root_depth = len(
        [part for part in qualified_uri(spark, csv_dir).split("/") if part]
    )
    relative_path = regexp_replace(path, rf"\A(?:[^/]+/+){{{root_depth}}}", "")

    id_range_size = (col("length") * LINE_IDS_PER_BYTE + MAX_LINES_PER_TASK).alias(
        "size"
    )
    file_name = concat_ws("/", paths.kind_of(relative_path), relative_path).alias(
        "file_name"
    )
    files_df = list_csv_files(spark, csv_dir).select(
        "_metadata.file_path", file_name, id_range_size
    )
    task_row_index = monotonically_increasing_id() % MAX_LINES_PER_TASK
    id_in_file = (
        col("_metadata.file_block_start") * LINE_IDS_PER_BYTE + task_row_index
    ).alias("in_file")
    lines_df = spark.read.text(csv_dir, lineSep="\n", **CSV_SEARCH).select(
        "_metadata.file_path", id_in_file, "value"
    )
    joined_df = lines_df.join(
        compute_bucket_offsets(files_df, [], ["file_name", "file_path"]), "file_path"
    )
    return joined_df.selectExpr(
        "start + in_file AS line_id", "file_name", "value AS line_text"
    )


def read_snapshot_files(
    spark: SparkSession, archive_dir: str, catalogue: Catalogue = CATALOGUE
) -> DataFrame:
    """Read the files under a directory as a ``snapshot_files`` table, keyed by their last three path segments.

    Paths are unique within a directory, so a file's ID is its catalogue position, or null if it is not catalogued.
    """
    files_df = spark.read.load(archive_dir, "binaryFile", recursiveFileLookup=True)
    path = substring_index("path", "/", -3)
    key_cols = {
        "file_id": catalogue.fetch_order(path).cast("bigint"),
        "file_path": path,
    }
    return files_df.withColumns(key_cols).withColumnsRenamed(
        {"modificationTime": "written_at", "length": "size_bytes"}
    )
