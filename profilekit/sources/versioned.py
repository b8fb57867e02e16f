"""A versioned Parquet table with atomic updates, so readers never see a partial write."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from profilekit.sources.files import (
    claim_output_path,
    get_last_numbered_name,
    list_names,
    publish,
    read_bytes,
)
from profilekit.sources.outputs import create_local_dataframe


class VersionedTable:
    """A table whose updates are written to new directories and become visible once a commit file lists them.

    ``<path>/version=N`` holds the data written by update N, and ``<path>/_commits/N.json`` lists the
    directories that make up that version. With ``partition_by``, an update overwrites only the partitions
    it has rows for and leaves all other files untouched. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self.columns: list[str] = self._schema.names
        commit_file = get_last_numbered_name(spark, f"{path}/_commits")
        latest_commit = (
            json.loads(read_bytes(spark, f"{path}/_commits/{commit_file}"))
            if commit_file
            else {}
        )
        self.version: int = latest_commit.get("version", 0)
        self._folders: dict[str, int] = latest_commit.get("folders", {})

    @property
    def partitions(self) -> list[str]:
        """The partition column values of all non-empty partitions."""
        return [name.partition("=")[2] for name in self._folders]

    def read(self, partitions: Iterable[int | str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to the given partitions."""
        selected_dirs = self._folders.keys()
        if partitions is not None:
            selected_dirs &= {f"{self._partition_by}={value}" for value in partitions}
        if not selected_dirs:
            return create_local_dataframe(self._spark, [], self._schema)
        paths = [
            f"{self._path}/version={self._folders[name]}/{name}"
            for name in sorted(selected_dirs)
        ]
        df = (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )
        return df.select(*self.columns)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` or, if it is partitioned, only the partitions present in ``rows``."""
        claim_output_path(self._spark, self._path)
        version = self.version + 1
        version_dir = f"{self._path}/version={version}"
        rows.select(*self.columns).write.option(
            "partitionOverwriteMode", "static"
        ).parquet(version_dir, mode="overwrite", partitionBy=self._partition_by)
        written_partitions = (
            list_names(self._spark, version_dir) if self._partition_by else [""]
        )
        partition_versions = self._folders | dict.fromkeys(written_partitions, version)
        commit = json.dumps({"version": version, "folders": partition_versions})
        publish(
            self._spark, f"{self._path}/_commits/{version:012d}.json", commit.encode()
        )
        self.version, self._folders = version, partition_versions

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Rewrite the table, inserting ``rows`` and replacing any existing rows with matching keys."""
        self.replace(self.read().join(rows, list(keys), "left_anti").unionByName(rows))

    def superseded_folders(self) -> list[str]:
        """Return the old version directories that are no longer referenced, for a retention job to delete."""
        active_versions = set(self._folders.values())
        return [
            f"{self._path}/version={version}"
            for version in range(1, self.version)
            if version not in active_versions
        ]
