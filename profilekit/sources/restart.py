"""Progress markers that let a restarted job skip completed work."""

import hashlib
import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from profilekit.sources.files import (
    claim_output_path,
    fingerprint_files,
    list_names,
    publish,
    read_bytes,
)
from profilekit.sources.outputs import collect_at_most

Unit = int | str
ROWS_PER_WRITE_BATCH = 2_000_000

logger = logging.getLogger(__name__)


class WorkUnitStats(NamedTuple):
    """A work unit's row count and a ``version`` that changes when its inputs change."""

    n_rows: int = 0
    version: int | None = 0


def fingerprint(tables: Iterable[DataFrame], *settings: object) -> str:
    """Return a short hash that changes with the tables' input files or the settings. No rows are read."""
    file_fingerprints = [
        fingerprint_files(df.sparkSession, df.inputFiles()) for df in tables
    ]
    return hashlib.sha256(repr((file_fingerprints, settings)).encode()).hexdigest()[:16]


def get_work_unit_stats(
    df: DataFrame, unit_col: Column, max_units: int
) -> dict[Unit, WorkUnitStats]:
    """Return stats per work unit of a file-backed table. A unit's version changes with any file containing its rows."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    file_counts_df = (
        df.select(unit_col.alias("unit"), file_hash.alias("stamp"))
        .groupBy("unit", "stamp")
        .count()
    )
    unit_stats_df = file_counts_df.groupBy("unit").agg(F.sum("count"), bit_xor("stamp"))
    return {
        unit: WorkUnitStats(*stats)
        for unit, *stats in collect_at_most(unit_stats_df, max_units)
    }


class ProgressTracker:
    """Tracks the completed work units, such as chunks or months, of one output directory.

    Markers are valid only for the input fingerprint they were written with. They are stored inside the
    output directory, where readers ignore them and a full overwrite deletes them.
    """

    def __init__(self, spark: SparkSession, output_path: str, inputs_fingerprint: str):
        self._spark = spark
        self._folder = f"{output_path}/_finished/{inputs_fingerprint}"

    def finished(self) -> dict[Unit, WorkUnitStats]:
        """Return the latest recorded stats for each marked unit."""
        markers = (
            read_bytes(self._spark, f"{self._folder}/{name}")
            for name in list_names(self._spark, self._folder)
        )
        return {
            unit: WorkUnitStats(*stats)
            for marker in markers
            for unit, stats in json.loads(marker)
        }

    def mark(self, units: Mapping[Unit, WorkUnitStats] | None = None) -> None:
        """Record the state of ``units``, or mark the entire output complete if ``units`` is omitted."""
        marker_name = f"{len(list_names(self._spark, self._folder)):09d}.json"
        unit_stats = {"all": WorkUnitStats()} if units is None else units
        publish(
            self._spark,
            f"{self._folder}/{marker_name}",
            json.dumps(list(unit_stats.items())).encode(),
        )


def run_stage(
    spark: SparkSession,
    output_path: str,
    inputs_fingerprint: str,
    write_fn: Callable[[], object],
) -> None:
    """Call ``write_fn`` to populate ``output_path``, unless a previous run did so from the same inputs."""
    progress = ProgressTracker(spark, output_path, inputs_fingerprint)
    if progress.finished():
        logger.info("%s is up to date", output_path)
        return
    write_fn()
    progress.mark()


def _batch_units(
    row_counts: Mapping[Unit, int], rows_per_batch: int
) -> Iterator[list[Unit]]:
    batch, n_rows = [], 0
    for unit in sorted(row_counts):
        batch.append(unit)
        n_rows += row_counts[unit]
        if n_rows >= rows_per_batch:
            yield batch
            batch, n_rows = [], 0
    if batch:
        yield batch


def write_units(
    spark: SparkSession,
    path: str,
    partition_by: str,
    inputs_fingerprint: str,
    units: Mapping[Unit, WorkUnitStats],
    build_batch: Callable[[list[Unit]], DataFrame],
    rows_per_batch: int = ROWS_PER_WRITE_BATCH,
) -> None:
    """Incrementally update a partitioned table in batches, so that a failure loses at most one batch.

    ``build_batch(units)`` returns all rows of those units' partitions. Only new or changed units are built,
    and each fully overwrites its own partitions. If the fingerprint has changed, or a unit has shrunk and
    could leave a stale partition, the first batch overwrites the entire table.
    """
    claim_output_path(spark, path)
    progress = ProgressTracker(spark, path, inputs_fingerprint)
    finished = progress.finished()
    if any(
        unit not in units or units[unit].n_rows < stats.n_rows
        for unit, stats in finished.items()
    ):
        finished = {}
    pending = {
        unit: stats.n_rows
        for unit, stats in units.items()
        if finished.get(unit) != stats
    }
    logger.info("%s: %d of %d unit(s) to write", path, len(pending), len(units))
    for batch in _batch_units(pending, rows_per_batch) if units else [[]]:
        if finished:
            progress.mark({unit: units[unit]._replace(version=None) for unit in batch})
        writer = build_batch(batch).write.option(
            "partitionOverwriteMode", "dynamic" if finished else "static"
        )
        writer.parquet(path, mode="overwrite", partitionBy=partition_by)
        progress.mark(written_units := {unit: units[unit] for unit in batch})
        finished |= written_units
