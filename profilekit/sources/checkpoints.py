"""Model checkpoint storage."""

import io
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from profilekit.sources.files import get_last_numbered_name, publish, read_bytes

NETWORK = "block"
LINEAR = "linear"
LEVEL_MAP = "level_map"


class Checkpoint(NamedTuple):
    """A model's flattened arrays keyed by name, with its architecture, trial and number of trained epochs."""

    model_id: int
    trial: str
    trained_epochs: int
    arrays: dict[str, np.ndarray]
    architecture: str = NETWORK


def checkpoint_from_row(table: pa.Table, row_index: int) -> Checkpoint:
    """Build a checkpoint from one row of a table in the ``saved_models`` format.

    ``saved_models`` itself holds networks and has no architecture column, so the default is ``NETWORK``.
    """
    metadata = {
        name: table[name][row_index].as_py()
        for name in Checkpoint._fields
        if name in table.column_names
    }
    arrays = {
        name: table[name][row_index].values.to_numpy(zero_copy_only=False)
        for name in table.column_names
        if name not in metadata
    }
    return Checkpoint(arrays=arrays, **metadata)


class CheckpointFolder:
    """A directory of a trial's checkpoints, each stored as a single-row Parquet file.

    Spark can read the directory as a table in the ``saved_models`` format. Files are written atomically
    and are immutable, so an interrupted job cannot corrupt earlier checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        architecture: str,
        trial: str,
        first_id: int = 1,
    ):
        self._spark = spark
        self._path = path
        self._architecture = architecture
        self._trial = trial
        self._newest_name = get_last_numbered_name(spark, path)
        self._next_id = max(
            first_id,
            (
                int(self._newest_name.removesuffix(".parquet")) + 1
                if self._newest_name
                else 0
            ),
        )

    def save(self, trained_epochs: int, arrays: Mapping[str, np.ndarray]) -> None:
        """Save a new checkpoint with a strictly increasing ``model_id``."""
        model_id = self._next_id
        file_name = f"{self._next_id:019d}.parquet"
        columns = {
            "model_id": pa.array([model_id], pa.int64()),
            "trial": pa.array([self._trial]),
            "trained_epochs": pa.array([trained_epochs], pa.int32()),
            "architecture": pa.array([self._architecture]),
        }
        for name, values in arrays.items():
            columns[name] = pa.ListArray.from_arrays([0, values.size], values.ravel())
        buffer = io.BytesIO()
        pq.write_table(
            pa.table(columns), buffer, use_dictionary=False, compression="none"
        )
        publish(self._spark, f"{self._path}/{file_name}", buffer.getvalue())
        self._newest_name, self._next_id = file_name, model_id + 1

    def newest(self) -> Checkpoint | None:
        """Return the latest checkpoint, or ``None`` if none has been saved."""
        if not self._newest_name:
            return None
        content = read_bytes(self._spark, f"{self._path}/{self._newest_name}")
        return checkpoint_from_row(pq.ParquetFile(pa.BufferReader(content)).read(), 0)
