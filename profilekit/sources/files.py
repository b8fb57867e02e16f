"""Utilities for small files on any Hadoop-compatible file system that Spark writes to."""

import json
import logging
import posixpath
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

from profilekit.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)


def new_work_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, inside the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="profilekit-"))
        checkpoint_dir = sc.getCheckpointDir()
    return posixpath.join(checkpoint_dir, "profilekit", f"{label}-{uuid.uuid4().hex}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


class ScratchFolder:
    """A temporary work directory. This is the only kind of directory the library ever deletes."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = new_work_path(spark, label)
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._location, True)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the URI with scheme and authority, for code that does not know Spark's default file system."""
    return _resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is not a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Create an ownership marker file next to ``path``, raising if the path already exists without one.

    Every write that may overwrite a previous run's output calls this first, so a misconfigured output
    directory cannot destroy user data.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    marker_path = hadoop_path.getParent().suffix(
        f"/.{hadoop_path.getName()}.profilekit"
    )
    if not fs.exists(marker_path):
        if fs.exists(hadoop_path):
            raise FileExistsError(
                f"{path} was not written by profilekit and will not be replaced"
            )
        fs.create(marker_path).close()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def fingerprint_files(spark: SparkSession, uris: Sequence[str]) -> int | None:
    """Hash the path, size and modification time of all files under the URIs' common root, without reading them."""
    if not uris:
        return None
    root = (
        uris[0] if len(uris) == 1 else posixpath.commonprefix(uris).rpartition("/")[0]
    )
    files_df = spark.read.load(unquote(root), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def get_last_numbered_name(spark: SparkSession, directory: str) -> str | None:
    """Return the lexicographically last name in a directory that starts with a digit, or ``None``."""
    fs, pattern = _resolve_hadoop_path(spark, f"{directory}/[0-9]*")
    sorted_statuses = fs.globStatus(pattern)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def publish(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing a hidden temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(
            f"{path} exists already; is another job writing to the same folder?"
        )
    temp_path = hadoop_path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not rename {temp_path} to {path}")


def write_report(spark: SparkSession, path: str, metrics: dict) -> None:
    """Log a run's metrics and write them as JSON alongside its output."""
    logger.info("%s: %s", path, metrics)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(metrics, indent=2).encode())
