"""Decode raw snapshot files into slabs. Decoding runs in the scan task, so file content is not shuffled."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftleft, substring_index, when

from profilekit.functions.catalogue import INPUT_SIDE, OUTPUT_SIDE, Catalogue, path_side
from profilekit.layout import CHANNELS, STATE_PROFILES, TARGET_SCALARS
from profilekit.models.shapes import split_batches
from profilekit.operators.distribution import broadcast_or_salted_join
from profilekit.operators.numbering import with_row_number
from profilekit.sources.decoders import Decoder, Snapshot

VARIABLES_BY_SIDE = {INPUT_SIDE: CHANNELS, OUTPUT_SIDE: STATE_PROFILES + TARGET_SCALARS}
ENTRY_BITS = 16
FILE_METADATA_TYPES = {
    "file_id": "bigint",
    "file_path": "string",
    "written_at": "timestamp",
    "sim_month": "string",
}
SLAB_COLUMN_TYPES = {
    "entry_no": "int",
    "var_name": "string",
    "first_col": "int",
    "n_cols": "int",
    "vals": "array<double>",
}
LANDED_SCHEMA = """
    file_id bigint, entry_no int, slab_id bigint, folder string, file_name string, var_name string,
    first_col int, n_cols int, vals array<double>, written_at timestamp, sim_month string
"""


def _schema(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


FILE_VALIDATION_SCHEMA = _schema(
    FILE_METADATA_TYPES | {"n_slabs": "bigint", "reason": "string", "detail": "string"}
)


def _with_sides(files: DataFrame, catalogue: Catalogue) -> DataFrame:
    path = col("file_path")
    return files.select(
        *FILE_METADATA_TYPES,
        when(catalogue.has(path), path_side(path)).alias("side"),
        "content",
    )


def _get_required_entries(
    snapshot: Snapshot, side: str
) -> list[tuple[int, str, np.ndarray]]:
    return [
        (entry_no, *entry)
        for entry_no, entry in enumerate(snapshot.entries)
        if entry[0] in VARIABLES_BY_SIDE[side]
    ]


def _read(
    decoder: Decoder, side: str | None, content: bytes | None
) -> tuple[Snapshot | None, str | None, str | None]:
    """Return the decoded snapshot, or the rejection reason and any decoder error."""
    if side is None or content is None:
        return None, "no_content" if side else "stray_path", None
    try:
        return decoder(content), None, None
    except (ImportError, MemoryError):
        raise
    except Exception as error:
        return None, "unreadable", repr(error)


def validate_files(
    files: DataFrame, decoder: Decoder, catalogue: Catalogue
) -> DataFrame:
    """Return each file's metadata with its slab count ``n_slabs`` or its rejection ``reason``."""

    def validate_file(
        side: str | None, content: pa.Scalar
    ) -> tuple[int, str | None, str | None]:
        snapshot, *error_info = _read(decoder, side, content.as_py())
        return (
            len(_get_required_entries(snapshot, side)) if snapshot else 0
        ), *error_info

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_slabs, reasons, details = zip(
                *map(validate_file, batch["side"].to_pylist(), batch["content"])
            )
            errors = {
                "reason": pa.array(reasons, pa.string()),
                "detail": pa.array(details, pa.string()),
            }
            yield pa.record_batch(
                {name: batch[name] for name in FILE_METADATA_TYPES}
                | {"n_slabs": pa.array(n_slabs)}
                | errors
            )

    return _with_sides(files, catalogue).mapInArrow(
        validate_batches, FILE_VALIDATION_SCHEMA
    )


def _build_slab_batch(
    file_row: pa.RecordBatch, snapshot: Snapshot, side: str
) -> pa.RecordBatch:
    entries = _get_required_entries(snapshot, side)
    columns = {
        "entry_no": pa.array([entry_no for entry_no, _, _ in entries], pa.int32()),
        "var_name": pa.array([name for _, name, _ in entries], pa.string()),
        "first_col": np.full(len(entries), snapshot.first_col, np.int32),
        "n_cols": np.full(len(entries), snapshot.n_cols, np.int32),
        "vals": pa.ListArray.from_arrays(
            np.cumsum([0, *(values.size for _, _, values in entries)], dtype=np.int32),
            pa.array(
                np.ma.concatenate(
                    [np.empty(0), *(values.ravel() for _, _, values in entries)]
                )
            ),
        ),
    }
    return pa.record_batch(
        {
            name: pa.repeat(file_row[name][0], len(entries))
            for name in FILE_METADATA_TYPES
        }
        | columns
    )


def decode_files(files: DataFrame, decoder: Decoder, catalogue: Catalogue) -> DataFrame:
    """Decode readable catalogue files into one row per entry required for the file's side (input or output)."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in split_batches(batches, 1):
            side = file_row["side"][0].as_py()
            snapshot, _, _ = _read(decoder, side, file_row["content"][0].as_py())
            if snapshot:
                yield _build_slab_batch(file_row, snapshot, side)

    slabs = _with_sides(files, catalogue).mapInArrow(
        decode_batches, _schema(FILE_METADATA_TYPES | SLAB_COLUMN_TYPES)
    )
    path_cols = {
        "folder": substring_index("file_path", "/", 2),
        "file_name": substring_index("file_path", "/", -1),
    }
    return slabs.withColumns(path_cols).drop("file_path")


def file_ids_fit_slab_ids(files: DataFrame) -> bool:
    """Return whether every ``file_id`` can be packed with an entry number without overflowing a bigint."""
    limit = 1 << 63 - ENTRY_BITS
    return files.filter(~col("file_id").between(-limit, limit - 1)).isEmpty()


def with_slab_ids(
    slabs: DataFrame, files_to_rank: DataFrame | None = None
) -> DataFrame:
    """Add a ``slab_id`` that increases monotonically with ``file_id`` and ``entry_no``.

    If the file ids would overflow, pass ``files_to_rank`` to use each id's rank among those files instead.
    """
    if files_to_rank is None:
        slabs = slabs.withColumn("file_no", col("file_id"))
    else:
        ranks = with_row_number(files_to_rank.select("file_id"), "file_id", "file_no")
        slabs = broadcast_or_salted_join(slabs, ranks, "file_id", salt_by="entry_no")
    return slabs.withColumn(
        "slab_id", shiftleft("file_no", ENTRY_BITS) + col("entry_no")
    ).drop("file_no")
