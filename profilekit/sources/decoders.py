"""Snapshot file decoders. Each takes a file's bytes and raises if it cannot parse them."""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# SNAP format: the header holds the magic bytes, the first grid column, the column count and the entry
# count. Each entry holds a null-padded name, a level count and then the values.
SNAP_MAGIC = b"SNAP"
SNAP_HEADER, SNAP_ENTRY = "<4s3H", "<16sH"
SNAP_MASKED = 2.0**120


class Snapshot(NamedTuple):
    """A decoded file's grid column range and its ``(name, values)`` entries in file order.

    Values are level-major arrays and may be masked.
    """

    first_col: int
    n_cols: int
    entries: list[tuple[str, np.ndarray]]


Decoder = Callable[[bytes], Snapshot]


def decode_snap(content: bytes) -> Snapshot:
    """Decode a SNAP file, raising if it is truncated or has trailing bytes."""
    magic, first_col, n_cols, n_entries = struct.unpack_from(SNAP_HEADER, content)
    if magic != SNAP_MAGIC:
        raise ValueError("this is no SNAP file")
    offset, entries = struct.calcsize(SNAP_HEADER), []
    for _ in range(n_entries):
        name, n_levels = struct.unpack_from(SNAP_ENTRY, content, offset)
        values = np.frombuffer(
            content, "<f8", n_levels * n_cols, offset + struct.calcsize(SNAP_ENTRY)
        )
        offset += struct.calcsize(SNAP_ENTRY) + values.nbytes
        entries.append(
            (
                name.rstrip(b"\0").decode("latin-1"),
                np.ma.array(values, mask=values == SNAP_MASKED),
            )
        )
    if offset != len(content):
        raise ValueError(f"{len(content) - offset} bytes follow the last entry")
    return Snapshot(first_col, n_cols, entries)


def decode_netcdf(content: bytes) -> Snapshot:
    """Decode a NetCDF file with an ``ncol`` dimension. Requires the ``netCDF4`` package on the executors."""
    try:
        import netCDF4
    except ImportError as exc:
        raise ImportError(
            "reading NetCDF needs the netCDF4 package; or pass another decoder"
        ) from exc
    with netCDF4.Dataset("snapshot.nc", memory=content) as dataset:
        entries = [(name, values[:]) for name, values in dataset.variables.items()]
        return Snapshot(0, len(dataset.dimensions["ncol"]), entries)
