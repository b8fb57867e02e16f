"""Conversions between Arrow list arrays, record matrices, and [record, level, channel] arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from profilekit.layout import (
    LEVELS,
    N_INPUTS,
    N_TARGETS,
    PROFILE_STARTS,
    SCALAR_POSITIONS,
    TARGET_PROFILES,
    WINDOW_OFFSETS,
)

N_PROFILE_OUTPUTS = len(TARGET_PROFILES)
PROFILE_VIEW_POSITIONS = np.array(
    [
        [*(start + level for start in PROFILE_STARTS), *SCALAR_POSITIONS]
        for level in range(LEVELS)
    ]
)


def to_matrix(list_array: pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list. Null elements become NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
        .astype(dtype, copy=False)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``max_rows`` rows, so memory usage does not depend on the input batch size."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def record_matrices(
    records: pa.RecordBatch, dtype: type = np.float64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``x`` and ``targets`` columns as matrices. The records must be valid."""
    return to_matrix(records["x"], N_INPUTS, dtype), to_matrix(
        records["targets"], N_TARGETS, dtype
    )


def profile_view(x: np.ndarray) -> np.ndarray:
    """Rearrange [record, 556] inputs into [record, 60 levels, 25 channels]."""
    return x.take(PROFILE_VIEW_POSITIONS, axis=1)


def split_targets(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split [record, 368] targets into [record, 60, 6] profiles and [record, 8] scalars."""
    profiles, scalars = np.split(targets, [N_PROFILE_OUTPUTS * LEVELS], axis=1)
    return profiles.reshape(-1, N_PROFILE_OUTPUTS, LEVELS).swapaxes(1, 2), scalars


def fold_outputs(outputs: np.ndarray) -> np.ndarray:
    """Convert [record, 60, 14] outputs to 368 targets: six profiles, then the other channels averaged over levels."""
    profiles, scalars = np.split(outputs, [N_PROFILE_OUTPUTS], axis=2)
    return np.hstack(
        [
            profiles.swapaxes(1, 2).reshape(-1, N_PROFILE_OUTPUTS * LEVELS),
            scalars.mean(axis=1),
        ]
    )


def unfold_gradient(gradient: np.ndarray) -> np.ndarray:
    """Backpropagate a gradient through ``fold_outputs`` to the per-level outputs."""
    profiles, scalars = split_targets(gradient)
    return np.concatenate(
        [profiles, np.repeat(scalars[:, None] / LEVELS, LEVELS, axis=1)], axis=2
    )


def overlap(offset: int) -> tuple[slice, slice]:
    """Return slices for the levels that have a neighbour at ``offset`` and for those neighbours."""
    start = max(0, -offset)
    stop = LEVELS - max(0, offset)
    return slice(start, stop), slice(start + offset, stop + offset)


def level_windows(values: np.ndarray) -> np.ndarray:
    """Concatenate the channels at the four window offsets for each level, zero-padding at the boundaries."""
    windows = np.zeros(
        (len(values), LEVELS, len(WINDOW_OFFSETS), values.shape[2]), values.dtype
    )
    for index, offset in enumerate(WINDOW_OFFSETS):
        levels, neighbours = overlap(offset)
        windows[:, levels, index] = values[:, neighbours]
    return windows.reshape(len(values), LEVELS, -1)
