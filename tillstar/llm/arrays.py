"""NumPy helpers for processing runs and ranges in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, start + count)`` ranges into arrays of range indices and positions."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    shifts = np.repeat(starts - counts_to_offsets(counts)[:-1], counts)
    return range_indices, np.arange(len(range_indices)) + shifts


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_starts(is_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run that each row belongs to."""
    return np.maximum.accumulate(np.where(is_start, np.arange(len(is_start)), 0))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to ``limit``; oversized items get their own."""
    offsets = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` into one binary value that Spark treats as opaque bytes."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
