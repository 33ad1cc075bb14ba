"""Ragged arrays stored as one flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to bounds (cumulative offsets starting at 0)."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    bounds = bounds_from_lengths(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.flatnonzero(np.diff(bounds))
    sums = np.add.reduceat(values, bounds[non_empty])
    result = np.zeros((len(bounds) - 1, *values.shape[1:]), sums.dtype)
    result[non_empty] = sums
    return result


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's index in ``sorted_values``, or ``len(sorted_values)`` if absent."""
    indices = np.searchsorted(sorted_values, targets)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != targets] = len(
            sorted_values
        )
    return indices


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert each list to a binary value containing its raw in-memory bytes."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each list of unsigned integers as one binary value of LEB128 varints."""
    values = values.astype(np.uint64)
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = bounds_from_lengths(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_column(data, offsets[bounds])


def unpack(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into values and bounds."""
    data, offsets = flatten_bytes(column)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.uint64)
    widths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - offset_from_end] & 127
        )
    return values, np.searchsorted(ends, offsets)


def pack_sorted(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Like ``pack``, but delta-encode ascending lists first to save space."""
    deltas = values - np.roll(values, 1)
    list_starts = bounds[:-1][np.diff(bounds) > 0]
    deltas[list_starts] = values[list_starts]
    return pack(deltas, bounds)


def unpack_sorted(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_sorted`` into values and bounds."""
    deltas, bounds = unpack(column)
    prefix_sums = np.cumsum(np.insert(deltas, 0, 0))
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )
