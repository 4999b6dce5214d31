"""Ragged arrays in NumPy, stored as a flat array of values and an array of row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about twenty times as much memory as the input text.
SLICE_BYTES = 3 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position and every position where any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(key: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(key)), len(key))


def distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is many times faster than hash-based ``np.unique`` at high cardinality."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers in the input dtype, wrapping on overflow. Empty rows sum to 0."""
    prefix_sums = np.concatenate(
        [np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)]
    )
    return np.diff(prefix_sums[offsets])


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into slices small enough to process in one batch."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each element holds the raw bytes of one row's values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
