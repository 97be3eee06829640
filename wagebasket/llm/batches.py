"""Conversions between Arrow batches and flat NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    text_columns: Sequence[str],
    max_bytes: int = 8 << 20,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose text size exceeds ``max_bytes`` by at most one row."""
    for batch in filter(len, batches):
        row_sizes = sum(
            pc.binary_length(batch[name]).to_numpy() for name in text_columns
        )
        split_indices = np.flatnonzero(np.diff(np.cumsum(row_sizes) // max_bytes)) + 1
        for start, end in zip([0, *split_indices], [*split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def pack_binary_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``values`` with the given lengths into one binary row each."""
    offsets = (
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]) * values.itemsize
    )
    return binary_array_from_buffers(np.ascontiguousarray(values), offsets).cast(
        pa.binary()
    )


def binary_array_from_buffers(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from a data buffer and row offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def binary_array_to_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and zero-based row offsets."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
