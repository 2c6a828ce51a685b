"""Conversions between Arrow columns and NumPy arrays, for use inside tasks.

*Packed* columns are binary columns that store numbers as raw bytes. Spark transfers and stores them much faster than
array columns, which it converts element by element.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows, with a minimum of one row per slice."""
    step = max(1, max_rows)
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )


def to_matrix(column: ArrowColumn, width: int) -> np.ndarray:
    """Convert a list column to a writable matrix with one row per list."""
    return (
        np.asarray(pc.list_flatten(column))
        .astype(np.float64)
        .reshape(len(column), width)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each row of a matrix into one binary value."""
    return pack_segments(matrix.ravel(), np.arange(len(matrix)) * matrix.shape[1])


def unpack_rows(column: ArrowColumn, width: int, dtype: DTypeLike) -> np.ndarray:
    """Unpack the output of ``pack_rows`` into a read-only matrix."""
    return unpack(column, dtype).reshape(len(column), width)


def pack_segments(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``values``, which may be a structured array, into one binary value.

    ``starts`` holds the start index of each segment.
    """
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack(column: ArrowColumn, dtype: DTypeLike) -> np.ndarray:
    """Unpack all values of a packed column into one flat, read-only array."""
    return np.frombuffer(b"".join(np.asarray(column)), dtype)


def get_segment_offsets(column: ArrowColumn, dtype: DTypeLike) -> np.ndarray:
    """Return each packed row's start offset in the unpacked array, followed by the last row's end offset."""
    return (
        np.append(0, np.cumsum(np.asarray(pc.binary_length(column))))
        // np.dtype(dtype).itemsize
    )


def find_indices(values: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return the index of each value in ``value_set``, which must contain all of them."""
    return np.asarray(pc.index_in(values, value_set=value_set))


def sum_rows_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of a matrix by zero-based group id."""
    width = matrix.shape[1]
    flat_indices = group_ids.astype(np.intp)[:, None] * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), matrix.ravel(), n_groups * width).reshape(
        n_groups, width
    )
