"""Lossless bit-packing of record segments, used to compress lists that are sent to many tasks.

Each column is split into two 32-bit *fields*. Within a segment, a field uses frame-of-reference encoding: each value
is stored as its delta from the minimum, divided by a common step. An integer code takes about three bytes, a whole-
or half-star rating a few bits, and a constant zero bits.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.matrices import (
    ArrowColumn,
    pack_segments,
    get_segment_offsets,
    unpack,
)

_COUNT_DTYPE = np.dtype("<i4")
_FIELD_HEADER_DTYPE = np.dtype([("lowest", "<i8"), ("step", "<u4"), ("bits", "u1")])

# Sentinel that never occurs as the upper field of a float. It signals that the lower field is in units of 0.5.
_SPLIT_THRESHOLD = 2**31

_RECORDS_AT_ONCE = 50_000


def bitpack_columns(
    columns: Mapping, record_dtype: np.dtype, starts: np.ndarray
) -> pa.BinaryArray:
    """Bit-pack the columns named in ``record_dtype`` into one binary value per segment.

    ``starts`` holds the start index of each segment.
    """
    arrays = [
        np.asarray(columns[name]).astype(record_dtype[name])
        for name in record_dtype.names
    ]
    counts = np.diff(starts, append=len(arrays[0]))
    headers = np.zeros(len(starts), _header_dtype(record_dtype))
    scaled_deltas = []
    headers["count"] = counts
    for field, values in zip(
        headers["fields"].T,
        (half for array in arrays for half in _split(array, starts, counts)),
    ):
        field["lowest"] = np.minimum.reduceat(values, starts)
        deltas = values - field["lowest"].repeat(counts)
        field["step"] = np.gcd.reduceat(deltas, starts).clip(1)
        scaled_deltas.append(deltas // field["step"].repeat(counts))
        field["bits"] = np.frexp(np.maximum.reduceat(scaled_deltas[-1], starts))[1]

    sizes = (
        headers.itemsize
        + (counts * headers["fields"]["bits"].sum(axis=1, dtype=np.int64) + 7) // 8
    )
    byte_offsets = sizes.cumsum() - sizes
    words = np.zeros(sizes.sum() // 4 + 2, "<u4")
    for values, bit_offsets in zip(
        scaled_deltas, _iter_bit_offsets(headers, byte_offsets)
    ):
        shifted = values << (bit_offsets & 31)
        np.add.at(words, bit_offsets >> 5, shifted.astype("<u4"))
        np.add.at(words, (bit_offsets >> 5) + 1, (shifted >> 32).astype("<u4"))
    data = words.view(np.uint8)[: sizes.sum()]
    data[byte_offsets[:, None] + np.arange(headers.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, headers.itemsize)
    return pack_segments(data, byte_offsets)


def unpack_columns(
    packed: ArrowColumn, record_dtype: np.dtype
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the decoded columns, concatenated across segments, and the segment offsets including the final end."""
    header_dtype = _header_dtype(record_dtype)
    data = np.pad(unpack(packed, np.uint8), (0, _header_dtype(record_dtype).itemsize))
    byte_offsets = get_segment_offsets(packed, np.uint8)[:-1]
    headers = _unaligned_view(data, header_dtype)[byte_offsets]
    words = _unaligned_view(data, np.dtype("<i8"))
    record_offsets = np.append(0, headers["count"].cumsum())
    columns = {
        name: np.empty(record_offsets[-1], record_dtype[name])
        for name in record_dtype.names
    }
    chunk_starts = np.flatnonzero(
        np.diff(record_offsets[:-1] // _RECORDS_AT_ONCE, prepend=-1)
    )
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(headers)]):
        fields = _read_fields(words, headers[start:stop], byte_offsets[start:stop])
        for column in columns.values():
            column[record_offsets[start] : record_offsets[stop]] = _merge(
                next(fields), next(fields), column.dtype
            )
    return columns, record_offsets


def get_record_counts(packed: ArrowColumn) -> np.ndarray:
    """Return the record count of each segment without decoding its records."""
    return unpack(pc.binary_slice(packed, 0, _COUNT_DTYPE.itemsize), _COUNT_DTYPE)


def _header_dtype(record_dtype: np.dtype) -> np.dtype:
    return np.dtype(
        [
            ("count", _COUNT_DTYPE),
            ("fields", _FIELD_HEADER_DTYPE, (2 * len(record_dtype),)),
        ]
    )


def _split(
    column: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split a column into upper and lower fields. The upper field is constant for small numbers of either sign."""
    int_values = (
        column.view(np.int64) if column.dtype.kind == "f" else column.astype(np.int64)
    )
    lower = int_values.astype(np.int32).astype(np.int64)
    upper = (int_values - lower) >> 32
    if column.dtype.kind != "f":
        return upper, lower
    half_units = (2 * np.where(np.abs(column) < 2**30, column, 0)).astype(np.int64)
    use_half_units = np.logical_and.reduceat(
        (half_units / 2).view(np.int64) == int_values, starts
    ).repeat(counts)
    return np.where(use_half_units, _SPLIT_THRESHOLD, upper), np.where(
        use_half_units, half_units, lower
    )


def _merge(upper: np.ndarray, lower: np.ndarray, dtype: np.dtype) -> np.ndarray:
    int_values = (upper << 32) + lower
    return (
        np.where(upper == _SPLIT_THRESHOLD, lower / 2, int_values.view(np.float64))
        if dtype.kind == "f"
        else int_values
    )


def _iter_bit_offsets(
    headers: np.ndarray, byte_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """For each field, yield the bit offset of every record's value, given each segment's starting byte offset."""
    counts = headers["count"]
    bits = headers["fields"]["bits"].astype(np.int64)
    record_indices = np.arange(counts.sum()) - (counts.cumsum() - counts).repeat(counts)
    bit_offsets = (8 * (byte_offsets + headers.itemsize)).repeat(
        counts
    ) + record_indices * bits.sum(axis=1).repeat(counts)
    for widths in bits.T:
        yield bit_offsets
        if widths.any():
            bit_offsets = bit_offsets + widths.repeat(counts)


def _read_fields(
    words: np.ndarray, headers: np.ndarray, byte_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    counts = headers["count"]
    for field, bit_offsets in zip(
        headers["fields"].T, _iter_bit_offsets(headers, byte_offsets)
    ):
        values = field["lowest"].repeat(counts)
        if field["bits"].any():
            masks = (1 << field["bits"].astype(np.int64)) - 1
            values += (
                (words[bit_offsets >> 3] >> (bit_offsets & 7)) & masks.repeat(counts)
            ) * field["step"].repeat(counts)
        yield values


def _unaligned_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view whose element ``n`` is the value starting at byte ``n``."""
    return np.ndarray(len(data) - dtype.itemsize + 1, dtype, data, strides=(1,))
