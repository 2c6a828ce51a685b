"""Tokenize and hash Arrow batches of text as contiguous byte buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

from starcast.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix64,
    offsets_of,
    concat_ranges,
    flags_to_offsets,
)

# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"

_SLICE_BYTES = 1 << 19
_SLICE_ROWS = 4096
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBuffer:
    """Texts concatenated in ``data``. Text ``i`` and its terminator span ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ending: bytes = b"\n") -> TextBuffer:
        """Concatenate string or binary values, terminating each with ``ending``. Nulls are treated as empty."""
        empty = pa.scalar(b"", pa.large_binary())
        ending = pa.scalar(ending, pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, ending
        )
        _, offsets, data = terminated.buffers()
        offsets = (
            np.frombuffer(offsets, np.int64, len(terminated) + 1)
            if len(terminated)
            else np.zeros(1, np.int64)
        )
        return cls(np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self) -> HashedWords:
        """Split on ASCII whitespace and hash each word. The texts must be terminated by whitespace."""
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        return HashedWords(
            starts,
            hash_spans(self.data, starts, stops),
            np.searchsorted(starts, self.offsets),
        )

    def cut(self, boundaries: np.ndarray) -> EncodedParts:
        """Split at the ascending byte positions in ``boundaries``, which must include all ``offsets``."""
        return EncodedParts.of(
            self.data, boundaries, np.searchsorted(boundaries, self.offsets)
        )

    def runs(self, byte_map: np.ndarray) -> EncodedParts:
        """Translate each byte through ``byte_map`` and return the non-zero runs. The terminator must map to zero."""
        translated = byte_map.take(self.data)
        in_run = translated != 0
        starts, stops = np.flatnonzero(np.diff(in_run, prepend=False)).reshape(-1, 2).T
        return EncodedParts.of(
            translated[in_run],
            offsets_of(stops - starts),
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class EncodedParts:
    """Dictionary-encoded substrings: ``codes`` index into ``distinct``. Text ``i``'s codes start at ``offsets[i]``."""

    distinct: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, boundaries: np.ndarray, offsets: np.ndarray
    ) -> EncodedParts:
        """Dictionary-encode the slices of ``data`` between consecutive ``boundaries``."""
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


@dataclass(frozen=True)
class HashedWords:
    """Each word's start position and 64-bit hash. The words of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each span."""
    values = sliding_uint64_view(data)
    sizes = stops - starts
    hashes = mix64(
        values[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    chunk_hashes = mix64(
        values[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_indices] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunk_hashes + offsets.astype(np.uint64)), offsets_of(n_extra_chunks)[:-1]
    )
    return hashes


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``size`` consecutive hashes."""
    combined = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for offset in range(size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def slices(texts: pa.Array, n_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into slices of about ``n_bytes``, to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cumulative_sizes = offsets_of(np.maximum(sizes, n_bytes // _SLICE_ROWS))[:-1]
    for start, stop in pairwise(flags_to_offsets(changes(cumulative_sizes // n_bytes))):
        yield texts[start:stop]


def per_text(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text: Column | str,
    n_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``slices`` of a text column as an Arrow UDF. Nulls are treated as empty strings."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch, n_bytes))

    return arrow_udf(apply_to_slices, from_arrow_type(return_type))(
        coalesce(text, lit(""))
    )
