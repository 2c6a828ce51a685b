"""Extract candidate duplicate passages and assign identical windows the same routing key.

A window's *anchor* is its minimizer: the smallest hash among its fixed-width substrings. Identical windows have the
same anchor, and adjacent windows usually share one. A window whose anchor occurs in only one document cannot be a
duplicate and is filtered out. All other windows with a given anchor use the routing key (``route``) of one of their
documents. Duplicated text therefore stays contiguous, and no duplicate is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starcast.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    mix64,
    concat_ranges,
    flags_to_offsets,
)
from starcast.llm.suffix_dedup.parcels import RECORD_BUNDLE_SCHEMA, RecordExchange
from starcast.llm.texts import SEPARATOR, TextBuffer, sliding_uint64_view
from starcast.operators.blocks import by_block

_PASSAGE_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, bytes binary, route bigint, n_salts bigint"
_ANCHOR_COUNT_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("route", "u4"),
        ("count", "u4"),
        ("source", "u4"),
        ("target", "u4"),
    ]
)

_PASSAGE_WINDOWS = 1024
_ROUTE_WINDOWS = 2048
_SCAN_WINDOWS = 1 << 15


@dataclass(frozen=True)
class WindowRouter:
    """Assigns routing keys to the ``length``-byte windows in ``n_bytes`` of text, using ``width``-byte anchors.

    To mitigate skew, an anchor gets one salt for every ``crowd`` occurrences.
    """

    length: int
    width: int
    n_bytes: int
    crowd: int

    def passages(
        self, segments_df: DataFrame, n_blocks: int, fan_out: int
    ) -> DataFrame:
        """Return the candidate duplicate passages in the segments, with their ``route`` and ``n_salts``.

        Segments and passages both hold the ``bytes`` at offset ``start`` of the document keyed by ``doc_id,
        text_hash``. Each block of segments emits one count per anchor, receives the repeated anchors back, and
        extracts its own passages.
        """
        exchange = RecordExchange(_ANCHOR_COUNT_DTYPE, n_blocks, fan_out)
        block = pmod(xxhash64("doc_id", "text_hash", "start"), lit(n_blocks)).cast(
            "int"
        )
        blocks = by_block(segments_df.withColumn("block", block), n_blocks)

        def count_anchors(key: tuple[pa.Scalar, ...], segments: pa.Table) -> pa.Table:
            anchor_counts = self._sightings(segments)
            anchor_counts["source"] = key[0].as_py()
            anchor_counts["target"] = anchor_counts["anchor"] // -(
                -(1 << self._anchor_bits) // n_blocks
            )
            return exchange.pack(anchor_counts, key[0].as_py())

        def assign_routes(key: tuple[pa.Scalar, ...], bundles: pa.Table) -> pa.Table:
            return exchange.pack(
                _route_repeated_anchors(exchange.unpack(bundles)), key[0].as_py()
            )

        def extract_passages(segments: pa.Table, bundles: pa.Table) -> pa.Table:
            return self._cut(segments, exchange.unpack(bundles))

        routes_df = exchange.deliver(
            blocks.applyInArrow(count_anchors, RECORD_BUNDLE_SCHEMA)
        ).applyInArrow(assign_routes, RECORD_BUNDLE_SCHEMA)
        return blocks.cogroup(exchange.deliver(routes_df)).applyInArrow(
            extract_passages, _PASSAGE_SCHEMA
        )

    @property
    def _anchor_bits(self) -> int:
        """Anchor hash width, chosen to make collisions rare. A collision only adds a few windows to the sort."""
        return min(63, self.n_bytes.bit_length() + 9)

    def _sightings(self, segments: pa.Table) -> np.ndarray:
        """Return each anchor's count and minimum routing key. An anchor found in only one segment counts once."""
        texts = TextBuffer.of(segments["bytes"].combine_chunks(), SEPARATOR)
        text_indices, starts, _, anchors = self._runs(texts)
        base_routes = mix64(segments["doc_id"].to_numpy()) % np.uint64(
            self.n_bytes // 128 + 1024
        )
        doc_offsets = (segments["start"].to_numpy() - texts.offsets[:-1])[
            text_indices
        ] + starts
        routes = base_routes.astype(np.uint32)[text_indices] + (
            doc_offsets // _ROUTE_WINDOWS
        ).astype(np.uint32)
        order = np.argsort(anchors)
        anchors = anchors[order]
        text_indices = text_indices[order]
        routes = routes[order]
        runs = flags_to_offsets(changes(anchors))
        n_text_changes = np.cumsum(changes(text_indices))
        anchor_counts = np.empty(len(runs) - 1, _ANCHOR_COUNT_DTYPE)
        anchor_counts["anchor"], anchor_counts["route"] = anchors[
            runs[:-1]
        ], np.minimum.reduceat(routes, runs[:-1])
        anchor_counts["count"] = np.where(
            n_text_changes[runs[1:] - 1] > n_text_changes[runs[:-1]], np.diff(runs), 1
        )
        return anchor_counts

    def _cut(self, segments: pa.Table, repeated: np.ndarray) -> pa.Table:
        """Merge adjacent windows into passages if they share a routing key and are all salted or all unsalted."""
        texts = TextBuffer.of(segments["bytes"].combine_chunks(), SEPARATOR)
        _, starts, stops, anchors = self._runs(texts)
        matches = (
            pc.index_in(anchors, pa.array(repeated["anchor"])).fill_null(-1).to_numpy()
        )
        starts, stops, repeated = (
            starts[matches >= 0],
            stops[matches >= 0],
            repeated.take(matches[matches >= 0]),
        )
        n_salts = -(-repeated["count"].astype(np.int64) // self.crowd)
        runs = flags_to_offsets(
            changes(repeated["route"])
            | changes(n_salts > 1)
            | (starts != np.roll(stops, 1))
        )
        starts, stops = starts[runs[:-1]], stops[runs[1:] - 1]

        n_passages = -((starts - stops) // _PASSAGE_WINDOWS)
        run_indices = np.repeat(np.arange(len(starts)), n_passages)
        starts = starts[run_indices] + _PASSAGE_WINDOWS * concat_ranges(
            np.zeros_like(n_passages), n_passages
        )
        stops = (
            np.minimum(stops[run_indices], starts + _PASSAGE_WINDOWS) + self.length - 1
        )
        text_indices = texts.text_at(starts)
        passages = {
            "doc_id": segments["doc_id"].take(text_indices),
            "text_hash": segments["text_hash"].take(text_indices),
            "start": segments["start"].to_numpy()[text_indices]
            + starts
            - texts.offsets[text_indices],
            "bytes": pa.array(
                [
                    texts.data[start:stop].tobytes()
                    for start, stop in zip(starts, stops)
                ],
                pa.binary(),
            ),
            "route": repeated["route"][runs[run_indices]].astype(np.int64),
            "n_salts": np.maximum.reduceat(n_salts, runs[:-1])[run_indices],
        }
        return pa.table(passages)

    def _runs(self, texts: TextBuffer) -> list[np.ndarray]:
        """Return the text index, start, stop and anchor of each run of windows that share an anchor."""
        return [np.concatenate(column) for column in zip(*self._scan(texts))]

    def _scan(self, texts: TextBuffer) -> Iterator[tuple[np.ndarray, ...]]:
        boundaries = np.sort(
            np.concatenate([texts.offsets, texts.offsets - self.length])
        )
        for chunk_start in range(0, len(texts.data), _SCAN_WINDOWS):
            chunk = texts.data[
                chunk_start : chunk_start + _SCAN_WINDOWS + self.length - 1
            ]
            anchors = _compute_anchor_hashes(chunk, self.length, self.width)
            is_run_start = changes(anchors)
            low, high = np.searchsorted(
                boundaries, [chunk_start, chunk_start + len(anchors)]
            )
            is_run_start[boundaries[low:high] - chunk_start] = True
            runs = chunk_start + flags_to_offsets(is_run_start)
            text_indices = texts.text_at(runs[:-1])
            in_bounds = np.flatnonzero(
                runs[:-1] + self.length < texts.offsets[text_indices + 1]
            )
            anchor_hashes = mix64(anchors[runs[in_bounds] - chunk_start]) >> (
                64 - self._anchor_bits
            )
            yield text_indices[in_bounds].astype(np.int32), runs[in_bounds], runs[
                in_bounds + 1
            ], anchor_hashes


def _compute_anchor_hashes(data: np.ndarray, length: int, width: int) -> np.ndarray:
    """Return the minimum hash over the ``width``-byte substrings of each ``length``-byte window."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    values = sliding_uint64_view(data).copy()
    values <<= 8 * max(0, 8 - width)
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in [*range(0, width - 8, 8), max(0, width - 8)]:
        hashes ^= values[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    n_covered, n_substrings = 1, length - width + 1
    while step := min(n_covered, n_substrings - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _route_repeated_anchors(anchor_counts: np.ndarray) -> np.ndarray:
    """Return the repeated anchors with their routing key and total count, addressed back to their source blocks."""
    order = np.argsort(anchor_counts["anchor"])
    is_first = changes(anchor_counts["anchor"][order])
    is_unique = is_first & np.roll(is_first, -1) & (anchor_counts["count"][order] == 1)
    repeated = anchor_counts.take(order[~is_unique])
    runs = flags_to_offsets(changes(repeated["anchor"]))
    counts = np.add.reduceat(repeated["count"], runs[:-1], dtype=np.int64)
    repeated["count"] = np.repeat(
        np.minimum(counts, np.iinfo(np.uint32).max), np.diff(runs)
    )
    repeated["route"] = np.repeat(
        np.minimum.reduceat(repeated["route"], runs[:-1]), np.diff(runs)
    )
    repeated["target"] = repeated["source"]
    return repeated
