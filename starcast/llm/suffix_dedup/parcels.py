"""Shuffle many small records as compressed bundles. As individual rows they would be larger than the corpus."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from starcast.llm.arrays import changes, offsets_of, flags_to_offsets, stable_argsort
from starcast.operators.blocks import by_block

RECORD_BUNDLE_SCHEMA = "block int, n_records int, records binary"


@dataclass(frozen=True)
class RecordExchange:
    """Shuffles records of one ``dtype`` to the block given by their ``target`` field.

    Each block sends at most ``fan_out`` bundles. If there are more blocks than that, the shuffle takes multiple
    hops so that bundles stay large enough to compress well.
    """

    dtype: np.dtype
    n_blocks: int
    fan_out: int

    def pack(self, records: np.ndarray, source: int, hop: int = 0) -> pa.Table:
        """Serialize the records of block ``source`` into one compressed bundle per destination block."""
        span = self._spans()[hop]
        blocks = (records["target"] // span * span + source % span).astype(np.int32)
        order = stable_argsort(blocks)
        rows = records.take(order).view(np.uint8).reshape(-1, self.dtype.itemsize)
        blocks = blocks[order]
        offsets = flags_to_offsets(changes(blocks))
        codec = pa.Codec("zstd")
        # Transpose so that bytes of the same significance are adjacent, which compresses much better.
        payloads = [
            codec.compress(rows[start:stop].T.copy(), asbytes=True)
            for start, stop in pairwise(offsets)
        ]
        columns = (
            blocks[offsets[:-1]],
            np.diff(offsets).astype(np.int32),
            pa.array(payloads, pa.binary()),
        )
        return pa.table(list(columns), names=["block", "n_records", "records"])

    def unpack(self, bundles: pa.Table) -> np.ndarray:
        """Deserialize bundles into a single array of records."""
        offsets = offsets_of(bundles["n_records"].to_numpy())
        codec = pa.Codec("zstd")
        rows = np.empty((offsets[-1], self.dtype.itemsize), np.uint8)
        for (start, stop), payload in zip(pairwise(offsets), bundles["records"]):
            columns = codec.decompress(payload.as_buffer(), rows[start:stop].size)
            rows[start:stop] = (
                np.frombuffer(columns, np.uint8).reshape(self.dtype.itemsize, -1).T
            )
        return rows.ravel().view(self.dtype)

    def deliver(self, bundles_df: DataFrame) -> GroupedData:
        """Shuffle the output of ``pack`` through any remaining hops and group it by target block."""
        for hop in range(1, len(self._spans())):
            bundles_df = self._forward(bundles_df, hop)
        return by_block(bundles_df, self.n_blocks)

    def _forward(self, bundles_df: DataFrame, hop: int) -> DataFrame:
        def repack(key: tuple[pa.Scalar, ...], bundles: pa.Table) -> pa.Table:
            return self.pack(self.unpack(bundles), key[0].as_py(), hop)

        return by_block(bundles_df, self.n_blocks).applyInArrow(
            repack, RECORD_BUNDLE_SCHEMA
        )

    def _spans(self) -> list[int]:
        """Return, for each hop, the size of the block range that contains both a record and its target afterwards."""
        n_hops = max(1, math.ceil(math.log(self.n_blocks, self.fan_out)))
        return [
            math.ceil(self.n_blocks ** (1 / n_hops)) ** hops_left
            for hops_left in reversed(range(n_hops))
        ]
