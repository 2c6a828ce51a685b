"""Deterministically shuffle rows into equal-sized shards using a Feistel permutation of the global row numbers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from starcast.llm.arrays import mix64
from starcast.llm.staging import stage
from starcast.operators.ranking import add_row_numbers

_N_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """An invertible permutation of ``range(n_rows)`` that needs no lookup table.

    A Feistel network permutes integers of an even bit width. Out-of-range results are fed back through the network
    until they are in range (*cycle walking*), which takes fewer than four passes on average.
    """

    n_rows: int
    n_shards: int
    seed: int = 0

    def place_of(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each row number."""
        slots, shards = np.divmod(
            self._walk(row_numbers, backwards=False), self.n_shards
        )
        return shards, slots

    def row_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the row number at each (shard, slot), so a data loader can find its position without any I/O."""
        return self._walk(slots * self.n_shards + shards, backwards=True)

    def _walk(self, indices: np.ndarray, backwards: bool) -> np.ndarray:
        if ((indices < 0) | (indices >= self.n_rows)).any():
            raise ValueError(f"there are only {self.n_rows} rows")
        indices, pending = indices.astype(np.uint64), np.arange(len(indices))
        while len(pending):
            indices[pending] = self._network(indices[pending], backwards)
            pending = pending[indices[pending] >= self.n_rows]
        return indices.astype(np.int64)

    def _network(self, indices: np.ndarray, backwards: bool) -> np.ndarray:
        half_bits = ((self.n_rows - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        round_keys = mix64(
            mix64(np.array([self.seed])) + np.arange(_N_FEISTEL_ROUNDS, dtype=np.uint64)
        )
        left, right = indices >> half_bits, indices & mask
        for key in round_keys[::-1] if backwards else round_keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return right << half_bits | left


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, order_by: str = "doc_id"
) -> DataFrame:
    """Add ``row_number`` (ordered by ``order_by``), ``shard`` and ``slot`` (consecutive position within the shard).

    Shard sizes differ by at most one row. Assignments depend only on the data and the seed, not on partitioning.
    Nulls sort first and ties are broken by a hash of the whole row. Duplicate rows each get their own slot, text
    length is ignored, and empty input gives empty output. Existing columns with these three names are replaced.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    row = struct("*").dropFields("row_number", "shard", "slot")
    sort_keys = {
        "first": col(order_by),
        "then": xxhash64(row.cast("string")),
        "copy": monotonically_increasing_id(),
    }
    keyed_df = stage(
        df.select(row, *sort_keys.values()).toDF("row", *sort_keys), "unsharded"
    )
    permutation = FeistelPermutation(keyed_df.count(), n_shards, seed)

    @arrow_udf("shard int, slot bigint")
    def get_shard_and_slot(row_numbers: pa.Array) -> pa.Array:
        shards, slots = permutation.place_of(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shards.astype(np.int32), slots], ["shard", "slot"]
        )

    numbered_df = add_row_numbers(keyed_df, [], list(sort_keys), "nth").selectExpr(
        "row", "nth - 1 AS row_number"
    )
    return numbered_df.withColumn("place", get_shard_and_slot("row_number")).select(
        "row.*", "row_number", "place.*"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write to a new directory partitioned by shard. Reading a shard's files in name order yields rows in slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
