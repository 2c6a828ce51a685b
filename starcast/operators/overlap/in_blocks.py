"""Weights for ids that fit in a block. Posting lists are shuffled to the blocks, and matches are processed locally.

As the number of blocks grows, a whole list is more often shuffled for a single out-of-area rating. Blocks with small
outputs are therefore grouped into a *delivery*, which runs in one task and shares one packed copy of each list.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, expr

from starcast.functions.narrow import bitpack_columns
from starcast.operators.blocks import BlockAssignment, by_block
from starcast.operators.overlap.club_kernel import HubSetKernel, pack_hub_sets
from starcast.operators.overlap.clubs import HubSets
from starcast.operators.overlap.kernel import BlockKernel, Matches
from starcast.operators.overlap.lists import TILE_KEYS, OverlapSizes, explode_tiles
from starcast.operators.overlap.portions import portions
from starcast.operators.overlap.slots import HubSlots
from starcast.operators.weighting import Weighting
from starcast.workspace import MAX_BUCKETS, store, store_bucketed, compute_task_count

_MEMBER = np.dtype([("neighbor", "<i8"), ("y", "<f8"), ("mirrored", "?")])
_UNCENTERED_MEMBER = np.dtype([("neighbor", "<i8"), ("stars", "<f8")])
_PAIR_SCHEMA = "id bigint, neighbor bigint, n_common bigint, weight double"
_EVIDENCE_SCHEMA = (
    "id bigint, key bigint, n_neighbors bigint, weight_sum double, deviation_sum double"
)
_NEIGHBOR_SCHEMA = "id bigint, key bigint, neighbor bigint, weight double, stars double, deviation double, hub_weight double"

# Every wave rescans all tiles, so the number of waves must not grow with the input.
_MAX_WAVES = 4
_MEMBERS_PER_BUCKET = 500_000

# A task holds the entire output of its delivery in memory.
_ROWS_PER_DELIVERY = 5_000_000
_DELIVERIES_PER_CORE = 2


@dataclass(frozen=True)
class BlockOverlaps:
    """Computes the ``Overlaps`` results for ids that are assigned to a block."""

    blocks: BlockAssignment
    members: DataFrame
    n_members: int
    weighting: Weighting
    slots: HubSlots | HubSets
    sizes: OverlapSizes
    stored_by_key: bool

    def pairs(self, min_common: int) -> DataFrame:
        """Compute ``Overlaps.pairs`` for the ids in blocks.

        A block has few enough ids for a file's dictionary encoding, but its neighbours have high cardinality. The
        output is sorted by neighbour so that repeated neighbour ids are adjacent and compress well when written.
        """
        return self._run(
            lambda kernel: kernel.pairs(min_common), _PAIR_SCHEMA, order="neighbor"
        )

    def strongest(self, k: int, min_common: int) -> DataFrame:
        """Compute ``Overlaps.strongest`` for the ids in blocks."""
        schema = f"{_PAIR_SCHEMA}, rank int"
        n_deliveries = self._delivery_count(rows_per_lookup=k / max(1, min_common))
        return self._run(
            lambda kernel: kernel.strongest(k, min_common),
            schema,
            n_deliveries=n_deliveries,
        )

    def shared(self, k: int, min_common: int) -> DataFrame:
        """Compute ``Overlaps.shared`` for the ids in blocks. Lookups must include ``own_stars`` and ``hub_stars``."""
        schema = "id bigint, neighbor bigint, key bigint, own_stars double, neighbor_stars double"
        star_cols = ["stars", *self.slots.columns("their_hub_stars")]
        shared = self._run(
            lambda kernel: kernel.shared(k, min_common), schema, *star_cols
        )
        return shared.withColumnRenamed("own_stars", "stars")

    def weights(self) -> DataFrame:
        """Compute ``Overlaps.weights`` for the ids in blocks."""
        return self._run(BlockKernel.weights, _PAIR_SCHEMA)

    def neighbors(self) -> DataFrame:
        """Return each request's candidates that have a positive ``weight``, or a ``hub_weight`` in its hub sum."""
        return self._run(BlockKernel.neighbors, _NEIGHBOR_SCHEMA, *self._to_estimate)

    def evidence(self) -> DataFrame:
        """Aggregate each request's ``neighbors``, subtracting what their hub weights contribute to its hub sum.

        The aggregates are far smaller than the replicated lists they come from. Large jobs therefore run in sequential
        *waves*, each of which materializes its aggregates and frees its lists before the next one starts.
        """
        value_cols = self._to_estimate
        n_deliveries = self._delivery_count(rows_per_lookup=1)
        n_waves = min(_MAX_WAVES, math.ceil(n_deliveries / self.sizes.wave))
        return self._run(
            BlockKernel.evidence,
            _EVIDENCE_SCHEMA,
            *value_cols,
            n_deliveries=n_deliveries,
            n_waves=n_waves,
        )

    def strongest_neighbors(self, k: int) -> DataFrame:
        """Return the ``neighbors`` that affect each request's top ``k``. A ``rank`` is final unless ``contested``."""
        schema = f"{_NEIGHBOR_SCHEMA}, rank int, contested boolean"
        return self._run(
            lambda kernel: kernel.strongest_neighbors(k), schema, *self._to_estimate
        )

    @property
    def _to_estimate(self) -> list[str]:
        return [
            "total",
            "divisor",
            "stars",
            *self._record_slots.columns("their_hub_stars"),
        ]

    @property
    def _record_slots(self) -> HubSlots:
        """The slots in each member's record. Hub sets have variable length, so they are packed separately."""
        return HubSlots(0) if isinstance(self.slots, HubSets) else self.slots

    def _delivery_count(self, rows_per_lookup: float) -> int:
        """Return the fewest deliveries that each fit in a task and use all cores. Hubs make member records wider."""
        n_blocks = self.blocks.n_blocks
        n_lookups = self.blocks.n_light_rows
        sizes = self.sizes
        min_deliveries = max(
            n_blocks * max(1, self.slots.n) / sizes.delivery,
            n_lookups / sizes.lookups,
            n_lookups * rows_per_lookup / _ROWS_PER_DELIVERY,
            _DELIVERIES_PER_CORE
            * self.members.sparkSession.sparkContext.defaultParallelism,
            _MAX_WAVES,
        )
        return min(n_blocks, math.ceil(min_deliveries))

    def _run(
        self,
        compute: Callable[[BlockKernel], Iterator[Matches]],
        schema: str,
        *value_cols: str,
        n_deliveries: int | None = None,
        n_waves: int = 1,
        order: str | None = None,
    ) -> DataFrame:
        """Run ``compute`` on each block and the members it needs, with their weighting inputs and ``value_cols``.

        The ``block`` column identifies the delivery, and ``part`` the original block. By default a delivery has one
        block. If ``order`` is given, each delivery's output is sorted by that column.
        """
        weighting = self.weighting
        slots = self._record_slots
        with_hub_sets = isinstance(self.slots, HubSets)
        output_cols = [column.split()[0] for column in schema.split(",")]
        layouts = self._layouts(value_cols)

        def run_portion(lookups: pa.Table, lists: pa.Table) -> pa.Table:
            kernel_args = lookups, lists, layouts, weighting
            batches = compute(
                HubSetKernel(*kernel_args)
                if with_hub_sets
                else BlockKernel(*kernel_args, slots)
            )
            return pa.concat_tables(
                pa.table({name: batch[name] for name in output_cols})
                for batch in batches
            )

        def run_block(lookups: pa.Table, lists: pa.Table) -> pa.Table:
            result = pa.concat_tables(starmap(run_portion, portions(lookups, lists)))
            return (
                result.take(np.argsort(np.asarray(result[order]), stable=True))
                if order
                else result
            )

        light_df = self.blocks.rows.where("block IS NOT NULL").withColumn(
            "part", col("block")
        )
        if (
            n_deliveries := n_deliveries or self.blocks.n_blocks
        ) < self.blocks.n_blocks:
            light_df = light_df.withColumn("block", col("part") % n_deliveries)
        n_blocks = math.ceil(n_deliveries / n_waves)
        tiles = _pack_tiles(
            self._members_for(light_df), layouts, with_hub_sets, self.stored_by_key
        )
        detail_exprs = {
            name: expr(f"if(detailed, {name}, NULL)")
            for name in tiles.drop(*TILE_KEYS, "members").columns
        }

        def run_wave(lookups: DataFrame, tiles: DataFrame) -> DataFrame:
            routes = lookups.groupBy("block", "list_id", "list_size").agg(
                bool_or("detailed").alias("detailed")
            )
            lists = (
                explode_tiles(routes, self.sizes.tile)
                .join(tiles, TILE_KEYS)
                .drop("tile")
                .withColumns(detail_exprs)
            )
            lookups = lookups.drop("short", "list_size", "detailed")
            return (
                by_block(lookups, n_blocks)
                .cogroup(by_block(lists, n_blocks))
                .applyInArrow(run_block, schema)
            )

        if n_waves == 1:
            return run_wave(light_df, tiles)
        n_buckets = min(
            MAX_BUCKETS,
            compute_task_count(tiles.sparkSession, self.n_members, _MEMBERS_PER_BUCKET),
        )
        tiles = store_bucketed(
            tiles.repartition(n_buckets, *TILE_KEYS), "tiles", TILE_KEYS, n_buckets
        )
        wave_block = expr(f"int(block div {n_waves})")
        waves = (
            light_df.where(f"block % {n_waves} = {wave}").withColumn(
                "block", wave_block
            )
            for wave in range(n_waves)
        )
        return reduce(
            DataFrame.union,
            [store(run_wave(lookups, tiles), "wave") for lookups in waves],
        )

    def _layouts(self, value_cols: Sequence[str]) -> dict[str, np.dtype]:
        """Return the record layouts used to pack members and their details.

        Raw stars need a third of the bits of centred values, so the kernel does the centring whenever the centres are
        shuffled anyway.
        """
        slots = self._record_slots
        if self.weighting.centers_neighbors and "total" in value_cols:
            member_dtype, value_cols = _UNCENTERED_MEMBER, [
                name for name in value_cols if name != "stars"
            ]
        else:
            member_dtype, value_cols = _MEMBER, [
                *slots.columns("their_hub_y"),
                *value_cols,
            ]
        details = [
            *((name, "<i8") for name in slots.columns("their_hub")),
            *((name, "<f8") for name in value_cols),
        ]
        return (
            {"members": member_dtype, "details": np.dtype(details)}
            if details
            else {"members": member_dtype}
        )

    def _members_for(self, lookups: DataFrame) -> DataFrame:
        """Prune the posting lists that no block can need. For a small request batch, this removes most of them."""
        members = self.members.where(f"list_size <= {self.sizes.heavy}")
        if self.blocks.n_light_rows <= min(self.sizes.broadcast, self.n_members / 10):
            return members.join(
                broadcast(lookups.select("list_id")), "list_id", "left_semi"
            )
        return members


def _pack_tiles(
    members: DataFrame,
    layouts: dict[str, np.dtype],
    with_hub_sets: bool,
    colocated: bool,
) -> DataFrame:
    """Pack each tile into one row with a binary value per layout, or two rows if it spans two Arrow batches.

    The shuffle is skipped if each tile's members are already ``colocated`` in one partition.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(
                np.diff(batch["list_id"], prepend=-1)
                | np.diff(batch["tile"], prepend=-1)
            )
            tiles = batch.select(TILE_KEYS).take(starts)
            for name, layout in layouts.items():
                tiles = tiles.append_column(
                    name, bitpack_columns(batch, layout, starts)
                )
            yield (
                tiles.append_column("clubs", pack_hub_sets(batch, starts))
                if with_hub_sets
                else tiles
            )

    columns = [
        *TILE_KEYS,
        *(name for layout in layouts.values() for name in layout.names),
    ]
    schema = ", ".join(
        ["list_id bigint, tile bigint", *(f"{name} binary" for name in layouts)]
    )
    if with_hub_sets:
        columns = [*columns, "their_hub", "their_hub_y", "their_hub_stars"]
        schema = f"{schema}, clubs binary"
    members = (
        members.select(columns)
        if colocated
        else members.select(columns).repartition(*TILE_KEYS)
    )
    return members.sortWithinPartitions(*TILE_KEYS, "neighbor").mapInArrow(
        pack_batches, schema
    )
