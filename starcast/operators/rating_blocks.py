"""Ratings partitioned into bounded-size blocks, for iterative training that needs both vectors of every rating.

A plain join would shuffle a business's vector with each of its ratings, and send all ratings of a popular business to
one task. Instead, each pass over the ratings has two steps:

1. Each block receives one replica of the vectors it needs and computes its ratings' contribution to each of them.
2. The contributions to each vector are summed and applied. Even the most popular business has only one per block.

The ratings are stored once, bucketed by block, and never reshuffled: only vectors and contributions are shuffled.

An id that appears in more than ``fan_out`` blocks is a *hot id*. Its vector is replicated, and its contributions are
aggregated, in two stages. Any other id is a *singleton* in a block that holds exactly one of its ratings. The share of
replicas that belong to singletons grows with the number of blocks.

Training updates a *state*: a table with one row per ``side`` and ``id``, holding its ``places`` and any other columns.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from starcast.functions.matrices import (
    ArrowColumn,
    pack_rows,
    find_indices,
    sum_rows_by_group,
    unpack,
    unpack_rows,
)
from starcast.functions.stars import DEFAULT_STARS, clamp
from starcast.operators.areas import (
    MAX_LOCAL_RATINGS,
    should_detect_areas,
    find_areas,
    write_bucketed_by_user,
)
from starcast.operators.blocks import BlockAssignment, assign_blocks, by_block
from starcast.operators.fingerprints import fingerprint_ids, find_collision_free_hash
from starcast.operators.ratings import unpivot_sides, select_side, filter_usable
from starcast.operators.statistics import count_id_frequencies
from starcast.schema import PAIR_KEYS, SIDE_ID_KEYS, Side
from starcast.workspace import (
    prepare_lookup_table,
    scratch_scope,
    balance_hash_buckets,
    store,
    store_bucketed,
    store_with_metrics,
)

BLOCK_SIZE = 250_000
FAN_OUT = 4_096

# Blocks shrink, by at most a factor of 16, if there would be fewer than this many. The value is fixed so that the
# layout does not depend on the cluster size.
_PARALLEL_BLOCKS = 8

# A user's ratings are split into parts small enough for this many to fit in a block.
_PARTS_PER_BLOCK = 10

# Spark's default maximum number of buckets per table. Beyond that, blocks share buckets.
_MAX_BUCKETS = 100_000

_LONE_AT_ONCE = 20_000

_RATING = np.dtype(
    [("user", "<i4"), ("business", "<i4"), ("stars", "<f8"), ("copies", "<i8")]
)
_PACKED_SCHEMA = (
    "block int, ratings binary, ids array<struct<side: string, id: {}, n: bigint>>"
)
_CONTRIBUTION = "code bigint, place bigint, values binary"

# An id's first ``place`` is a unique surrogate key that is much smaller than the string id.
_CODE = "places[0] AS code"

# The lowest bit of ``place`` flags the id as a singleton in that block.
_LONE = "place % 2 = 1"

_TOTALS = {
    "n": "nvl(sum(copies), 0)",
    "n_distinct": "count(*)",
    "n_users": "approx_count_distinct(user_id)",
    "typical_stars": f"round(nvl(sum(copies * clamped) / sum(copies), {DEFAULT_STARS}), 3)",
    "hash": "bit_xor(xxhash64(user_id, business_id, stars, copies))",
}


@dataclass(frozen=True)
class RatingBlock:
    """The data for one block within a task.

    Attributes:
        state: the block's replica of the state rows that it needs.
        ratings: records of ``user`` and ``business`` (both row indices into a full state), ``stars`` and ``copies``.
    """

    state: pa.Table
    ratings: np.ndarray

    @property
    def n_left_out(self) -> int:
        """The number of user rows omitted from a business-only state. Users come first in a full state."""
        return (self.state["place"][0].as_py() & 0xFFFFFFFF) // 2

    @property
    def lone(self) -> np.ndarray:
        """The indices of the state rows whose ids are singletons in this block."""
        return _find_singleton_rows(self.state)


@dataclass(frozen=True)
class UpdateStep:
    """Defines how one pass over the ratings updates a state.

    Attributes:
        contribute: returns a matrix of ``width`` columns, with one row per row of the block's state.
        apply: takes state rows and their summed contributions, and returns the updated columns.
        reads: the state columns that ``contribute`` needs, as SQL expressions.
        discards: the columns that ``apply`` overwrites without reading.
        dtype: the precision in which contributions are shuffled.
        add_packed: replaces ``add`` for a step whose ``contribute`` packs each row in a custom format.
        finish_lone: computes the final contributions to singleton ids from their state rows and the blocks' partial
            results, for a step whose blocks do not need the ``discards`` columns of those ids.
    """

    contribute: Callable[[RatingBlock], np.ndarray | pa.BinaryArray]
    apply: Callable[[pa.Table, np.ndarray], dict[str, pa.Array]]
    width: int
    reads: Sequence[str] = ("features",)
    discards: Sequence[str] = ()
    dtype: DTypeLike = np.float64
    add_packed: Callable[[ArrowColumn, np.ndarray, int], np.ndarray] | None = None
    finish_lone: Callable[[pa.Table, np.ndarray], np.ndarray] | None = None

    def send(self, block: RatingBlock) -> tuple[np.ndarray, pa.BinaryArray]:
        """Return the indices of the block's state rows with a non-zero contribution, and the packed contributions."""
        values = self.contribute(block)
        if self.add_packed:
            indices = np.flatnonzero(pc.binary_length(values))
            return indices, values.take(indices)
        values = values.astype(self.dtype, copy=False)
        indices = np.flatnonzero(values.any(axis=1))
        return indices, pack_rows(values[indices])

    def receive(
        self, rows: pa.Table, received: pa.Table, row_indices: np.ndarray
    ) -> ArrowColumn:
        """Return the packed contributions to the given state rows, applying ``finish_lone`` to those of singleton ids."""
        if not self.finish_lone:
            return received["values"]
        values = unpack_rows(received["values"], self.width, self.dtype).copy()
        singletons = _find_singleton_rows(received)
        for batch in np.split(
            singletons, range(_LONE_AT_ONCE, len(singletons), _LONE_AT_ONCE)
        ):
            values[batch] = self.finish_lone(
                rows.drop_columns("places").take(row_indices[batch]), values[batch]
            )
        return pack_rows(values)

    def add(self, values: ArrowColumn, groups: np.ndarray, n_groups: int) -> np.ndarray:
        """Sum packed contributions or partial sums by group, into a matrix of ``width`` columns."""
        if self.add_packed:
            return self.add_packed(values, groups, n_groups)
        return sum_rows_by_group(
            groups, unpack_rows(values, self.width, self.dtype), n_groups
        )


class RatingBlocks:
    """The usable ratings, partitioned into blocks. The layout is independent of row order and of the cluster.

    Identical ratings are deduplicated, with their count in ``copies``. A user with ``n`` ratings is split into
    ``ceil(10 * n / block_size)`` parts, so nearly all users have one. A part is never split across blocks, and users
    with the same home key are co-located.

    With ``by_area``, large inputs are partitioned by their ``areas`` and shuffled with hashed ids. This shuffles far
    less data, and suits any training whose result is independent of the layout, which excludes mini-batch training.

    Attributes:
        ids: ``side``, ``id``, its rating count ``n``, and its ``places``, each of which encodes a block, a row index
            and a singleton flag.
        n_ratings: the number of ratings, including duplicates.
        users_whole: whether every user has a single part, and thus all their ratings in one block.
        fingerprint: a checksum that identifies this set of ratings.
        typical_stars: the approximate mean of the stars, each clamped to the rating scale.
    """

    def __init__(
        self,
        ratings: DataFrame,
        block_size: int = BLOCK_SIZE,
        fan_out: int = FAN_OUT,
        by_area: bool = False,
    ):
        with scratch_scope(ratings.sparkSession) as in_outer_scope:
            id_lookup = None
            if by_area and should_detect_areas(ratings.count()):
                id_lookup = store(count_id_frequencies(filter_usable(ratings)), "names")
                hash_id = find_collision_free_hash(id_lookup)
                rows, sizes = fingerprint_ids(
                    filter_usable(ratings), hash_id, *PAIR_KEYS
                ), fingerprint_ids(id_lookup, hash_id, "id")
                blocks, self.users_whole, metrics = _partition_by_locality(
                    rows, sizes, block_size
                )
                id_lookup = id_lookup.select(
                    "side", hash_id("id").alias("id"), col("id").alias("name")
                )
            else:
                rows, metrics = _count_distinct_ratings(ratings)
                blocks, self.users_whole = _partition_by_user(
                    rows, metrics["n_distinct"], metrics["n_users"], block_size
                )
            self.n_ratings: int = metrics["n"]
            self.fingerprint = f"{metrics['n']}:{metrics['hash']}"
            self.typical_stars: float = metrics["typical_stars"]

            self.n_blocks = blocks.n_blocks
            self._n_buckets = min(blocks.n_blocks, _MAX_BUCKETS)
            assigned = blocks.rows.select(*PAIR_KEYS, "stars", "copies", "block")
            assigned = balance_hash_buckets(
                assigned, "block", blocks.last_block + 1, self._n_buckets
            )
            grouped = assigned.repartition(self._n_buckets, "block").groupBy("block")
            id_type = assigned.schema["user_id"].dataType.simpleString()
            packed = grouped.applyInArrow(_pack_block, _PACKED_SCHEMA.format(id_type))
            packed = in_outer_scope(
                store_bucketed, packed, "rating-blocks", "block", self._n_buckets
            )

            places = sort_array(
                collect_list(
                    expr("shiftleft(bigint(block), 32) + 2 * pos + int(n = 1)")
                )
            )
            unflagged_places = transform(places, lambda place: place - place % 2)
            places = (
                when(size(places) > fan_out, unflagged_places)
                .otherwise(places)
                .alias("places")
            )
            entries = packed.select("block", posexplode("ids")).select(
                "block", "pos", "col.*"
            )
            ids = entries.groupBy(SIDE_ID_KEYS).agg(F.sum("n").alias("n"), places)
            if id_lookup is not None:
                ids = ids.join(id_lookup, SIDE_ID_KEYS).selectExpr(
                    "side", "name AS id", "n", "places"
                )
            self.ids = in_outer_scope(store, ids, "block-ids")
        self._ratings = packed.select("block", "ratings")
        self._fan_out = fan_out

    def state_of(self, vectors: DataFrame) -> DataFrame:
        """Build a state from a per-id table, which must cover every id in the ratings. Other rows are dropped."""
        return self.ids.select(*SIDE_ID_KEYS, "places").join(
            vectors.drop("places"), SIDE_ID_KEYS
        )

    def map(
        self,
        state: DataFrame,
        reads: Sequence[str],
        function: Callable[[RatingBlock], pa.Table],
        schema: str,
        masked_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``function`` to each block, which receives the state columns listed in ``reads``.

        The ``masked_cols`` are null for the block's singleton ids.
        """

        def process_block(ratings: pa.Table, copies: pa.Table) -> pa.Table:
            return function(
                RatingBlock(
                    copies.sort_by("place"), unpack(ratings["ratings"], _RATING)
                )
            )

        copies = self._copies(state.selectExpr("places", _CODE, *reads))
        copies = copies.withColumns(
            {name: expr(f"if({_LONE}, NULL, {name})") for name in masked_cols}
        )
        copies = copies.repartition(self._n_buckets, "block")
        return (
            self._ratings.groupBy("block")
            .cogroup(copies.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def update(
        self, state: DataFrame, step: UpdateStep, onto: DataFrame | None = None
    ) -> DataFrame:
        """Return the state after one pass over the ratings. If given, ``onto`` receives the contributions instead."""

        def compute_contributions(block: RatingBlock) -> pa.Table:
            indices, values = step.send(block)
            return (
                block.state.select(["code", "place"])
                .take(indices)
                .append_column("values", values)
            )

        def apply_contributions(rows: pa.Table, received: pa.Table) -> pa.Table:
            # Sum in a fixed order so that the result is bitwise reproducible across runs.
            received = received.sort_by("place")
            row_indices = find_indices(received["code"], rows["code"])
            updated_cols = step.apply(
                rows,
                step.add(
                    step.receive(rows, received, row_indices), row_indices, len(rows)
                ),
            )
            return pa.table(
                dict(zip(rows.column_names, rows.columns)) | updated_cols, arrow_schema
            )

        onto = state if onto is None else onto
        schema = onto.schema.toNullable()
        arrow_schema = to_arrow_schema(schema)
        masked_cols, dropped_cols = (
            (step.discards, ()) if step.finish_lone else ((), step.discards)
        )
        contributions = self.map(
            state, step.reads, compute_contributions, _CONTRIBUTION, masked_cols
        )
        if self.n_blocks > self._fan_out:
            contributions = self._relayed(contributions, step)
        singleton_cols = {
            name: expr(f"if(exists(places, place -> {_LONE}), {name}, NULL)")
            for name in masked_cols
        }
        rows = (
            onto.selectExpr("*", _CODE).drop(*dropped_cols).withColumns(singleton_cols)
        )
        partition_expr = f"pmod(hash(code), {self.n_blocks}) AS block"
        rows, received = (
            by_block(df.selectExpr("*", partition_expr), self.n_blocks)
            for df in (rows, contributions)
        )
        return rows.cogroup(received).applyInArrow(apply_contributions, schema)

    def _copies(self, state: DataFrame) -> DataFrame:
        """Replicate each state row once per ``place`` and add its ``block``. ``places`` must be the first column."""
        if self.n_blocks > (fan_out := self._fan_out):
            chunks = f"transform(sequence(1, size(places), {fan_out}), first -> slice(places, first, {fan_out}))"
            hot_chunks = state.where(f"size(places) > {fan_out}").withColumn(
                "places", explode(expr(chunks))
            )
            state = state.where(f"size(places) <= {fan_out}").union(
                hot_chunks.repartition(fan_out, col("places")[0])
            )
        copies = state.selectExpr("explode(places) AS place", *state.columns[1:])
        return copies.selectExpr("*", "int(shiftright(place, 32)) AS block")

    def _relayed(self, contributions: DataFrame, step: UpdateStep) -> DataFrame:
        """Pre-aggregate the contributions to hot ids over each range of blocks, leaving the others unchanged."""

        def sum_contributions(received: pa.Table) -> pa.Table:
            received = received.sort_by("place")
            total = step.add(received["values"], np.zeros(len(received), int), 1)
            return (
                received[:1]
                .select(["code", "place"])
                .append_column("values", pack_rows(total.astype(step.dtype)))
            )

        hot_ids = self.ids.where(f"size(places) > {self._fan_out}").selectExpr(_CODE)
        hot_ids = prepare_lookup_table(
            hot_ids, "widespread", 2 * self.n_ratings // self._fan_out
        )
        contributions = store(contributions, "contributions")
        salt = expr(f"shiftright(place, 32) div {self._fan_out}")
        hot_groups = (
            contributions.join(hot_ids, "code", "left_semi")
            .withColumn("relay", salt)
            .groupBy("code", "relay")
        )
        return contributions.join(hot_ids, "code", "left_anti").union(
            hot_groups.applyInArrow(sum_contributions, _CONTRIBUTION)
        )


def _find_singleton_rows(copies: pa.Table) -> np.ndarray:
    """Return the indices of the rows whose ``place`` has the singleton flag set."""
    return np.flatnonzero(np.asarray(copies["place"]) % 2)


def _count_distinct_ratings(ratings: DataFrame) -> tuple[DataFrame, dict]:
    """Return the deduplicated usable ratings, with their counts in ``copies``, and summary metrics."""
    rows = (
        filter_usable(ratings)
        .groupBy(*PAIR_KEYS, col("stars").cast("double"))
        .agg(count("*").alias("copies"))
    )
    rows = rows.toDF(*PAIR_KEYS, "stars", "copies").withColumn(
        "clamped", clamp(col("stars"))
    )
    stored, metrics = store_with_metrics(rows, "distinct-ratings", **_TOTALS)
    return stored.drop("clamped"), metrics


def _partition_by_user(
    rows: DataFrame, n_rows: int, n_users: int, block_size: int
) -> tuple[BlockAssignment, bool]:
    """Assign each user's parts to blocks. Return the assignment and whether every user has a single part."""
    part_size = math.ceil(block_size / _PARTS_PER_BLOCK)
    sizes = (
        unpivot_sides(rows)
        .groupBy(SIDE_ID_KEYS)
        .count()
        .where(f"side = '{Side.BUSINESS}' OR count > {part_size}")
    )
    sizes, metrics = store_with_metrics(
        sizes, "id-sizes", n_split=f"count_if(side = '{Side.USER}')"
    )
    with_counts = rows.join(select_side(sizes, Side.BUSINESS, "count"), "business_id")
    part_expr = "0"
    if metrics["n_split"]:
        split_users = prepare_lookup_table(
            select_side(sizes, Side.USER, "count"), "split-users", metrics["n_split"]
        )
        with_counts = with_counts.join(split_users, "user_id", "left")
        part_expr = (
            f"pmod(hash(business_id, stars), nvl(ceil(user_count / {part_size}), 1))"
        )
    with_counts = with_counts.selectExpr(
        *rows.columns,
        f"xxhash64(user_id) ^ {part_expr} AS id",
        "xxhash64(business_id) AS key",
        "business_count AS key_size",
        "1 AS load",
        f"if(business_count <= {MAX_LOCAL_RATINGS}, business_count, 0) AS saving",
    )
    # The user count is approximate, so double it for a safe upper bound.
    n_parts = 2 * n_users + n_rows // part_size
    return (
        assign_blocks(
            with_counts, n_parts, block_size, max_load=n_rows, cores=_PARALLEL_BLOCKS
        ),
        not metrics["n_split"],
    )


def _partition_by_locality(
    ratings: DataFrame, sizes: DataFrame, block_size: int
) -> tuple[BlockAssignment, bool, dict]:
    """Like ``_partition_by_user``, but also return summary metrics. Takes usable ratings with numeric ids and each id's ``n``."""
    part_size = math.ceil(block_size / _PARTS_PER_BLOCK)
    n_rows, n_users, n_parts, n_businesses = sizes.selectExpr(
        "nvl(sum(n) div 2, 0)",
        f"count_if(side = '{Side.USER}')",
        f"nvl(sum(if(side = '{Side.USER}', ceil(n / {part_size}), 0)), 0)",
        f"count_if(side = '{Side.BUSINESS}')",
    ).first()
    rows = ratings.selectExpr(*PAIR_KEYS, "double(stars) AS stars", "1L AS copies")
    part_expr = "0"
    copies = F.sum("copies").alias("copies")
    if n_parts > n_users:
        # Only a split user can have very many duplicate ratings. Pre-aggregate them before they land in one task.
        split_users = prepare_lookup_table(
            select_side(sizes.where(f"n > {part_size}"), Side.USER, "n"),
            "split",
            n_parts - n_users,
        )
        rows = (
            rows.groupBy(*PAIR_KEYS, "stars")
            .agg(copies)
            .join(split_users, "user_id", "left")
        )
        part_expr = (
            f"pmod(hash(business_id, stars), nvl(ceil(user_n / {part_size}), 1))"
        )
    rows = rows.join(
        prepare_lookup_table(
            select_side(sizes, Side.BUSINESS, "n"), "id-sizes", n_businesses
        ),
        "business_id",
    )
    rows = rows.selectExpr(
        *PAIR_KEYS,
        "stars",
        "copies",
        f"user_id ^ {part_expr} AS id",
        "business_n AS key_size",
    )
    rows = write_bucketed_by_user(rows, "ratings-by-user", "id", n_rows)
    edges = rows.selectExpr(
        "id AS user", "hash(business_id) AS business", "key_size AS n_raters"
    )

    distinct = rows.groupBy(
        "id", "user_id", col("business_id").alias("key"), "key_size", "stars"
    ).agg(copies)
    loads = distinct.selectExpr(
        "*", "1 AS load", f"if(key_size <= {MAX_LOCAL_RATINGS}, key_size, 0) AS saving"
    )
    detect_areas = partial(find_areas, edges, Side.USER, n_businesses)
    blocks = assign_blocks(
        loads,
        n_parts,
        block_size,
        max_load=n_rows,
        cores=_PARALLEL_BLOCKS,
        areas=detect_areas,
    )
    assigned = blocks.rows.withColumnRenamed("key", "business_id")
    metrics = (
        assigned.withColumn("clamped", clamp(col("stars")))
        .selectExpr(*_TOTALS.values())
        .first()
    )
    return (
        replace(blocks, rows=assigned),
        n_parts == n_users,
        dict(zip(_TOTALS, metrics)),
    )


def _pack_block(rows: pa.Table) -> pa.Table:
    """Pack a block into one row: its ``ids`` in a fixed order, and its ``ratings``, which reference them by index."""
    ratings, ids = np.empty(len(rows), _RATING), []
    ratings["stars"], ratings["copies"] = rows["stars"], rows["copies"]
    for side in Side:
        distinct_ids = rows[side.id_column].unique().sort()
        indices = find_indices(rows[side.id_column], distinct_ids)
        ratings[side.value] = indices + sum(map(len, ids))
        counts = np.bincount(indices, ratings["copies"]).astype(np.int64)
        ids.append(
            pa.StructArray.from_arrays(
                [pa.repeat(side.value, len(counts)), distinct_ids, counts],
                ["side", "id", "n"],
            )
        )
    ratings, ids = ratings[
        np.lexsort([ratings[name] for name in ("stars", "business", "user")])
    ], pa.concat_arrays(ids)
    id_list = pa.ListArray.from_arrays([0, len(ids)], ids)
    return pa.table(
        {"block": rows["block"][:1], "ratings": [ratings.tobytes()], "ids": id_list}
    )
