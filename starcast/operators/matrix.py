"""Sparse user-by-business rating matrix used by the neighbourhood methods."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
)

from starcast.operators.areas import (
    MAX_LOCAL_RATINGS,
    assign_user_areas,
    should_detect_areas,
    bucket_count,
    find_areas,
    write_bucketed_by_user,
)
from starcast.operators.fingerprints import (
    FingerprintFn,
    hash_functions,
    fingerprint_ids,
)
from starcast.operators.naming import decode_id_columns
from starcast.operators.ratings import join_sides, select_side, filter_usable
from starcast.operators.requests import distinct_pairs
from starcast.operators.statistics import compute_id_statistics
from starcast.schema import PAIR_KEYS, SIDE_ID_KEYS, Side
from starcast.workspace import (
    BROADCAST_ROWS,
    concurrently,
    in_this_scope,
    scratch_scope,
    store,
    store_bucketed,
    store_with_metrics,
    compute_task_count,
)

# Broadcast threshold for one side's code-to-id lookup table: about a million 22-character ids.
_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 40

# Sizes the id decoding tasks. Pair tables have roughly ten rows per cell.
_CELLS_PER_NAMING_TASK = 100_000

# A user with more cells than this would make a bucket too large.
_MAX_BUCKETED_CELLS = 100_000

# Counting ratings over this many hash groups of users detects such skew with a negligible shuffle.
_USER_GROUPS = 1_024


@dataclass(frozen=True)
class MatrixShape:
    """Matrix size: the cell count and, per side, the id count, maximum cells per id, and total id size in bytes."""

    n_cells: int
    n_ids: dict[Side, int]
    longest: dict[Side, int]
    id_bytes: dict[Side, int]

    @property
    def by_user(self) -> bool:
        """Whether the cells are bucketed by user, so that joins on the user do not shuffle them."""
        return (
            should_detect_areas(self.n_cells)
            and self.longest[Side.USER] <= _MAX_BUCKETED_CELLS
        )


@dataclass(frozen=True)
class RatingMatrix:
    """Ratings with ids dictionary-encoded as 64-bit codes, materialized once for reuse.

    Codes preserve the sort order of the ids, so ties can be broken without the strings. They are not consecutive.
    Statistics cover every usable rating, while a cell holds only the latest rating of its pair.

    Attributes:
        ids: ``side``, ``id``, ``code``, ``n``, ``n_distinct``, ``total`` and ``mean``.
        cells: ``stars``, and ``code``, ``n``, ``n_distinct`` and ``total`` of both ids, prefixed by their side.
    """

    ids: DataFrame
    cells: DataFrame
    shape: MatrixShape
    _beside_cells: Callable = field(
        default_factory=in_this_scope, repr=False, compare=False
    )

    @classmethod
    def from_ratings(cls, ratings: DataFrame) -> RatingMatrix:
        """Build the matrix. ``seq`` may have any sortable type; if it is absent, each pair keeps its highest rating."""
        return cls._build(ratings)[0]

    @classmethod
    def with_requests(
        cls, ratings: DataFrame, requests: DataFrame
    ) -> tuple[RatingMatrix, DataFrame]:
        """Build the matrix and concurrently encode the requests, as ``locate`` does."""
        return cls._build(ratings, requests)

    @classmethod
    def _build(cls, ratings: DataFrame, *requests: DataFrame) -> tuple:
        """Return the matrix, followed by each encoded request table. Ratings are shuffled by id fingerprint."""
        with scratch_scope(ratings.sparkSession) as in_outer_scope:
            for fingerprint in hash_functions():
                pairs = _deduplicate_pairs(ratings, fingerprint)
                ids, shape, n_collisions = in_outer_scope(
                    _build_id_table, ratings, pairs, fingerprint
                )
                if not n_collisions:
                    break
            cell_job = partial(
                _code_cells, pairs, fingerprint_ids(ids, fingerprint, "id"), shape
            )
            request_jobs = [partial(_encode_requests, df, ids) for df in requests]
            cells, *encoded_requests = in_outer_scope(
                concurrently, ratings.sparkSession, cell_job, *request_jobs
            )
        return cls(ids, cells, shape), *encoded_requests

    def rows(self, side: Side) -> DataFrame:
        """Return the cells oriented to one side: ``id`` and its statistics, ``stars``, and the other side's ``key``."""
        stat_exprs = [
            f"{side}_{name} AS {name}" for name in ("n", "n_distinct", "total")
        ]
        return self.cells.selectExpr(*orientation_exprs(side), "stars", *stat_exprs)

    def without_stars(self) -> RatingMatrix:
        """Return a binary matrix for co-occurrence work. Its constant stars and means take no space in packed lists."""
        constant_cols = [
            "stars",
            *(f"{side}_{name}" for side in Side for name in ("n", "total")),
        ]
        return replace(
            self, cells=self.cells.withColumns(dict.fromkeys(constant_cols, lit(1.0)))
        )

    def areas(self, side: Side) -> DataFrame:
        """Return one side's codes as ``id`` with their ``area``, omitting codes that have none."""
        links, business_areas = self._links_and_business_areas
        if side is Side.BUSINESS:
            return business_areas
        return assign_user_areas(links, business_areas, self.shape.n_ids[Side.BUSINESS])

    @cached_property
    def _links_and_business_areas(self) -> tuple[DataFrame, DataFrame]:
        """Links and business areas, shared by all methods and request batches, with the same lifetime as the cells."""
        return self._beside_cells(self._find_business_areas)

    def _find_business_areas(self) -> tuple[DataFrame, DataFrame]:
        local = self.cells.where(
            f"greatest(user_n_distinct, business_n_distinct) <= {MAX_LOCAL_RATINGS}"
        )
        links = local.selectExpr(
            "user_code AS user",
            "business_code AS business",
            "business_n_distinct AS n_raters",
        )
        if not self.shape.by_user:
            links = write_bucketed_by_user(links, "links", "user", self.shape.n_cells)
        return links, store(
            find_areas(links, Side.BUSINESS, self.shape.n_ids[Side.BUSINESS]),
            "business-areas",
        )

    def locate(self, requests: DataFrame) -> DataFrame:
        """Deduplicate requested pairs and add ``code``, ``mean`` and ``n_distinct`` of both ids (null if unknown)."""
        return _encode_requests(requests, self.ids)

    def decode(self, table: DataFrame, side: Side, **names: str) -> DataFrame:
        """Replace one side's code columns with ids. Each keyword maps a code column to the name of its id column."""
        for column, name in names.items():
            table = table.join(self._dictionary(side, column, name), column).drop(
                column
            )
        return table

    def decode_pairs(self, pairs: DataFrame, **names: tuple[Side, str]) -> DataFrame:
        """Decode a large pair table produced by blocks, without shuffling its rows.

        Each keyword maps a code column to its side and to the name of its id column.
        """
        large_sides = {
            side
            for side, _ in names.values()
            if self.shape.id_bytes[side] > _BROADCAST_BYTES
        }
        if large_sides:
            pairs = decode_id_columns(
                pairs,
                {
                    column: name
                    for column, (side, name) in names.items()
                    if side in large_sides
                },
                self.ids.where(
                    col("side").isin([side.value for side in large_sides])
                ).select("code", "id"),
                id_size=max(
                    self.shape.id_bytes[side] // self.shape.n_ids[side]
                    for side in large_sides
                ),
                n_tasks=compute_task_count(
                    pairs.sparkSession, self.shape.n_cells, _CELLS_PER_NAMING_TASK
                ),
            )
        for column, (side, name) in names.items():
            if side not in large_sides:
                pairs = self.decode(pairs, side, **{column: name})
        return pairs

    def join_by_codes(
        self, side: Side, left: DataFrame, right: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        """Run ``left.join(right, on, how)`` on one side's id columns, shuffling codes instead of id strings.

        Ids missing from the matrix stay unencoded. Falls back to a plain join if the ids are too large to broadcast.
        """
        if self.shape.id_bytes[side] > _BROADCAST_BYTES:
            return left.join(right, on, how)
        code_cols = {name: f"{name}_code" for name in on}

        def encode_join_keys(df: DataFrame) -> DataFrame:
            for name, code in code_cols.items():
                key_exprs = {
                    name: expr(f"if({code} IS NULL, {name}, '')"),
                    code: expr(f"nvl({code}, -1)"),
                }
                df = df.join(
                    self._dictionary(side, code, name), name, "left"
                ).withColumns(key_exprs)
            return df

        joined = encode_join_keys(left).join(
            encode_join_keys(right), [*code_cols.values(), *on], how
        )
        for name, code in code_cols.items():
            joined = joined.join(self._dictionary(side, code, "decoded"), code, "left")
            joined = joined.withColumn(name, coalesce("decoded", name)).drop(
                code, "decoded"
            )
        return joined

    def _dictionary(self, side: Side, code: str, name: str) -> DataFrame:
        """Return one side's code-to-id lookup table, broadcast if it fits to avoid shuffling the large pair tables."""
        ids = self.ids.where(f"side = '{side}'").selectExpr(
            f"code AS {code}", f"id AS {name}"
        )
        return broadcast(ids) if self.shape.id_bytes[side] <= _BROADCAST_BYTES else ids


def orientation_exprs(side: Side) -> list[str]:
    """Return SQL aliases: the code on ``side`` as ``id``, the other as ``key``, and its id count as ``key_size``."""
    return [
        f"{side}_code AS id",
        f"{side.other}_code AS key",
        f"{side.other}_n_distinct AS key_size",
    ]


def _deduplicate_pairs(ratings: DataFrame, fingerprint: FingerprintFn) -> DataFrame:
    """Return one row per fingerprint pair, with its rating count ``n`` and latest ``stars``.

    Large inputs are bucketed by user so that the later user join needs no shuffle, unless a user has too many ratings.
    """
    order_col = "seq" if "seq" in ratings.columns else "stars"
    hashed = fingerprint_ids(filter_usable(ratings), fingerprint, *PAIR_KEYS)
    agg_exprs = max_by("stars", order_col).cast("double").alias("stars"), count(
        "*"
    ).alias("n")
    group_counts = hashed.groupBy(pmod("user_id", lit(_USER_GROUPS))).count()
    n_ratings, max_group_size = group_counts.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    if (
        not should_detect_areas(n_ratings)
        or max_group_size > n_ratings / _USER_GROUPS + _MAX_BUCKETED_CELLS
    ):
        return store(hashed.groupBy(PAIR_KEYS).agg(*agg_exprs), "latest-pairs")
    n_buckets = bucket_count(ratings.sparkSession, n_ratings)
    pairs = hashed.repartition(n_buckets, "user_id").groupBy(PAIR_KEYS).agg(*agg_exprs)
    return store_bucketed(
        pairs.sortWithinPartitions("user_id"), "latest-pairs", "user_id", n_buckets
    )


def _build_id_table(
    ratings: DataFrame, pairs: DataFrame, fingerprint: FingerprintFn
) -> tuple[DataFrame, MatrixShape, int]:
    """Return the id table, matrix shape and count of colliding ids. The first two are only valid if the count is 0."""
    entry_bytes = f"octet_length(id) + {_BYTES_PER_ENTRY}"
    collides = count("*").over(Window.partitionBy("side", "fingerprint")) > 1
    statistics = (
        compute_id_statistics(ratings, fingerprint, pairs)
        .withColumn("clashes", collides)
        .drop("fingerprint")
    )
    ids, metrics = store_with_metrics(
        statistics.orderBy(SIDE_ID_KEYS).withColumn(
            "code", monotonically_increasing_id()
        ),
        "matrix-ids",
        n_clashes="count_if(clashes)",
        n_cells="nvl(sum(n_distinct) div 2, 0)",
        **{f"n_{side}": f"count_if(side = '{side}')" for side in Side},
        **{
            f"longest_{side}": f"nvl(max(if(side = '{side}', n_distinct, 0)), 0)"
            for side in Side
        },
        **{
            f"bytes_{side}": f"nvl(sum(if(side = '{side}', {entry_bytes}, 0)), 0)"
            for side in Side
        },
    )
    side_metrics = (
        {side: metrics[f"{name}_{side}"] for side in Side}
        for name in ("n", "longest", "bytes")
    )
    return (
        ids.drop("clashes"),
        MatrixShape(metrics["n_cells"], *side_metrics),
        metrics["n_clashes"],
    )


def _code_cells(pairs: DataFrame, ids: DataFrame, shape: MatrixShape) -> DataFrame:
    users, businesses = (
        select_side(ids, side, "code", "n", "n_distinct", "total") for side in Side
    )
    if shape.n_ids[Side.BUSINESS] <= BROADCAST_ROWS:
        businesses = broadcast(businesses)
    cells = (
        pairs.drop("n")
        .join(users, "user_id")
        .join(businesses, "business_id")
        .drop(*PAIR_KEYS)
    )
    if shape.by_user:
        return write_bucketed_by_user(cells, "matrix-cells", "user_code", shape.n_cells)
    return store(cells, "matrix-cells")


def _encode_requests(requests: DataFrame, ids: DataFrame) -> DataFrame:
    return store(
        join_sides(distinct_pairs(requests), ids, "code", "mean", "n_distinct"),
        "requests",
    )
