"""Compute weighted pairs, top-k neighbors and the aggregates used for rating estimates."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, explode, expr, greatest, least, lit

from starcast.operators.areas import should_detect_areas
from starcast.operators.blocks import assign_blocks
from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap.by_join import JoinOverlaps
from starcast.operators.overlap.hubs import (
    EVIDENCE_COLUMNS,
    REQUEST_KEYS,
    Hubs,
    add_empty_hub_columns,
)
from starcast.operators.overlap.in_blocks import BlockOverlaps
from starcast.operators.overlap.lists import (
    CENTER_EXPR,
    OverlapSizes,
    build_list_members,
    build_rating_lookups,
    build_request_lookups,
)
from starcast.operators.overlap.panels import Panels
from starcast.operators.overlap.slots import HubSlots
from starcast.operators.overlap.strongest import top_neighbors_with_followers
from starcast.operators.overlap.subsets import ANY_KEY, HubSubsets, exact_hub_sums
from starcast.operators.ranking import top_k_per_group
from starcast.operators.weighting import Weighting
from starcast.schema import Side
from starcast.workspace import store

NO_CAP = 0

# Break-even point: area detection shuffles about as many bytes per cell as it saves on lists for this many matches.
_MATCHES_FOR_AREAS = 20


class Overlaps:
    """Compute pairwise weights under one weighting. Results use matrix codes for ``id`` and ``neighbor``.

    Requests are distinct rows of ``id``, ``key`` and ``key_size``. Skipping hubs omits pairs that share only hubs.
    Listing all pairs with a single key in common therefore requires ``skip_hubs=False``. For a higher ``min_common``,
    each id must skip fewer than ``min_common`` hubs.
    """

    def __init__(
        self,
        matrix: RatingMatrix,
        weighting: Weighting,
        sizes: OverlapSizes = OverlapSizes(),
        skip_hubs: bool = True,
    ):
        self._weighting, self._sizes = weighting, sizes
        self._n_cells = matrix.shape.n_cells
        self._n_ids = matrix.shape.n_ids[weighting.side]
        self._areas = (
            partial(matrix.areas, weighting.side)
            if should_detect_areas(self._n_cells)
            else None
        )
        self._by_id = weighting.side is Side.USER and matrix.shape.by_user
        value_columns = {
            "x": expr(weighting.own),
            "y": expr(weighting.other),
            "divisor": expr(weighting.divisor),
        }
        cells = matrix.rows(weighting.side).withColumns(value_columns).drop("n")
        if skip_hubs and matrix.shape.longest[weighting.side.other] > sizes.hub:
            self._hubs = Hubs(
                cells.selectExpr("*", CENTER_EXPR), self._n_cells, weighting, sizes
            )
            cells = self._hubs.annotate(cells)
            # The cells are read several times. Recomputing the join is cheaper than materializing it, unless it shuffles.
            # Hub sets are never materialized per cell, as the storage would be quadratic in the set size.
            should_materialize = (
                self._n_ids > sizes.broadcast
                and not self._by_id
                and isinstance(self._hubs.slots, HubSlots)
            )
            self._cells = (
                store(cells, "cells-with-hubs") if should_materialize else cells
            )
        else:
            self._hubs = None
            self._cells = add_empty_hub_columns(cells)
        self._slots = self._hubs.slots if self._hubs else HubSlots(0)
        # Bucketing by user co-locates each user's list of businesses, unless the hub join has shuffled the cells.
        self._by_key = (
            weighting.side is Side.BUSINESS and matrix.shape.by_user and not self._hubs
        )
        self._uses_hub_sums = self._slots.n >= weighting.min_common

    def pairs(self, min_common: int = 1) -> DataFrame:
        """Return ``n_common`` and ``weight`` for pairs of different ids that share at least ``min_common`` keys.

        A symmetric weighting returns each pair once, lower id first.
        """
        cells = self._cells_for_pairs(min_common)
        strategies = self._divide(
            build_rating_lookups(cells, self._slots),
            cells,
            mirrored=f"{self._weighting.symmetric}",
        )
        return _union_all(strategy.pairs(min_common) for strategy in strategies)

    def pairs_involving(self, ids: DataFrame) -> DataFrame:
        """Return the ``pairs`` that involve any of the given distinct ids, computing only those ids' overlaps."""
        if not self._weighting.symmetric:
            raise ValueError("only a symmetric weighting has one weight per pair")
        cells = self._cells_for_pairs(min_common=1).join(
            ids.selectExpr("id", "true AS involved"), "id", "left"
        )
        lookups = build_rating_lookups(cells.where("involved"), self._slots)
        strategies = self._divide(
            lookups, cells, mirrored="involved IS NOT NULL", moved=True
        )
        canonical_order = {
            "id": least("id", "neighbor"),
            "neighbor": greatest("id", "neighbor"),
        }
        return _union_all(
            strategy.pairs(min_common=1) for strategy in strategies
        ).withColumns(canonical_order)

    def strongest(self, k: int, min_common: int) -> DataFrame:
        """Return each id's top ``k`` neighbors by positive weight, with their ``rank``."""
        cells = self._cells.where(f"n_distinct >= {min_common}")
        strategies = self._divide(build_rating_lookups(cells, self._slots), cells)
        if self._slots.n < max(min_common, self._weighting.min_common):
            return _union_all(
                strategy.strongest(k, min_common) for strategy in strategies
            )
        matched_pairs = store(
            _union_all(strategy.pairs(min_common) for strategy in strategies),
            "met-pairs",
        ).withColumn("key", expr(ANY_KEY))
        self_pairs = self._hubs.followers.selectExpr(
            "id", f"{ANY_KEY} AS key", "id AS neighbor"
        )
        known_pairs = matched_pairs.select(self_pairs.columns).union(self_pairs)
        subsets = HubSubsets(self._hubs, self_pairs.select(REQUEST_KEYS), min_common)
        return top_neighbors_with_followers(
            subsets, matched_pairs.where("weight > 0"), known_pairs, k
        ).drop("key")

    def shared(
        self,
        k: int,
        min_common: int,
        find_shared_keys: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return each ``key`` shared by a ``strongest`` pair, with the id's ``stars`` and the ``neighbor_stars``.

        A block already has these for the pairs it ranks. ``find_shared_keys`` must supply them for all other pairs.
        """
        if self._slots.n >= max(
            min_common, self._weighting.min_common
        ) or not isinstance(self._slots, HubSlots):
            return find_shared_keys(self.strongest(k, min_common))
        cells = self._cells.where(f"n_distinct >= {min_common}")
        lookups = build_rating_lookups(
            cells, self._slots, "stars AS own_stars", *self._slots.columns("hub_stars")
        )
        block_strategy, *join_strategies = self._divide(lookups, cells)
        return _union_all(
            [
                block_strategy.shared(k, min_common),
                *(
                    find_shared_keys(strategy.strongest(k, min_common))
                    for strategy in join_strategies
                ),
            ]
        )

    def weights(self, requests: DataFrame) -> DataFrame:
        """Return ``n_common`` and ``weight`` from each requesting id to the overlapping ids of its requested keys."""
        return _union_all(
            strategy.weights()
            for strategy in self._divide_requests(requests, list_followers=True)
        )

    def strongest_neighbors(self, requests: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` ids of each request's key by positive ``weight``, with their ``rank`` and ``stars``."""
        block_strategy, *join_strategies = self._divide_requests(
            requests, list_followers=False
        )
        ranked, unranked_dfs = block_strategy.strongest_neighbors(k), [
            strategy.neighbors() for strategy in join_strategies
        ]
        if self._uses_hub_sums:
            joined_dfs = (
                df.selectExpr("*", "0 AS rank", "true AS contested")
                for df in unranked_dfs
            )
            materialized = store(_union_all([ranked, *joined_dfs]), "neighbors")
            ranked, unranked_dfs = materialized.where("NOT contested"), [
                materialized.where("contested").drop("rank", "contested")
            ]
        finalized = ranked.where("rank > 0").drop("hub_weight", "contested")
        return _union_all(
            [finalized, *(self._rank(requests, df, k) for df in unranked_dfs)]
        )

    def evidence(
        self,
        requests: DataFrame,
        caps: Sequence[int] = (NO_CAP,),
        panels: Panels | None = None,
    ) -> DataFrame:
        """Per request and cap ``k``, aggregate the top ``k`` neighbors of positive weight, or all for ``NO_CAP``.

        The aggregates are ``n_neighbors``, ``weight_sum`` and ``deviation_sum``; ``capped`` flags whether any neighbors
        were excluded. With ``panels``, the uncapped sums are approximate where the request's key is a hub.
        """
        limits = [k for k in caps if k != NO_CAP]
        contributions = []
        strategies = self._divide_requests(requests, list_followers=False)
        if limits:
            candidates = _union_all(strategy.neighbors() for strategy in strategies)
            candidates = (
                store(candidates, "neighbors")
                if NO_CAP in caps or self._uses_hub_sums
                else candidates
            )
            ranked = self._rank(requests, candidates, max(limits) + 1).withColumn(
                "k", explode(lit(limits))
            )
            contributions.append(
                _evidence_contributions(
                    ranked,
                    "int(rank <= k)",
                    "if(rank <= k, weight, 0)",
                    k="k",
                    capped="rank > k",
                )
            )
            unaggregated_dfs = [candidates]
        else:
            contributions.append(_uncapped_contributions(strategies[0].evidence()))
            unaggregated_dfs = [strategy.neighbors() for strategy in strategies[1:]]
        if NO_CAP in caps:
            # Hub sums include followers at their hub weight. Subtract it where the exact weight is known.
            count = "int(weight > 0) - int(hub_weight > 0)"
            weight = "greatest(weight, 0) - hub_weight"
            contributions += [
                _evidence_contributions(df, count, weight) for df in unaggregated_dfs
            ]
            if self._uses_hub_sums:
                hub_sums = (panels.hub_sums if panels else exact_hub_sums)(
                    self._hubs, self._hubs.asked_about(requests)
                )
                contributions.append(_uncapped_contributions(hub_sums))
        sum_exprs = [F.sum(name).alias(name) for name in EVIDENCE_COLUMNS]
        return (
            _union_all(contributions)
            .groupBy("id", "key", "k")
            .agg(*sum_exprs, bool_or("capped").alias("capped"))
        )

    def _rank(self, requests: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
        neighbors = candidates.where("weight > 0").drop("hub_weight")
        if not self._uses_hub_sums:
            return top_k_per_group(neighbors, REQUEST_KEYS, "weight", "neighbor", k)
        subsets = HubSubsets(self._hubs, self._hubs.asked_about(requests))
        return top_neighbors_with_followers(
            subsets, neighbors, candidates.where("hub_weight > 0"), k
        )

    def _divide_requests(
        self, requests: DataFrame, list_followers: bool
    ) -> list[BlockOverlaps | JoinOverlaps]:
        # If all of a hub's ids follow it, its short list is empty and no rating looks up its full list.
        # Ids with too few keys to get a weight cannot contribute to an estimate either.
        can_contribute = (
            f"n_followers < key_size AND n_distinct >= {self._weighting.min_common}"
        )
        cells = self._cells if list_followers else self._cells.where(can_contribute)
        # Only ids that request a hub find candidates through their own rating lookups.
        requesters = requests.groupBy("id").agg(
            (F.max("key_size") > self._sizes.hub).alias("asks_about_hub")
        )
        # A materialized table is shuffled to match the cells' buckets; joining the aggregate would shuffle the cells.
        requesters = store(requesters, "askers") if self._by_id else requesters
        rating_lookups = build_rating_lookups(
            cells.join(requesters, "id"), self._slots, detailed="asks_about_hub"
        )
        requests = (
            self._hubs.annotate(requests)
            if self._hubs
            else add_empty_hub_columns(requests)
        )
        return self._divide(
            rating_lookups.union(
                build_request_lookups(requests, self._slots, list_followers)
            ),
            cells,
        )

    def _divide(
        self,
        lookups: DataFrame,
        cells: DataFrame,
        mirrored: str = "false",
        moved: bool = False,
    ) -> list[BlockOverlaps | JoinOverlaps]:
        """Count each id's matches up front, then assign the id to the block strategy or the plain join strategy.

        ``moved`` indicates that the cells may have been shuffled since they were materialized.
        """
        sizes = self._sizes
        members = build_list_members(cells, self._slots, sizes.tile, expr(mirrored))
        blocks = assign_blocks(
            self._slots.with_load(lookups, members).selectExpr(
                "*", "list_size AS saving"
            ),
            n_ids=self._n_ids,
            block_load=sizes.block,
            max_load=sizes.heavy,
            cores=cells.sparkSession.sparkContext.defaultParallelism,
            areas=self._areas,
            load_for_areas=_MATCHES_FOR_AREAS * self._n_cells,
            block_rows=sizes.lookups,
        )
        strategy_classes = (
            [BlockOverlaps, JoinOverlaps] if blocks.n_heavy_rows else [BlockOverlaps]
        )
        bucketed_by_key = self._by_key and not moved
        return [
            strategy_cls(
                blocks,
                members,
                self._n_cells,
                self._weighting,
                self._slots,
                sizes,
                bucketed_by_key,
            )
            for strategy_cls in strategy_classes
        ]

    def _cells_for_pairs(self, min_common: int) -> DataFrame:
        """Return the cells of ids that have at least ``min_common`` distinct keys."""
        if min_common <= self._slots.n:
            raise ValueError(
                "to list pairs with so little in common, lower hubs_per_id or set skip_hubs=False"
            )
        return self._cells.where(f"n_distinct >= {min_common}")


def _evidence_contributions(
    rows: DataFrame,
    count: str,
    weight: str,
    k: int | str = NO_CAP,
    capped: str = "false",
) -> DataFrame:
    """Return each row's contribution to its request's evidence, as ``count`` neighbors of total ``weight``."""
    return rows.selectExpr(
        "id",
        "key",
        f"{k} AS k",
        f"{count} AS n_neighbors",
        f"{weight} AS weight_sum",
        f"({weight}) * deviation AS deviation_sum",
        f"{capped} AS capped",
    )


def _uncapped_contributions(sums: DataFrame) -> DataFrame:
    """Convert pre-aggregated sums into contributions to the uncapped evidence."""
    return sums.selectExpr(
        *REQUEST_KEYS, f"{NO_CAP} AS k", *EVIDENCE_COLUMNS, "false AS capped"
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
