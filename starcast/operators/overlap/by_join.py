"""Join-based weights for heavy ids, such as a business that most users rated in an item-based comparison.

Matches are generated per tile across the cluster, and Spark merges the partial aggregates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, greatest, lit, when, zeroifnull

from starcast.operators.blocks import BlockAssignment
from starcast.operators.overlap.clubs import HubSets
from starcast.operators.overlap.lists import (
    TILE_KEYS,
    OverlapSizes,
    explode_tiles,
    should_emit_match,
)
from starcast.operators.overlap.slots import HubSlots
from starcast.operators.ranking import top_k_per_group
from starcast.operators.weighting import Weighting
from starcast.workspace import compute_task_count

_PAIR_COLUMNS = ["id", "neighbor"]
_HUB_WEIGHT_COLUMNS = ["hub", "hub_x", "their_hub", "their_hub_y"]

# Up to this many matches per member, the existing buckets give enough parallelism, so members are not shuffled.
_MAX_LOCAL_MATCHES = 5


@dataclass(frozen=True)
class JoinOverlaps:
    """Computes the ``Overlaps`` results for heavy ids, which are not assigned to a block."""

    blocks: BlockAssignment
    members: DataFrame
    n_members: int
    weighting: Weighting
    slots: HubSlots | HubSets
    sizes: OverlapSizes
    stored_by_key: bool

    def pairs(self, min_common: int) -> DataFrame:
        """Compute ``Overlaps.pairs`` for the heavy ids."""
        matches = self._match("NOT is_request")
        pairs = self._sum(
            matches.where(should_emit_match(matches)),
            *self.slots.columns(*_HUB_WEIGHT_COLUMNS),
        )
        return self._weigh(pairs, min_common).select(
            *_PAIR_COLUMNS, "n_common", "weight"
        )

    def strongest(self, k: int, min_common: int) -> DataFrame:
        """Compute ``Overlaps.strongest`` for the heavy ids."""
        return top_k_per_group(
            self.pairs(min_common).where("weight > 0"), ["id"], "weight", "neighbor", k
        )

    def weights(self) -> DataFrame:
        """Compute ``Overlaps.weights`` for the heavy ids."""
        return (
            self._candidates()
            .select(*_PAIR_COLUMNS, "n_common", "weight")
            .dropDuplicates(_PAIR_COLUMNS)
        )

    def neighbors(self) -> DataFrame:
        """Return each request's candidates that have a positive ``weight``, or a ``hub_weight`` in its hub sum."""
        candidates = self._candidates()
        hub_weight = lit(0.0)
        if self.slots.n:
            raw_hub_weight = self.weighting.weight_column(
                self.slots.lined_up_sums(self.weighting)
            )
            hub_weight = greatest(
                hub_weight,
                when(self.slots.neighbor_follows_key(candidates), raw_hub_weight),
            )
        return (
            candidates.withColumn("hub_weight", hub_weight)
            .where("weight > 0 OR hub_weight > 0")
            .selectExpr(
                "id",
                "key",
                "neighbor",
                "weight",
                "stars",
                "stars - center AS deviation",
                "hub_weight",
            )
        )

    def _lookups(self, condition: str) -> DataFrame:
        return self.blocks.rows.where("block IS NULL").where(condition).drop("block")

    def _match(self, condition: str) -> DataFrame:
        """Join the lookups that satisfy ``condition`` to every member of their posting lists."""
        lookups = explode_tiles(self._lookups(condition), self.sizes.tile)
        members = self.members
        if (
            self.blocks.n_heavy_rows + self.blocks.heavy_load / self.sizes.tile
            <= self.sizes.broadcast
        ):
            return members.join(broadcast(lookups), TILE_KEYS)
        if (
            self.stored_by_key
            and self.blocks.heavy_load <= _MAX_LOCAL_MATCHES * self.n_members
        ):
            untiled = (
                self._lookups(condition)
                .drop("list_id", "list_size")
                .withColumn("list_key", col("key"))
            )
            return members.join(untiled.hint("merge"), "list_key")
        n_tasks = compute_task_count(
            members.sparkSession,
            self.n_members + self.blocks.heavy_load,
            self.sizes.block,
        )
        return members.repartition(n_tasks, *TILE_KEYS).join(
            lookups.repartition(n_tasks, *TILE_KEYS), TILE_KEYS
        )

    def _sum(self, matches: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Aggregate matches per id and neighbour, keeping ``passthrough_cols``, which are constant within a pair."""
        sums = [
            F.sum(term).alias(name)
            for name, term in self.weighting.terms(col("x"), col("y")).items()
        ]
        return matches.groupBy(*_PAIR_COLUMNS, *passthrough_cols).agg(
            count("*").alias("n_common"), *sums
        )

    def _weigh(self, pairs: DataFrame, min_common: int) -> DataFrame:
        """Add the terms of common hubs, drop pairs with fewer than ``min_common`` keys, and compute ``weight``."""
        sums = {
            name: zeroifnull(name) + term
            for name, term in self.slots.lined_up_sums(self.weighting).items()
        }
        pairs = (
            self.slots.line_up(pairs)
            .withColumns(sums)
            .where(f"n_common >= {min_common}")
        )
        return pairs.withColumn(
            "weight", self.weighting.weight_column({name: col(name) for name in sums})
        )

    def _candidates(self) -> DataFrame:
        """Return each request's weighted candidates: the ids that rated its key and overlap with the query id."""
        matches = self._match("NOT is_request")
        passthrough_cols = ["center", *self.slots.columns(*_HUB_WEIGHT_COLUMNS)]
        request_matches = self._match("is_request").select(
            *_PAIR_COLUMNS, "key", "stars", *passthrough_cols
        )
        candidates = request_matches.join(self._sum(matches), _PAIR_COLUMNS, "left")
        if self.slots.n:
            passthrough_cols += self.slots.columns("their_hub_stars")
            followers = self._sum(
                matches.where(self.slots.any_in("their_hub")), *passthrough_cols
            )
            hub_candidates = followers.select(
                "*", self.slots.each(key="their_hub", stars="their_hub_stars")
            ).join(
                self._lookups("is_request AND short").select("id", "key"),
                ["id", "key"],
                "left_semi",
            )
            candidates = candidates.union(hub_candidates.select(candidates.columns))
        return self._weigh(candidates, min_common=1)
