"""Skew handling for *hubs*: hot keys with too many ids for a self-join.

An id *follows* its largest hubs, meaning that its ratings of them are attached to its rows as ``HubSlots`` or
``HubSets``. Two followers of a hub are never joined on that hub, yet the result stays exact:

- If they share another key, they are matched on it, and the hub terms are added from the attached ratings.
- Otherwise, their weight is their *hub weight*, which depends only on their values for the hubs that both follow.
  All followers of a hub contribute to an estimate with that weight in a single aggregate, the *hub sum*, which is
  then corrected for those matched on another key.
"""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, inline, lit, row_number

from starcast.operators.overlap.clubs import HubSets
from starcast.operators.overlap.lists import OverlapSizes
from starcast.operators.overlap.slots import HubSlots
from starcast.operators.tiled_join import TiledJoin
from starcast.operators.weighting import Weighting
from starcast.workspace import (
    prepare_lookup_table,
    store_with_metrics,
    compute_task_count,
)

REQUEST_KEYS = ["id", "key"]

# Per-request aggregates over neighbours with positive weight: count, total weight and weighted sum of deviations.
EVIDENCE_COLUMNS = ["n_neighbors", "weight_sum", "deviation_sum"]


class Hubs:
    """The followers of all hubs in a matrix of ``n_cells`` cells.

    Attributes:
        followers: each ``id`` with its ``center`` and its ``cells`` for the hubs it follows, largest hub first.
        max_hubs: an upper bound on the number of hubs.
    """

    def __init__(
        self, cells: DataFrame, n_cells: int, weighting: Weighting, sizes: OverlapSizes
    ):
        self.weighting = weighting
        self.sizes = sizes
        self.max_hubs = n_cells // sizes.hub
        rank_window = Window.partitionBy("id").orderBy(desc("key_size"), desc("key"))
        hub_cells = cells.where(f"key_size > {sizes.hub}").withColumn(
            "place", row_number().over(rank_window)
        )
        followers = hub_cells.where(f"place <= {sizes.hubs_per_id}").groupBy(
            "id", "center"
        )
        followers = followers.agg(
            expr("sort_array(collect_list(struct(place, key, x, y, stars))) AS cells")
        )
        self.followers, self._totals = store_with_metrics(
            followers,
            "followers",
            n_slots="max(size(cells))",
            pairs="sum(size(cells) * size(cells))",
            subsets="sum(size(cells) * pow(2, size(cells)))",
        )
        n_slots = self._totals["n_slots"]
        self.slots = HubSlots(n_slots) if n_slots <= sizes.slots else HubSets(n_slots)

    def spread_for(self, combinations: Literal["pairs", "subsets"]) -> DataFrame:
        """Repartition the followers into enough tasks to explode each by all pairs or subsets of its hubs."""
        n_tasks = compute_task_count(
            self.followers.sparkSession, self._totals[combinations], self.sizes.block
        )
        return self.followers.repartition(n_tasks, "id")

    def annotate(self, df: DataFrame) -> DataFrame:
        """Add the slots of each row's id, whether it ``follows`` the row's key, and that key's ``n_followers``."""
        counts = (
            self.followers.select(inline("cells"))
            .groupBy("key")
            .agg(expr("count(*) AS n_followers"))
        )
        with_counts = df.join(
            prepare_lookup_table(counts, "follower-counts", self.max_hubs),
            "key",
            "left",
        )
        return self.slots.fill(with_counts.fillna({"n_followers": 0}), self.followers)

    def asked_about(self, requests: DataFrame) -> DataFrame:
        """Return the requests whose key is a hub."""
        return requests.where(f"key_size > {self.sizes.hub}").select(REQUEST_KEYS)

    def pair_up(self, queries: DataFrame, neighbors: DataFrame, *on: str) -> TiledJoin:
        """Build the tiled join used to compute hub weights. Its size determines their cost."""
        return TiledJoin(queries, neighbors, on, self.sizes.tile, self.sizes.block)


def add_empty_hub_columns(df: DataFrame) -> DataFrame:
    """Add the columns of ``Hubs.annotate`` with default values, for a matrix without hubs."""
    return df.withColumns({"follows": lit(False), "n_followers": lit(0)})
