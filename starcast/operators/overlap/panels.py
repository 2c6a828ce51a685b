"""Approximate hub sums from a bounded-size stratified sample of each hub's followers.

A key has one *panel* (sample) for every hub that any of its followers follow, including the key itself. Those followers
are grouped into strata (*seats*) by the sign of their value at that hub, their deviation at the key, and a hash bucket
(*lot*). Each stratum stores its exact count and total deviation, and is weighted using one representative follower
sampled by hash.

A requesting id uses the panels of its own hubs. Every follower in them overlaps with it, so the estimate stays accurate
even when few of the key's followers do. A follower that shares n hubs with the requester appears in n of these panels
and counts as 1/n in each. A stratum's weight is exact if its followers share no second hub with the requester.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sign, xxhash64

from starcast.operators.overlap.hubs import EVIDENCE_COLUMNS, REQUEST_KEYS, Hubs
from starcast.operators.overlap.products import common_sums
from starcast.operators.weighting import Weighting
from starcast.workspace import prepare_lookup_table, store

_PANEL_KEYS = ["key", "hub"]

# Clamp deviations to two stars in either direction and bucket them to the nearest half star.
_DEVIATION_BUCKET_EXPR = "rint(2 * least(2, greatest(-2, deviation)))"


@dataclass(frozen=True)
class Panels:
    """Samples of at most ``27 * n_lots`` strata. Quadrupling ``n_lots`` quadruples the work and halves the error."""

    n_lots: int = 12

    def __post_init__(self):
        if self.n_lots < 1:
            raise ValueError(f"n_lots must be positive, not {self.n_lots}")

    def seats(self, hubs: Hubs, keys: DataFrame) -> DataFrame:
        """Return the strata for distinct ``keys``: follower count ``n``, summed ``deviations`` and a sampled ``id``."""
        ratings = hubs.spread_for("pairs").selectExpr(
            "id", "center", "cells", "explode(cells) AS rating"
        )
        ratings = ratings.selectExpr(
            "id", "cells", "rating.key", "rating.stars - center AS deviation"
        )
        return (
            ratings.join(
                prepare_lookup_table(keys, "asked-hubs", hubs.max_hubs),
                "key",
                "left_semi",
            )
            .selectExpr("id", "key", "deviation", "explode(cells) AS cell")
            .selectExpr("*", "cell.key AS hub", "xxhash64(id, key, cell.key) AS draw")
            .groupBy(
                *_PANEL_KEYS,
                sign("cell.y"),
                expr(_DEVIATION_BUCKET_EXPR),
                pmod("draw", lit(self.n_lots)),
            )
            .agg(
                expr("count(*) AS n"),
                expr("sum(deviation) AS deviations"),
                expr("min_by(id, draw) AS id"),
            )
            .select(*_PANEL_KEYS, "n", "deviations", "id")
        )

    def hub_sums(self, hubs: Hubs, requests: DataFrame) -> DataFrame:
        """Estimate each request's ``EVIDENCE_COLUMNS`` from its key's followers, using their hub weights."""
        followers = hubs.followers.selectExpr(
            "id", "cells.key AS club", "cells.x AS xs", "cells.y AS ys"
        )
        requesters = requests.join(followers, "id").withColumn(
            "kind", xxhash64("key", "club", "xs")
        )
        request_profiles = (
            requesters.select("key", "kind", "club", "xs")
            .distinct()
            .withColumn("hub", explode("club"))
        )
        strata = (
            self.seats(hubs, requests.select("key").distinct())
            .join(followers, "id")
            .drop("id", "xs")
        )

        schema = ", ".join(
            ["kind bigint", *(f"{name} double" for name in EVIDENCE_COLUMNS)]
        )
        panel_sums = hubs.pair_up(request_profiles, strata, *_PANEL_KEYS).map_squares(
            _make_panel_aggregator(hubs.weighting), schema
        )
        estimates = panel_sums.groupBy("kind").agg(
            *(F.sum(name).alias(name) for name in EVIDENCE_COLUMNS)
        )
        estimates = store(
            estimates.withColumn("n_neighbors", expr("bigint(round(n_neighbors))")),
            "hub-sums",
        )
        return requesters.select(*REQUEST_KEYS, "kind").join(estimates, "kind")


def _make_panel_aggregator(
    weighting: Weighting,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a function that sums the evidence from a batch of one panel's strata for each request profile."""

    def aggregate_panel(request_profiles: pa.Table, strata: pa.Table) -> pa.Table:
        counts = strata["n"].to_numpy()
        deviations = strata["deviations"].to_numpy()
        chunks = [np.zeros((len(EVIDENCE_COLUMNS), 0))]
        for sums in common_sums(request_profiles, strata, weighting):
            scaled_weights = weighting.weight(sums).clip(0) / sums["n_common"]
            chunks.append(
                [
                    (scaled_weights > 0) / sums["n_common"] @ counts,
                    scaled_weights @ counts,
                    scaled_weights @ deviations,
                ]
            )
        return pa.table(
            [request_profiles["kind"], *np.hstack(chunks)], ["kind", *EVIDENCE_COLUMNS]
        )

    return aggregate_panel
