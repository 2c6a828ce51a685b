"""Exact hub sums, computing each hub weight once per subset of shared hubs.

With many hubs, few ids have both the same hub set (the ``club`` column) and the same values on it. However, a hub
weight depends only on the hubs that both ids follow, and values do repeat on a small subset. So for a requested key:

- The ``pool`` of a subset T contains the key's followers who follow at least all hubs in T.
- The followers who share exactly S with a query id are found by inclusion-exclusion: the pool of S, minus the pools
  with one more of the query id's hubs, plus those with two more, and so on. Each such pair of S and T is a *term*.
- Within a term, query ids with the same values on S up to a scale factor form a ``kind``, and followers likewise form
  a ``group``. The weight is computed once per kind and group, regardless of any other hubs they follow.

On a five-star scale a term has at most ``5 ** len(S)`` kinds, and each follower is in a bounded number of terms. The
cost therefore scales with the number of followers rather than the number of follower pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    expr,
    greatest,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from starcast.operators.overlap.hubs import EVIDENCE_COLUMNS, REQUEST_KEYS, Hubs
from starcast.operators.overlap.slots import NO_HUB, sum_overlap_terms
from starcast.workspace import prepare_lookup_table, store

# SQL literal for the wildcard key, which requests neighbours regardless of what they rated. Its pools use all followers.
ANY_KEY = f"{NO_HUB}L"

# Enumerates the non-empty subsets of a hub set as bitmasks.
_SUBSET_MASKS_EXPR = "explode(sequence(1, shiftleft(1, size(club)) - 1))"


class HubSubsets:
    """Inclusion-exclusion terms and pools for a set of requests, limited to at least ``min_common`` shared hubs.

    Attributes:
        terms: one row per request and term, with its ``pool``, ``pool_size`` and ``sign``, the ``shared`` hubs, the
            query id's scaled values ``xs`` on those hubs, and its ``other`` hubs. ``is_first`` is true if the term's
            pool is that of ``shared``.
        needed: the distinct ``pool`` and ``shared`` combinations in ``terms``.
    """

    def __init__(self, hubs: Hubs, requests: DataFrame, min_common: int = 1):
        self.hubs = hubs
        self.min_common = max(min_common, hubs.weighting.min_common)
        self._followers = hubs.followers.where(
            f"size(cells) >= {self.min_common}"
        ).selectExpr("*", "cells.key AS club")
        queries = store(
            requests.join(self._followers, "id").selectExpr(
                *REQUEST_KEYS, "club", "cells.x AS xs"
            ),
            "askers",
        )
        self._keys = prepare_lookup_table(
            queries.select("key").distinct(), "asked-hubs", hubs.max_hubs + 1
        )

        terms = store(
            self._terms_of(queries.select("key", "club").distinct()), "subset-terms"
        )
        self.needed = terms.selectExpr(
            "pool", f"{_filter_by_bitmask('club', 'inner')} AS shared"
        ).distinct()
        terms = queries.join(terms, ["key", "club"]).selectExpr(
            *REQUEST_KEYS,
            "pool",
            "pool_size",
            "sign",
            "inner = outer AS is_first",
            f"{_filter_by_bitmask('club', 'inner')} AS shared",
            f"{_filter_by_bitmask('club', '~inner')} AS other",
            f"{_filter_by_bitmask('xs', 'inner')} AS xs",
        )
        self.terms = terms.withColumn("xs", scaled("xs"))

    def members(self) -> DataFrame:
        """Return one row per ``pool`` and follower (``neighbor``), with its ``club`` and values ``ys`` on the ``subset``.

        ``stars`` and ``deviation`` come from the follower's rating of the pool's key.
        """
        stars = "get(cells, int(array_position(club, key)) - 1).stars"
        followers = self.hubs.spread_for("subsets").withColumn("club", col("cells.key"))
        return self._in_pools(
            followers, f"{_filter_by_bitmask('cells.y', 'outer')} AS ys"
        ).selectExpr(
            "pool",
            "id AS neighbor",
            "club",
            "subset",
            "ys",
            f"{stars} AS stars",
            f"{stars} - center AS deviation",
        )

    def weigh(self, kinds: DataFrame, groups: DataFrame, on: str) -> DataFrame:
        """Join kinds to groups on the column ``on`` and compute each pair's ``weight`` from ``xs`` and ``ys``."""
        templates = (
            "int({0} < size(xs))",
            "nvl(get(xs, {0}), 0)",
            "nvl(get(ys, {0}), 0)",
        )
        weighting = self.hubs.weighting
        sums = sum_overlap_terms(
            (
                [expr(sql.format(i)) for sql in templates]
                for i in range(self.hubs.slots.n)
            ),
            weighting,
        )
        pairs = self.hubs.pair_up(kinds, groups, on).rows().withColumns(sums)
        return pairs.withColumn(
            "weight", weighting.weight_column({name: col(name) for name in sums})
        )

    def _in_pools(self, hub_sets: DataFrame, *columns: str) -> DataFrame:
        """Explode each row into one per ``pool`` that its ``club`` belongs to, adding the per-subset ``columns``."""
        subsets = self._subsets_of(hub_sets).selectExpr("*", *columns)
        keyed = subsets.withColumn(
            "key", expr(f"explode(array_append(club, {ANY_KEY}))")
        )
        return keyed.join(self._keys, "key", "left_semi").withColumn(
            "pool", xxhash64("key", "subset")
        )

    def _subsets_of(self, hub_sets: DataFrame) -> DataFrame:
        subsets = hub_sets.withColumn("outer", expr(_SUBSET_MASKS_EXPR)).where(
            f"bit_count(outer) >= {self.min_common}"
        )
        return subsets.withColumn("subset", expr(_filter_by_bitmask("club", "outer")))

    def _terms_of(self, query_hub_sets: DataFrame) -> DataFrame:
        """Return the terms per ``key`` and ``club``, with S as ``inner`` and T as ``outer``, omitting those that cancel."""
        hub_set_counts = self._followers.groupBy("club").count()
        pool_sizes = (
            self._in_pools(hub_set_counts)
            .groupBy("pool")
            .agg(F.sum("count").alias("pool_size"))
        )
        # A query id that follows the key shares it with all of the key's followers, so every subset must include it.
        key_bit = "shiftright(shiftleft(1, int(array_position(club, key))), 1)"
        n_sharing = F.sum(col("sign") * col("pool_size")).over(
            Window.partitionBy("key", "club", "inner")
        )
        return (
            self._subsets_of(query_hub_sets.withColumn("key_bit", expr(key_bit)))
            .where("outer & key_bit = key_bit")
            .withColumn("pool", xxhash64("key", "subset"))
            .join(store(pool_sizes, "pool-sizes"), "pool")
            .withColumn("inner", expr("explode(sequence(1, outer))"))
            .where(
                f"inner & outer = inner AND inner & key_bit = key_bit AND bit_count(inner) >= {self.min_common}"
            )
            .withColumn("sign", expr("1 - 2 * (bit_count(outer ^ inner) % 2)"))
            .withColumn("n_sharing", n_sharing)
            .where("n_sharing > 0")
            .select("key", "club", "pool", "pool_size", "inner", "outer", "sign")
        )


def exact_hub_sums(hubs: Hubs, requests: DataFrame) -> DataFrame:
    """Return partial ``EVIDENCE_COLUMNS`` that sum, per request, to the hub-weighted evidence of its key's followers."""
    if hubs.slots.n == 1:
        return _aggregate_by_sign(hubs, requests)
    subsets = HubSubsets(hubs, requests)
    term_id = xxhash64("pool", "shared")
    aggregates = F.sum("n").alias("n"), F.sum("deviations").alias("deviations")
    groups = (
        subsets.members()
        .selectExpr("pool", "subset", "ys", "1 AS n", "deviation AS deviations")
        .groupBy("pool", "subset", "ys")
        .agg(*aggregates)
        .join(subsets.needed, "pool")
        .withColumn(
            "ys",
            expr("filter(ys, (y, place) -> array_contains(shared, subset[place]))"),
        )
        .groupBy(term_id.alias("term"), scaled("ys").alias("ys"))
        .agg(*aggregates)
    )
    terms = subsets.terms.withColumn("term", term_id).withColumn(
        "kind", xxhash64("term", "xs")
    )
    weighted = subsets.weigh(
        terms.select("term", "kind", "xs").distinct(), groups, on="term"
    )
    sums = store(
        _aggregate_evidence(weighted, "kind").where("n_neighbors > 0"), "hub-sums"
    )
    return terms.join(sums, "kind").selectExpr(
        *REQUEST_KEYS, *(f"sign * {name} AS {name}" for name in EVIDENCE_COLUMNS)
    )


def scaled(values: str) -> Column:
    """Divide an array by its maximum absolute value. Weights are invariant to this scaling."""
    max_abs = greatest(array_max(values), -array_min(values))
    return transform(values, lambda value: zeroifnull(try_divide(value, max_abs)))


def _filter_by_bitmask(array: str, mask: str) -> str:
    return f"filter({array}, (element, place) -> getbit({mask}, place) = 1)"


def _aggregate_evidence(weighted: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``EVIDENCE_COLUMNS`` from rows that each summarise ``n`` followers' ``weight`` and ``deviations``."""
    return weighted.groupBy(*group_cols).agg(
        expr("sum(if(weight > 0, n, 0)) AS n_neighbors"),
        expr("sum(greatest(weight, 0) * n) AS weight_sum"),
        expr("sum(greatest(weight, 0) * deviations) AS deviation_sum"),
    )


def _aggregate_by_sign(hubs: Hubs, requests: DataFrame) -> DataFrame:
    """Compute hub sums when no id follows two hubs: the only positive weight is then 1, for values of the same sign."""
    cells = hubs.followers.selectExpr("id", "center", "inline(cells)")
    followers = cells.where("y != 0").selectExpr(
        "key", "sign(y) sign", "1D weight", "1 n", "stars - center deviations"
    )
    sums = prepare_lookup_table(
        _aggregate_evidence(followers, "key", "sign"), "hub-sums", 2 * hubs.max_hubs
    )
    return requests.join(
        cells.selectExpr(*REQUEST_KEYS, "sign(x) AS sign"), REQUEST_KEYS
    ).join(sums, ["key", "sign"])
