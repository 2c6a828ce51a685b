"""Top-k neighbours among the followers of hubs, using the threshold algorithm (Fagin et al., PODS 2001).

For each subset of its hubs, a query id has a *ranking*: the subset's candidate pool, sorted by the weight on that
subset and then by id. Query ids of the same ``kind`` share a ranking. A follower is valid only in the ranking for the
exact set of hubs it shares with the query id; in the others it is *blocked* by the additional shared hubs. Only a
prefix of each ranking is scanned, in rounds:

1. Each request scans the rankings of its smallest subsets. Its current k-th best neighbour sets its threshold.
2. Weights are at most 1, so once a threshold has weight 1, only followers with a lower id can beat it. The rest are
   pruned from the larger subsets' pools before any weights are computed.
3. The last scanned entry bounds the rest of a ranking. The ranking is rescanned only if that bound beats the threshold,
   excluding the followers of the hubs that blocked the most entries. This takes at most as many rounds as an id has hubs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    least,
    lit,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from starcast.operators.overlap.hubs import REQUEST_KEYS
from starcast.operators.overlap.lists import OverlapSizes
from starcast.operators.overlap.subsets import HubSubsets, scaled
from starcast.operators.ranking import SCORE_SCALE, add_row_numbers, top_k_per_group
from starcast.workspace import (
    concurrently,
    store,
    store_with_metrics,
    compute_task_count,
)

_NEIGHBOR = [*REQUEST_KEYS, "neighbor"]
_RANKING = [*REQUEST_KEYS, "pool"]
_WEAKNESS = f"-bigint(rint(weight * {SCORE_SCALE}))"
_ANY_ID = 2**63 - 1


def top_neighbors_with_followers(
    subsets: HubSubsets, seed_candidates: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return each request's top ``k`` neighbours, with their ``rank``, from ``seed_candidates`` and its key's followers.

    The ``excluded`` neighbours also share non-hub keys with the query id, so their hub weight is not their true weight.
    They are skipped in the scan and must be in ``seed_candidates`` to be considered.
    """
    excluded_counts = excluded.groupBy(REQUEST_KEYS).agg(count("*").alias("n_listed"))
    is_smallest = size("xs") == F.min(size("xs")).over(Window.partitionBy(REQUEST_KEYS))
    rankings = (
        subsets.terms.where("is_first")
        .join(excluded_counts, REQUEST_KEYS, "left")
        .withColumn("is_smallest", is_smallest)
    )
    rankings = store(
        rankings.selectExpr(
            *_RANKING,
            "pool_size",
            "xs",
            "other",
            "is_smallest",
            "nvl(n_listed, 0) AS n_listed",
        ),
        "rankings",
    )
    unscanned = rankings.withColumn("avoided", expr("CAST(array() AS array<bigint>)"))
    active = unscanned.where("is_smallest").withColumn("last_id", lit(_ANY_ID))
    deferred = unscanned.where("NOT is_smallest")

    top_k = seed_candidates
    n_rounds = subsets.hubs.slots.n - subsets.min_common + 1
    for round_no in range(1, n_rounds + 1):
        # Over-fetch to allow for the excluded neighbours and for up to k blocked entries.
        active = active.withColumn(
            "depth", expr(f"n_listed + {k} * if(size(other) > size(avoided), 2, 1)")
        )
        entries = _read_heads(subsets, active)
        new_candidates = entries.where("NOT arrays_overlap(club, other)").join(
            excluded, _NEIGHBOR, "left_anti"
        )
        candidates = top_k.drop("rank").union(
            new_candidates.select(seed_candidates.columns)
        )
        candidates = (
            candidates.dropDuplicates(_NEIGHBOR) if round_no > 1 else candidates
        )
        top_k = top_k_per_group(candidates, REQUEST_KEYS, "weight", "neighbor", k)
        if round_no == n_rounds:
            break
        top_k = store(top_k, "best-so-far")
        truncated = _get_truncated_rankings(
            entries, active, min_blocked=k / subsets.hubs.slots.n
        )
        pending = truncated.unionByName(deferred, allowMissingColumns=True)
        active, metrics = store_with_metrics(
            _prune_rankings(pending, top_k.where(f"rank = {k}")),
            "due-rankings",
            n="count(*)",
        )
        deferred = deferred.limit(0)
        if not metrics["n"]:
            break
    return top_k


def _read_heads(subsets: HubSubsets, rankings: DataFrame) -> DataFrame:
    """Return each ranking's first ``depth`` entries, among followers below ``last_id`` with no ``avoided`` hub."""
    sizes, rankings = subsets.hubs.sizes, rankings.withColumn(
        "field", xxhash64("pool", "avoided")
    )
    rankings = rankings.selectExpr(
        "*", "xxhash64(field, xs) AS kind", "least(depth, pool_size) AS last"
    )
    pool_filters = store(
        rankings.groupBy("pool", "field", "avoided").agg(
            F.max("last_id").alias("last_id")
        ),
        "fields",
    )

    def rank_followers_per_kind() -> DataFrame:
        members = subsets.members().join(pool_filters, "pool")
        members = members.where(
            "neighbor < last_id AND NOT arrays_overlap(club, avoided)"
        )
        members = members.select(
            "field", scaled("ys").alias("ys"), "neighbor", "club", "stars", "deviation"
        )
        members = add_row_numbers(
            members.withColumn("group", xxhash64("field", "ys")),
            ["group"],
            ["neighbor"],
            "place",
        )
        members = store(members, "group-order")

        kinds = rankings.groupBy("field", "kind", "xs").agg(F.max("last").alias("last"))
        higher_weight_window = (
            Window.partitionBy("kind")
            .orderBy("weakness")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        group_limits = (
            subsets.weigh(
                kinds,
                members.groupBy("field", "group", "ys").agg(count("*").alias("n")),
                on="field",
            )
            .where("weight > 0")
            .selectExpr(
                "kind",
                "group",
                "n",
                "last",
                "n_common",
                "weight",
                f"{_WEAKNESS} AS weakness",
            )
            .withColumn(
                "last",
                least(
                    "n", col("last") - zeroifnull(F.sum("n").over(higher_weight_window))
                ),
            )
            .where("last > 0")
        )
        top_followers = _explode_positions(group_limits.drop("n"), sizes).join(
            members.drop("field", "ys"), ["group", "place"]
        )
        top_followers = store(top_followers.drop("group", "place"), "strongest")
        return store(
            add_row_numbers(top_followers, ["kind"], ["weakness", "neighbor"], "place"),
            "follower-order",
        )

    scan_ranges = rankings.select(*_RANKING, "kind", "other", "depth", "last")
    heads, positions = concurrently(
        rankings.sparkSession,
        rank_followers_per_kind,
        lambda: _explode_positions(scan_ranges, sizes),
    )
    return positions.join(heads, ["kind", "place"])


def _get_truncated_rankings(
    entries: DataFrame, rankings: DataFrame, min_blocked: float
) -> DataFrame:
    """Return truncated rankings, with the last scanned entry as ``bound`` and frequent blockers added to ``avoided``."""
    bounds = entries.where("place = depth").selectExpr(
        *_RANKING, "struct(weakness, neighbor) AS bound"
    )
    blockers = entries.selectExpr(
        *_RANKING, "explode(array_intersect(other, club)) AS hub"
    ).groupBy(*_RANKING, "hub")
    blockers = (
        blockers.count()
        .where(f"count > {min_blocked}")
        .groupBy(_RANKING)
        .agg(expr("collect_list(hub) hubs"))
    )
    truncated = rankings.join(bounds, _RANKING).join(blockers, _RANKING)
    return truncated.withColumn("avoided", sort_array(concat("avoided", "hubs"))).drop(
        "hubs", "depth", "last_id"
    )


def _prune_rankings(rankings: DataFrame, kth_neighbors: DataFrame) -> DataFrame:
    """Keep the rankings that can still beat their request's threshold, and add the id cutoff ``last_id``."""
    thresholds = kth_neighbors.selectExpr(
        *REQUEST_KEYS, f"struct({_WEAKNESS} AS weakness, neighbor) AS bar"
    )
    return (
        rankings.join(thresholds, REQUEST_KEYS, "left")
        .where("nvl(bound < bar, true)")
        .withColumn(
            "last_id",
            expr(f"if(bar.weakness = {-SCORE_SCALE}, bar.neighbor, {_ANY_ID})"),
        )
        .drop("bound", "bar")
    )


def _explode_positions(rows: DataFrame, sizes: OverlapSizes) -> DataFrame:
    """Explode each row into one per ``place`` from 1 to ``last``, in chunks because ``last`` may be large."""
    chunk_size, (rows, metrics) = sizes.tile, store_with_metrics(
        rows, "wanted", n="nvl(sum(last), 0)"
    )
    return (
        rows.withColumn("first", expr(f"explode(sequence(1, last, {chunk_size}))"))
        .repartition(
            compute_task_count(rows.sparkSession, metrics["n"], sizes.block),
            *rows.columns,
            "first",
        )
        .withColumn(
            "place",
            expr(f"explode(sequence(first, least(last, first + {chunk_size - 1})))"),
        )
        .drop("first", "last")
    )
