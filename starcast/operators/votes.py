"""Rank recommendation candidates from the neighbour lists of the businesses each user rated.

A neighbour list is much larger than a rating, so it is shuffled once per block of users who rated its business rather
than once per rating. Only users with too many ratings to fit in a block fall back to a join with the lists.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from starcast.functions.matrices import find_indices
from starcast.operators.areas import MAX_LOCAL_RATINGS, should_detect_areas
from starcast.operators.blocks import assign_blocks, by_block
from starcast.operators.matrix import RatingMatrix, orientation_exprs
from starcast.operators.overlap import OverlapSizes
from starcast.operators.overlap.kernel import expand_ranges
from starcast.operators.ranking import top_k_per_sorted_group, top_k_per_group
from starcast.schema import Side

_ENTRY_COLUMNS = ["neighbor", "mean", "weight"]
_RESULT_COLUMNS = ["id", "neighbor", "score", "rank"]
_RATINGS_PER_STEP = 5_000


def recommend_unrated(
    matrix: RatingMatrix,
    neighbor_lists: DataFrame,
    length: int,
    n: int,
    sizes: OverlapSizes,
) -> DataFrame:
    """Return each user's top ``n`` unrated businesses as ``id`` (the user code), ``neighbor``, ``score`` and ``rank``.

    ``neighbor_lists`` has one row per business ``key``, with up to ``length`` ``entries`` of ``neighbor``, ``mean`` and
    ``weight``. One entry is the business itself, with a null weight that marks it as rated. A score is the neighbour's
    mean plus the weighted mean deviation of the user's ratings from the means of the businesses that list it.
    """
    ratings = matrix.cells.selectExpr(
        *orientation_exprs(Side.USER),
        "stars - business_total / business_n AS deviation",
        f"{length} AS load",
        f"if(business_n_distinct <= {MAX_LOCAL_RATINGS}, business_n_distinct, 0) AS saving",
    )
    get_areas = (
        partial(matrix.areas, Side.USER)
        if should_detect_areas(matrix.shape.n_cells)
        else None
    )
    parallelism = ratings.sparkSession.sparkContext.defaultParallelism
    blocks = assign_blocks(
        ratings,
        matrix.shape.n_ids[Side.USER],
        sizes.block,
        sizes.heavy,
        parallelism,
        get_areas,
    )

    def rank_block(block_ratings: pa.Table, block_lists: pa.Table) -> pa.Table:
        return _top_n_in_block(block_ratings, block_lists, n)

    blocked_ratings = blocks.rows.where("block IS NOT NULL")
    replicated_lists = (
        blocked_ratings.select("block", "key").distinct().join(neighbor_lists, "key")
    )
    replicated_lists = replicated_lists.select(
        "block", "key", *(f"entries.{name}" for name in _ENTRY_COLUMNS)
    )
    cogrouped = by_block(blocked_ratings, blocks.n_blocks).cogroup(
        by_block(replicated_lists, blocks.n_blocks)
    )
    recommendations = cogrouped.applyInArrow(
        rank_block, "id bigint, neighbor bigint, score double, rank int"
    )
    if blocks.n_heavy_rows:
        recommendations = recommendations.unionByName(
            _top_n_by_join(
                blocks.rows.where("block IS NULL").join(neighbor_lists, "key"), n
            )
        )
    return recommendations


def _top_n_in_block(ratings: pa.Table, neighbor_lists: pa.Table, n: int) -> pa.Table:
    """Score and rank a block's candidates in batches, keeping each user's ratings in a single batch."""
    ratings = ratings.sort_by([("id", "ascending"), ("key", "ascending")])
    users = np.asarray(ratings["id"])
    deviations = np.asarray(ratings["deviation"])
    neighbors, means, weights = (
        np.asarray(pc.list_flatten(neighbor_lists[name])) for name in _ENTRY_COLUMNS
    )
    offsets = np.append(
        0, np.cumsum(np.asarray(pc.list_value_length(neighbor_lists["neighbor"])))
    )
    list_indices = find_indices(ratings["key"], neighbor_lists["key"])
    neighbor_indices = np.unique_inverse(neighbors).inverse_indices
    user_starts = np.searchsorted(users, users)
    results = []
    for batch_rows in np.split(
        np.arange(len(users)),
        np.flatnonzero(np.diff(user_starts // _RATINGS_PER_STEP)) + 1,
    ):
        rating_indices, entry_indices = expand_ranges(
            offsets[list_indices[batch_rows]], offsets[list_indices[batch_rows] + 1]
        )
        rating_indices = batch_rows[rating_indices]
        pair_keys = user_starts[rating_indices] << 32 | neighbor_indices[entry_indices]
        _, first_indices, pair_indices = np.unique(
            pair_keys, return_index=True, return_inverse=True
        )
        deviation_sums, weight_sums = (
            np.bincount(pair_indices, weights[entry_indices] * factor)
            for factor in (deviations[rating_indices], 1)
        )
        # Null weights become NaN, which propagates to the weight sum of every business the user has rated.
        is_unrated = ~np.isnan(weight_sums)
        user_ids = users[rating_indices[first_indices[is_unrated]]]
        candidate_indices = entry_indices[first_indices[is_unrated]]
        scores = (
            means[candidate_indices]
            + deviation_sums[is_unrated] / weight_sums[is_unrated]
        )
        top_indices, ranks = top_k_per_sorted_group(user_ids, scores, n)
        results.append(
            pa.table(
                [
                    user_ids[top_indices],
                    neighbors[candidate_indices[top_indices]],
                    scores[top_indices],
                    ranks,
                ],
                _RESULT_COLUMNS,
            )
        )
    return pa.concat_tables(results)


def _top_n_by_join(ratings: DataFrame, n: int) -> DataFrame:
    """Score the ``entries`` joined to each user's ratings, and return the top ``n`` unrated businesses per user."""
    scores = (
        ratings.select("id", "deviation", inline("entries"))
        .groupBy("id", "neighbor")
        .agg(
            expr("max(mean) + sum(weight * deviation) / sum(weight) AS score"),
            expr("bool_or(weight IS NULL) AS is_rated"),
        )
    )
    return top_k_per_group(
        scores.where("NOT is_rated").drop("is_rated"), ["id"], "score", "neighbor", n
    )
