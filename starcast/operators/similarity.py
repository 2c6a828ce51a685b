"""User-user and business-business similarity tables, keyed by the original ids."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap import Overlaps, OverlapSizes
from starcast.operators.ratings import select_side
from starcast.operators.weighting import Weighting
from starcast.schema import Side
from starcast.workspace import store

NEIGHBOR_COUNT = 15

# With only one rating in common, every positive weight is 1, so neighbours cannot be ranked meaningfully.
MIN_COMMON_TO_RANK = 2


def compute_pair_weights(
    matrix: RatingMatrix,
    weighting: Weighting,
    min_common: int = 1,
    sizes: OverlapSizes = OverlapSizes(),
) -> DataFrame:
    """Return ``n_common`` and ``weight`` for each pair of ids with at least ``min_common`` ratings in common.

    For a symmetric weighting, each pair appears once, with the lower id first and the higher as ``neighbor_id``.
    """
    sizes = replace(sizes, hubs_per_id=min(sizes.hubs_per_id, min_common - 1))
    pairs = Overlaps(matrix, weighting, sizes, skip_hubs=min_common > 1).pairs(
        min_common
    )
    return _decode_pairs(matrix, weighting, pairs, "n_common", "weight")


def estimate_pair_counts(matrix: RatingMatrix, side: Side) -> DataFrame:
    """Return a one-row size estimate for a side's full similarity table, without generating any pairs.

    ``min_pairs`` and ``max_pairs`` bound the number of id pairs with a rating in common: an id has at least as many
    neighbours as at its most frequent key, and at most the sum over all its keys. ``n_matches`` counts a pair once
    per shared key, which measures the compute cost. ``largest_crowd`` is the maximum number of ids per key, and
    ``longest_history`` is the maximum number of ratings per id.
    """
    n_other_ids = col("key_size") - 1
    per_id = (
        matrix.rows(side)
        .groupBy("id", "n")
        .agg(F.max(n_other_ids).alias("fewest"), F.sum(n_other_ids).alias("most"))
    )
    return per_id.selectExpr(
        f"'{side}' AS side",
        "count(*) AS n_ids",
        "nvl(max(n), 0) AS longest_history",
        "nvl(max(fewest) + 1, 0) AS largest_crowd",
        "nvl(sum(double(fewest)), 0) / 2 AS min_pairs",
        f"nvl(sum(double(least(most, {matrix.shape.n_ids[side]} - 1))), 0) / 2 AS max_pairs",
        "nvl(sum(double(most)), 0) / 2 AS n_matches",
    )


def compute_weights_for_ids(
    matrix: RatingMatrix,
    weighting: Weighting,
    ids: DataFrame,
    sizes: OverlapSizes = OverlapSizes(),
) -> DataFrame:
    """Return the rows of ``compute_pair_weights`` that involve any of ``ids``, computing only those ids' overlaps."""
    side = weighting.side
    selected_ids = select_side(matrix.ids, side, "code").join(
        ids.select(side.id_column).distinct(), side.id_column
    )
    codes = store(selected_ids.selectExpr(f"{side}_code AS id"), "involved")
    pairs = Overlaps(matrix, weighting, sizes, skip_hubs=False).pairs_involving(codes)
    return _decode_pairs(matrix, weighting, pairs, "n_common", "weight")


def most_similar(
    matrix: RatingMatrix,
    weighting: Weighting,
    k: int = NEIGHBOR_COUNT,
    sizes: OverlapSizes = OverlapSizes(),
) -> DataFrame:
    """Return each id's ``k`` most similar neighbours with their ``rank``, breaking ties by lowest ``neighbor_id``."""
    top_neighbors = Overlaps(matrix, weighting, sizes).strongest(k, MIN_COMMON_TO_RANK)
    return _decode_pairs(matrix, weighting, top_neighbors, "rank", "n_common", "weight")


def shared_ratings(
    matrix: RatingMatrix,
    weighting: Weighting,
    k: int = NEIGHBOR_COUNT,
    sizes: OverlapSizes = OverlapSizes(),
) -> DataFrame:
    """Return the shared ratings of each ``most_similar`` pair, as ``stars`` and ``neighbor_stars``."""
    side = weighting.side
    key = weighting.side.other.id_column
    shared = Overlaps(matrix, weighting, sizes).shared(
        k, MIN_COMMON_TO_RANK, partial(_join_shared_ratings, matrix, side)
    )
    column_mapping = {
        "id": (side, side.id_column),
        "neighbor": (side, "neighbor_id"),
        "key": (side.other, key),
    }
    return matrix.decode_pairs(shared, **column_mapping).select(
        side.id_column, "neighbor_id", key, "stars", "neighbor_stars"
    )


def _join_shared_ratings(
    matrix: RatingMatrix, side: Side, pairs: DataFrame
) -> DataFrame:
    """Find each pair's shared ratings by joining it with both ids' rating histories.

    The shorter history is joined first to limit fan-out, so an id with very many ratings costs no more than any
    other neighbour.
    """
    pairs = store(pairs, "most-similar")
    for id_col in ("id", "neighbor"):
        pairs = pairs.join(
            matrix.ids.selectExpr(
                f"code AS {id_col}", f"n_distinct AS {id_col}_length"
            ),
            id_col,
        )
    pairs = pairs.selectExpr(
        "id", "neighbor", "id_length <= neighbor_length AS own_is_shorter"
    ).selectExpr(
        "*",
        "if(own_is_shorter, id, neighbor) AS shorter",
        "if(own_is_shorter, neighbor, id) AS longer",
    )
    shorter_history, longer_history = (
        matrix.rows(side).selectExpr(
            f"id AS {id_col}", "key", f"stars AS {id_col}_stars"
        )
        for id_col in ("shorter", "longer")
    )
    return (
        pairs.join(shorter_history, "shorter")
        .join(longer_history, ["longer", "key"])
        .selectExpr(
            "id",
            "neighbor",
            "key",
            "if(own_is_shorter, shorter_stars, longer_stars) AS stars",
            "if(own_is_shorter, longer_stars, shorter_stars) AS neighbor_stars",
        )
    )


def _decode_pairs(
    matrix: RatingMatrix, weighting: Weighting, pairs: DataFrame, *columns: str
) -> DataFrame:
    side = weighting.side
    decoded = matrix.decode_pairs(
        pairs, id=(side, side.id_column), neighbor=(side, "neighbor_id")
    )
    return decoded.select(side.id_column, "neighbor_id", *columns)
