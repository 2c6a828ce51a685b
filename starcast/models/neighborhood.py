"""User-based and item-based collaborative filtering.

The user-based estimate for a (user, business) pair is the user's mean plus the weighted average of the centered
ratings that similar users gave the business. The item-based estimate is the business's mean plus the weighted
average of the user's ratings of similar businesses, each centered on that business's mean.
Only positive weights are used, and a pair that appears in the training data counts as one of its own neighbors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, expr, lit, struct, when

from starcast.functions.stars import (
    ZERO_TOLERANCE,
    clamp,
    clamp_and_round,
    clamp_or_mean,
    cold_start_prediction,
    round_stars,
)
from starcast.operators.matrix import RatingMatrix, orientation_exprs
from starcast.operators.overlap import NO_CAP, Overlaps, OverlapSizes, Panels
from starcast.operators.similarity import MIN_COMMON_TO_RANK, NEIGHBOR_COUNT
from starcast.operators.votes import recommend_unrated
from starcast.operators.weighting import (
    ITEM_COSINE,
    USER_COSINE,
    Weighting,
    binary_weighting,
)
from starcast.schema import PAIR_KEYS, Side
from starcast.workspace import store, store_with_cleanup

WARM_PAIR_CONDITION = "user_code IS NOT NULL AND business_code IS NOT NULL"

# Exact hub aggregation enumerates the subsets of a user's hubs. Panels do not, so they allow many more hubs per user.
PANEL_SIZES = OverlapSizes(hubs_per_id=256)


class NeighborhoodModel:
    """A user-based or item-based model over a rating matrix, depending on ``weighting.side``.

    Requests must first be encoded with ``RatingMatrix.locate``.
    """

    def __init__(
        self,
        matrix: RatingMatrix,
        weighting: Weighting,
        sizes: OverlapSizes = OverlapSizes(),
    ):
        self.matrix = matrix
        self._side = weighting.side
        self._overlaps = Overlaps(matrix, weighting, sizes)

    def predict(
        self,
        encoded_requests: DataFrame,
        k_values: Sequence[int] = (NO_CAP,),
        panels: Panels | None = None,
    ) -> DataFrame:
        """Predict each request from all its neighbors, or from the top ``k`` for each ``k`` in ``k_values``.

        Adds neighbor statistics (``n_neighbors``, ``weight_sum``, ``capped``), the unclamped ``raw`` estimate, the
        ``estimate`` after clamping or falling back to a mean, and the ``prediction``, which the user-based method
        rounds to two decimals. With ``panels``, uncapped results for very popular keys are approximate.
        """
        if min(k_values) < 0:
            raise ValueError(
                f"a number of neighbours cannot be negative: {min(k_values)}"
            )
        neighbor_stats = self._overlaps.evidence(
            self._warm(encoded_requests), k_values, panels
        )
        requests = encoded_requests.selectExpr(
            "*", *orientation_exprs(self._side)
        ).withColumn("k", explode(lit(list(k_values))))
        raw_estimates = (
            requests.where(WARM_PAIR_CONDITION)
            .join(neighbor_stats, ["id", "key", "k"], "left")
            .unionByName(
                requests.where(f"NOT ({WARM_PAIR_CONDITION})"), allowMissingColumns=True
            )
            .selectExpr(
                *encoded_requests.columns,
                "k",
                "nvl(capped, false) AS capped",
                "nvl(n_neighbors, 0) AS n_neighbors",
                "if(n_neighbors > 0, weight_sum, 0) AS weight_sum",
                f"{self._side}_mean + if(n_neighbors > 0 AND weight_sum > 0, deviation_sum / weight_sum, 0) AS raw",
            )
            .withColumn("raw", expr(f"if(abs(raw) <= {ZERO_TOLERANCE}, 0, raw)"))
        )
        is_warm = expr(WARM_PAIR_CONDITION)
        raw = col("raw")
        fallback = cold_start_prediction("user_mean", "business_mean")
        if self._side is Side.USER:
            estimate = when(is_warm, clamp(raw)).otherwise(fallback)
            prediction = when(is_warm, clamp_and_round(raw)).otherwise(
                round_stars(fallback)
            )
        else:
            estimate = prediction = when(
                is_warm, clamp_or_mean(raw, col("business_mean"))
            ).otherwise(fallback)
        return raw_estimates.withColumns(
            {"estimate": estimate, "prediction": prediction}
        )

    def top_neighbors(
        self, encoded_requests: DataFrame, k: int = NEIGHBOR_COUNT
    ) -> DataFrame:
        """Return the top ``k`` neighbors by weight for each request, with their ``stars``."""
        side = self._side
        top_k = self._overlaps.strongest_neighbors(self._warm(encoded_requests), k)
        column_mapping = {
            "id": (side, side.id_column),
            "key": (side.other, side.other.id_column),
        }
        decoded = self.matrix.decode_pairs(
            top_k, **column_mapping, neighbor=(side, "neighbor_id")
        )
        return decoded.select(*PAIR_KEYS, "neighbor_id", "rank", "weight", "stars")

    def weights(self, encoded_requests: DataFrame) -> DataFrame:
        """Return all similarity weights needed for the requests, including non-positive ones."""
        side = self._side
        pairs = self._overlaps.weights(self._warm(encoded_requests))
        decoded = self.matrix.decode_pairs(
            pairs, id=(side, side.id_column), neighbor=(side, "neighbor_id")
        )
        return decoded.select(side.id_column, "neighbor_id", "n_common", "weight")

    def _warm(self, encoded_requests: DataFrame) -> DataFrame:
        return encoded_requests.where(WARM_PAIR_CONDITION).selectExpr(
            *orientation_exprs(self._side)
        )


def predict_user_based(
    ratings: DataFrame,
    requests: DataFrame,
    weighting: Weighting = USER_COSINE,
    k: int = NO_CAP,
) -> DataFrame:
    """Return the user-based ``estimate`` and two-decimal ``prediction`` for each distinct requested pair.

    Uses all neighbors or the exact top ``k``, with ties broken by id. The top-k search uses bounds to prune most
    raters of a very popular business before computing their weights.
    """
    matrix, encoded_requests = RatingMatrix.with_requests(ratings, requests)
    return (
        NeighborhoodModel(matrix, weighting)
        .predict(encoded_requests, [k])
        .select(*PAIR_KEYS, "estimate", "prediction")
    )


def approximate_user_based(
    ratings: DataFrame,
    requests: DataFrame,
    weighting: Weighting = USER_COSINE,
    panels: Panels = Panels(),
) -> DataFrame:
    """Approximate ``predict_user_based`` at a bounded cost per request, and add the business's ``n_raters``.

    The result is exact for up to 1,000 raters. Above that, raters who share a less popular business with the
    requesting user are still counted exactly, and the rest are approximated by the business's ``panels``. Results
    are deterministic for the same ratings.
    """
    matrix, encoded_requests = RatingMatrix.with_requests(ratings, requests)
    predictions = NeighborhoodModel(matrix, weighting, PANEL_SIZES).predict(
        encoded_requests, panels=panels
    )
    return predictions.selectExpr(
        *PAIR_KEYS, "nvl(business_n_distinct, 0) AS n_raters", "estimate", "prediction"
    )


def predict_item_based(
    ratings: DataFrame,
    requests: DataFrame,
    weighting: Weighting = ITEM_COSINE,
    k: int = NO_CAP,
) -> DataFrame:
    """Return the item-based ``prediction`` for each distinct requested pair, using all neighbors or the top ``k``."""
    matrix, encoded_requests = RatingMatrix.with_requests(ratings, requests)
    return (
        NeighborhoodModel(matrix, weighting)
        .predict(encoded_requests, [k])
        .select(*PAIR_KEYS, "prediction")
    )


def predict_both(
    ratings: DataFrame, requests: DataFrame, approximate: bool = False, k: int = NO_CAP
) -> DataFrame:
    """Return the unrounded ``user_based`` and ``item_based`` estimates, with user and business statistics.

    Both use all neighbors or the exact top ``k``. ``approximate`` applies only to the uncapped user-based estimate.
    """
    sizes, panels = (
        (PANEL_SIZES, Panels())
        if approximate and k == NO_CAP
        else (OverlapSizes(), None)
    )

    def predict_sequentially() -> DataFrame:
        matrix, encoded_requests = RatingMatrix.with_requests(ratings, requests)
        user_model_factory = partial(NeighborhoodModel, matrix, USER_COSINE, sizes)
        encoded_requests = _add_prediction_column(
            encoded_requests, user_model_factory, "estimate AS user_based", k, panels
        )
        estimates = (
            NeighborhoodModel(matrix, ITEM_COSINE)
            .predict(encoded_requests, [k])
            .withColumnRenamed("estimate", "item_based")
        )
        return estimates.select(
            *PAIR_KEYS,
            "user_mean",
            "business_mean",
            "user_n_distinct",
            "user_based",
            "item_based",
        )

    return store_with_cleanup(
        ratings.sparkSession, predict_sequentially, "both-estimates"
    )


def candidate_counts(
    matrix: RatingMatrix,
    encoded_requests: DataFrame,
    sizes: OverlapSizes = OverlapSizes(),
) -> DataFrame:
    """Count the candidate neighbors, and those with any overlap, for each encoded request and method."""
    matrix = matrix.without_stars()
    user_model_factory = partial(
        NeighborhoodModel, matrix, binary_weighting(Side.USER), sizes
    )
    encoded_requests = _add_prediction_column(
        encoded_requests, user_model_factory, "n_neighbors AS n_user_overlapping"
    )
    counts = NeighborhoodModel(matrix, binary_weighting(Side.BUSINESS), sizes).predict(
        encoded_requests
    )
    user_exprs = [
        "nvl(business_n_distinct, 0) AS n_user_candidates",
        "n_user_overlapping",
    ]
    item_exprs = [
        "nvl(user_n_distinct, 0) AS n_item_candidates",
        "n_neighbors AS n_item_overlapping",
    ]
    return counts.selectExpr(*PAIR_KEYS, *user_exprs, *item_exprs)


def recommend_item_based(
    matrix: RatingMatrix,
    n: int = 10,
    k: int = NEIGHBOR_COUNT,
    sizes: OverlapSizes = OverlapSizes(),
) -> DataFrame:
    """Return each user's top ``n`` unrated businesses among the ``k`` nearest neighbors of those they rated."""
    means = matrix.ids.where(f"side = '{Side.BUSINESS}'").selectExpr(
        "code AS neighbor", "mean"
    )
    neighbors = (
        Overlaps(matrix, ITEM_COSINE, sizes)
        .strongest(k, MIN_COMMON_TO_RANK)
        .join(means, "neighbor")
    )
    # Add each business to its own neighbor list with a null weight, which marks it as already rated.
    entries = neighbors.unionByName(
        means.withColumn("id", col("neighbor")), allowMissingColumns=True
    )
    neighbor_lists = entries.groupBy("id").agg(
        collect_list(struct("neighbor", "mean", "weight")).alias("entries")
    )
    top_n = recommend_unrated(
        matrix,
        store(neighbor_lists.withColumnRenamed("id", "key"), "neighbor-lists"),
        k + 1,
        n,
        sizes,
    )
    decoded = matrix.decode_pairs(
        top_n, id=(Side.USER, "user_id"), neighbor=(Side.BUSINESS, "business_id")
    )
    return decoded.select(*PAIR_KEYS, "rank", "score")


def _add_prediction_column(
    encoded_requests: DataFrame,
    model_factory: Callable[[], NeighborhoodModel],
    column_expr: str,
    k: int = NO_CAP,
    panels: Panels | None = None,
) -> DataFrame:
    """Add ``column_expr`` from a model's predictions, deleting its intermediate data before the next model runs."""

    def compute_predictions() -> DataFrame:
        return (
            model_factory()
            .predict(encoded_requests, [k], panels)
            .selectExpr(*encoded_requests.columns, column_expr)
        )

    return store_with_cleanup(
        encoded_requests.sparkSession, compute_predictions, "requests-with-results"
    )
