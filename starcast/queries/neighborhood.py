"""Neighborhood-based predictions and diagnostics for the holdout pairs."""

from pyspark.sql import DataFrame, SparkSession

from starcast.models import neighborhood
from starcast.models.neighborhood import WARM_PAIR_CONDITION, NeighborhoodModel
from starcast.operators import requests
from starcast.operators.similarity import NEIGHBOR_COUNT
from starcast.operators.weighting import (
    ITEM_COSINE,
    ITEM_PEARSON,
    USER_CENTERED,
    USER_COSINE,
    USER_PEARSON,
    Weighting,
)
from starcast.queries import sql
from starcast.queries.inputs import (
    load_matrix_and_requests,
    load_rating_matrix,
    load_ratings_and_holdout,
)
from starcast.schema import PAIR_KEYS


def predict_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-based prediction for every holdout pair."""
    return neighborhood.predict_item_based(*load_ratings_and_holdout(spark, data_dir))


PREDICT_ITEM_BASED_SQL = f"SELECT * FROM {sql.ITEM_BASED.predictions()}"


def predict_item_based_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-based predictions using only the top 15 neighbors of each pair."""
    return neighborhood.predict_item_based(
        *load_ratings_and_holdout(spark, data_dir), k=NEIGHBOR_COUNT
    )


PREDICT_ITEM_BASED_TOP15_SQL = f"SELECT * FROM {sql.ITEM_BASED.predictions(k=15)}"


def predict_item_based_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-based predictions weighted by Pearson correlation over common raters."""
    return neighborhood.predict_item_based(
        *load_ratings_and_holdout(spark, data_dir), ITEM_PEARSON
    )


PREDICT_ITEM_BASED_PEARSON_SQL = (
    f"SELECT * FROM {sql.Neighborhood('business', 'pearson').predictions()}"
)


def predict_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user-based estimate and the prediction rounded to two decimals for every holdout pair."""
    return neighborhood.predict_user_based(*load_ratings_and_holdout(spark, data_dir))


PREDICT_USER_BASED_SQL = f"SELECT * FROM {sql.USER_BASED.predictions()}"


def predict_user_based_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-based predictions with each user centered on their own mean, which makes the weight symmetric."""
    return neighborhood.predict_user_based(
        *load_ratings_and_holdout(spark, data_dir), USER_CENTERED
    )


PREDICT_USER_BASED_CENTERED_SQL = (
    f"SELECT * FROM {sql.Neighborhood('user', 'centered').predictions()}"
)


def predict_user_based_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-based predictions weighted by Pearson correlation over co-rated businesses."""
    return neighborhood.predict_user_based(
        *load_ratings_and_holdout(spark, data_dir), USER_PEARSON
    )


PREDICT_USER_BASED_PEARSON_SQL = (
    f"SELECT * FROM {sql.Neighborhood('user', 'pearson').predictions()}"
)


def approx_user_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate, unrounded user-based estimates that scale to businesses with many raters (``n_raters``).

    Estimates are exact up to 1,000 raters. Above that, a sample of a few hundred represents the raters who share only
    popular businesses with the target user, which changes an estimate by a few hundredths of a star on average.
    """
    predictions = neighborhood.approximate_user_based(
        *load_ratings_and_holdout(spark, data_dir)
    )
    return predictions.selectExpr(*PAIR_KEYS, "n_raters", "estimate AS prediction")


# Exact baseline for measuring the approximation error.
EXACT_ESTIMATES_WITH_RATER_COUNTS_SQL = f"""
    SELECT user_id, business_id, coalesce(n, 0) AS n_raters, estimate AS prediction
    FROM {sql.USER_BASED.estimates()}
    LEFT JOIN (SELECT business_id, count(DISTINCT user_id) AS n FROM {sql.RATINGS} GROUP BY ALL) USING (business_id)"""


def user_based_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unclamped user-based estimate, neighbor count and weight sum for each warm pair."""
    return _estimate_warm_pairs(spark, data_dir, USER_COSINE)


USER_BASED_ESTIMATES_SQL = f"""
    SELECT user_id, business_id, n_neighbors, weight_sum, raw
    FROM {sql.USER_BASED.estimates()} WHERE {sql.PAIR_STATUS} = 'warm'"""


def item_based_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unclamped item-based estimate, neighbor count and weight sum for each warm pair."""
    return _estimate_warm_pairs(spark, data_dir, ITEM_COSINE)


ITEM_BASED_ESTIMATES_SQL = f"""
    SELECT user_id, business_id, n_neighbors, weight_sum, raw
    FROM {sql.ITEM_BASED.estimates()} WHERE {sql.PAIR_STATUS} = 'warm'"""


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cold-start pairs from the user or business mean, falling back to 3 if neither exists."""
    return requests.predict_cold_start(*load_ratings_and_holdout(spark, data_dir))


COLD_START_PREDICTIONS_SQL = f"""
    SELECT user_id, business_id, coalesce(user_mean, business_mean, 3) AS prediction,
           CASE {sql.PAIR_STATUS} WHEN 'cold_business' THEN 'user_mean' WHEN 'cold_user' THEN 'business_mean'
                ELSE 'constant' END AS basis
    FROM {sql.with_means(sql.REQUESTS)} WHERE {sql.PAIR_STATUS} <> 'warm'"""


def candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each method's candidate neighbors per holdout pair, to show which method has supporting data."""
    return neighborhood.candidate_counts(*load_matrix_and_requests(spark, data_dir))


def _candidates_sql(method: sql.Neighborhood, label: str, own: str, key: str) -> str:
    return f"""(
        SELECT user_id, business_id, count(c.id) AS n_{label}_candidates, count(w.id) AS n_{label}_overlapping
        FROM {sql.REQUESTS} q LEFT JOIN {method.cells} c ON c.key = q.{key}
        LEFT JOIN {method.weights} w ON w.id = q.{own} AND w.neighbor_id = c.id GROUP BY ALL)"""


CANDIDATE_COUNTS_SQL = f"""
    SELECT * FROM {_candidates_sql(sql.USER_BASED, "user", own="user_id", key="business_id")}
    JOIN {_candidates_sql(sql.ITEM_BASED, "item", own="business_id", key="user_id")} USING (user_id, business_id)"""


def top_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 item neighbors (businesses the user rated) by weight for each holdout pair."""
    matrix, request_pairs = load_matrix_and_requests(spark, data_dir)
    return NeighborhoodModel(matrix, ITEM_COSINE).top_neighbors(request_pairs)


TOP_ITEM_NEIGHBORS_SQL = (
    f"SELECT * EXCLUDE (deviation) FROM {sql.ITEM_BASED.neighbors()} WHERE rank <= 15"
)


def top_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 user neighbors (raters of the business) by weight for each holdout pair."""
    matrix, request_pairs = load_matrix_and_requests(spark, data_dir)
    return NeighborhoodModel(matrix, USER_COSINE).top_neighbors(request_pairs)


TOP_USER_NEIGHBORS_SQL = (
    f"SELECT * EXCLUDE (deviation) FROM {sql.USER_BASED.neighbors()} WHERE rank <= 15"
)


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unrated businesses per user from the nearest neighbors of those they rated."""
    return neighborhood.recommend_item_based(load_rating_matrix(spark, data_dir))


ITEM_BASED_RECOMMENDATIONS_SQL = f"""
    SELECT user_id, business_id, {sql.rank_expr("user_id", "business_mean + shift", "business_id")},
           business_mean + shift AS score
    FROM (SELECT c.key AS user_id, s.neighbor_id AS business_id, sum(weight * (stars - center)) / sum(weight) AS shift
          FROM {sql.ITEM_BASED.cells} c JOIN {sql.ITEM_BASED.most_similar()} s ON s.business_id = c.id GROUP BY ALL)
    JOIN (SELECT business_id, avg(stars) AS business_mean FROM {sql.RATINGS} GROUP BY ALL) USING (business_id)
    ANTI JOIN {sql.RATINGS} USING (user_id, business_id)
    QUALIFY rank <= 10"""


def _estimate_warm_pairs(
    spark: SparkSession, data_dir: str, weighting: Weighting
) -> DataFrame:
    matrix, request_pairs = load_matrix_and_requests(spark, data_dir)
    warm_pairs = request_pairs.where(WARM_PAIR_CONDITION)
    return (
        NeighborhoodModel(matrix, weighting)
        .predict(warm_pairs)
        .select(*PAIR_KEYS, "n_neighbors", "weight_sum", "raw")
    )
