"""Prediction requests: deduplication, classification and cold-start handling of user-business pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr

from starcast.functions.stars import cold_start_prediction
from starcast.operators.ratings import has_ids, join_sides, filter_usable
from starcast.operators.statistics import compute_id_means
from starcast.schema import PAIR_KEYS
from starcast.workspace import store


def distinct_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct requested pairs with non-null ids. Other columns, such as the true stars, are dropped."""
    return requests.where(has_ids()).select(PAIR_KEYS).distinct()


def pair_status() -> Column:
    """Return a pair's cold-start status, based on which of ``user_mean`` and ``business_mean`` are null."""
    return expr("""
        CASE WHEN user_mean IS NULL AND business_mean IS NULL THEN 'both_cold'
             WHEN user_mean IS NULL THEN 'cold_user'
             WHEN business_mean IS NULL THEN 'cold_business'
             ELSE 'warm' END""")


def classify_pairs(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested pair with its ``status``, ``n_requests``, and whether it appears in the training data."""
    requested = requests.where(has_ids()).selectExpr(*PAIR_KEYS, "true AS asked")
    rated = filter_usable(ratings).selectExpr(*PAIR_KEYS, "false AS asked")
    pairs = (
        requested.union(rated)
        .groupBy(PAIR_KEYS)
        .agg(
            count_if("asked").alias("n_requests"),
            expr("bool_or(NOT asked) AS in_training"),
        )
        .where("n_requests > 0")
    )
    return _join_means(pairs, ratings).select(
        *PAIR_KEYS, pair_status().alias("status"), "n_requests", "in_training"
    )


def filter_known_pairs(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the requests whose user and business both have a usable rating."""
    known_ids = store(compute_id_means(ratings).select("side", "id"), "known-ids")
    return join_sides(requests, known_ids, how="left_semi")


def predict_cold_start(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return fallback predictions for the pairs with an unknown id, with the ``basis`` of each."""
    basis_expr = """
        CASE WHEN user_mean IS NOT NULL THEN 'user_mean'
             WHEN business_mean IS NOT NULL THEN 'business_mean'
             ELSE 'constant' END AS basis"""
    cold_pairs = _join_means(distinct_pairs(requests), ratings).where(
        "user_mean IS NULL OR business_mean IS NULL"
    )
    return cold_pairs.select(
        *PAIR_KEYS,
        cold_start_prediction("user_mean", "business_mean").alias("prediction"),
        expr(basis_expr)
    )


def _join_means(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    return join_sides(
        pairs,
        store(compute_id_means(ratings).select("side", "id", "mean"), "means"),
        "mean",
    )
