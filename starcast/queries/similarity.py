"""Item-item and user-user similarity queries."""

from pyspark.sql import DataFrame, SparkSession

from starcast.models.neighborhood import NeighborhoodModel
from starcast.operators.similarity import (
    estimate_pair_counts,
    most_similar,
    compute_pair_weights,
    shared_ratings,
)
from starcast.operators.weighting import (
    ITEM_COSINE,
    ITEM_PEARSON,
    USER_COSINE,
    USER_PEARSON,
)
from starcast.queries import sql
from starcast.queries.inputs import load_matrix_and_requests, load_rating_matrix
from starcast.schema import Side

STRONG_MIN_COMMON = 5
STRONG_MIN_WEIGHT = 0.5


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-based similarity weight of each pair of businesses with a common rater."""
    return compute_pair_weights(load_rating_matrix(spark, data_dir), ITEM_COSINE)


ITEM_SIMILARITY_SQL = f"SELECT * FROM {sql.ITEM_BASED.pairs(min_common=1)}"


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business pairs with at least five common raters and a similarity weight of at least 0.5.

    Sampling cannot estimate a weight from only five raters, so this uses pruning and the result is exact.
    Businesses with fewer raters are filtered out before the join, an extremely active user is kept out of the join,
    and pairs below the threshold are dropped in the task that computes their weight.
    """
    weights = compute_pair_weights(
        load_rating_matrix(spark, data_dir), ITEM_COSINE, STRONG_MIN_COMMON
    )
    return weights.where(f"weight >= {STRONG_MIN_WEIGHT} - 1e-9").drop("n_common")


APPROX_ITEM_SIMILARITY_SQL = f"""
    SELECT business_id, neighbor_id, weight FROM {sql.ITEM_BASED.pairs(min_common=5)} WHERE round(weight, 9) >= 0.5"""


def item_corated_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of each business pair over its common raters, requiring at least two."""
    return compute_pair_weights(
        load_rating_matrix(spark, data_dir), ITEM_PEARSON, min_common=2
    )


ITEM_CORATED_PEARSON_SQL = (
    f"SELECT * FROM {sql.Neighborhood('business', 'pearson').pairs(min_common=2)}"
)


def user_corated_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of each user pair over its co-rated businesses, requiring at least two."""
    return compute_pair_weights(
        load_rating_matrix(spark, data_dir), USER_PEARSON, min_common=2
    )


USER_CORATED_PEARSON_SQL = (
    f"SELECT * FROM {sql.Neighborhood('user', 'pearson').pairs(min_common=2)}"
)


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directed weight from each requesting user to overlapping raters of the requested businesses."""
    matrix, requests = load_matrix_and_requests(spark, data_dir)
    return NeighborhoodModel(matrix, USER_COSINE).weights(requests)


USER_SIMILARITY_SQL = f"""
    SELECT id AS user_id, neighbor_id, n_common, weight
    FROM {sql.USER_BASED.weights}
    SEMI JOIN (SELECT q.user_id AS id, r.user_id AS neighbor_id
               FROM {sql.REQUESTS} q JOIN {sql.RATINGS} r USING (business_id)) USING (id, neighbor_id)"""


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most similar businesses for each business, for 'more like this' lists."""
    return most_similar(load_rating_matrix(spark, data_dir), ITEM_COSINE)


SIMILAR_BUSINESSES_SQL = f"SELECT * FROM {sql.ITEM_BASED.most_similar()}"


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most similar users for each user, ranked by the directed user-based weight."""
    return most_similar(load_rating_matrix(spark, data_dir), USER_COSINE)


SIMILAR_USERS_SQL = f"SELECT * FROM {sql.USER_BASED.most_similar()}"


def corating_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each pair of similar businesses by listing their common raters with both ratings."""
    return shared_ratings(load_rating_matrix(spark, data_dir), ITEM_COSINE)


CORATING_USERS_SQL = f"SELECT * FROM {sql.ITEM_BASED.shared_ratings()}"


def corated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each pair of similar users by listing their co-rated businesses with both ratings."""
    return shared_ratings(load_rating_matrix(spark, data_dir), USER_COSINE)


CORATED_BUSINESSES_SQL = f"SELECT * FROM {sql.USER_BASED.shared_ratings()}"


def similarity_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count bounds for the full user and business similarity tables, to estimate their cost up front."""
    matrix = load_rating_matrix(spark, data_dir)
    return estimate_pair_counts(matrix, Side.USER).union(
        estimate_pair_counts(matrix, Side.BUSINESS)
    )


def _size_estimate_sql(side: Side) -> str:
    return f"""
    SELECT '{side}' AS side, count(*) AS n_ids, max(n)::BIGINT AS longest_history, max(fewest) + 1 AS largest_crowd,
           sum(fewest) / 2 AS min_pairs, sum(least(most, n_others)) / 2 AS max_pairs, sum(most) / 2 AS n_matches
    FROM (SELECT sum(n) AS n, max(others) AS fewest, sum(others) AS most, count(*) OVER () - 1 AS n_others
          FROM (SELECT {side}_id AS id, count(*) AS n, count(*) OVER (PARTITION BY {side.other}_id) - 1 AS others
                FROM {sql.RATINGS} GROUP BY user_id, business_id)
          GROUP BY id)"""


SIMILARITY_SIZE_FORECAST_SQL = " UNION ALL ".join(map(_size_estimate_sql, Side))
