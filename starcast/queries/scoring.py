"""Scoring and recommendation queries over the saved embeddings in the data directory's vector tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.vector_search import APPROXIMATE, nearest_by_cosine
from starcast.queries import sql
from starcast.queries.inputs import save_and_reload, saved_model
from starcast.schema import Side
from starcast.sources.dataset import read_table


def save_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both vector tables to one model directory and return the reloaded vectors."""
    return save_and_reload(saved_model(spark, data_dir)).vectors


SAVE_FACTORS_SQL = """
    SELECT 'user' AS side, user_id AS id, features FROM user_vectors
    UNION ALL SELECT 'business', business_id, features FROM business_vectors"""


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dot product for each holdout pair whose user and business both have an embedding."""
    return saved_model(spark, data_dir).score_pairs(
        read_table(spark, data_dir, "holdout")
    )


SCORE_PAIRS_SQL = f"SELECT user_id, business_id, prediction FROM {sql.with_predictions(sql.REQUESTS)} WHERE NOT cold"


def unscored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout pairs that the model cannot score, with the missing side and the default prediction."""
    return saved_model(spark, data_dir).unscored_pairs(
        read_table(spark, data_dir, "holdout")
    )


UNSCORED_PAIRS_SQL = f"""
    SELECT user_id, business_id,
           CASE WHEN user_id IN (SELECT user_id FROM user_vectors) THEN 'business'
                WHEN business_id IN (SELECT business_id FROM business_vectors) THEN 'user'
                ELSE 'both' END AS missing,
           prediction
    FROM {sql.with_predictions(sql.REQUESTS)} WHERE cold"""


def _top_ten_sql(query_col: str, item_col: str) -> str:
    return f"""
        SELECT {query_col}, {item_col}, {sql.rank_expr(query_col, "score", item_col)}, score
        FROM (SELECT user_id, business_id, list_dot_product(u.features, b.features) AS score
              FROM user_vectors u, business_vectors b)
        ANTI JOIN {sql.RATINGS} USING (user_id, business_id)
        QUALIFY rank <= 10"""


def top_businesses_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten highest-scoring businesses, excluding those they have already rated."""
    return saved_model(spark, data_dir).recommend(
        read_table(spark, data_dir, "ratings"), Side.USER
    )


TOP_BUSINESSES_PER_USER_SQL = _top_ten_sql("user_id", "business_id")


def top_users_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ten highest-scoring users, excluding those who have already rated it."""
    return saved_model(spark, data_dir).recommend(
        read_table(spark, data_dir, "ratings"), Side.BUSINESS
    )


TOP_USERS_PER_BUSINESS_SQL = _top_ten_sql("business_id", "user_id")


def approx_top_businesses_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top ten unrated businesses per user by searching a subset of clusters.

    Scores are exact, but some top results may be missed. Small models use brute-force search, which is faster
    than clustering.
    """
    recommendations = saved_model(spark, data_dir).recommend(
        read_table(spark, data_dir, "ratings"), recall=APPROXIMATE
    )
    return recommendations.select("user_id", "rank", "business_id", "score")


def approx_nearest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ten approximate nearest neighbours by cosine similarity, searching nearby clusters.

    Small models use brute-force search, which is faster than clustering.
    """
    model = saved_model(spark, data_dir)
    neighbors = nearest_by_cosine(
        model.side(Side.BUSINESS), model.dim, k=10, recall=APPROXIMATE
    )
    return neighbors.withColumnRenamed("id", "business_id")
