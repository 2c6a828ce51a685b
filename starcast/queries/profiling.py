"""Profile the ratings and requests before training a model."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import ratings, requests, statistics
from starcast.operators.components import connected_components
from starcast.queries import sql
from starcast.queries.inputs import load_rating_matrix, load_ratings_and_holdout
from starcast.schema import Side
from starcast.sources.dataset import read_table

SOURCES = ("ratings", "holdout")


def ratings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rating rows in input order, including invalid rows."""
    return ratings.preview(read_table(spark, data_dir, "ratings"))


RATINGS_PREVIEW_SQL = "SELECT * FROM ratings ORDER BY seq LIMIT 5"


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row and distinct counts for the training and holdout data."""
    return statistics.profile_sources(
        {name: read_table(spark, data_dir, name) for name in SOURCES}
    )


RATINGS_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, count(*) AS n_rows,
               count(*) FILTER (WHERE {sql.HAS_IDS} AND isfinite(stars)) AS n_usable,
               count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
               (SELECT count(*) FROM {sql.pairs(name)}) AS n_pairs
        FROM {name}""" for name in SOURCES
)


def approx_ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate counts for the training data, the holdout data and their union, without shuffling ids."""
    return statistics.approx_profile_sources(
        {name: read_table(spark, data_dir, name) for name in SOURCES}
    )


def approx_history_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rating count per user and per business, to show data sparsity and skew."""
    return statistics.history_length_quantiles(read_table(spark, data_dir, "ratings"))


def id_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows for each user and business."""
    return statistics.count_id_frequencies(read_table(spark, data_dir, "ratings"))


ID_FREQUENCIES_SQL = (
    f"SELECT side, id, count(*) AS n FROM {sql.unpivot_sides('ratings')} GROUP BY ALL"
)


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, sum and mean, plus the mean used to center their ratings as a neighbor."""
    return statistics.compute_user_means(read_table(spark, data_dir, "ratings"))


USER_MEANS_SQL = f"""
    SELECT user_id, count(*) AS n, count(DISTINCT business_id) AS n_distinct, sum(stars) AS total,
           total / n AS mean, total / n_distinct AS neighbor_mean
    FROM {sql.RATINGS} GROUP BY user_id"""


def business_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's rating count, total and mean."""
    return statistics.business_means(read_table(spark, data_dir, "ratings"))


BUSINESS_MEANS_SQL = f"""
    SELECT business_id, count(*) AS n, count(DISTINCT user_id) AS n_distinct, sum(stars) AS total, total / n AS mean
    FROM {sql.RATINGS} GROUP BY business_id"""


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating for each pair, by input order."""
    return ratings.get_latest_ratings(read_table(spark, data_dir, "ratings"))


LATEST_RATINGS_SQL = f"""
    SELECT user_id, business_id, max(seq) AS seq, arg_max(stars, seq) AS stars, count(*) AS n_versions
    FROM {sql.RATINGS} GROUP BY ALL"""


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings into a single array in input order."""
    return ratings.histories(read_table(spark, data_dir, "ratings"), Side.USER)


USER_HISTORIES_SQL = f"""
    SELECT user_id, count(*) AS n, list(struct_pack(business_id, stars) ORDER BY seq) AS history
    FROM {sql.RATINGS} GROUP BY ALL"""


def _pages_sql(partition_col: str, other_id_col: str) -> str:
    return f"""
        SELECT {partition_col}, page, count(*) AS n, list(struct_pack({other_id_col}, stars) ORDER BY seq) AS history
        FROM (SELECT *, ((row_number() OVER (PARTITION BY {partition_col} ORDER BY seq) + 999) // 1000)::INTEGER AS page
              FROM {sql.RATINGS})
        GROUP BY ALL"""


def business_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each business's ratings in input order, in pages of 1,000."""
    return ratings.paginate_histories(
        read_table(spark, data_dir, "ratings"), Side.BUSINESS
    )


BUSINESS_HISTORIES_SQL = _pages_sql("business_id", "user_id")


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings in input order, in pages of 1,000, to handle users with millions of ratings."""
    return ratings.paginate_histories(read_table(spark, data_dir, "ratings"), Side.USER)


USER_HISTORY_PAGES_SQL = _pages_sql("user_id", "business_id")


def classify_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct holdout pair with its cold-start status and whether it appears in the training data."""
    return requests.classify_pairs(*load_ratings_and_holdout(spark, data_dir))


CLASSIFY_PAIRS_SQL = f"""
    SELECT user_id, business_id, {sql.PAIR_STATUS} AS status, count(*) AS n_requests, rated IS NOT NULL AS in_training
    FROM {sql.with_means("holdout")}
    LEFT JOIN (SELECT *, true AS rated FROM {sql.pairs(sql.RATINGS)}) USING (user_id, business_id)
    WHERE {sql.HAS_IDS} GROUP BY ALL"""


def known_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout rows whose user and business both appear in the training data."""
    return requests.filter_known_pairs(*load_ratings_and_holdout(spark, data_dir))


KNOWN_PAIRS_SQL = f"""
    SELECT * FROM holdout
    WHERE user_id IN (SELECT user_id FROM {sql.RATINGS}) AND business_id IN (SELECT business_id FROM {sql.RATINGS})"""


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's and business's connected component. Collaborative filtering has no signal across components."""
    return connected_components(load_rating_matrix(spark, data_dir))
