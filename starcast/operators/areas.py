"""Detect *areas*: densely connected communities of users and businesses, such as those in one town.

Areas are found by label propagation (Raghavan et al., Physical Review E 2007). Each user's initial label is derived
from the most popular business they rated. Businesses and users then alternately adopt the most common label among
their neighbors. Areas only affect how ids are partitioned and never change results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starcast.schema import Side
from starcast.workspace import prepare_lookup_table, store_bucketed, compute_task_count

# Ids with more ratings than this have neighbors across many areas, so they carry no locality signal.
MAX_LOCAL_RATINGS = 1_000

# Below this many ratings there are so few blocks that detecting areas costs more than it saves.
_MIN_RATINGS = 500_000

_RATINGS_PER_BUCKET = 1_000_000
_N_VOTING_ROUNDS = 2


def should_detect_areas(n_ratings: int) -> bool:
    """Return whether there are enough ratings for area detection to be worthwhile."""
    return n_ratings >= _MIN_RATINGS


def bucket_count(spark: SparkSession, n_ratings: int) -> int:
    """Return the number of user buckets to use for ``n_ratings`` ratings."""
    return compute_task_count(spark, n_ratings, _RATINGS_PER_BUCKET)


def write_bucketed_by_user(
    ratings: DataFrame, name: str, user_column: str, n_ratings: int
) -> DataFrame:
    """Write ratings bucketed by ``user_column`` so grouping by it avoids a shuffle. Assumes no heavily skewed users."""
    n_buckets = bucket_count(ratings.sparkSession, n_ratings)
    return store_bucketed(
        ratings.repartition(n_buckets, user_column).sortWithinPartitions(user_column),
        name,
        user_column,
        n_buckets,
    )


def find_areas(links: DataFrame, side: Side, n_businesses: int) -> DataFrame:
    """Return the ``area`` of each ``id`` on ``side``, omitting ids that have none.

    ``links`` has numeric ``user`` and ``business`` columns and the business's ``n_raters``. It is scanned several
    times, so it should come from ``write_bucketed_by_user``.
    """
    links = links.where(f"n_raters <= {MAX_LOCAL_RATINGS}")
    user_areas = links.groupBy("user").agg(
        expr("max(shiftleft(n_raters, 24) + (xxhash64(business) & 16777215)) AS area")
    )
    for iteration in range(1, _N_VOTING_ROUNDS + 1):
        votes = links.join(user_areas.hint("merge"), "user").select("business", "area")
        business_areas = _most_common_area(votes.repartition("business"), "business")
        if side is Side.BUSINESS and iteration == _N_VOTING_ROUNDS:
            return business_areas.toDF("id", "area")
        user_areas = assign_user_areas(links, business_areas, n_businesses).toDF(
            "user", "area"
        )
    return user_areas.toDF("id", "area")


def assign_user_areas(
    links: DataFrame, business_areas: DataFrame, n_businesses: int
) -> DataFrame:
    """Assign each user the most common area among their businesses, returning ``id`` and ``area``."""
    business_areas = prepare_lookup_table(
        business_areas.toDF("business", "area"), "areas", n_businesses
    )
    return _most_common_area(links.join(business_areas, "business"), "user").toDF(
        "id", "area"
    )


def _most_common_area(votes: DataFrame, group_column: str) -> DataFrame:
    """Return the most common ``area`` per group. Ties go to the higher label, from the more popular business."""
    vote_counts = votes.groupBy(group_column, "area").count()
    return vote_counts.groupBy(group_column).agg(
        expr("max_by(area, shiftleft(count, 40) + area) AS area")
    )
