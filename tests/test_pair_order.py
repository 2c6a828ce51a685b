"""Tests that pair tables are ordered so their ID columns compress well. All ratings are synthetic."""

from itertools import groupby

from pyspark.sql.functions import spark_partition_id

from starcast.operators.matrix import RatingMatrix
from starcast.operators.similarity import compute_pair_weights
from starcast.operators.weighting import ITEM_COSINE
from tests.support import make_ratings_df, make_skewed_ratings


def test_pairs_are_clustered_by_neighbor_within_each_partition(spark):
    pairs_df = compute_pair_weights(
        RatingMatrix.from_ratings(make_ratings_df(spark, make_skewed_ratings(seed=7))),
        ITEM_COSINE,
    )
    neighbors = pairs_df.select(spark_partition_id(), "neighbor_id").collect()
    assert len(list(groupby(neighbors))) == len(set(neighbors)) < len(neighbors) / 5
