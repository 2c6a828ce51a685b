"""Test that blocks share list replicas and still match brute-force results. All ratings are synthetic."""

import random

import pytest

from starcast.models.neighborhood import NeighborhoodModel
from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap import OverlapSizes, in_blocks
from starcast.operators.similarity import most_similar
from starcast.operators.weighting import USER_COSINE
from starcast.schema import PAIR_KEYS
from tests.brute_force import BruteForce, rank_by_weight
from tests.support import assert_close, collect_by_key, make_pairs_df, make_ratings_df

SIZES = OverlapSizes(hub=200, block=300)


@pytest.fixture(scope="module")
def ratings():
    """Generate ratings for 240 users, who each rate the same hub business and three of twelve others."""
    rng = random.Random(0)
    pairs = [
        (f"u{user}", f"b{business}")
        for user in range(240)
        for business in [12, *rng.sample(range(12), 3)]
    ]
    return [(*pair, float(rng.randint(1, 5))) for pair in pairs]


@pytest.fixture(scope="module")
def matrix(spark, ratings):
    return RatingMatrix.from_ratings(make_ratings_df(spark, ratings))


@pytest.fixture
def copies_per_list(monkeypatch):
    captured_dfs, by_block = [], in_blocks.by_block
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    monkeypatch.setattr(
        in_blocks,
        "by_block",
        lambda rows, n_blocks: captured_dfs.append(rows) or by_block(rows, n_blocks),
    )
    return (
        lambda: captured_dfs[1]
        .selectExpr("count(*) / count(DISTINCT list_id)")
        .first()[0]
    )


def test_most_similar_matches_brute_force_with_shared_lists(
    ratings, matrix, copies_per_list
):
    actual = collect_by_key(
        most_similar(matrix, USER_COSINE, k=3, sizes=SIZES),
        ["user_id", "neighbor_id"],
        "rank",
        "weight",
    )
    reference = BruteForce(ratings, "user", "directed")
    expected = {}
    weights = reference.all_weights(min_common=2)
    for user in reference.ids:
        top_k = rank_by_weight(
            {
                neighbor: weights[user, neighbor][1]
                for neighbor in reference.ids
                if (user, neighbor) in weights
            }
        )[:3]
        expected |= {
            (user, neighbor): (rank, weight)
            for rank, (neighbor, weight) in enumerate(top_k, start=1)
        }
    assert_close(actual, expected)
    assert copies_per_list() < 20


def test_estimates_match_brute_force_with_shared_lists(
    spark, ratings, matrix, copies_per_list
):
    requests = [(f"u{user}", f"b{user % 13}") for user in range(240)]
    estimates = NeighborhoodModel(matrix, USER_COSINE, SIZES).predict(
        matrix.locate(make_pairs_df(spark, requests))
    )
    reference = BruteForce(ratings, "user", "directed")
    assert_close(
        collect_by_key(estimates, PAIR_KEYS, "estimate"),
        {pair: reference.estimate(*pair) for pair in requests},
    )
    assert copies_per_list() < 20
