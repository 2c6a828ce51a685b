"""Tests for user-based prediction when users rate more hubs (popular businesses) than fit in slots. All ratings are synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from starcast.models.neighborhood import (
    PANEL_SIZES,
    NeighborhoodModel,
    approximate_user_based,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap import Panels, overlaps, products
from starcast.operators.weighting import USER_COSINE, USER_PEARSON
from starcast.schema import PAIR_KEYS
from tests.brute_force import BruteForce
from tests.support import assert_close, collect_by_key, make_pairs_df, make_ratings_df
from tests.test_popular_businesses import (
    SIMILARITY_KINDS,
    compute_dense_estimates,
    make_popular_ratings,
    make_requests,
)

RATINGS = make_popular_ratings(100, 40, per_user=[0, 1, 3, 18, 25, 40]) + [
    ("u3", "popular0", 2.5),
    ("u5", "local1", -1.0),
]
REQUESTS = make_requests(100, 40, every=3)
SMALL_SIZES = replace(PANEL_SIZES, hub=8, tile=50)
PLANS = {
    "in blocks": SMALL_SIZES,
    "by join": replace(SMALL_SIZES, heavy=0),
    "both ways, with hubs left over": replace(
        SMALL_SIZES, hubs_per_id=20, heavy=12_000
    ),
}


@pytest.fixture(scope="module")
def prepared(spark):
    return RatingMatrix.with_requests(
        make_ratings_df(spark, RATINGS), make_pairs_df(spark, REQUESTS)
    )


@pytest.mark.parametrize("weighting", SIMILARITY_KINDS, ids=SIMILARITY_KINDS.get)
def test_matrix_products_match_pairwise_sums_over_common_hubs(weighting, monkeypatch):
    monkeypatch.setattr(products, "_CELLS_AT_ONCE", 16)
    rng = np.random.default_rng(0)
    hub_vectors = [
        {int(hub): rng.normal() for hub in rng.choice(30, size)}
        for size in rng.integers(0, 40, size=25)
    ]
    values = [list(vector.values()) for vector in hub_vectors]
    arrow_table = pa.table(
        {"club": [list(vector) for vector in hub_vectors], "xs": values, "ys": values}
    )
    arrow_table = pa.concat_tables([arrow_table[:10], arrow_table[10:]])
    batches = list(products.common_sums(arrow_table, arrow_table, weighting))

    def sum_over_common_hubs(term, left, right):
        return sum(
            weighting.terms(left[hub], right[hub]).get(term, 1)
            for hub in left.keys() & right.keys()
        )

    for term in ("n_common", *weighting.sums):
        expected = [
            [sum_over_common_hubs(term, left, right) for right in hub_vectors]
            for left in hub_vectors
        ]
        assert np.vstack([sums[term] for sums in batches]) == pytest.approx(
            np.array(expected)
        )


@pytest.mark.parametrize("plan", PLANS)
@pytest.mark.parametrize(
    "weighting", [USER_COSINE, USER_PEARSON], ids=SIMILARITY_KINDS.get
)
def test_long_hub_lists_match_brute_force_when_sample_includes_all_users(
    prepared, weighting, plan
):
    (matrix, encoded_requests), reference = prepared, BruteForce(
        RATINGS, "user", SIMILARITY_KINDS[weighting]
    )
    weights = {
        pair: [weight for _, weight in reference.neighbors(*pair)] for pair in REQUESTS
    }
    expected = {
        pair: (len(weights[pair]), sum(weights[pair]), reference.estimate(*pair))
        for pair in REQUESTS
    }
    predictions = NeighborhoodModel(matrix, weighting, PLANS[plan]).predict(
        encoded_requests, panels=Panels(n_lots=2**30)
    )
    assert_close(
        collect_by_key(predictions, PAIR_KEYS, "n_neighbors", "weight_sum", "estimate"),
        expected,
    )


def test_approximation_error_is_small_with_24_popular_businesses_per_user(spark):
    ratings = make_popular_ratings(1_500, 30, [24])
    requests = make_requests(1_500, 30, every=25)
    exact = compute_dense_estimates(ratings, requests)
    rows = approximate_user_based(
        make_ratings_df(spark, ratings), make_pairs_df(spark, requests)
    ).collect()
    errors = {row[:2]: abs(row.estimate - exact[row[:2]]) for row in rows}
    popular_errors = [errors.pop(row[:2]) for row in rows if row.n_raters > 1000]
    assert (len(popular_errors), len(errors)) == (180, 60)
    assert 0 < np.mean(popular_errors) < 0.05
    assert max(errors.values()) < 1e-8


def test_match_count_scales_linearly_with_user_count(spark, monkeypatch):
    loads = []
    original_assign_blocks = overlaps.assign_blocks

    def assign_blocks_spy(lookups, **kwargs):
        loads.append(lookups.selectExpr("sum(load)").first()[0])
        return original_assign_blocks(lookups, **kwargs)

    monkeypatch.setattr(overlaps, "assign_blocks", assign_blocks_spy)
    for n_users in (100, 400):
        ratings = make_popular_ratings(n_users, 30, [24])
        requests = make_requests(n_users, 30)
        matrix, encoded_requests = RatingMatrix.with_requests(
            make_ratings_df(spark, ratings), make_pairs_df(spark, requests)
        )
        NeighborhoodModel(matrix, USER_COSINE, replace(PANEL_SIZES, hub=8)).predict(
            encoded_requests, panels=Panels(1)
        )
    assert loads[1] == 4 * loads[0]
