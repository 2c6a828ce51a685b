import numpy as np
import pytest

from starcast.models.factors import load_factors, save_factors
from starcast.operators.vector_search import (
    APPROXIMATE,
    EXACT,
    SearchSizes,
    nearest_by_cosine,
)
from starcast.operators.vector_search.tiles import ItemCatalog
from starcast.schema import PAIR_KEYS, Side
from tests.support import (
    EDGE_CASE_IDS,
    assert_close,
    collect_by_key,
    make_factor_model,
    make_pairs_df,
    make_ratings_df,
    collect_sorted_rows,
)

# Small enough that a few hundred vectors span many cells, shards and chunks.
CLUSTERED_SIZES = SearchSizes(cell_ratio=1.5, shard=15, chunk=60)
SIZES = {
    "default": SearchSizes(),
    "one cell": SearchSizes(1000, shard=50, chunk=100),
    "many cells": CLUSTERED_SIZES,
}


def make_clustered_vectors(prefix, count, seed, dim=16):
    """Generate clustered vectors, including edge cases: zero, near-zero, negated and duplicate vectors."""
    centers = np.random.default_rng(0).normal(0.3, 0.4, (8, dim))
    rng = np.random.default_rng(seed)
    vectors = (
        centers[rng.integers(8, size=count)] + rng.normal(0, 0.06, (count, dim))
    ).round(4)
    vectors[:8] = [np.zeros(dim), vectors[1] * 1e-12, -vectors[2], *[vectors[9]] * 5]
    return {f"{prefix}{i}": vector for i, vector in enumerate(vectors)}


USERS = make_clustered_vectors("u", 200, seed=1)
BUSINESSES = make_clustered_vectors("b", 240, seed=2)
RATED_PAIRS = (
    {(u, "b9") for u in USERS}
    | {("u20", b) for b in BUSINESSES}
    | {("u21", b) for b in list(BUSINESSES)[2:]}
)


def rank_by_score(query, items, is_excluded):
    scores = {
        item_id: float(query @ vector)
        for item_id, vector in items.items()
        if not is_excluded(item_id)
    }
    return sorted(scores.items(), key=lambda entry: (-round(entry[1], 9), entry[0]))


@pytest.fixture(scope="module")
def model(spark):
    return make_factor_model(spark, USERS, BUSINESSES)


@pytest.fixture(scope="module")
def ratings(spark):
    ignored_rows = [("u30", business, float("nan")) for business in BUSINESSES] + [
        ("stranger", "b1", 1.0)
    ]
    return make_ratings_df(
        spark, 2 * [(*pair, 4.0) for pair in RATED_PAIRS] + ignored_rows
    )


def test_scored_and_unscored_pairs_cover_all_requests(spark):
    model = make_factor_model(spark, {"a": [1, 2], "zero": [0, 0]}, {"x": [3, 2.5]})
    requests = make_pairs_df(
        spark, ["ax", "ax", ("zero", "x"), "ay", "bx", "by", (None, "x")]
    )
    assert collect_sorted_rows(model.score_pairs(requests)) == [
        ("a", "x", 8),
        ("zero", "x", 0),
    ]
    unscored = collect_sorted_rows(model.unscored_pairs(requests))
    assert unscored == [
        ("a", "y", "business", 3),
        ("b", "x", "user", 3),
        ("b", "y", "both", 3),
    ]
    expected = [(0, False), (3, True), (3, True), (3, True), (8, False)]
    assert (
        collect_sorted_rows(
            model.narrowed_to(requests).predict(requests), "prediction", "cold"
        )
        == expected
    )


def test_saved_model_round_trips_and_overwrites_previous_model(spark, model, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_factors(spark, str(tmp_path))
    vectors = {
        entity_id: [i / 3, 5e-324, 0] for i, entity_id in enumerate(EDGE_CASE_IDS)
    }
    new_model = make_factor_model(spark, vectors, vectors)
    save_factors(model, str(tmp_path))
    save_factors(new_model, str(tmp_path))
    loaded = load_factors(spark, str(tmp_path))
    assert (loaded.dim, collect_sorted_rows(loaded.vectors)) == (
        3,
        collect_sorted_rows(new_model.vectors),
    )


@pytest.mark.parametrize("sizes", SIZES.values(), ids=SIZES)
def test_top_businesses_per_user_match_brute_force(model, ratings, sizes):
    expected = {
        (user, business): (rank, score)
        for user, vector in USERS.items()
        for rank, (business, score) in enumerate(
            rank_by_score(vector, BUSINESSES, lambda b: (user, b) in RATED_PAIRS)[:4], 1
        )
    }
    assert_close(
        collect_by_key(
            model.recommend(ratings, n=4, sizes=sizes), PAIR_KEYS, "rank", "score"
        ),
        expected,
    )


def test_top_users_per_business_match_brute_force(model, ratings):
    expected = {
        (user, business): (rank, score)
        for business, vector in BUSINESSES.items()
        for rank, (user, score) in enumerate(
            rank_by_score(vector, USERS, lambda u: (u, business) in RATED_PAIRS)[:4], 1
        )
    }
    assert_close(
        collect_by_key(
            model.recommend(ratings, Side.BUSINESS, n=4, sizes=CLUSTERED_SIZES),
            PAIR_KEYS,
            "rank",
            "score",
        ),
        expected,
    )


def test_model_with_empty_side_returns_no_recommendations(spark, ratings):
    for side in Side:
        assert (
            make_factor_model(spark, {"u1": [1, 2]}, {})
            .recommend(ratings, side)
            .isEmpty()
        )


def test_approximate_search_returns_full_top_k_with_high_recall(model, ratings):
    actual = collect_by_key(
        model.recommend(ratings, n=4, recall=APPROXIMATE, sizes=CLUSTERED_SIZES),
        PAIR_KEYS,
        "score",
    )
    exact_top_k = {
        user: rank_by_score(vector, BUSINESSES, lambda b: (user, b) in RATED_PAIRS)[:4]
        for user, vector in USERS.items()
    }
    assert len(actual) == sum(map(len, exact_top_k.values()))
    assert not actual.keys() & RATED_PAIRS
    assert_close(
        actual,
        {
            (user, business): USERS[user] @ BUSINESSES[business]
            for user, business in actual
        },
    )
    assert (
        np.mean(
            [
                score >= exact_top_k[user][-1][1] - 1e-6
                for (user, _), score in actual.items()
            ]
        )
        >= 0.95
    )


def test_scores_per_query_grow_sublinearly_with_catalog_size(spark, monkeypatch):
    n_scores, original_score = [], ItemCatalog.score

    def score_spy(catalog, queries, k):
        n_scores[-1] += sum(
            catalog.cell_sizes[row.cells].sum()
            for row in queries.select("cells").collect()
        )
        return original_score(catalog, queries, k)

    monkeypatch.setattr(ItemCatalog, "score", score_spy)
    rng = np.random.default_rng(0)
    users = {f"u{i}": vector for i, vector in enumerate(rng.normal(size=(200, 3)))}
    for n_businesses in (400, 40_000):
        n_scores.append(0)
        businesses = {
            f"b{i}": vector
            for i, vector in enumerate(rng.normal(size=(n_businesses, 3)))
        }
        make_factor_model(spark, users, businesses).recommend(
            make_ratings_df(spark, [])
        )
    assert n_scores[1] < 20 * n_scores[0]


@pytest.mark.parametrize("recall, min_hits", [(EXACT, 1.0), (APPROXIMATE, 0.95)])
def test_nearest_by_cosine(model, recall, min_hits):
    unit_vectors = {
        business: vector / np.linalg.norm(vector)
        for business, vector in BUSINESSES.items()
        if vector.any()
    }
    neighbors_df = nearest_by_cosine(
        model.side(Side.BUSINESS), model.dim, 5, recall, CLUSTERED_SIZES
    )
    actual = collect_by_key(neighbors_df, ["id", "neighbor_id"], "cosine")
    top_k_cutoffs = {
        business: rank_by_score(vector, unit_vectors, business.__eq__)[4][1]
        for business, vector in unit_vectors.items()
    }
    assert len(actual) == 5 * len(unit_vectors)
    assert_close(
        actual, {(a, b): unit_vectors[a] @ unit_vectors[b] for a, b in actual if a != b}
    )
    assert (
        np.mean(
            [
                cosine >= top_k_cutoffs[business] - 1e-6
                for (business, _), cosine in actual.items()
            ]
        )
        >= min_hits
    )
