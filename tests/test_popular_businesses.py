"""User-based jobs on synthetic ratings where many businesses are hubs (hot keys), too popular for a rater self-join."""

import json
import random

import numpy as np
import pytest

from starcast.cli import main
from starcast.models.neighborhood import (
    NeighborhoodModel,
    approximate_user_based,
    predict_user_based,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap import OverlapSizes, Panels, strongest
from starcast.operators.similarity import most_similar, shared_ratings
from starcast.operators.tiled_join import TiledJoin
from starcast.operators.weighting import USER_CENTERED, USER_COSINE, USER_PEARSON
from starcast.schema import PAIR_KEYS
from starcast.sources.prediction_csv import read_predictions
from tests.brute_force import BruteForce, rank_by_weight
from tests.support import (
    assert_close,
    collect_by_key,
    make_pairs_df,
    make_ratings_df,
    collect_sorted_rows,
    write_csv_files,
)

SIMILARITY_KINDS = {
    USER_COSINE: "directed",
    USER_CENTERED: "centered",
    USER_PEARSON: "pearson",
}
SMALL_SIZES = OverlapSizes(hub=8, tile=20, block=20_000)


def make_popular_ratings(n_users, n_popular, per_user, skew=0.0):
    """Generate each user's ratings of some popular businesses, from latent factors, and of one five-user local business."""
    rng = np.random.default_rng([n_popular, *per_user])
    business_factors = rng.normal(size=(n_popular, 2))
    popularity = (1 + np.arange(n_popular)) ** -skew
    rows = []
    for user in range(n_users):
        rated = rng.choice(
            n_popular,
            rng.choice(per_user),
            replace=False,
            p=popularity / popularity.sum(),
        )
        stars = np.rint(
            3.3
            + 0.6 * business_factors[rated] @ rng.normal(size=2)
            + rng.normal(size=len(rated))
        ).clip(1, 5)
        rows += [
            (f"u{user}", f"popular{business}", float(rating))
            for business, rating in zip(rated, stars)
        ]
        rows.append((f"u{user}", f"local{user // 5}", float(rng.integers(1, 6))))
    return rows


def make_requests(n_users, n_popular, every=10):
    """Generate requests for a subset of users: three popular businesses each, possibly already rated, and a local one."""
    popular_by_user = {
        user: random.Random(user).sample(range(n_popular), 3)
        for user in range(0, n_users, every)
    }
    local_requests = [
        (f"u{user}", f"local{(user + 7) % n_users // 5}") for user in popular_by_user
    ]
    return local_requests + [
        (f"u{user}", f"popular{business}")
        for user, businesses in popular_by_user.items()
        for business in businesses
    ]


# Twenty hubs, the first of which nearly every user rated. Some users exceed the per-user hub limit.
RATINGS = make_popular_ratings(240, 20, per_user=[0, 1, 2, 3, 3, 4, 5, 8], skew=1.2) + [
    ("u3", "popular0", 2.5)
]
RATINGS += [
    (f"u{user}", f"popular{business}", 4.0)
    for business in range(20)
    for user in range(business, 180, 20)
]
REQUESTS = make_requests(240, 20, every=3) + [
    (f"u{user}", "popular0") for user in range(1, 240, 9)
]


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix.from_ratings(make_ratings_df(spark, RATINGS))


@pytest.fixture(scope="module")
def located(spark, matrix):
    return matrix.locate(make_pairs_df(spark, REQUESTS))


@pytest.fixture
def pairs_weighed(monkeypatch):
    """Record the pair count of each join that computes hub weights."""
    pair_counts = []

    def tiled_join_spy(*args):
        joined = TiledJoin(*args)
        pair_counts.append(joined.n_pairs)
        return joined

    monkeypatch.setattr("starcast.operators.overlap.hubs.TiledJoin", tiled_join_spy)
    return pair_counts


def compute_dense_estimates(ratings, requests):
    """Compute user-based estimates from a dense rating matrix. Assumes no duplicate user-business pairs."""
    user_index, business_index = (
        {name: i for i, name in enumerate({row[side] for row in ratings})}
        for side in (0, 1)
    )
    stars = np.full((len(user_index), len(business_index)), np.nan)
    for user, business, rating in ratings:
        stars[user_index[user], business_index[business]] = rating
    is_rated = ~np.isnan(stars)
    means = np.nanmean(stars, axis=1)
    deviations = np.nan_to_num(stars - means[:, None])
    estimates = {}
    for user, business in requests:
        history = np.flatnonzero(is_rated[user_index[user]])
        raters = np.flatnonzero(is_rated[:, business_index[business]])
        x = stars[user_index[user], history] * is_rated[np.ix_(raters, history)]
        y = deviations[np.ix_(raters, history)]
        weights = (x * y).sum(axis=1).round(9).clip(0) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        ).clip(1e-9)
        offset = (
            weights
            @ deviations[raters, business_index[business]]
            / (weights.sum() or 1)
        )
        estimates[user, business] = np.clip(means[user_index[user]] + offset, 1, 5)
    return estimates


def test_tiled_join_matches_inner_join_and_splits_skewed_key(spark):
    left = spark.range(300).selectExpr("least(id, 50) AS key", "id AS a")
    right = spark.range(40, 400).selectExpr("least(id, 50) AS key", "id AS b")
    joined = TiledJoin(left, right, ["key"], tile=25, pairs_per_task=10_000)
    assert collect_sorted_rows(joined.rows()) == collect_sorted_rows(
        left.join(right, "key")
    )
    assert joined.n_pairs == 10 + 250 * 350
    partition_counts = (
        joined.rows().selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert partition_counts.selectExpr("max(count)").first()[0] < 20_000


@pytest.mark.parametrize("weighting", SIMILARITY_KINDS, ids=SIMILARITY_KINDS.get)
def test_neighbor_stats_and_estimates_with_twenty_hubs_match_brute_force(
    matrix, located, weighting
):
    reference = BruteForce(RATINGS, "user", SIMILARITY_KINDS[weighting])
    assert (
        sum(len(stars) > SMALL_SIZES.hub for stars in reference.key_stars.values())
        == 20
    )
    weights = {
        pair: [weight for _, weight in reference.neighbors(*pair)] for pair in REQUESTS
    }
    expected = {
        pair: (len(weights[pair]), sum(weights[pair]), reference.estimate(*pair))
        for pair in REQUESTS
    }
    predictions = NeighborhoodModel(matrix, weighting, SMALL_SIZES).predict(located)
    assert_close(
        collect_by_key(predictions, PAIR_KEYS, "n_neighbors", "weight_sum", "estimate"),
        expected,
    )


@pytest.mark.parametrize(
    "weighting", [USER_COSINE, USER_PEARSON], ids=SIMILARITY_KINDS.get
)
def test_top_neighbors_with_twenty_hubs_match_brute_force(
    matrix, located, weighting, monkeypatch
):
    reads = []
    original_read_heads = strongest._read_heads
    monkeypatch.setattr(
        strongest,
        "_read_heads",
        lambda pools, pending: reads.append(pending)
        or original_read_heads(pools, pending),
    )
    reference = BruteForce(RATINGS, "user", SIMILARITY_KINDS[weighting])
    ranked = {
        pair: enumerate(reference.neighbors(*pair)[:2], start=1) for pair in REQUESTS
    }
    expected = {
        (*pair, neighbor): (rank, weight)
        for pair in REQUESTS
        for rank, (neighbor, weight) in ranked[pair]
    }
    neighbors_df = NeighborhoodModel(matrix, weighting, SMALL_SIZES).top_neighbors(
        located, k=2
    )
    assert_close(
        collect_by_key(neighbors_df, [*PAIR_KEYS, "neighbor_id"], "rank", "weight"),
        expected,
    )
    # Check that both strategies for pruning a candidate pool were exercised.
    assert all(
        reads[1]
        .selectExpr("bool_or(size(avoided) > 0)", f"bool_or(last_id < {2**62})")
        .first()
    )


def test_similar_users_and_shared_ratings_with_twenty_hubs_match_brute_force(matrix):
    reference = BruteForce(RATINGS, "user", "directed")
    expected = {}
    for user in reference.ids:
        candidates = [
            neighbor
            for neighbor in reference.ids
            if neighbor != user and len(reference.common(user, neighbor)) > 1
        ]
        for neighbor, _ in rank_by_weight(
            {neighbor: reference.weight(user, neighbor) for neighbor in candidates}
        )[:3]:
            expected |= {
                (user, neighbor, key): reference.last[neighbor][key]
                for key in reference.common(user, neighbor)
            }
    shared_df = shared_ratings(matrix, USER_COSINE, k=3, sizes=SMALL_SIZES)
    assert (
        collect_by_key(
            shared_df, ["user_id", "neighbor_id", "business_id"], "neighbor_stars"
        )
        == expected
    )


def test_non_hub_requests_are_exact_with_or_without_sampling(spark, matrix):
    reference = BruteForce(RATINGS, "user", "directed")
    pairs = [("u0", "local3"), ("u7", "local1")]
    model = NeighborhoodModel(matrix, USER_COSINE, SMALL_SIZES)
    located = matrix.locate(make_pairs_df(spark, pairs))
    for panels in (None, Panels()):
        estimates = collect_by_key(
            model.predict(located, panels=panels), PAIR_KEYS, "estimate"
        )
        assert_close(estimates, {pair: reference.estimate(*pair) for pair in pairs})
    assert model.top_neighbors(located).count() == sum(
        len(reference.neighbors(*pair)) for pair in pairs
    )


def test_sampling_is_exact_when_sample_includes_all_raters(matrix, located):
    reference = BruteForce(RATINGS, "user", "directed")
    predictions = NeighborhoodModel(matrix, USER_COSINE, SMALL_SIZES).predict(
        located, panels=Panels(n_lots=2**30)
    )
    assert_close(
        collect_by_key(predictions, PAIR_KEYS, "estimate"),
        {pair: reference.estimate(*pair) for pair in REQUESTS},
    )


@pytest.mark.parametrize("n_users, per_user", [(10_000, 3), (3_000, 10)])
def test_approximation_is_close_for_popular_businesses_and_exact_for_others(
    spark, n_users, per_user
):
    ratings = make_popular_ratings(n_users, 20, [per_user])
    requests = make_requests(n_users, 20, every=25)
    exact = compute_dense_estimates(ratings, requests)
    rows = approximate_user_based(
        make_ratings_df(spark, ratings), make_pairs_df(spark, requests)
    ).collect()
    errors = {row[:2]: abs(row.estimate - exact[row[:2]]) for row in rows}
    popular_errors = [errors.pop(row[:2]) for row in rows if row.n_raters > 1000]
    assert (len(popular_errors), len(errors)) == (3 * n_users // 25, n_users // 25)
    assert 0 < np.mean(popular_errors) < 0.05
    assert max(errors.values()) < 1e-8


def test_approximation_is_independent_of_input_partitioning(spark, matrix, located):
    repartitioned = RatingMatrix.from_ratings(
        make_ratings_df(spark, RATINGS).repartition(5)
    )
    first, second = (
        collect_by_key(
            NeighborhoodModel(rating_matrix, USER_COSINE, SMALL_SIZES).predict(
                requests_df, panels=Panels(1)
            ),
            PAIR_KEYS,
            "estimate",
        )
        for rating_matrix, requests_df in (
            (matrix, located),
            (repartitioned, repartitioned.locate(make_pairs_df(spark, REQUESTS))),
        )
    )
    assert_close(first, second)


def test_cli_predicts_case_two_in_exact_and_approximate_modes(spark, tmp_path):
    ratings = make_popular_ratings(2_000, 5, [3])
    requests = make_requests(2_000, 5)
    exact = compute_dense_estimates(ratings, requests)
    mean_errors = []
    inputs = {"ratings": ratings, "requests": requests}
    paths = [
        write_csv_files(
            tmp_path / name, part=[",".join(map(str, row)) for row in inputs[name]]
        )
        for name in inputs
    ]
    for options in ([], ["--approximate"]):
        main(["predict", *paths, "2", str(tmp_path / "out"), *options])
        actual = collect_by_key(
            read_predictions(spark, str(tmp_path / "out")), PAIR_KEYS, "prediction"
        )
        mean_errors.append(
            np.mean([abs(actual[pair] - exact[pair]) for pair in requests])
        )
    assert mean_errors[0] < 0.005 < mean_errors[1] < 0.05


@pytest.mark.parametrize(
    "case, side, kind", [("2", "user", "directed"), ("3", "business", "centered")]
)
def test_cli_predicts_from_top_k_neighbors(spark, tmp_path, case, side, kind):
    ratings = make_popular_ratings(2_000, 5, [3])
    requests = make_requests(2_000, 5, every=400)
    inputs = {"ratings": ratings, "requests": requests}
    paths = [
        write_csv_files(
            tmp_path / name, part=[",".join(map(str, row)) for row in inputs[name]]
        )
        for name in inputs
    ]
    main(["predict", *paths, case, str(tmp_path / "out"), "--neighbors", "2"])
    reference = BruteForce(ratings, side, kind)
    actual = read_predictions(spark, str(tmp_path / "out"))
    expected = {pair: reference.estimate(*pair, k=2) for pair in requests}
    assert collect_by_key(actual, PAIR_KEYS, "prediction") == pytest.approx(
        expected, abs=0.00501 if side == "user" else 1e-9
    )
    assert any(
        abs(reference.estimate(*pair) - expected[pair]) > 0.01 for pair in requests
    )


def test_validation_reports_error_of_each_approximation(spark, tmp_path, capsys):
    """The exact estimates serve as ground truth, so any error beyond rounding comes from the approximation."""
    ratings = make_popular_ratings(2_000, 5, [3])
    truth = [
        (*pair, float(stars))
        for pair, stars in compute_dense_estimates(
            ratings, make_requests(2_000, 5)
        ).items()
    ]
    inputs = {"ratings": ratings, "truth": truth}
    reports = []
    paths = [
        write_csv_files(
            tmp_path / name, part=[",".join(map(str, row)) for row in inputs[name]]
        )
        for name in inputs
    ]
    for options in ([], ["--approximate"], ["--neighbors", "1"]):
        main(["validate", *paths, *options])
        reports.append(json.loads(capsys.readouterr().out))
    exact, approximate, nearest = reports
    assert (
        exact["user_based_rmse"]
        < 0.005
        < approximate["user_based_rmse"]
        < 0.1
        < nearest["user_based_rmse"]
    )
    assert approximate["item_based_rmse"] == pytest.approx(exact["item_based_rmse"])
    assert nearest["item_based_rmse"] != pytest.approx(exact["item_based_rmse"])


def test_rejects_negative_neighbor_count(matrix, located):
    with pytest.raises(ValueError, match="negative"):
        NeighborhoodModel(matrix, USER_COSINE).predict(located, [-1])


JOBS = {
    "exact": predict_user_based,
    "approximate": approximate_user_based,
    "top neighbors": lambda ratings, requests: top_neighbors(
        *RatingMatrix.with_requests(ratings, requests)
    ),
    "most similar": lambda ratings, _: most_similar(
        RatingMatrix.from_ratings(ratings), USER_COSINE
    ),
}


def top_neighbors(matrix, located):
    return NeighborhoodModel(matrix, USER_COSINE).top_neighbors(located)


@pytest.mark.parametrize("job", JOBS)
def test_pair_count_grows_subquadratically_with_users(spark, job, pairs_weighed):
    totals = []
    for n_users in (10_000, 40_000):
        pairs_weighed.clear()
        ratings = make_popular_ratings(n_users, 20, [3])
        requests = make_requests(n_users, 20)
        JOBS[job](make_ratings_df(spark, ratings), make_pairs_df(spark, requests))
        totals.append(sum(pairs_weighed))
    # At these sizes requesting users still add new hub rating patterns, so growth is not yet linear in the user count.
    assert 0 < totals[1] < 8 * totals[0]
    assert totals[1] < 0.15 * (3 * 4_000) * (3 * 40_000 / 20)


def test_pair_count_grows_at_most_linearly_once_rating_patterns_saturate(
    spark, pairs_weighed
):
    for n_users in (10_000, 30_000):
        ratings = make_popular_ratings(n_users, 5, [3])
        requests = make_requests(n_users, 5, every=1)
        predict_user_based(
            make_ratings_df(spark, ratings), make_pairs_df(spark, requests)
        )
    assert 0 < pairs_weighed[1] < 3 * pairs_weighed[0]
