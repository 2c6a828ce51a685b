"""Check built-in queries that have no SQL equivalent against brute force or accuracy thresholds, on a real dataset."""

import numpy as np
import pandas as pd
import pytest

from starcast.operators.vector_search import APPROXIMATE, SearchSizes
from starcast.queries import jobs, loading, neighborhood, scoring, sql
from starcast.queries.inputs import saved_model
from starcast.schema import PAIR_KEYS, SIDE_ID_KEYS
from starcast.sources.dataset import read_table
from tests.support import run_sql
from tests.test_queries import SQL_BY_QUERY

SAVED_FACTORS_SQL = f"({scoring.SAVE_FACTORS_SQL})"
FILE_TRUTH_SQL = sql.usable(sql.parse_positional("validation_lines"))
WARM_TRUTH_SQL = f"{sql.with_means(sql.GROUND_TRUTH)} WHERE {sql.PAIR_STATUS} = 'warm'"
WARM_EVENTS_SQL = f"{sql.with_predictions(sql.RATING_EVENTS)} WHERE NOT cold"
EXPORTED_RATINGS_SQL = f"({loading.READ_NAMED_RATINGS_SQL})"
NEIGHBORHOOD_JOB_SQL = {
    "user_based": f"({jobs.USER_BASED_PREDICTION_JOB_SQL})",
    "item_based": f"({jobs.ITEM_BASED_PREDICTION_JOB_SQL})",
}

COVERED_QUERIES = set()


def covers_query(name):
    """Mark a test as covering the named query, whose result it receives through the ``found`` fixture."""
    COVERED_QUERIES.add(name)
    return pytest.mark.parametrize("result", [name], indirect=True)


@pytest.fixture
def found(result):
    return result.to_pandas()


@pytest.fixture
def rows(data_dir):
    return lambda subquery: run_sql(data_dir, f"FROM {subquery}").to_pandas()


def lookup_rating_indices(ids, ratings):
    """Return the row indices of each rating's user and business in a per-id table, or -1 where missing."""
    index = pd.Index(ids.side + "/" + ids.id)
    return [
        index.get_indexer(f"{side}/" + ratings[f"{side}_id"])
        for side in ("user", "business")
    ]


def features(vectors):
    return np.stack(vectors.features).astype(float)


def errors(vectors, ratings):
    factors, (user_idx, business_idx) = features(vectors), lookup_rating_indices(
        vectors, ratings
    )
    assert min(user_idx.min(), business_idx.min()) >= 0
    return np.vecdot(factors[user_idx], factors[business_idx]) - ratings.stars


def als_half_step(factors, update_idx, fixed_idx, stars):
    rank = factors.shape[1]
    rows_to_solve = np.unique(update_idx)
    gram = np.zeros((len(factors), rank, rank))
    rhs = np.zeros_like(factors)
    np.add.at(
        gram,
        update_idx,
        factors[fixed_idx, :, None] * factors[fixed_idx, None, :] + 0.1 * np.eye(rank),
    )
    np.add.at(rhs, update_idx, factors[fixed_idx] * np.asarray(stars)[:, None])
    result = factors.copy()
    result[rows_to_solve] = np.linalg.solve(
        gram[rows_to_solve], rhs[rows_to_solve, :, None]
    )[:, :, 0]
    return result


def mean_absolute(values):
    return np.mean(np.abs(values))


def root_mean_square(values):
    return np.sqrt(np.mean(np.square(values)))


def median_baseline_mae(ratings):
    return mean_absolute(ratings.stars - ratings.stars.median())


@covers_query("als_prediction_job")
def test_als_job_beats_training_mean_baseline_by_twenty_percent(found, rows):
    warm = rows(FILE_TRUTH_SQL).merge(found[~found.cold], on=PAIR_KEYS)
    assert len(found) == len(rows(sql.FILE_REQUESTS))
    assert set(found[found.cold].prediction) == {3}
    baseline = rows(sql.FILE_RATINGS).stars.mean()
    assert mean_absolute(warm.prediction - warm.stars) < 0.8 * mean_absolute(
        baseline - warm.stars
    )


@covers_query("predict_by_case")
def test_each_case_writes_its_own_predictions(found, rows):
    assert found.als.notna().all()
    for method, predictions_sql in NEIGHBORHOOD_JOB_SQL.items():
        merged = found.merge(rows(predictions_sql), on=PAIR_KEYS, how="outer")
        np.testing.assert_allclose(merged[method], merged.prediction, rtol=0, atol=1e-9)


@covers_query("validation_rmse_job")
def test_validation_reports_rmse_of_job_predictions(found, rows):
    truth = rows(FILE_TRUTH_SQL)
    report = found.iloc[0]
    assert report.n == len(truth)
    assert report.als_rmse < root_mean_square(truth.stars - 3)
    for method, predictions_sql in NEIGHBORHOOD_JOB_SQL.items():
        scored = truth.merge(rows(predictions_sql), on=PAIR_KEYS)
        assert report[f"{method}_rmse"] == pytest.approx(
            root_mean_square(scored.prediction - scored.stars), abs=1e-5
        )


@covers_query("embedding_training_job")
def test_embedding_job_beats_median_baseline(found, rows):
    assert mean_absolute(
        errors(found, rows(EXPORTED_RATINGS_SQL))
    ) < median_baseline_mae(rows(EXPORTED_RATINGS_SQL))


@covers_query("embedding_training_job")
def test_embedding_job_beats_median_baseline_by_ten_percent(found, rows):
    assert mean_absolute(
        errors(found, rows(EXPORTED_RATINGS_SQL))
    ) < 0.9 * median_baseline_mae(rows(EXPORTED_RATINGS_SQL))


@covers_query("approx_user_based_predictions")
def test_approximate_predictions_are_exact_up_to_1000_raters_and_close_above(
    found, rows
):
    exact = rows(f"({neighborhood.EXACT_ESTIMATES_WITH_RATER_COUNTS_SQL})")
    merged = found.merge(exact, on=[*PAIR_KEYS, "n_raters"])
    assert len(found) == len(exact) == len(merged)
    error = (merged.prediction_x - merged.prediction_y).abs()
    is_popular = merged.n_raters > 1000
    assert error[~is_popular].max() < 1e-9
    assert error[is_popular].sum() <= 0.01 * is_popular.sum()


def assert_top_ten_recall(actual, exact):
    assert len(actual) == len(exact)
    assert (
        actual.score >= actual.user_id.map(exact.groupby("user_id").score.min()) - 1e-6
    ).mean() >= 0.95


@covers_query("approx_top_businesses_per_user")
def test_approximate_recommendations_meet_top_ten_recall(found, rows):
    assert_top_ten_recall(found, rows(f"({scoring.TOP_BUSINESSES_PER_USER_SQL})"))


def test_approximate_recommendations_meet_top_ten_recall_with_small_cells(
    spark, data_dir, rows
):
    ratings = read_table(spark, data_dir, "ratings")
    sizes = SearchSizes(cell_ratio=1)
    actual = (
        saved_model(spark, data_dir)
        .recommend(ratings, recall=APPROXIMATE, sizes=sizes)
        .toPandas()
    )
    assert_top_ten_recall(actual, rows(f"({scoring.TOP_BUSINESSES_PER_USER_SQL})"))


@covers_query("approx_nearest_businesses")
def test_approximate_nearest_businesses_meet_top_ten_recall(found, rows):
    vectors = rows("business_vectors WHERE list_dot_product(features, features) > 0")
    normalized = features(vectors) / np.linalg.norm(features(vectors), axis=1)[:, None]
    index = pd.Index(vectors.business_id)
    cosines = normalized @ normalized.T - 9 * np.eye(len(normalized))
    query_idx = index.get_indexer(found.business_id)
    assert len(found) == 10 * len(vectors)
    np.testing.assert_allclose(
        found.cosine,
        cosines[query_idx, index.get_indexer(found.neighbor_id)],
        rtol=0,
        atol=1e-9,
    )
    assert (found.cosine >= np.sort(cosines)[query_idx, -10] - 1e-6).mean() >= 0.95


@covers_query("approx_ratings_profile")
def test_approximate_counts_are_within_tolerance(found, rows):
    sources = {"ratings": rows("ratings"), "holdout": rows("holdout")}
    for source, table in (sources | {"all": pd.concat(sources.values())}).items():
        exact = [
            len(table),
            *table[PAIR_KEYS].nunique(),
            len(table[PAIR_KEYS].dropna().drop_duplicates()),
        ]
        assert list(found.set_index("source").loc[source]) == pytest.approx(
            exact, rel=0.03
        )


@covers_query("approx_history_length_quantiles")
def test_approximate_quantiles_are_within_rank_tolerance(found, rows):
    assert len(found) == 10
    for row in found.itertuples():
        lengths = rows(sql.RATINGS)[f"{row.side}_id"].value_counts()
        assert (row.n_ids, row.max_length) == (len(lengths), lengths.max())
        assert (
            (lengths < row.length).mean() - 0.001
            <= row.pct / 100
            <= (lengths <= row.length).mean() + 0.001
        )


@covers_query("rating_graph_components")
def test_connected_components_match_label_propagation(found, rows):
    nodes = found.sort_values(SIDE_ID_KEYS, ignore_index=True)
    (user_idx, business_idx), labels = lookup_rating_indices(
        nodes, rows(sql.RATINGS)
    ), np.arange(len(nodes))
    assert set(user_idx) | set(business_idx) == set(labels)
    while (labels[user_idx] != labels[business_idx]).any():
        np.minimum.at(labels, user_idx, labels[business_idx])
        np.minimum.at(labels, business_idx, labels[user_idx])
    assert list(nodes.component) == list(nodes.id[labels])
    for side, counts in (("user", nodes.n_users), ("business", nodes.n_businesses)):
        assert list(counts) == list(np.bincount(labels, nodes.side == side)[labels])


def test_every_query_has_reference_sql_or_dedicated_test(queries):
    assert queries.keys() == SQL_BY_QUERY.keys() | COVERED_QUERIES
