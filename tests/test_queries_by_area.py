"""Queries match their reference SQL when ratings are partitioned by area, as large inputs are."""

import pyarrow.parquet as pq
import pytest

from starcast.operators import matrix
from tests.support import (
    INVALID_RATINGS,
    assert_matches_sql,
    make_ratings_df,
    make_clustered_ratings,
)
from tests.test_queries import SQL_BY_QUERY

QUERY_NAMES = [
    "error_by_history_length",
    "method_comparison",
    "predict_user_based_centered",
    "top_user_neighbors",
    "user_based_estimates",
    "blend_weights",
    "candidate_counts",
]

PAIR_QUERY_NAMES = [
    "top_user_neighbors",
    "user_similarity",
    "user_corated_pearson",
    "corated_businesses",
    "similar_users",
    "item_similarity",
    "item_based_recommendations",
]


@pytest.fixture(scope="module")
def towns_dir(spark, tmp_path_factory):
    """Write synthetic clustered ratings, plus one business rated by every user and a few duplicate pairs."""
    output_dir = tmp_path_factory.mktemp("towns")
    clustered = make_clustered_ratings()
    rows = (
        clustered
        + [(user, "hub", stars) for user, _, stars in clustered[::8]]
        + [(u, b, 2.5) for u, b, _ in clustered[::51]]
    )
    tables = {
        "ratings": [row for i, row in enumerate(rows) if i % 19],
        "holdout": rows[::19],
    }
    for name, table_rows in tables.items():
        pq.write_table(
            make_ratings_df(spark, table_rows + INVALID_RATINGS).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_partitioned_by_area_matches_sql(
    spark, queries, towns_dir, name, monkeypatch
):
    calls, original_find_areas = [], matrix.find_areas
    monkeypatch.setattr(
        matrix,
        "find_areas",
        lambda *args: calls.append(args) or original_find_areas(*args),
    )
    monkeypatch.setattr("starcast.operators.areas._MIN_RATINGS", 0)
    monkeypatch.setattr("starcast.operators.overlap.overlaps._MATCHES_FOR_AREAS", 0)
    assert_matches_sql(
        queries[name](spark, towns_dir).toArrow(), towns_dir, SQL_BY_QUERY[name]
    )
    assert calls


@pytest.mark.parametrize("name", PAIR_QUERY_NAMES)
def test_id_lookup_above_broadcast_threshold_does_not_shuffle_pairs(
    spark, queries, towns_dir, name, monkeypatch
):
    monkeypatch.setattr(
        matrix, "_BROADCAST_BYTES", 0 if name == "item_similarity" else 20_000
    )
    monkeypatch.setattr("starcast.operators.areas._MIN_RATINGS", 0)
    pairs = queries[name](spark, towns_dir)
    plan_above_scan = str(pairs._jdf.queryExecution().executedPlan()).partition(
        "FileScan"
    )[0]
    assert "Exchange" not in plan_above_scan and "name_part" in plan_above_scan
    assert_matches_sql(pairs.toArrow(), towns_dir, SQL_BY_QUERY[name])
