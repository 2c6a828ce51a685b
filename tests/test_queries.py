"""Compare the built-in queries with their reference SQL on a real dataset."""

import inspect

import pytest

from starcast.models.neighborhood import (
    WARM_PAIR_CONDITION,
    NeighborhoodModel,
    predict_user_based,
)
from starcast.operators.overlap import OverlapSizes, Panels
from starcast.operators.similarity import most_similar
from starcast.operators.weighting import ITEM_COSINE, USER_COSINE
from starcast.queries import sql
from starcast.queries.catalog import discover_queries
from starcast.queries.inputs import (
    load_matrix_and_requests,
    load_rating_matrix,
    load_ratings_and_holdout,
)
from starcast.schema import PAIR_KEYS
from tests.support import assert_matches_sql, run_sql

SQL_BY_QUERY = {
    name: statement
    for name, query in discover_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize(
    "result, statement", SQL_BY_QUERY.items(), ids=SQL_BY_QUERY, indirect=["result"]
)
def test_query_matches_sql(data_dir, result, statement):
    assert_matches_sql(result, data_dir, statement)


@pytest.mark.parametrize(
    "method, weighting", [("user_based", USER_COSINE), ("item_based", ITEM_COSINE)]
)
def test_estimates_match_sql_with_cluster_style_partitioning(
    spark, data_dir, method, weighting
):
    """With these sizes the dataset has dozens of hubs and blocks, some skewed ids, and too many rows to broadcast."""
    matrix, located = load_matrix_and_requests(spark, data_dir)
    sizes = OverlapSizes(hub=60, tile=40, block=40_000, heavy=3_000, broadcast=0)
    estimates = NeighborhoodModel(matrix, weighting, sizes).predict(
        located.where(WARM_PAIR_CONDITION)
    )
    actual = estimates.select(*PAIR_KEYS, "n_neighbors", "weight_sum", "raw").toArrow()
    assert_matches_sql(actual, data_dir, SQL_BY_QUERY[f"{method}_estimates"])


def test_top_user_neighbors_match_sql_with_many_hubs(spark, data_dir):
    matrix, located = load_matrix_and_requests(spark, data_dir)
    actual = NeighborhoodModel(matrix, USER_COSINE, OverlapSizes(hub=60)).top_neighbors(
        located
    )
    assert_matches_sql(actual.toArrow(), data_dir, SQL_BY_QUERY["top_user_neighbors"])


def test_top_k_user_based_predictions_match_sql(spark, data_dir):
    actual = (
        predict_user_based(*load_ratings_and_holdout(spark, data_dir), k=15)
        .drop("prediction")
        .toArrow()
    )
    assert_matches_sql(
        actual,
        data_dir,
        f"SELECT user_id, business_id, estimate FROM {sql.USER_BASED.estimates(k=15)}",
    )


def test_similar_users_match_sql_with_many_hubs(spark, data_dir):
    actual = most_similar(
        load_rating_matrix(spark, data_dir), USER_COSINE, sizes=OverlapSizes(hub=60)
    )
    assert_matches_sql(actual.toArrow(), data_dir, SQL_BY_QUERY["similar_users"])


def test_small_samples_with_many_hubs_keep_mae_below_tenth_of_a_star(spark, data_dir):
    matrix, located = load_matrix_and_requests(spark, data_dir)
    model = NeighborhoodModel(matrix, USER_COSINE, OverlapSizes(hub=60, hubs_per_id=16))
    actual = model.predict(
        located.where(f"{WARM_PAIR_CONDITION} AND business_n_distinct > 1000"),
        panels=Panels(n_lots=4),
    ).toPandas()
    merged = actual.merge(
        run_sql(data_dir, SQL_BY_QUERY["user_based_estimates"]).to_pandas(),
        on=PAIR_KEYS,
    )
    assert len(merged) == len(actual)
    assert 0 < (merged.raw_x - merged.raw_y).abs().mean() < 0.1
