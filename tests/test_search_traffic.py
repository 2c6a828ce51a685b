"""Vector search shuffles few copies of its queries and their excluded pairs."""

from starcast.operators.vector_search import SearchSizes, search, tiles
from tests.support import collect_by_key, make_factor_model, make_ratings_df
from tests.test_factor_models import BUSINESSES, RATED_PAIRS, USERS, rank_by_score


def assert_top_three_match(spark, sizes):
    ratings = make_ratings_df(spark, 2 * [(*pair, 4.0) for pair in RATED_PAIRS])
    actual = make_factor_model(spark, USERS, BUSINESSES).recommend(
        ratings, n=3, sizes=sizes
    )
    expected = {}
    for user, vector in USERS.items():
        rated = {business for rater, business in RATED_PAIRS if rater == user}
        top_three = rank_by_score(vector, BUSINESSES, rated.__contains__)[:3]
        expected |= {
            (user, rank): business
            for rank, (business, _) in enumerate(top_three, start=1)
        }
    assert collect_by_key(actual, ["user_id", "rank"], "business_id") == expected


def test_duplicate_ratings_are_excluded_without_aggregation(spark, monkeypatch):
    stored_dfs, original_store = {}, search.store
    monkeypatch.setattr(
        search,
        "store",
        lambda df, name: stored_dfs.update({name: df}) or original_store(df, name),
    )
    assert_top_three_match(spark, SearchSizes(cell_ratio=1, shard=70, chunk=60))
    assert "Aggregate" not in str(
        stored_dfs["excluded"]._jdf.queryExecution().executedPlan()
    )


def test_query_is_shuffled_once_when_cells_fit_one_tile(spark, monkeypatch):
    shuffled_dfs = []
    original_by_block = tiles.by_block
    monkeypatch.setattr(
        tiles,
        "by_block",
        lambda df, n_blocks: shuffled_dfs.append(df) or original_by_block(df, n_blocks),
    )
    assert_top_three_match(spark, SearchSizes(cell_ratio=1))
    for queries_df in shuffled_dfs[::2]:
        assert (
            queries_df.where("item IS NULL")
            .selectExpr("count(*) = count(DISTINCT query)")
            .first()[0]
        )
