"""Test that assigning blocks by area (rating cluster) reduces rater list replication without changing results."""

import pytest

from starcast.models.neighborhood import NeighborhoodModel
from starcast.operators.blocks import assign_blocks
from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap import OverlapSizes, in_blocks
from starcast.operators.similarity import compute_pair_weights
from starcast.operators.weighting import ITEM_COSINE, USER_COSINE
from starcast.schema import PAIR_KEYS
from tests.brute_force import BruteForce
from tests.support import (
    assert_close,
    collect_by_key,
    make_pairs_df,
    make_ratings_df,
    make_skewed_ratings,
    make_clustered_ratings,
)


@pytest.fixture(autouse=True)
def areas_at_any_size(monkeypatch):
    monkeypatch.setattr("starcast.operators.areas._MIN_RATINGS", 0)
    monkeypatch.setattr("starcast.operators.overlap.overlaps._MATCHES_FOR_AREAS", 0)


def test_lists_are_replicated_only_to_blocks_in_their_cluster(spark, monkeypatch):
    captured_dfs, by_block = [], in_blocks.by_block
    monkeypatch.setattr(
        in_blocks,
        "by_block",
        lambda rows, n_blocks: captured_dfs.append(rows) or by_block(rows, n_blocks),
    )
    matrix = RatingMatrix.from_ratings(make_ratings_df(spark, make_clustered_ratings()))
    compute_pair_weights(matrix, USER_COSINE, sizes=OverlapSizes(block=40_000))
    n_blocks, replication_factor = (
        captured_dfs[1]
        .selectExpr("count(DISTINCT block)", "count(*) / count(DISTINCT list_id)")
        .first()
    )
    assert n_blocks >= 8
    assert replication_factor < 0.45 * n_blocks
    assert "Exchange" not in str(
        matrix.cells.groupBy("user_code").count()._jdf.queryExecution().executedPlan()
    )


@pytest.mark.parametrize(
    ("weighting", "kind", "max_bucketed"),
    [(USER_COSINE, "directed", 100), (ITEM_COSINE, "centered", 5)],
)
def test_estimates_by_area_match_brute_force(
    spark, weighting, kind, max_bucketed, monkeypatch
):
    monkeypatch.setattr("starcast.operators.matrix._MAX_BUCKETED_CELLS", max_bucketed)
    ratings = make_skewed_ratings(seed=4)
    requests = [(f"u{u}", f"b{b}") for u in range(0, 42, 3) for b in range(0, 26, 2)]
    matrix, encoded_requests = RatingMatrix.with_requests(
        make_ratings_df(spark, ratings), make_pairs_df(spark, requests)
    )
    model = NeighborhoodModel(
        matrix, weighting, OverlapSizes(hub=25, block=600, heavy=150)
    )
    reference = BruteForce(ratings, weighting.side, kind)
    assert_close(
        collect_by_key(model.predict(encoded_requests), PAIR_KEYS, "estimate"),
        {pair: reference.estimate(*pair) for pair in requests},
    )


def test_area_containing_all_ids_is_split_across_queues(spark, monkeypatch):
    monkeypatch.setattr("starcast.operators.blocks._IDS_PER_QUEUE", 100)
    monkeypatch.setattr("starcast.operators.blocks._IDS_PER_AREA", 50)
    df = spark.range(1000).selectExpr(
        "id", "id AS key", "1 AS key_size", "1 AS load", "1 AS saving"
    )
    blocks = assign_blocks(
        df,
        1000,
        1000,
        max_load=1,
        cores=1,
        areas=lambda: df.selectExpr("id", "7L AS area"),
    )
    max_block_size, n_ids = (
        blocks.rows.groupBy("block")
        .count()
        .selectExpr("max(count)", "sum(count)")
        .first()
    )
    assert max_block_size < 400
    assert n_ids == 1000
