"""Tests that ratings are keyed by ID fingerprints (hashes) and that colliding IDs remain distinct."""

import pytest
from pyspark.sql.functions import length

from starcast import workspace
from starcast.operators import fingerprints
from starcast.operators.matrix import RatingMatrix
from starcast.operators.statistics import compute_id_statistics
from starcast.schema import SIDE_ID_KEYS, Side
from tests.support import (
    EDGE_CASE_IDS,
    INVALID_RATINGS,
    collect_by_key,
    make_ratings_df,
    collect_sorted_rows,
    make_skewed_ratings,
    table,
)

RATINGS = make_skewed_ratings(seed=2) + [
    (user, business, 4.0) for user in EDGE_CASE_IDS for business in EDGE_CASE_IDS[:3]
]


@pytest.fixture
def clashing(monkeypatch):
    """Force the first hash function (seed 0) to collide for all IDs of the same length."""
    original_hash = fingerprints._hash
    monkeypatch.setattr(
        fingerprints,
        "_hash",
        lambda seed, name: original_hash(seed, name if seed else length(name)),
    )


def test_matrix_is_exact_despite_hash_collisions(spark, clashing):
    ratings = make_ratings_df(spark, RATINGS + INVALID_RATINGS)
    stat_cols = ["n", "n_distinct", "total", "mean"]
    matrix = RatingMatrix.from_ratings(ratings)
    expected = {}
    for col_idx, side in enumerate(Side):
        for entity_id in {row[col_idx] for row in RATINGS}:
            entity_rows = [row for row in RATINGS if row[col_idx] == entity_id]
            total = sum(row[2] for row in entity_rows)
            expected[side, entity_id] = (
                len(entity_rows),
                len({row[:2] for row in entity_rows}),
                total,
                total / len(entity_rows),
            )
    assert collect_by_key(matrix.ids, SIDE_ID_KEYS, *stat_cols) == expected
    assert (
        collect_by_key(compute_id_statistics(ratings), SIDE_ID_KEYS, *stat_cols)
        == expected
    )
    cells = matrix.decode(
        matrix.decode(matrix.cells, Side.USER, user_code="u"),
        Side.BUSINESS,
        business_code="b",
    )
    assert collect_by_key(cells, ["u", "b"], "stars") == {
        row[:2]: row[2] for row in RATINGS
    }


def test_skips_hash_function_with_collisions(spark, clashing):
    ids_df = table(
        spark,
        [("user", user_id) for user_id in EDGE_CASE_IDS],
        "side string, id string",
    )
    assert len(
        set(
            collect_sorted_rows(
                ids_df.select(fingerprints.find_collision_free_hash(ids_df)("id"))
            )
        )
    ) == len(EDGE_CASE_IDS)


def test_matrix_cells_are_built_from_hashed_ids(spark, monkeypatch):
    plans, original_write = [], workspace._write

    def write_spy(df, path, session):
        if "matrix-cells" in path:
            plans.append(str(df._jdf.queryExecution().executedPlan()))
        return original_write(df, path, session)

    monkeypatch.setattr(workspace, "_write", write_spy)
    RatingMatrix.from_ratings(make_ratings_df(spark, RATINGS))
    (plan,) = plans
    assert "struct<user_id:bigint,business_id:bigint,stars:double>" in plan
