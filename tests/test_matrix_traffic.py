"""Tests that a large matrix deduplicates ratings and joins them to users in a single shuffle. All ratings are synthetic."""

import pytest

from starcast.operators import matrix as matrices
from starcast.operators.matrix import RatingMatrix
from starcast.schema import Side
from tests.support import (
    INVALID_RATINGS,
    collect_by_key,
    make_ratings_df,
    make_skewed_ratings,
)


@pytest.mark.parametrize(
    "n_repeats, by_user", [(3, True), (200, False)], ids=["light-users", "heavy-user"]
)
def test_pairs_are_partitioned_by_user_unless_skewed(
    spark, monkeypatch, n_repeats, by_user
):
    plans = []
    original_code_cells = matrices._code_cells

    def code_cells_spy(pairs, *args):
        plans.append(
            str(pairs.groupBy("user_id").count()._jdf.queryExecution().executedPlan())
        )
        return original_code_cells(pairs, *args)

    monkeypatch.setattr(matrices, "_code_cells", code_cells_spy)
    monkeypatch.setattr(matrices, "_MAX_BUCKETED_CELLS", 100)
    monkeypatch.setattr("starcast.operators.areas._MIN_RATINGS", 0)
    ratings = make_skewed_ratings(seed=2) + [
        ("u0", "b0", 1.0 + n % 5) for n in range(n_repeats)
    ]
    matrix = RatingMatrix.from_ratings(
        make_ratings_df(spark, ratings + INVALID_RATINGS)
    )
    cells = matrix.decode(
        matrix.decode(matrix.cells, Side.USER, user_code="u"),
        Side.BUSINESS,
        business_code="b",
    )
    assert collect_by_key(cells, ["u", "b"], "stars") == {
        row[:2]: row[2] for row in ratings
    }
    assert ["Exchange" not in plan for plan in plans] == [by_user]
