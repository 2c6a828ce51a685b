"""Tasks unpack member lists in bounded batches and still match brute force. All ratings are synthetic."""

import pytest

from starcast.functions.narrow import unpack_columns
from starcast.models.neighborhood import NeighborhoodModel, predict_user_based
from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap import OverlapSizes, in_blocks
from starcast.operators.overlap.kernel import BlockKernel
from starcast.operators.weighting import USER_COSINE
from starcast.schema import PAIR_KEYS
from tests.brute_force import BruteForce
from tests.support import (
    assert_close,
    collect_by_key,
    make_pairs_df,
    make_ratings_df,
    make_skewed_ratings,
)

MEMBER_BATCH_SIZE_TARGET = "starcast.operators.overlap.portions._MEMBERS_AT_ONCE"


def test_raters_of_requested_businesses_are_unpacked_in_bounded_batches(
    spark, monkeypatch
):
    class SizeCheckingKernel(BlockKernel):
        def __init__(self, lookups, lists, layouts, *args):
            assert unpack_columns(lists["members"], layouts["members"])[1][-1] <= 500
            BlockKernel.__init__(self, lookups, lists, layouts, *args)

    monkeypatch.setattr(MEMBER_BATCH_SIZE_TARGET, 500)
    monkeypatch.setattr(in_blocks, "BlockKernel", SizeCheckingKernel)
    ratings = spark.range(4_000).selectExpr(
        "id seq", "string(id) user_id", "string(id % 40) business_id", "4D stars"
    )
    predictions = predict_user_based(ratings, ratings.where("seq < 40"))
    assert collect_by_key(predictions, PAIR_KEYS, "prediction") == {
        (f"{i}", f"{i}"): 4 for i in range(40)
    }


@pytest.mark.parametrize("slots", [6, 0], ids=["slots", "clubs"])
def test_estimates_with_single_user_batches_match_brute_force(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(MEMBER_BATCH_SIZE_TARGET, 0)
    ratings = make_skewed_ratings(seed=7) + [
        (f"u{user}", "b24", 1.0 + user % 5) for user in range(42)
    ]
    requests = [
        (f"u{user}", f"b{business}")
        for user in range(0, 40, 3)
        for business in range(0, 26, 4)
    ]
    requests.append(("u41", "b24"))
    matrix, located = RatingMatrix.with_requests(
        make_ratings_df(spark, ratings), make_pairs_df(spark, requests)
    )
    model = NeighborhoodModel(matrix, USER_COSINE, OverlapSizes(hub=40, slots=slots))
    reference = BruteForce(ratings, "user", "directed")
    assert_close(
        collect_by_key(model.predict(located), PAIR_KEYS, "estimate"),
        {pair: reference.estimate(*pair) for pair in requests},
    )
