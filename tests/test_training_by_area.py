"""Partitioning rating blocks by area greatly reduces vector replication and trains the same models."""

import pytest
from starcast.models.fine_tuning import fine_tune
from starcast.operators import rating_blocks
from starcast.operators.rating_blocks import RatingBlocks
from starcast.schema import SIDE_ID_KEYS
from tests.support import (
    assert_close,
    collect_by_key,
    make_factor_model,
    make_ratings_df,
    make_skewed_ratings,
    make_clustered_ratings,
)

MIN_RATINGS_TARGET = "starcast.operators.areas._MIN_RATINGS"


def test_vectors_are_replicated_only_to_blocks_in_their_area(spark, monkeypatch):
    monkeypatch.setattr(MIN_RATINGS_TARGET, 0)
    blocks = RatingBlocks(
        make_ratings_df(spark, make_clustered_ratings()), block_size=2000, by_area=True
    )
    assert (blocks.n_blocks, blocks.n_ratings, blocks.users_whole) == (
        8,
        len(make_clustered_ratings()),
        True,
    )
    assert (
        blocks.ids.where("side = 'business'").selectExpr("avg(size(places))").first()[0]
        < 3.6
    )


def assert_training_by_area_matches(spark, monkeypatch, train):
    """Assert that warm-start training partitions by area above the rating threshold and produces the same vectors."""
    users, businesses = (
        {f"{side}{i}": [1 + i / 50, 1.5 - i / 70] for i in range(30)} for side in "ub"
    )
    train_args = make_factor_model(spark, users, businesses), make_ratings_df(
        spark, make_skewed_ratings(seed=6)
    )
    expected = collect_by_key(train(*train_args).vectors, SIDE_ID_KEYS, "features")
    calls = []
    original_find_areas = rating_blocks.find_areas
    monkeypatch.setattr(
        rating_blocks,
        "find_areas",
        lambda *args: calls.append(args) or original_find_areas(*args),
    )
    monkeypatch.setattr(MIN_RATINGS_TARGET, 0)
    assert_close(
        collect_by_key(train(*train_args).vectors, SIDE_ID_KEYS, "features"), expected
    )
    assert calls


def test_fine_tuning_by_area_matches_default_partitioning(spark, monkeypatch):
    assert_training_by_area_matches(
        spark, monkeypatch, lambda model, ratings: fine_tune(model, ratings, steps=2)
    )
