"""Tests for training that retains only the latest epoch's weights."""

import numpy as np
import pytest

from starcast.models.embeddings import EmbeddingSettings, train_embeddings
from tests.support import (
    assert_close,
    collect_by_key,
    make_low_rank_ratings,
    make_ratings_df,
    collect_vectors,
)

TRAINING, HELD_OUT = make_low_rank_ratings()
FAST_SETTINGS = EmbeddingSettings(dim=4, epochs=3, batch_size=32)


@pytest.fixture(scope="module")
def with_all_weights(spark, tmp_path_factory):
    return train_embeddings(
        make_ratings_df(spark, TRAINING),
        str(tmp_path_factory.mktemp("epochs")),
        FAST_SETTINGS,
    )


def collect_epoch_errors(training, ratings=None):
    return collect_by_key(training.errors(ratings), ["epoch"], "n", "mae")


def test_retains_one_checkpoint_and_reports_errors_for_all_epochs(
    spark, tmp_path, with_all_weights
):
    ratings = make_ratings_df(spark, TRAINING)
    holdout = make_ratings_df(spark, [*HELD_OUT, ("stranger", "b1", 1.0)])
    training = train_embeddings(
        ratings, str(tmp_path), FAST_SETTINGS, keep_weights=False, holdout=holdout
    )
    assert len(list((tmp_path / "data").iterdir())) == 1
    assert_close(collect_epoch_errors(training), collect_epoch_errors(with_all_weights))
    expected = {}
    for epoch, commit in enumerate(with_all_weights.epochs, 1):
        users, businesses = collect_vectors(with_all_weights.table.read(commit))
        abs_errors = [
            abs(users[user] @ businesses[business] - stars)
            for user, business, stars in HELD_OUT
        ]
        expected[(epoch,)] = len(abs_errors), np.mean(abs_errors)
    assert_close(collect_epoch_errors(training, holdout), expected)
    assert_close(collect_epoch_errors(with_all_weights, holdout), expected)


def test_resumed_run_reports_errors_for_epochs_with_deleted_weights(
    spark, tmp_path, with_all_weights
):
    ratings = make_ratings_df(spark, TRAINING)
    train_embeddings(
        ratings, str(tmp_path), FAST_SETTINGS, stop_after=2, keep_weights=False
    )
    resumed = train_embeddings(
        ratings, str(tmp_path), FAST_SETTINGS, keep_weights=False
    )
    assert len(list((tmp_path / "data").iterdir())) == 1
    assert [commit.notes["run_no"] for commit in resumed.epochs] == [1, 1, 2]
    assert_close(collect_epoch_errors(resumed), collect_epoch_errors(with_all_weights))
