"""Training deletes intermediate data from disk once it is no longer needed."""

import time
from pathlib import Path

from starcast.models.embeddings import EmbeddingSettings, fit_embeddings
from tests.support import make_ratings_df, make_skewed_ratings


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_fit_cleans_up_shuffle_files_and_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starcast.workspace.shared_folder", lambda _: str(tmp_path))
    initial_shuffle_files = list_shuffle_files(spark)
    fit_embeddings(
        make_ratings_df(spark, make_skewed_ratings(seed=1)),
        EmbeddingSettings(dim=4, epochs=2),
    )
    remaining_tables = sorted(
        path.name.rpartition("-")[0] for path in tmp_path.glob("starcast/*")
    )
    assert remaining_tables == ["block-ids", "embeddings", "rating-blocks"]
    # Spark removes shuffle files in the background.
    deadline = time.monotonic() + 5
    while (
        list_shuffle_files(spark) - initial_shuffle_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - initial_shuffle_files
