"""Jobs return the same results when an executor's shuffle output and cached blocks are lost mid-run."""

import threading
from contextlib import contextmanager

import pytest
from starcast.models.embeddings import EmbeddingSettings, fit_embeddings
from starcast.models.neighborhood import NeighborhoodModel
from starcast.operators.encoding import build_first_seen_dictionary
from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap import OverlapSizes
from starcast.operators.weighting import USER_COSINE
from starcast.schema import PAIR_KEYS, SIDE_ID_KEYS
from tests.support import (
    assert_close,
    collect_by_key,
    make_ratings_df,
    session_settings,
    make_skewed_ratings,
)


@contextmanager
def losing_executor_data(spark):
    """Drop all shuffle output and cached blocks once per Spark job. Yields the ids of the affected jobs."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_jobs = set()
    spark_env = sc._jsc.sc().env()

    def drop_executor_data():
        while not stop_event.wait(0.005):
            if new_jobs := set(sc.statusTracker().getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in sc._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=drop_executor_data)
    thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        thread.join()


def get_retried_stages(spark, job_ids):
    tracker = spark.sparkContext.statusTracker()
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return [stage for stage in stages if stage and stage.currentAttemptId > 0]


def codes(ratings):
    return collect_by_key(build_first_seen_dictionary(ratings), SIDE_ID_KEYS, "idx")


def user_based(ratings):
    matrix, located = RatingMatrix.with_requests(ratings, ratings)
    return collect_by_key(
        NeighborhoodModel(matrix, USER_COSINE, OverlapSizes(hub=8, block=600)).predict(
            located
        ),
        PAIR_KEYS,
        "raw",
    )


def embeddings(ratings):
    return collect_by_key(
        fit_embeddings(ratings, EmbeddingSettings(dim=4, epochs=2)).vectors,
        SIDE_ID_KEYS,
        "features",
    )


@pytest.mark.parametrize("job", [codes, user_based, embeddings])
def test_lost_executor_data_is_recomputed(spark, job):
    ratings = make_ratings_df(spark, make_skewed_ratings(seed=10))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        expected = job(ratings)
        with losing_executor_data(spark) as affected_jobs:
            actual = job(ratings)
    assert get_retried_stages(spark, affected_jobs)
    assert_close(actual, expected, tolerance=1e-6)
