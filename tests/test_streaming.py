"""Each job is restarted between input batches. The first restart replays the previous micro-batch to simulate a crash."""

import math
from datetime import date

import numpy as np
import pytest

from starcast.models.factors import load_factors
from starcast.schema import RATING_EVENT_SCHEMA, REQUEST_EVENT_SCHEMA
from starcast.sources.versioned import VersionedTable
from starcast.streaming import ingest, learning, monitoring
from starcast.streaming.runner import read_event_stream
from tests.support import (
    at,
    make_factor_model,
    collect_sorted_rows,
    session_settings,
    table,
    collect_vectors,
    write_csv_files,
)


def make_event(event_id, pair, stars, hour, received_hour=None):
    """Build a rating event. By default its received time is ten days earlier than that of the previous id."""
    return (
        event_id,
        *pair,
        stars,
        at(hour),
        at(-240 * event_id if received_hour is None else received_hour),
    )


def make_request(request_id, pair, hour=0):
    """Build a request event. Its received time is ten days earlier than that of the previous id."""
    return request_id, *pair, at(hour), at(-240 * request_id)


DUPLICATE_EVENT = make_event(1, "ax", 4.0, 500)
EVENTS = (
    [
        DUPLICATE_EVENT,
        make_event(2, "ay", 2.0, 23.5),
        make_event(2, "ay", 2.0, 23.5),
        make_event(3, (None, "x"), 1.0, 1),
    ],
    [
        DUPLICATE_EVENT,
        make_event(4, "ax", 1.0, 1, 600),
        make_event(5, "ay", 5.0, None, 24),
        make_event(6, "ay", math.inf, 700),
    ],
)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "job"


@pytest.fixture
def run(spark, tmp_path, folder):
    def run_batches(start_job, requests=None, events=None, **options):
        inputs = (requests, REQUEST_EVENT_SCHEMA), (events, RATING_EVENT_SCHEMA)
        sources = [(batches, schema) for batches, schema in inputs if batches]
        for batch_idx in range(len(sources[0][0])):
            if batch_idx == 1:
                delete_checkpoint_commits(folder)
            streams = []
            for source_idx, (batches, schema) in enumerate(sources):
                table(spark, batches[batch_idx], schema).write.mode("append").parquet(
                    str(tmp_path / f"inbox{source_idx}")
                )
                streams.append(
                    read_event_stream(
                        spark, str(tmp_path / f"inbox{source_idx}"), schema, **options
                    )
                )
            job = start_job(*streams).wait()
        return job.read()

    return run_batches


@pytest.fixture
def model(spark):
    return make_factor_model(spark, {"a": [1, 1], "idle": [2, 0.1]}, {"x": [1, 1]})


def delete_checkpoint_commits(job_dir):
    """Delete the checkpoint's commit log to simulate a crash after writing output but before committing the batch."""
    for commit in job_dir.glob("checkpoint/**/commits/*"):
        commit.unlink()


def test_rating_files_are_loaded_exactly_once(spark, tmp_path, folder):
    for files in (
        {"a": ["user_id,business_id,stars", "u,x,4", "u,x,4", "u,x"]},
        {"b c": ["", "v, y,2e0,extra"]},
    ):
        delete_checkpoint_commits(folder)
        job = ingest.load_rating_files(
            spark, write_csv_files(tmp_path / "inbox", **files), str(folder)
        ).wait()
    assert collect_sorted_rows(job.read()) == [
        ("a.csv", "u", "x", 4),
        ("a.csv", "u", "x", 4),
        ("b c.csv", "v", " y", 2),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(folder / "quarantine"))) == [
        ("a.csv", "u,x", "short")
    ]


def test_late_event_does_not_overwrite_newer_rating(run, folder):
    latest = run(
        lambda events: ingest.track_latest_ratings(events, str(folder)), events=EVENTS
    )
    assert collect_sorted_rows(latest) == [("a", "x", 1, 4), ("a", "y", 5, 5)]


def test_running_means_deduplicate_events(run, folder):
    means = run(lambda events: ingest.track_means(events, str(folder)), events=EVENTS)
    assert collect_sorted_rows(means) == [
        ("business", "x", 2, 5, 2.5),
        ("business", "y", 2, 7, 3.5),
        ("user", "a", 4, 12, 3),
    ]


def test_batch_size_limit_defers_input_without_data_loss(spark, run, folder):
    batches = [[make_event(i, "ax", float(i), 0) for i in (1, 2, 3)]]
    means = run(
        lambda events: ingest.track_means(events, str(folder)),
        events=batches,
        batch_bytes=1,
    )
    assert collect_sorted_rows(means) == [
        ("business", "x", 3, 6, 2),
        ("user", "a", 3, 6, 2),
    ]
    assert VersionedTable(spark, str(folder / "table")).latest().notes["batch_id"] > 0


def test_late_events_update_daily_error_by_utc_date(spark, run, folder, model):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        daily_errors = collect_sorted_rows(
            run(
                lambda events: monitoring.track_daily_error(events, model, str(folder)),
                events=EVENTS,
            )
        )
    assert daily_errors == [
        (date(2024, 3, 1), 2, 1, 1, 1),
        (date(2024, 3, 2), 1, 1, 2, 2),
        (date(2024, 3, 21), 1, 0, 2, 2),
    ]


def test_outcomes_match_within_a_week_in_any_arrival_order(run, folder, model):
    requests = (
        [make_request(1, "ax", 10), make_request(2, "ax", None)],
        [
            make_request(1, "ax", 10),
            make_request(3, "bx", 0),
            make_request(4, "ax", 178),
        ],
    )
    events = (
        [
            make_event(1, "ax", 1.0, 10),
            make_event(2, "bx", 2.0, 100),
            make_event(3, "ax", 3.0, 9.999),
        ],
        [
            make_event(1, "ax", 1.0, 10),
            make_event(4, "ax", 4.0, 178),
            make_event(5, "ax", 5.0, 178.001),
            make_event(6, "ax", None, 20),
        ],
    )
    matches = run(
        lambda requests_df, events_df: monitoring.match_outcomes(
            requests_df, events_df, model, str(folder)
        ),
        requests,
        events,
    )
    actual = collect_sorted_rows(matches, "request_id", "event_id", "prediction")
    assert actual == [(1, 1, 2), (1, 4, 2), (3, 2, 3), (4, 4, 2), (4, 5, 2)]


def test_streaming_training_updates_only_vectors_with_events(spark, run, folder, model):
    events = [make_event(1, "ax", 5.0, 1), make_event(2, "bx", 4.0, 2)], [
        make_event(1, "ax", 5.0, 1),
        make_event(3, "ax", 5.0, 0),
    ]
    trained = run(
        lambda stream: learning.update_embeddings(stream, model, str(folder)),
        events=events,
    )
    counts = collect_sorted_rows(trained, "id", "is_new", "n")
    assert counts == [
        ("a", False, 2),
        ("b", True, 1),
        ("idle", False, 0),
        ("x", False, 3),
    ]
    users, businesses = collect_vectors(
        load_factors(spark, str(folder / "table")).vectors
    )
    assert list(users["idle"]) == [2, 0.1]
    assert users["a"] == pytest.approx(np.full(2, 1 + 2 * 4 * 0.01), abs=0.002)
    assert 2.2 < users["a"] @ businesses["x"] < 5
