import math
import random
from datetime import date
from statistics import fmean

import pytest

from starcast.plans.backtest import backtest_daily
from starcast.schema import RATING_EVENT_SCHEMA
from tests.brute_force import BruteForce
from tests.support import (
    INVALID_RATINGS,
    assert_close,
    at,
    collect_by_key,
    make_ratings_df,
    session_settings,
    make_skewed_ratings,
    table,
)

METRIC_COLUMNS = ["n", "n_train", "n_cold", "rmse", "frozen_rmse"]


def run_backtest(spark, ratings, events):
    report = backtest_daily(
        make_ratings_df(spark, ratings), table(spark, events, RATING_EVENT_SCHEMA)
    )
    return collect_by_key(report, ["day"], *METRIC_COLUMNS)


def reference_daily_backtest(ratings, events):
    def compute_rmse(train_rows, test_rows):
        model = BruteForce(train_rows, "business", "centered")
        return math.sqrt(
            fmean(
                (model.estimate(user, business) - stars) ** 2
                for user, business, stars in test_rows
            )
        )

    report = {}
    sorted_events = sorted(events, key=lambda event: (event[4] or event[5], event[0]))
    for day in {event[5].date() for event in events}:
        train_rows = ratings + [
            event[1:4] for event in sorted_events if event[5].date() < day
        ]
        test_rows = [event[1:4] for event in events if event[5].date() == day]
        users, businesses = {row[0] for row in train_rows}, {
            row[1] for row in train_rows
        }
        n_cold = sum(
            user not in users or business not in businesses
            for user, business, _ in test_rows
        )
        report[(day,)] = (
            len(test_rows),
            len(train_rows),
            n_cold,
            compute_rmse(train_rows, test_rows),
            compute_rmse(ratings, test_rows),
        )
    return report


@pytest.mark.parametrize(
    "stars, settings",
    [
        ((1, 2, 2.5, 3, 4, 5, 0, -1), {"spark.sql.session.timeZone": "Asia/Tokyo"}),
        ((0.1, 0.2, 0.3, 3.7), {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ],
)
def test_backtest_matches_full_daily_retraining(spark, stars, settings):
    rng = random.Random(3)
    ratings = make_skewed_ratings(seed=1, stars=stars)[:90]
    updates = [
        (*row[:2], float(rng.choice(stars))) for row in rng.choices(ratings[:10], k=40)
    ]
    events = [
        (
            i,
            *row,
            at(rng.choice([None, 0, rng.uniform(-50, 150)])),
            at(rng.choice([0, 23.9, 24, 50, 130, 150])),
        )
        for i, row in enumerate(make_skewed_ratings(seed=2, stars=stars) + updates)
    ]
    invalid_events = [
        (1000 + i, *row, None, at(500)) for i, row in enumerate(INVALID_RATINGS)
    ]
    with session_settings(spark, settings):
        actual = run_backtest(
            spark, ratings + INVALID_RATINGS, events + events[::5] + invalid_events
        )
    assert_close(actual, reference_daily_backtest(ratings, events))


def test_first_day_is_all_cold_start_without_initial_ratings(spark):
    events = [(1, "a", "x", 5.0, None, at(0)), (2, "a", "x", 4.0, at(-1000), at(24))]
    assert run_backtest(spark, [], events) == {
        (date(2024, 3, 1),): (1, 0, 1, 2, 2),
        (date(2024, 3, 2),): (1, 1, 0, 1, 1),
    }


def test_report_is_empty_without_events(spark):
    assert run_backtest(spark, [("a", "x", 4.0)], []) == {}
