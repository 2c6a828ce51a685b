"""Backtest nightly retraining of the item-based model against a baseline that is never retrained."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, expr, lit

from starcast.models.item_timeline import predict_at_steps
from starcast.operators.evaluation import rmse
from starcast.operators.feeds import base_rows, event_rows, period_number
from starcast.operators.timeline import BEGINNING, RatingTimeline
from starcast.schema import PAIR_KEYS
from starcast.workspace import store


def backtest_daily(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Predict each day's events from ``ratings`` and the events that arrived on earlier days.

    Events are bucketed by UTC arrival date rather than event time, so late data cannot change earlier results.
    Duplicate deliveries are counted once. Returns one row per ``day`` with a valid event: the event count ``n``, the
    number of earlier ratings ``n_train``, the number of cold-start events ``n_cold``, the ``rmse`` over all of the
    day's events, and the ``frozen_rmse`` of a model trained only on ``ratings``.
    """
    events = store(
        event_rows(
            feed, period_number("received_at", 24).cast("int").alias("day")
        ).distinct(),
        "events",
    )
    history = base_rows(ratings).withColumn("since", lit(BEGINNING))
    history = history.union(
        events.selectExpr("seq", *PAIR_KEYS, "stars", "day + 1 AS since")
    )

    ground_truth = events.groupBy("day", *PAIR_KEYS, "stars").agg(
        count("*").alias("copies")
    )
    ground_truth = ground_truth.selectExpr(
        "*", f"stack(2, day, false, int({BEGINNING}), true) AS (step, frozen)"
    )
    predictions = store(
        predict_at_steps(RatingTimeline.from_ratings(history), ground_truth),
        "backtest-predictions",
    )
    errors = (
        ground_truth.join(predictions, [*PAIR_KEYS, "step"])
        .groupBy("day")
        .agg(
            expr("sum(if(cold AND NOT frozen, copies, 0)) AS n_cold"),
            rmse(copies="if(frozen, NULL, copies)").alias("rmse"),
            rmse(copies="if(frozen, copies, NULL)").alias("frozen_rmse"),
        )
    )
    report = _count_daily_events(history).join(errors, "day")
    return report.withColumn("day", date_from_unix_date("day"))


def _count_daily_events(history: DataFrame) -> DataFrame:
    """Count events (``n``) and earlier rows (``n_train``) per ``day``. The global window has only one row per day."""
    daily_counts = history.groupBy("since").agg(count("*").alias("n"))
    running_counts = daily_counts.withColumn(
        "n_train", F.sum("n").over(Window.orderBy("since")) - col("n")
    )
    return running_counts.where(col("since") > BEGINNING).selectExpr(
        "since - 1 AS day", "n", "n_train"
    )
