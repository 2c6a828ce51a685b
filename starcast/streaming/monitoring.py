"""Evaluate a deployed factor model against incoming ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, explode, lit, unix_micros

from starcast.models.factors import FactorModel
from starcast.operators.feeds import (
    MICROS_PER_HOUR,
    event_time,
    period_number,
    utc_date,
)
from starcast.operators.ratings import has_ids, filter_usable
from starcast.schema import PAIR_KEYS
from starcast.sources.versioned import VersionedTable
from starcast.streaming.runner import (
    StreamJob,
    start_foreach_batch,
    idempotent_upsert,
    deduplicate_events,
)

OUTCOME_WINDOW_HOURS = 7 * 24

# SQL expressions for each scored event's contribution to the daily running sums.
_DAILY_SUM_EXPRS = {
    "n": "1L",
    "n_cold": "bigint(cold)",
    "squared_error": "pow(prediction - stars, 2)",
    "absolute_error": "abs(prediction - stars)",
}


def track_daily_error(
    events: DataFrame, model: FactorModel, job_dir: str, interval: str | None = None
) -> StreamJob:
    """Track the model's error per UTC ``day`` of event time. Late events update the day on which they occurred."""
    table = VersionedTable(events.sparkSession, f"{job_dir}/table", keys=["day"])

    def compute_daily_updates(batch: DataFrame) -> DataFrame:
        scored = (
            model.narrowed_to(batch)
            .score(batch)
            .withColumn("day", utc_date(event_time()))
        )
        partial_sums = scored.selectExpr(
            "day",
            "true AS changed",
            *(f"{expr} AS {name}" for name, expr in _DAILY_SUM_EXPRS.items()),
        )
        if table.latest():
            partial_sums = partial_sums.union(
                table.read().selectExpr("day", "false", *_DAILY_SUM_EXPRS)
            )
        return (
            partial_sums.groupBy("day")
            .agg(
                bool_or("changed").alias("changed"),
                *(F.sum(name).alias(name) for name in _DAILY_SUM_EXPRS),
            )
            .where("changed")
            .selectExpr(
                "day",
                *_DAILY_SUM_EXPRS,
                "sqrt(squared_error / n) AS rmse",
                "absolute_error / n AS mae",
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        idempotent_upsert(table, batch_id, lambda: compute_daily_updates(batch))

    query = start_foreach_batch(
        deduplicate_events(filter_usable(events), "event_id"),
        job_dir,
        process_batch,
        interval,
    )
    return StreamJob(
        [query], lambda: table.read().select("day", "n", "n_cold", "rmse", "mae")
    )


def match_outcomes(
    requests: DataFrame,
    events: DataFrame,
    model: FactorModel,
    job_dir: str,
    interval: str | None = None,
    window_hours: int = OUTCOME_WINDOW_HOURS,
    n_salts: int = 2,
) -> StreamJob:
    """Join each request to ratings of the same pair made up to ``window_hours`` later, and add the model's prediction.

    Event time is bucketed into periods of ``window_hours``, and each request is assigned to its own period and the
    next. The join key includes both the pair and the period, so a hot pair's state never accumulates under one key.
    Requests are also salted across ``n_salts`` keys, with ratings replicated to every salt.
    """
    table = VersionedTable(requests.sparkSession, f"{job_dir}/table")
    request_period = period_number("asked_at", window_hours)
    salted_requests = deduplicate_events(
        requests.where(has_ids()).where("asked_at IS NOT NULL"), "request_id"
    ).select(
        "request_id",
        *PAIR_KEYS,
        unix_micros("asked_at").alias("asked"),
        explode(array(request_period, request_period + 1)).alias("period"),
        F.expr(f"pmod(hash(request_id), {n_salts}) AS salt"),
    )
    salted_ratings = deduplicate_events(
        filter_usable(events).where("rated_at IS NOT NULL"), "event_id"
    ).select(
        "event_id",
        *PAIR_KEYS,
        "stars",
        unix_micros("rated_at").alias("rated"),
        period_number("rated_at", window_hours).alias("period"),
        explode(lit(list(range(n_salts)))).alias("salt"),
    )
    matches = (
        salted_requests.join(salted_ratings, [*PAIR_KEYS, "period", "salt"])
        .where(f"rated - asked BETWEEN 0 AND {window_hours * MICROS_PER_HOUR}")
        .select("request_id", "event_id", *PAIR_KEYS, "stars")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        idempotent_upsert(
            table, batch_id, lambda: model.narrowed_to(batch).score(batch).drop("cold")
        )

    return StreamJob(
        [start_foreach_batch(matches, job_dir, process_batch, interval)], table.read
    )
