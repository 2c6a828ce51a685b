"""Streaming ingestion of rating files and events into rating tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starcast.operators.feeds import event_time
from starcast.operators.ratings import filter_usable
from starcast.operators.statistics import compute_id_means
from starcast.schema import PAIR_KEYS, SIDE_ID_KEYS
from starcast.sources.lines import TEXT_SCHEMA, file_name
from starcast.sources.rating_csv import is_rejected, parse_ratings
from starcast.sources.versioned import VersionedTable
from starcast.streaming.runner import (
    MAX_BATCH_BYTES,
    StreamJob,
    start,
    start_foreach_batch,
    idempotent_upsert,
    deduplicate_events,
)


def load_rating_files(
    spark: SparkSession, input_dir: str, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Ingest each positional rating file in ``input_dir`` exactly once, quarantining malformed lines."""
    reader = spark.readStream.schema(TEXT_SCHEMA).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    raw_lines = reader.text(input_dir, recursiveFileLookup=True)
    parsed = parse_ratings(
        raw_lines.select(
            file_name(col("_metadata.file_path")).alias("file_name"), "line"
        )
    )
    outputs = {
        "table": parsed.where("verdict = 'accepted'").select(
            "file_name", *PAIR_KEYS, "stars"
        ),
        "quarantine": parsed.where(is_rejected()).selectExpr(
            "file_name", "line", "verdict AS reason"
        ),
    }
    queries = []
    for name, df in outputs.items():
        writer = df.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
        queries.append(
            start(spark, writer, f"{output_dir}/checkpoint/{name}", interval)
        )
    return StreamJob(
        queries,
        lambda: spark.read.schema(outputs["table"].schema).parquet(
            f"{output_dir}/table"
        ),
    )


def track_latest_ratings(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain each pair's latest rating by event time. Late or duplicate events cannot overwrite a newer rating."""
    latest_event = F.max(struct(event_time().alias("time"), "event_id", "stars")).alias(
        "newest"
    )
    latest = (
        filter_usable(events)
        .groupBy(PAIR_KEYS)
        .agg(latest_event)
        .select(*PAIR_KEYS, "newest.event_id", "newest.stars")
    )
    return _start_aggregate_upsert(latest, PAIR_KEYS, output_dir, interval)


def track_means(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain the running ``n``, ``total`` and ``mean`` for each user and business over deduplicated events."""
    return _start_aggregate_upsert(
        compute_id_means(deduplicate_events(events, "event_id")),
        SIDE_ID_KEYS,
        output_dir,
        interval,
    )


def _start_aggregate_upsert(
    aggregate: DataFrame, keys: list[str], output_dir: str, interval: str | None
) -> StreamJob:
    """Start a query that upserts the updated rows of a streaming aggregation in each micro-batch."""
    table = VersionedTable(aggregate.sparkSession, f"{output_dir}/table", keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotent_upsert(table, batch_id, lambda: batch_df)

    return StreamJob(
        [
            start_foreach_batch(
                aggregate, output_dir, upsert_batch, interval, output_mode="update"
            )
        ],
        table.read,
    )
