"""Shared utilities for streaming jobs: sources, checkpoints and exactly-once writes.

Each job owns one directory containing its ``checkpoint``, its ``table`` and, if it rejects input, its ``quarantine``.
Restarting a job on that directory resumes from the checkpoint. With an ``interval`` such as ``"1 minute"`` a
job runs until stopped; without one it processes all available data and exits.

Events are processed however late they arrive and regardless of their timestamps, so there is no watermark. Jobs keep
every event id in state, in RocksDB rather than on the heap. The number of state partitions is fixed when a job first
starts, so size ``spark.sql.shuffle.partitions`` for the expected traffic before the first run.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starcast.sources.versioned import VersionedTable
from starcast.workspace import scratch_scope, store

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Approximate limit on input bytes per source in each micro-batch when processing a backlog.
MAX_BATCH_BYTES = 1 << 30

# Readers of a job's table must finish within this many batches, after which their version may be deleted.
RETAINED_VERSIONS = 500

# Queries inherit their configuration from the shared session, so query startup is serialized.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Handle to a started job: its streaming queries and a function that reads its current output table."""

    queries: list[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> StreamJob:
        """Block until the job stops. If one of its queries fails, stop the others and raise the error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop the job. Restarting it on the same directory resumes from the checkpoint."""
        for query in self.queries:
            query.stop()


def read_event_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream events from the Parquet files in ``inbox``. Input beyond ``batch_bytes`` is deferred to later batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(inbox)
    )


def deduplicate_events(stream: DataFrame, *id_columns: str) -> DataFrame:
    """Deduplicate on ``id_columns``, keeping the first delivery of each event."""
    return stream.dropDuplicates(list(id_columns))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query, with one state partition per core unless the session sets the number of shuffle partitions."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    defaults = _STATE_STORE_CONF | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with _query_start_lock, _session_defaults(spark, defaults):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream: DataFrame,
    job_dir: str,
    handler: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its id. A batch may be replayed after a failure.

    The batch is materialized first. This runs the stateful operators exactly once, even if ``handler`` reads it twice
    or skips it, and enables adaptive query execution for the handler's joins.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(store(batch, "batch", spark), batch_id)

    return start(
        spark,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        f"{job_dir}/checkpoint",
        interval,
    )


def idempotent_upsert(
    table: VersionedTable, batch_id: int, build_updates: Callable[[], DataFrame]
) -> None:
    """Upsert a batch's rows unless the batch is already committed. The batch id is committed with the rows."""
    latest_commit = table.latest()
    if latest_commit is None or latest_commit.notes.get("batch_id", -1) < batch_id:
        table.upsert(build_updates(), batch_id=batch_id)
        table.remove_superseded(RETAINED_VERSIONS)


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are unset in the session. A query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
