"""Materialize intermediate tables in the cluster's shared storage.

Jobs write a table here when they read it more than once or need to truncate its lineage. A materialized table
survives executor loss and gives Spark accurate size statistics, so it can broadcast the table when it is small and
otherwise split skewed keys on the other side of the join.

Only directories that this module created in the running application are ever deleted.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, row_number

from starcast.session import enable_shuffle_cleanup
from starcast.sources import files

# Broadcast threshold for tables with fixed-width rows, equivalent to tens of megabytes.
BROADCAST_ROWS = 1_000_000
MAX_TASKS = 200_000

# Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starcast-"))
    return sc.getCheckpointDir()


def new_storage_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/starcast/{name}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create a directory that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    path = new_storage_path(spark, name)
    files.create_temporary_folder(spark, path)
    if (scoped_dirs := _scoped_folders.get()) is not None:
        scoped_dirs.append(path)
    return path


def store(table: DataFrame, name: str, spark: SparkSession | None = None) -> DataFrame:
    """Write a table to a scratch directory and read it back, using ``spark`` if given or else its own session."""
    spark = spark or table.sparkSession
    return _write(table, create_scratch_dir(spark, name), spark)


def store_with_metrics(
    table: DataFrame, name: str, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize a table like ``store`` and compute the given SQL aggregates in the same pass."""
    observation = Observation()
    metrics = [
        F.expr(expr).alias(metric_name) for metric_name, expr in aggregates.items()
    ]
    return store(table.observe(observation, *metrics), name), observation.get


def store_bucketed(
    table: DataFrame, name: str, key: str | list[str], n_buckets: int
) -> DataFrame:
    """Materialize a table bucketed by ``key``, so it needs no shuffle when joined to a co-partitioned table."""
    spark = table.sparkSession
    table_name = f"starcast_{uuid.uuid4().hex}"
    writer = table.write.bucketBy(n_buckets, key).option("compression", "zstd")
    writer.saveAsTable(table_name, "parquet", path=create_scratch_dir(spark, name))
    bucketed_df = spark.table(table_name)
    # Bucketing metadata requires a catalog entry. The table is external, so its files and this plan survive the drop.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def balance_hash_buckets(
    rows: DataFrame, column: str, n_values: int, n_buckets: int
) -> DataFrame:
    """Remap the integers below ``n_values`` in ``column`` to keys that Spark hashes to buckets in round-robin order.

    Hashing the original values would leave a third of the buckets empty and cause collisions in others.
    """
    key_mapping = rows.sparkSession.range(
        2 * n_values + 30 * n_buckets, numPartitions=1
    ).selectExpr("int(id) AS bucket_key")
    bucket = pmod(F.hash("bucket_key"), lit(n_buckets))
    rank_in_bucket = (
        row_number().over(Window.partitionBy(bucket).orderBy("bucket_key")) - 1
    )
    key_mapping = key_mapping.withColumn(
        column, bucket + n_buckets * rank_in_bucket
    ).where(col(column) < n_values)
    joined_df = rows.join(
        prepare_lookup_table(key_mapping, "bucket-keys", n_values), column, "left"
    )
    return joined_df.withColumn(
        column, coalesce("bucket_key", -1 - col(column))
    ).select(rows.columns)


def prepare_lookup_table(table: DataFrame, name: str, max_rows: int) -> DataFrame:
    """Broadcast or materialize a table of at most ``max_rows`` fixed-width rows for a join on skewed keys."""
    return broadcast(table) if max_rows <= BROADCAST_ROWS else store(table, name)


def compute_partition_count(total_size: float, target_size: int, cores: int) -> int:
    """Return the partition count for about ``target_size`` units each, or down to 1/16 of that to use all ``cores``."""
    return max(
        1,
        math.ceil(total_size / target_size),
        min(cores, math.ceil(16 * total_size / target_size)),
    )


def compute_task_count(spark: SparkSession, total_size: float, target_size: int) -> int:
    """Return ``compute_partition_count`` for the session's default parallelism, capped at ``MAX_TASKS``."""
    return min(
        MAX_TASKS,
        compute_partition_count(
            total_size, target_size, spark.sparkContext.defaultParallelism
        ),
    )


def concurrently(spark: SparkSession, *steps: Callable, max_workers: int = 3) -> list:
    """Run independent steps concurrently, so short stages can use idle cores, and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable]:
    """Delete the tables materialized inside the block on exit. Results must be written out before then.

    Yields a function that runs a call in the parent scope: ``run_in_parent(store, table, name)`` outlives the block.
    """
    scoped_dirs: list[str] = []
    run_in_parent = copy_context().run
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield run_in_parent
    finally:
        _scoped_folders.reset(token)
        for path in scoped_dirs:
            files.remove_temporary_folder(spark, path)


def in_this_scope() -> Callable:
    """Return a function that runs later calls in the current scope, so the tables they store share its lifetime."""
    context = copy_context()
    return lambda *args: context.copy().run(*args)


def store_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it stored."""
    with scratch_scope(spark) as run_in_parent:
        return run_in_parent(store, build(), name)


class IterationCheckpoint:
    """Checkpoint for an iterative algorithm that retains only the latest state."""

    def __init__(self, name: str):
        self._name = name
        self._folder: str | None = None

    def advance(self, table: DataFrame) -> DataFrame:
        """Materialize the next state, which may depend on the previous one, then delete the previous checkpoint."""
        previous_dir, self._folder = self._folder, create_scratch_dir(
            table.sparkSession, self._name
        )
        checkpointed_df = _write(table, self._folder, table.sparkSession)
        if previous_dir:
            files.remove_temporary_folder(table.sparkSession, previous_dir)
        return checkpointed_df


def _write(table: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    enable_shuffle_cleanup(table.sparkSession)
    table.write.mode("append").parquet(path)
    return spark.read.schema(table.schema).parquet(path)
