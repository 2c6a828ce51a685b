"""Partition ids into load-balanced blocks, co-locating ids that need the same data.

Processing an id usually requires data about its *keys*, the ids on the other side of its ratings: a user needs the
vectors, or the other raters, of the businesses they rated. That data is replicated once to each block that needs it.
People mostly rate local businesses, so users who share one popular business share many others, and co-locating them
avoids most of the shuffle. The more blocks there are, the greater the benefit of also co-locating whole ``areas``.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, pmod, when, xxhash64

from starcast.workspace import (
    MAX_TASKS,
    prepare_lookup_table,
    compute_partition_count,
    store,
    store_with_metrics,
)

# Target number of ids per ``queue``, which bounds the window partitions used to compute cumulative load.
_IDS_PER_QUEUE = 100_000

# Keys with more ids than this are salted to spread their ids across several queues.
_IDS_PER_HOME = 1_000

# Areas with more ids than this are salted in the same way.
_IDS_PER_AREA = 50_000


@dataclass(frozen=True)
class BlockAssignment:
    """Materialized ``rows`` with their ``block``, which is null for *heavy* ids that exceed a block's capacity.

    ``n_blocks`` is the number of blocks the load would fill. Blocks may be partially filled, and block numbers are
    non-contiguous, up to ``last_block``.
    """

    rows: DataFrame
    n_blocks: int
    last_block: int
    n_light_rows: int
    n_heavy_rows: int
    heavy_load: float


def assign_blocks(
    rows: DataFrame,
    n_ids: int,
    block_load: int,
    max_load: int,
    cores: int,
    areas: Callable[[], DataFrame] | None = None,
    load_for_areas: int = 0,
    block_rows: int | None = None,
) -> BlockAssignment:
    """Assign rows to load-balanced blocks, keeping all rows of an id in the same block.

    Args:
        rows: Rows with a numeric ``id``, a ``key``, the ``key_size`` (number of ids with that key), the ``load`` the
            row adds to its block, and the ``saving`` from co-locating it with other rows of the same key.
        n_ids: Upper bound on the number of ids.
        block_load: Target load per block.
        max_load: Load above which an id is considered heavy.
        cores: Number of cores to keep busy. Blocks are made smaller if needed.
        areas: Callable returning the ``area`` of each ``id`` that has one.
        load_for_areas: Minimum total load across all blocks at which ``areas`` is worth calling.
        block_rows: Approximate maximum number of rows per block, regardless of their load.
    """
    n_queues = max(1, math.ceil(n_ids / _IDS_PER_QUEUE))
    effective_load = (
        f"greatest(load, {block_load // block_rows})" if block_rows else "load"
    )
    light_load = when(col("load") <= max_load, col("room"))
    cumulative_load = F.sum(light_load).over(
        Window.partitionBy("queue").orderBy("area", "home", "id")
    )
    ids = rows.groupBy("id").agg(
        F.sum("load").alias("load"),
        expr(f"sum({effective_load}) AS room"),
        _preferred_block_key().alias("home"),
    )
    if areas:
        ids, light_metrics = store_with_metrics(
            ids,
            "id-loads",
            load=f"nvl(sum(if(load <= {max_load}, double(load), 0)), 0)",
        )
    use_areas = areas and light_metrics["load"] >= load_for_areas
    ids = (
        _with_areas(ids, areas(), n_ids)
        if use_areas
        else ids.withColumn("area", col("home"))
    )
    partitioned_ids = ids.withColumn("queue", pmod(F.hash("area"), lit(n_queues)))
    offsets = partitioned_ids.select(
        "id", "queue", (cumulative_load - light_load).alias("load_before")
    )
    assigned, metrics = store_with_metrics(
        rows.drop("key_size", "saving").join(
            prepare_lookup_table(offsets, "places", n_ids), "id"
        ),
        "blocks",
        longest_queue="nvl(max(load_before), 0)",
        n_light_rows="count(load_before)",
        n_heavy_rows="count(*) - count(load_before)",
        light_load=f"nvl(sum(if(load_before IS NULL, 0, double({effective_load}))), 0)",
        heavy_load="nvl(sum(if(load_before IS NULL, double(load), 0)), 0)",
    )
    total_load = metrics.pop("light_load")
    n_blocks = compute_partition_count(total_load, block_load, cores)
    load_per_block = max(1, math.ceil(total_load / n_blocks))
    assigned = assigned.withColumn(
        "block", expr(f"int(queue + {n_queues} * (load_before div {load_per_block}))")
    )
    last_block = n_queues * (metrics.pop("longest_queue") // load_per_block + 1) - 1
    return BlockAssignment(
        assigned.drop("queue", "load", "load_before"), n_blocks, last_block, **metrics
    )


def by_block(rows: DataFrame, n_blocks: int) -> GroupedData:
    """Group rows by ``block``, one block per task. Hash partitioning would spread blocks unevenly across tasks."""
    # Re-alias the columns so Spark can cogroup two DataFrames with shared lineage.
    return (
        rows.toDF(*rows.columns)
        .repartitionById(min(n_blocks, MAX_TASKS), "block")
        .groupBy("block")
    )


def _with_areas(ids: DataFrame, areas: DataFrame, n_ids: int) -> DataFrame:
    """Add each id's ``area``. Large areas are salted by ``home``, and ids without an area fall back to ``home``."""
    areas = store(areas, "areas")
    large_areas = areas.groupBy("area").count().where(f"count > {_IDS_PER_AREA}")
    areas = areas.join(
        prepare_lookup_table(large_areas, "large-areas", n_ids // _IDS_PER_AREA),
        "area",
        "left",
    )
    salt = expr(
        f"if(area IS NULL, xxhash64(home), pmod(xxhash64(home), ceil(count / {_IDS_PER_AREA})))"
    )
    return ids.join(areas, "id", "left").select(
        *ids.columns, xxhash64("area", salt).alias("area")
    )


def _preferred_block_key() -> Column:
    """Return an aggregate expression whose numeric value identifies the key with the highest ``saving``.

    The fractional part is a hash of the salted key. This breaks ties deterministically, so a retried task computes
    the same ``home``.
    """
    salt = pmod(xxhash64("id"), ceil(col("key_size") / _IDS_PER_HOME))
    return F.max(col("saving") + xxhash64("key", salt) / 2.0**64)
