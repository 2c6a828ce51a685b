"""Cluster near-duplicates in Spark using LSH banding, exact candidate verification and connected components.

Candidate pairs are never materialized. The text with the smallest node id in an LSH bucket is its *pivot*, and all
texts that share a bucket with the same pivot form a *candidate group*. Every pair that shares a bucket falls in some
group, so each group only needs to be searched for a spanning forest. A group too large for one task is *oversized* and
is split into *tiles*. A second pass finds the edges that tiling misses, among the members that exact similarity bounds
cannot prune. If many members remain, they are first regrouped by their rarest shingles (prefix filtering).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from starcast.llm.arrays import offsets_to_segment_ids
from starcast.llm.near_dedup.prefixes import prefix_groups
from starcast.llm.near_dedup.shingles import (
    TOLERANCE,
    Shingles,
    may_exceed_threshold,
    find_spanning_edges,
)
from starcast.llm.near_dedup.signatures import NearDedupSettings, banded
from starcast.llm.staging import (
    broadcast_if_small,
    document_key,
    filter_kept_documents,
    stage,
    stage_lookup,
    stage_with_metrics,
)
from starcast.operators.components import find_component_roots, apply_merges
from starcast.workspace import compute_task_count

# Fixed processing overhead per text, added to its shingle count when estimating load.
_TEXT_LOAD = 200

_CLASS = ["pivot", "root"]
_TILE = ["pivot", "tile"]
_MEMBER = ["node", "root", "text", "load", "is_stray"]


def near_copy_classes(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``key`` for each input row.

    A cluster is a connected component of the similarity graph, and every edge is verified on the full texts. The row
    with the smallest id is kept and provides the ``class_id``. Null ids sort last, and exactly one of any duplicate
    rows is kept. Texts shorter than a shingle match if their words are identical, so null, empty and blank texts form
    one cluster. Other columns are ignored, and empty input returns no rows.
    """
    digest = unhex(sha2(coalesce("text", lit("")), 256))
    hashed_docs = docs.select(
        document_key(), digest.alias("digest"), banded("text", settings).alias("banded")
    )
    hashed_docs = stage(
        hashed_docs.withColumn("row", monotonically_increasing_id()), "signatures"
    )
    texts = hashed_docs.groupBy("digest").agg(
        F.min(struct("key", "row")).alias("first"),
        count("*").alias("n_rows"),
        first("banded").alias("banded"),
    )
    texts = stage(
        texts.selectExpr("digest", "first", "first.row AS node", "n_rows", "banded.*"),
        "distinct-texts",
    )

    nodes = texts.selectExpr("digest", "first", "n_rows", "node AS root")
    clustered = stage(
        apply_merges(nodes, "root", _find_cluster_roots(docs, texts, settings)),
        "classed-texts",
    )
    clusters = clustered.groupBy("root").agg(
        F.min("first").alias("winner"), F.sum("n_rows").alias("class_size")
    )
    assignments = clustered.join(stage(clusters, "classes"), "root").select(
        "digest", "winner", "class_size"
    )
    return hashed_docs.join(stage(assignments, "verdicts"), "digest").selectExpr(
        "key.doc_id",
        "winner.key.doc_id AS class_id",
        "class_size",
        "row = winner.row AS kept",
        "key",
    )


def drop_near_copies(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Drop near-duplicates, keeping one row per ``near_copy_classes`` cluster with all its columns."""
    return filter_kept_documents(docs, near_copy_classes(docs, settings))


def _find_cluster_roots(
    docs: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the connected component roots of the similarity graph over distinct texts."""
    members, n_oversized, n_tasks = _build_candidate_groups(docs, texts, settings)
    # Partition each oversized group twice with different hash seeds, so its tiles connect through shared members.
    tile_ids = array(
        _hash_partition_id("n_tiles", deal=0),
        col("n_tiles") + _hash_partition_id("n_tiles", deal=1),
    )
    tile = explode(when(col("n_tiles") > 1, tile_ids).otherwise(array(lit(0))))
    edges = _find_tile_edges(
        members.withColumns({"tile": tile, "root": col("node")}), settings, n_tasks
    )
    roots = find_component_roots(edges)
    if not n_oversized:
        return roots
    oversized = stage(
        apply_merges(
            members.where("n_tiles > 1").withColumn("root", col("node")), "root", roots
        ),
        "crowded",
    )
    linkable = _filter_linkable_members(oversized, settings, n_tasks)
    missed_edges = _find_tile_edges(
        _stray_tiles(
            _select_members_to_recheck(linkable, settings, n_tasks), linkable, settings
        ),
        settings,
        n_tasks,
    )
    return find_component_roots(roots.toDF("a", "b").union(missed_edges))


def _build_candidate_groups(
    docs: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> tuple[DataFrame, int, int]:
    """Return the group members with their texts, the number of members in oversized groups, and the task count."""
    bucket_entries = texts.selectExpr(
        "node", f"n_shingles + {_TEXT_LOAD} AS load", "explode(buckets) AS bucket"
    )
    pivots = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("n"))
        .where("n > 1")
    )
    members = (
        bucket_entries.join(stage_lookup(pivots.drop("n"), "pivots"), "bucket")
        .drop("bucket")
        .distinct()
    )
    members = stage(members, "members")

    candidate_keys = texts.join(members, "node", "left_semi").select(
        "first.key", "node"
    )
    candidate_texts = docs.select(document_key(), "text").join(
        stage_lookup(candidate_keys, "candidates"), "key"
    )
    candidate_texts = candidate_texts.groupBy("node").agg(first("text").alias("text"))
    members, metrics = stage_with_metrics(
        members.join(_count_tiles(members, "n_tiles", settings), "pivot").join(
            candidate_texts, "node"
        ),
        "circles",
        n_crowded="count_if(n_tiles > 1)",
        load="nvl(sum(load), 0)",
    )
    return (
        members,
        metrics["n_crowded"],
        compute_task_count(
            docs.sparkSession, metrics["load"], 8 * settings.tile_shingles
        ),
    )


def _filter_linkable_members(
    members: DataFrame, settings: NearDedupSettings, n_tasks: int
) -> DataFrame:
    """Keep the members that overlap enough with other clusters in their group to possibly match one of them.

    Groups are often oversized because many texts merely share a passage. This prunes nearly all such texts,
    regardless of how many near-duplicates each has.
    """
    multi_cluster_groups = (
        members.groupBy("pivot")
        .agg(expr("min(root) < max(root) AS is_divided"))
        .where("is_divided")
    )
    multi_cluster_groups, metrics = stage_with_metrics(
        multi_cluster_groups.select("pivot"), "divided-circles"
    )
    if not metrics["n"]:
        return members.where(lit(False))
    tiles = members.join(
        broadcast_if_small(multi_cluster_groups, metrics["n"]), "pivot"
    ).withColumn("tile", _hash_partition_id("n_tiles"))
    fractions = stage(
        _compute_shared_fractions(tiles, settings, n_tasks), "contested-parts"
    )
    max_fractions = stage_lookup(
        fractions.groupBy("pivot").agg(F.max("part").alias("best")), "best-parts"
    )
    linkable = fractions.join(max_fractions, "pivot").where(
        may_exceed_threshold(col("part"), col("best"), settings.threshold - TOLERANCE)
    )
    return stage(members.join(linkable, ["pivot", "node"], "left_semi"), "hopeful")


def _compute_shared_fractions(
    tiles: DataFrame, settings: NearDedupSettings, n_tasks: int
) -> DataFrame:
    """Compute the fraction (``part``) of each member's shingle weight shared with other clusters in its group.

    Each tile emits each distinct shingle once and gets back only the shared ones, so near-duplicates add little cost.
    """

    def list_distinct_shingles(tile: pa.Table, shingles: Shingles) -> pa.Table:
        hashes, first_indices, shingle_ids = np.unique(
            shingles.hashes, return_index=True, return_inverse=True
        )
        roots = tile["root"].to_numpy()[offsets_to_segment_ids(shingles.offsets)]
        is_shared = (
            np.bincount(shingle_ids, roots != roots[first_indices][shingle_ids]) > 0
        )
        tile_keys = tile.select(_TILE).take(np.zeros_like(first_indices))
        return pa.table(
            [*tile_keys.columns, hashes, roots[first_indices], is_shared],
            [*_TILE, "shingle", "root", "mixed"],
        )

    def sum_shared_weights(tile: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        shingles = Shingles.of(tile["text"].combine_chunks(), settings.shingle_words)
        weights = shingles.shares * np.isin(
            shingles.hashes, shared_shingles["shingle"].to_numpy()
        )
        return tile.select(["pivot", "node"]).append_column(
            "part", [np.add.reduceat(weights, shingles.offsets[:-1])]
        )

    schema = "pivot bigint, tile bigint, shingle bigint, root bigint, mixed boolean"
    tile_shingles = _apply_per_tile(
        tiles, list_distinct_shingles, schema, settings, n_tasks
    )
    shared_shingles = tile_shingles.groupBy("pivot", "shingle").agg(
        expr("bool_or(mixed) OR min(root) < max(root) AS is_contested")
    )
    shared_shingles = stage_lookup(
        shared_shingles.where("is_contested").drop("is_contested"), "contested-shingles"
    )
    shared_by_tile = tile_shingles.select(*_TILE, "shingle").join(
        shared_shingles, ["pivot", "shingle"], "left_semi"
    )
    cogrouped = (
        tiles.select(*_TILE, "node", "text")
        .groupBy(_TILE)
        .cogroup(shared_by_tile.groupBy(_TILE))
    )
    return cogrouped.applyInArrow(
        sum_shared_weights, "pivot bigint, node bigint, part double"
    )


def _select_members_to_recheck(
    hopeful: DataFrame, settings: NearDedupSettings, n_tasks: int
) -> DataFrame:
    """Select a small subset of the linkable members (``hopeful``) that includes an endpoint of every missed edge.

    The subset contains members of clusters that fit in a tile, plus members that might connect two larger clusters.
    A few loosely matching variants can keep an entire large cluster linkable, so the large clusters are filtered
    again against each other only.
    """
    cluster_loads = hopeful.groupBy(_CLASS).agg(F.sum("load").alias("load"))
    large_clusters = stage_lookup(
        cluster_loads.where(col("load") > settings.tile_shingles).drop("load"),
        "large-classes",
    )
    large_linkable = _filter_linkable_members(
        hopeful.join(large_clusters, _CLASS, "left_semi"), settings, n_tasks
    )
    largest_per_group = (
        large_linkable.groupBy(_CLASS)
        .count()
        .groupBy("pivot")
        .agg(expr("max(struct(count, root)).root AS root"))
    )
    non_largest_members = large_linkable.join(
        stage_lookup(largest_per_group, "largest-rivals"), _CLASS, "left_anti"
    )
    return hopeful.join(large_clusters, _CLASS, "left_anti").unionByName(
        non_largest_members
    )


def _stray_tiles(
    strays: DataFrame, hopeful: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Assign tiles so that each member to recheck (``strays``) is colocated with all its candidates in ``hopeful``.

    A group's members are replicated once per tile that its ``strays`` fill. Groups with a replication factor above
    one are replaced by their ``prefix_groups`` if that reduces the total number of replicas.
    """
    recheck_flags = strays.select("pivot", "node", lit(True).alias("is_stray"))
    members = stage(
        hopeful.join(recheck_flags, ["pivot", "node"], "left").fillna(
            {"is_stray": False}
        ),
        "strays",
    )
    members, replica_counts = _add_grid_dimensions(
        members.select("pivot", *_MEMBER), settings
    )
    if replica_counts["several_times"]:
        first_aggs = [first(name).alias(name) for name in ("root", "text", "load")]
        texts = (
            members.where("n_rows > 1")
            .groupBy("node")
            .agg(*first_aggs, bool_or("is_stray").alias("is_stray"))
        )
        texts = stage(texts, "alike-texts")
        groups = stage(prefix_groups(texts, settings), "regrouped")
        groups, regrouped_counts = _add_grid_dimensions(
            groups.join(texts, "node"), settings
        )
        if regrouped_counts["in_all"] < replica_counts["several_times"]:
            members = members.where("n_rows = 1").unionByName(groups)
    column_index = _hash_partition_id("n_columns")
    row_indices = sequence(lit(0), col("n_rows") - 1)
    column_tiles = transform(
        row_indices, lambda row_index: row_index * col("n_columns") + column_index
    )
    row_start = _hash_partition_id("n_rows", deal=1) * col("n_columns")
    row_tiles = sequence(row_start, row_start + col("n_columns") - 1)
    return members.withColumn(
        "tile",
        explode(
            when(col("is_stray"), array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )


def _add_grid_dimensions(
    members: DataFrame, settings: NearDedupSettings
) -> tuple[DataFrame, dict]:
    """Add each group's tile grid dimensions, and return the members along with replica counts.

    ``n_rows`` is the number of tiles needed for the members to recheck, and ``n_columns`` the number for all members.
    """

    def tile_count_sql(condition: str) -> str:
        return f"least(ceil(sum(if({condition}, load, 0)) / {settings.tile_shingles}), count_if({condition}))"

    size_aggs = map(
        expr,
        [
            f"{tile_count_sql('is_stray')} AS n_rows",
            f"{tile_count_sql('true')} AS n_columns",
            "count(*) AS size",
        ],
    )
    grids, metrics = stage_with_metrics(
        members.groupBy("pivot").agg(*size_aggs).where("n_rows > 0 AND size > 1"),
        "grids",
        in_all="nvl(sum(n_rows * size), 0)",
        several_times="nvl(sum(if(n_rows > 1, n_rows * size, 0)), 0)",
    )
    return (
        members.join(broadcast_if_small(grids.drop("size"), 3 * metrics["n"]), "pivot"),
        metrics,
    )


def _count_tiles(
    members: DataFrame, name: str, settings: NearDedupSettings
) -> DataFrame:
    n_tiles = least(ceil(F.sum("load") / settings.tile_shingles), count("*"))
    return stage_lookup(
        members.groupBy("pivot").agg(n_tiles.alias(name)), "tile-counts"
    )


def _hash_partition_id(n_parts: str, deal: int = 0) -> Column:
    return pmod(xxhash64("node", lit(deal)), n_parts)


def _find_tile_edges(
    tiles: DataFrame, settings: NearDedupSettings, n_tasks: int
) -> DataFrame:
    """Run ``find_spanning_edges`` on each tile and return the edges as pairs of cluster ``root`` ids."""

    def find_edges(tile: pa.Table, shingles: Shingles) -> pa.Table:
        roots = tile["root"].to_numpy()
        src, dst = (
            np.array(
                list(find_spanning_edges(shingles, roots, settings.threshold)), np.int64
            )
            .reshape(-1, 2)
            .T
        )
        return pa.table({"a": roots[src], "b": roots[dst]})

    return _apply_per_tile(tiles, find_edges, "a bigint, b bigint", settings, n_tasks)


def _apply_per_tile(
    tiles: DataFrame,
    func: Callable[[pa.Table, Shingles], pa.Table],
    schema: str,
    settings: NearDedupSettings,
    n_tasks: int,
) -> DataFrame:
    """Apply ``func`` to the rows and shingles of each tile, distributing each group's tiles across tasks."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return func(
            tile, Shingles.of(tile["text"].combine_chunks(), settings.shingle_words)
        )

    task_id = (
        pmod(F.hash("pivot") + col("tile"), lit(n_tasks)).cast("int").alias("task")
    )
    tiles = tiles.select(
        task_id, "pivot", "tile", "node", "root", "text"
    ).repartitionById(n_tasks, "task")
    return tiles.groupBy("task", "pivot", "tile").applyInArrow(process_tile, schema)
