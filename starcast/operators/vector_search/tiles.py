"""Score queries against the items of their cells.

Cells probed by many of the same queries are coalesced into a *cell group* (the ``shelf`` column), so each query is
shuffled once per group rather than per cell. Each group is split into item *shards* and query *chunks*. A *tile* pairs
one shard with one chunk, so its size is bounded however large or frequently probed its cells are.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    expr,
    transform,
)

from starcast.functions.matrices import find_indices, to_matrix
from starcast.operators.blocks import by_block
from starcast.operators.ranking import SCORE_SCALE, top_k_per_sorted_group
from starcast.workspace import compute_task_count

# Scores within this margin of each other may tie after rounding, so they must not be pruned.
TIE_MARGIN = 2 / SCORE_SCALE

# Number of scores that a task holds in memory at once.
SCORES_PER_STEP = 1_000_000

_OWN_SHARD = "pmod(xxhash64(item), n_shards)"
_EVERY_SHARD = "explode(sequence(0, n_shards - 1))"
_OWN_CHUNK = "pmod(xxhash64(query), n_chunks)"
_EVERY_CHUNK = "explode(sequence(0, n_chunks - 1))"

# Query indices and item indices within a tile, and their scores.
_SearchResult = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchSizes:
    """Partitioning settings for a search. They do not affect the result of an exact search.

    Attributes:
        cell_ratio: the approximate ratio of items per cell to the number of cells. Both the cell size and the cell
            index, which every task holds, therefore grow with the square root of the number of items.
        shard: items per tile.
        chunk: queries per tile.
    """

    cell_ratio: float = 16.0
    shard: int = 100_000
    chunk: int = 100_000


@dataclass(frozen=True)
class ItemCatalog:
    """The items to search.

    Attributes:
        items: rows of ``item``, ``vector`` and ``cell``.
        cell_sizes: the number of items in each cell.
        excluded: rows of ``query``, ``item`` and ``cell`` to exclude from the results. May contain duplicates.
    """

    items: DataFrame
    cell_sizes: np.ndarray
    excluded: DataFrame
    dim: int
    sizes: SearchSizes

    def score(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` items scoring at least its ``floor``, for every tile of its ``cells``."""
        (grid, n_tasks), dim = self._grid(queries), self.dim
        cell_groups = array_distinct(
            transform("cells", lambda cell: grid["shelf"][cell])
        )
        cells_in_group = F.filter(
            "cells", lambda cell: grid["shelf"][cell] == col("cell")
        )
        probes = queries.select(
            "query", "features", "floor", "cells", explode(cell_groups).alias("cell")
        )
        probes = probes.withColumn("cells", cells_in_group)
        grid_columns = {name: values[col("cell")] for name, values in grid.items()}
        is_probed = grid_columns["n_chunks"] > 0

        def assign_tiles(df: DataFrame, shard_expr: str, chunk_expr: str) -> DataFrame:
            probed_df = df.where(is_probed).withColumns(grid_columns)
            tiled_df = probed_df.selectExpr(
                "*", f"{shard_expr} AS shard", f"{chunk_expr} AS chunk"
            )
            return tiled_df.selectExpr(
                *df.columns, "int(first_tile + shard * n_chunks + chunk) AS block"
            )

        def score_tile(query_rows: pa.Table, items: pa.Table) -> pa.Table:
            return _top_k_in_tile(query_rows, items, dim, k)

        # Filter early: most excluded pairs are in cells that their query does not probe, and often no query does.
        excluded = (
            self.excluded.where(is_probed)
            .join(queries, "query")
            .where("array_contains(cells, cell)")
        )
        excluded = assign_tiles(
            excluded.select(self.excluded.columns).distinct(), _OWN_SHARD, _OWN_CHUNK
        )
        query_rows = assign_tiles(probes, _EVERY_SHARD, _OWN_CHUNK).unionByName(
            excluded, allowMissingColumns=True
        )
        tiles = by_block(query_rows, n_tasks).cogroup(
            by_block(assign_tiles(self.items, _OWN_SHARD, _EVERY_CHUNK), n_tasks)
        )
        return tiles.applyInArrow(score_tile, "query string, item string, score double")

    def _grid(self, queries: DataFrame) -> tuple[dict[str, Column], int]:
        """Return per-cell arrays of ``shelf``, ``n_shards``, ``n_chunks`` and ``first_tile``, and the task count."""
        # The extra last entry holds the total number of queries.
        probe_counts = np.zeros(len(self.cell_sizes) + 1)
        for cell, count in (
            queries.select(explode(array_append("cells", -1)))
            .groupBy("col")
            .count()
            .collect()
        ):
            probe_counts[cell] = count
        probe_counts, total_queries = probe_counts[:-1], probe_counts[-1]
        cell_groups = _coalesce_cells(
            self.cell_sizes, probe_counts, total_queries, self.sizes
        )
        n_items, n_probes = (
            np.bincount(cell_groups, values)
            for values in (self.cell_sizes, probe_counts)
        )
        n_queries = np.minimum(n_probes, total_queries)
        n_shards = np.ceil(n_items / self.sizes.shard).clip(1).astype(int)
        n_query_rows = int(n_queries @ n_shards)
        n_tasks = compute_task_count(
            queries.sparkSession, n_query_rows, self.sizes.chunk
        )
        n_chunks = np.ceil(
            n_queries / min(self.sizes.chunk, n_query_rows // n_tasks + 1)
        ).astype(int)
        grid = {
            "n_shards": n_shards,
            "n_chunks": n_chunks,
            "first_tile": np.cumsum(n_shards * n_chunks) - n_shards * n_chunks,
        }
        grid = {name: values[cell_groups] for name, values in grid.items()} | {
            "shelf": cell_groups
        }
        return {
            name: expr(f"array({', '.join(map(str, values))})")
            for name, values in grid.items()
        }, n_tasks


def _coalesce_cells(
    n_items: np.ndarray, probe_counts: np.ndarray, n_queries: float, sizes: SearchSizes
) -> np.ndarray:
    """Map each cell to a group, identified by its first cell. Cells are merged greedily to reduce shuffled rows."""

    def estimate_shuffle_rows(query_count: float, item_count: float) -> float:
        return query_count + item_count * math.ceil(query_count / sizes.chunk)

    cell_groups = np.arange(len(n_items))
    group_id = 0
    group_queries = 0
    group_items = math.inf
    for cell in np.argsort(-probe_counts, stable=True)[
        : np.count_nonzero(probe_counts)
    ]:
        cell_counts = probe_counts[cell], n_items[cell]
        merged_counts = (
            group_queries + probe_counts[cell] * (1 - group_queries / n_queries),
            group_items + n_items[cell],
        )
        if merged_counts[1] <= sizes.shard and estimate_shuffle_rows(
            *merged_counts
        ) <= estimate_shuffle_rows(group_queries, group_items) + estimate_shuffle_rows(
            *cell_counts
        ):
            cell_groups[cell], (group_queries, group_items) = group_id, merged_counts
        else:
            group_id, (group_queries, group_items) = cell, cell_counts
    return cell_groups


def _top_k_in_tile(query_rows: pa.Table, items: pa.Table, dim: int, k: int) -> pa.Table:
    """Score one tile. ``query_rows`` has one row per query (null ``item``) and one per excluded query-item pair."""
    schema = pa.schema(
        {"query": pa.string(), "item": pa.string(), "score": pa.float64()}
    )
    if not len(query_rows) or not len(items):
        return schema.empty_table()
    items = items.sort_by("item")
    queries = query_rows.filter(pc.field("item").is_null())
    excluded = query_rows.filter(pc.field("item").is_valid())
    candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    n_unmerged = 0
    for batch_top_k in _top_k_per_cell(queries, items, excluded, dim, k):
        candidates.append(batch_top_k)
        if (n_unmerged := n_unmerged + len(batch_top_k[0])) > k * len(queries):
            candidates = [_merge_top_k(candidates, k)]
            n_unmerged = 0
    rows, columns, scores = _merge_top_k(candidates, k)
    return pa.table(
        [queries["query"].take(rows), items["item"].take(columns), scores],
        schema=schema,
    )


def _top_k_per_cell(
    queries: pa.Table, items: pa.Table, excluded: pa.Table, dim: int, k: int
) -> Iterator[_SearchResult]:
    """Yield each cell's top ``k`` items for the queries that probe it, one batch of queries at a time."""
    query_vectors = to_matrix(queries["features"], dim)
    item_vectors = to_matrix(items["vector"], dim)
    thresholds = np.asarray(queries["floor"])
    item_cells = np.asarray(items["cell"])
    probes = queries["cells"].combine_chunks()
    probe_queries = np.asarray(pc.list_parent_indices(probes))
    probe_cells = np.asarray(pc.list_flatten(probes))
    excluded_indices = np.array(
        [
            find_indices(excluded["query"], queries["query"]),
            find_indices(excluded["item"], items["item"]),
        ],
        int,
    )
    for cell in np.intersect1d(item_cells, probe_cells):
        rows = probe_queries[probe_cells == cell]
        columns = np.flatnonzero(item_cells == cell)
        excluded_rows, excluded_columns = excluded_indices[
            :, item_cells[excluded_indices[1]] == cell
        ]
        mask_indices = np.sort(
            np.searchsorted(rows, excluded_rows) * len(columns)
            + np.searchsorted(columns, excluded_columns)
        )
        cell_vectors = item_vectors[columns].T
        batch_size = max(1, SCORES_PER_STEP // len(columns))
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            offset = start * len(columns)
            scores = query_vectors[batch_rows] @ cell_vectors
            mask_start, mask_end = np.searchsorted(
                mask_indices, [offset, offset + scores.size]
            )
            scores.flat[mask_indices[mask_start:mask_end] - offset] = -np.inf
            top_indices = _top_k_positions(scores, k, thresholds[batch_rows])
            yield batch_rows[top_indices[0]], columns[top_indices[1]], scores[
                top_indices
            ]


def _merge_top_k(found: list[_SearchResult], k: int) -> _SearchResult:
    """Merge partial results into each query's top ``k``, breaking ties by lowest item index."""
    rows, columns, scores = map(np.concatenate, zip(*found))
    order = np.lexsort((columns, rows))
    top_indices = order[top_k_per_sorted_group(rows[order], scores[order], k)[0]]
    return rows[top_indices], columns[top_indices], scores[top_indices]


def _top_k_positions(
    scores: np.ndarray, k: int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` finite scores that reach its threshold. Ties go to the first column."""
    # The k-th largest of the column groups' maxima is a lower bound on the k-th best score, and far cheaper to compute.
    maxima = np.maximum.reduceat(
        scores,
        np.arange(0, scores.shape[1], max(1, scores.shape[1] // (4 * k))),
        axis=1,
    )
    thresholds = np.maximum(
        thresholds, np.sort(maxima, axis=1)[:, -k:][:, 0] - TIE_MARGIN
    ).clip(np.finfo(float).min)
    rows, columns = np.divmod(
        np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
    )
    top_indices, _ = top_k_per_sorted_group(rows, scores[rows, columns], k)
    return rows[top_indices], columns[top_indices]
