"""Cluster item vectors into cells, with an upper bound on the scores in each cell.

An item's score is at most its centroid's score plus the query norm times the cell radius. Two techniques keep this
bound tight enough to prune most cells:

- Items are scaled along the principal directions of the queries, and queries get the inverse scaling. This
  preserves scores but makes cells narrow in the directions that affect the scores most.
- The items furthest from their centroids go into an outlier cell of ordinary size, which every query probes. They
  would otherwise dominate the radii, and as extreme vectors they are also the most frequent top results.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from starcast.functions.matrices import slice_batches, to_matrix
from starcast.operators.vector_search.tiles import SCORES_PER_STEP
from starcast.workspace import store_with_metrics

# Approximate number of items sampled per cell to fit the centroids. Centroids affect search speed, not results.
_SAMPLE_PER_CELL = 40
_SPLIT_ROUNDS = 4

# Minimum eigenvalue relative to the largest, which keeps the scaling matrix safe to invert.
_MIN_DIRECTION_WEIGHT = 1e-6


@dataclass(frozen=True)
class CellIndex:
    """Cell centroids and radii in the scaled space, and the ``shrink`` matrix that maps queries into that space.

    ``sizes`` has one more entry than ``centers`` and ``radii``, for the outlier cell.
    """

    shrink: np.ndarray
    centers: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    @property
    def outlier_cell(self) -> int:
        """The index of the outlier cell, which every query probes."""
        return len(self.centers)

    def best_possible(self, queries: np.ndarray, spread: float) -> np.ndarray:
        """Return a queries-by-cells matrix of upper bounds on the item scores.

        ``spread`` scales the radii. Below 1, some items may exceed the bounds. At 0, they equal the centroid scores.
        """
        queries = queries @ self.shrink
        return queries @ self.centers.T + spread * np.outer(
            np.linalg.norm(queries, axis=1), self.radii
        )


def cluster_items(
    items: DataFrame, queries: np.ndarray, cell_ratio: float, seed: int
) -> tuple[DataFrame, CellIndex]:
    """Assign each item (``item``, ``vector``) a ``cell`` tuned to the sample ``queries``, and build the cell index."""
    scaling_matrix = _fit_scaling_matrix(queries)
    dim = queries.shape[1]
    n_cells = max(1, round(math.sqrt(items.count() / cell_ratio)))
    sample = (
        items.orderBy(xxhash64("item", lit(seed)))
        .limit(_SAMPLE_PER_CELL * n_cells)
        .toArrow()
    )
    centroids = _fit_centroids(
        (
            to_matrix(sample["vector"], dim) @ scaling_matrix
            if len(sample)
            else np.zeros((1, dim))
        ),
        n_cells,
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SCORES_PER_STEP // len(centroids)):
            points = to_matrix(batch["vector"], dim) @ scaling_matrix
            nearest = (
                (2 * points @ centroids.T - np.vecdot(centroids, centroids))
                .argmax(axis=1)
                .astype(np.int32)
            )
            distances = np.linalg.norm(points - centroids[nearest], axis=1)
            yield batch.append_column("cell", pa.array(nearest)).append_column(
                "distance", pa.array(distances)
            )

    assigned, metrics = store_with_metrics(
        items.mapInArrow(
            assign_cells, "item string, vector array<double>, cell int, distance double"
        ),
        "cells",
        limit=f"nvl(percentile_approx(distance, {n_cells / (n_cells + 1)}D, {10_000 + 10 * n_cells}), 0)",
    )
    is_outlier = col("distance") > metrics["limit"]
    assigned = assigned.withColumn(
        "cell", when(is_outlier, len(centroids)).otherwise(col("cell"))
    )
    sizes, radii = np.zeros((2, len(centroids) + 1))
    for cell, size, radius in (
        assigned.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    return assigned.drop("distance"), CellIndex(
        np.linalg.inv(scaling_matrix).T, centroids, radii[:-1], sizes
    )


def _fit_scaling_matrix(queries: np.ndarray) -> np.ndarray:
    """Return a matrix that scales each principal direction of the queries by the fourth root of its relative eigenvalue."""
    eigenvalues, eigenvectors = np.linalg.eigh(queries.T @ queries)
    return (
        eigenvectors
        * np.maximum(eigenvalues / (eigenvalues.max() or 1.0), _MIN_DIRECTION_WEIGHT)
        ** 0.25
    )


def _fit_centroids(points: np.ndarray, n_cells: int) -> np.ndarray:
    """Run bisecting k-means: split the highest-inertia cluster until there are ``n_cells`` or none can be split."""
    heap = [(-points.var(axis=0).sum() * len(points), 0, points)]
    while len(heap) < n_cells and heap[0][0] < 0:
        _, cluster_id, cluster = heapq.heappop(heap)
        if len(halves := _bisect_points(cluster)) == 1:
            heapq.heappush(heap, (0, cluster_id, cluster))
            continue
        for cluster_id, half in zip((cluster_id, len(heap) + 1), halves):
            heapq.heappush(
                heap, (-half.var(axis=0).sum() * len(half), cluster_id, half)
            )
    return np.array([cluster.mean(axis=0) for *_, cluster in heap])


def _bisect_points(points: np.ndarray) -> list[np.ndarray]:
    """Split points on their first principal component and refine with 2-means. Identical points are not split."""
    halves, midpoint = [points], points.mean(axis=0)
    direction = np.linalg.eigh(
        (points - midpoint).T @ (points - midpoint)
    ).eigenvectors[:, -1]
    for _ in range(_SPLIT_ROUNDS):
        split_mask = (points - midpoint) @ direction > 0
        if split_mask.all() or not split_mask.any():
            break
        halves = [points[split_mask], points[~split_mask]]
        centroid_a, centroid_b = (half.mean(axis=0) for half in halves)
        midpoint = (centroid_a + centroid_b) / 2
        direction = centroid_a - centroid_b
    return halves
