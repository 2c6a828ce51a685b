"""Exact and approximate top-k search.

The first pass probes each query's best cell and the outlier cell. The k-th best score found becomes the query's score
threshold (``floor``). The second pass probes only cells whose upper bound reaches that threshold, so no result is
missed. Approximate search tightens the bounds as far as the target recall allows, calibrated on an exact search of a
query sample.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, expr, sqrt, xxhash64

from starcast.functions.matrices import slice_batches, to_matrix
from starcast.functions.vectors import dot
from starcast.operators.ranking import top_k_per_group
from starcast.operators.vector_search.cells import CellIndex, cluster_items
from starcast.operators.vector_search.tiles import (
    SCORES_PER_STEP,
    TIE_MARGIN,
    ItemCatalog,
    SearchSizes,
)
from starcast.workspace import store

# Target recall: the fraction of the true top-k results that a search aims to find.
EXACT = 1.0
APPROXIMATE = 0.97

# Number of queries sampled to fit the cells and, via exact search, to calibrate the spread of an approximate search.
_TYPICAL_QUERIES = 500
_SPREADS = np.linspace(0, 1, 21)


def best_items(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    dim: int,
    k: int,
    recall: float = EXACT,
    sizes: SearchSizes = SearchSizes(),
    seed: int = 42,
) -> DataFrame:
    """Return each query's top ``k`` items as ``query``, ``item``, ``score`` and ``rank``. Ties go to the lower item id.

    Args:
        queries: rows of ``id`` and a ``features`` array of length ``dim``.
        items: same schema as ``queries``.
        excluded: ``query`` and ``item`` pairs to exclude from the results.
        recall: the target recall. Lowering it does not shorten the result lists or make the scores approximate.
    """
    queries = queries.selectExpr("id AS query", "features", "double('-inf') AS floor")
    items = items.selectExpr("id AS item", "features AS vector")
    items, cell_index = cluster_items(
        items,
        to_matrix(_sample_queries(queries).toArrow()["features"], dim),
        sizes.cell_ratio,
        seed,
    )
    catalog = ItemCatalog(
        items,
        cell_index.sizes,
        store(excluded.join(items.drop("vector"), "item"), "excluded"),
        dim,
        sizes,
    )
    return _CellSearch(catalog, cell_index, k).run(queries, recall)


def nearest_by_cosine(
    vectors: DataFrame,
    dim: int,
    k: int,
    recall: float = EXACT,
    sizes: SearchSizes = SearchSizes(),
) -> DataFrame:
    """Return each nonzero vector's ``k`` nearest neighbours as ``id``, ``rank``, ``neighbor_id`` and ``cosine``."""
    unit_vectors = (
        vectors.withColumn(
            "largest", expr("greatest(array_max(features), -array_min(features))")
        )
        .where("largest > 0")
        .withColumn("features", expr("transform(features, x -> x / largest)"))
        .withColumn("length", sqrt(dot("features", "features", dim)))
        .selectExpr(
            "id",
            "transform(features, x -> x / length) AS features",
            "largest",
            "length",
        )
    )
    # Keep both divisors as columns, or Spark would inline them and recompute them for every array element.
    unit_vectors = store(unit_vectors, "unit-vectors")
    self_pairs = unit_vectors.selectExpr("id AS query", "id AS item")
    nearest = best_items(unit_vectors, unit_vectors, self_pairs, dim, k, recall, sizes)
    return nearest.selectExpr(
        "query AS id", "rank", "item AS neighbor_id", "score AS cosine"
    )


@dataclass(frozen=True)
class _CellSearch:
    """Two-pass top-k search over clustered items."""

    catalog: ItemCatalog
    cells: CellIndex
    k: int

    def run(self, queries: DataFrame, recall: float) -> DataFrame:
        """Find each query's score threshold in the first pass, then complete its top k in the second."""
        cell_index = self.cells

        def select_best_cell(vectors: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
            return np.arange(len(cell_index.centers)) == cell_index.best_possible(
                vectors, spread=0
            ).argmax(axis=1, keepdims=True)

        queries = self._choose_cells(queries, select_best_cell)
        queries = queries.withColumn(
            "cells", array_append("cells", cell_index.outlier_cell)
        )
        first = store(
            _best(self.catalog.score(queries, self.k), self.k), "first-matches"
        )
        queries = queries.join(
            first.where(f"rank = {self.k}"), "query", "left"
        ).selectExpr(
            "query", "features", f"nvl(score - {TIE_MARGIN}, floor) AS floor", "cells"
        )
        return self._complete(
            queries,
            first,
            1.0 if recall >= EXACT else self._least_spread(queries, first, recall),
        )

    def _complete(
        self, queries: DataFrame, first: DataFrame, spread: float
    ) -> DataFrame:
        """Probe the remaining cells that could reach each query's threshold, and merge with the ``first`` pass results."""
        cell_index = self.cells

        def select_candidate_cells(
            vectors: np.ndarray, batch: pa.RecordBatch
        ) -> np.ndarray:
            is_unprobed = (
                np.arange(len(cell_index.centers))
                != to_matrix(batch["cells"], 2)[:, :1]
            )
            return is_unprobed & (
                cell_index.best_possible(vectors, spread)
                >= np.asarray(batch["floor"])[:, None]
            )

        second_pass = self.catalog.score(
            self._choose_cells(queries, select_candidate_cells), self.k
        )
        return _best(first.drop("rank").union(second_pass), self.k)

    def _least_spread(
        self, queries: DataFrame, first: DataFrame, recall: float
    ) -> float:
        """Return the smallest spread that meets ``recall``, measured against an exact search of a query sample."""
        sample = store(_sample_queries(queries), "calibration")
        exact_results = (
            self._complete(sample, first.join(sample, "query", "left_semi"), spread=1.0)
            .join(sample, "query")
            .join(self.catalog.items, "item")
            .selectExpr(
                "features",
                "floor",
                "cell",
                "NOT array_contains(cells, cell) AS found_later",
            )
            .toArrow()
        )
        second_pass = exact_results.filter(exact_results["found_later"])
        vectors, query_indices = np.unique(
            to_matrix(second_pass["features"], self.catalog.dim),
            axis=0,
            return_inverse=True,
        )
        for spread in _SPREADS:
            is_missed = (
                self.cells.best_possible(vectors, spread)[
                    query_indices, second_pass["cell"]
                ]
                < second_pass["floor"]
            )
            if is_missed.sum() <= (1 - recall) * len(exact_results):
                break
        return float(spread)

    def _choose_cells(
        self,
        queries: DataFrame,
        choose: Callable[[np.ndarray, pa.RecordBatch], np.ndarray],
    ) -> DataFrame:
        """Set each query's ``cells`` from the queries-by-cells boolean mask returned by ``choose``."""
        dim = self.catalog.dim
        batch_size = SCORES_PER_STEP // len(self.cells.centers)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, batch_size):
                cell_mask = choose(to_matrix(batch["features"], dim), batch)
                offsets = np.append(0, cell_mask.sum(axis=1).cumsum()).astype(np.int32)
                cell_lists = pa.ListArray.from_arrays(
                    offsets, cell_mask.nonzero()[1].astype(np.int32)
                )
                yield batch.select(["query", "features", "floor"]).append_column(
                    "cells", cell_lists
                )

        schema = "query string, features array<double>, floor double, cells array<int>"
        return store(
            queries.mapInArrow(assign_cells, schema).where("size(cells) > 0"),
            "chosen-cells",
        )


def _sample_queries(queries: DataFrame) -> DataFrame:
    return queries.orderBy(xxhash64("query")).limit(_TYPICAL_QUERIES)


def _best(found: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(found, ["query"], "score", "item", k)
