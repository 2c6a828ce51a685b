"""Connected components of large graphs, such as the bipartite user-business rating graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, min_by, struct

from starcast.operators.blocks import by_block
from starcast.operators.matrix import RatingMatrix
from starcast.workspace import store, store_with_metrics

EDGES_PER_BLOCK = 500_000


def connected_components(
    matrix: RatingMatrix, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each user and business with its ``component``, labeled by lowest business id, and the component's size.

    Each user is first merged into the most-rated business they rated, leaving a much smaller business-only graph.
    """
    top_business = F.max(struct("business_n_distinct", "business_code"))[
        "business_code"
    ]
    user_merges = store(
        matrix.cells.groupBy(col("user_code").alias("node")).agg(
            top_business.alias("root")
        ),
        "anchors",
    )
    edges = matrix.cells.selectExpr("user_code AS node", "business_code AS b").join(
        user_merges, "node"
    )
    roots = _compose_merges(
        user_merges,
        find_component_roots(edges.selectExpr("root AS a", "b"), edges_per_block),
    )
    nodes = apply_merges(
        matrix.ids.selectExpr("side", "id", "code AS island"), "island", roots
    )
    components = nodes.groupBy("island").agg(
        expr("min(id) FILTER (WHERE side = 'business') AS component"),
        expr("count_if(side = 'user') AS n_users"),
        expr("count_if(side = 'business') AS n_businesses"),
    )
    return nodes.join(store(components, "islands"), "island").drop("island")


def find_component_roots(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` of the numeric edges (``a``, ``b``) to its component's ``root``. Root nodes may be omitted.

    The graph is contracted until no edges remain: edges are partitioned into blocks, and each node is merged into
    the minimum-rank node reachable within a block. Ranks are random, so the number of iterations grows with the
    logarithm of the graph's size rather than with its longest path.
    """
    merges = []
    while True:
        distinct_edges = (
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, metrics = store_with_metrics(distinct_edges, "edges", n="count(*)")
        if not metrics["n"]:
            break
        n_blocks = -(-metrics["n"] // edges_per_block)
        merges.append(
            store(_merge_within_blocks(edges, n_blocks, seed=len(merges)), "merges")
        )
        if n_blocks == 1:
            break
        edges = apply_merges(apply_merges(edges, "a", merges[-1]), "b", merges[-1])

    roots = merges.pop() if merges else edges.toDF("node", "root")
    for earlier in reversed(merges):
        roots = _compose_merges(earlier, roots)
    return roots


def _compose_merges(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two node-to-root mappings, applying ``earlier`` and then ``later``."""
    return store(
        apply_merges(earlier, "root", later).union(
            later.join(earlier, "node", "left_anti")
        ),
        "roots",
    )


def apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root in ``merges``, leaving unmatched nodes unchanged."""
    joined = df.join(
        merges.selectExpr(f"node AS {column}", "root AS merged_into"), column, "left"
    )
    return joined.withColumn(column, coalesce("merged_into", column)).select(df.columns)


def _merge_within_blocks(edges: DataFrame, n_blocks: int, seed: int) -> DataFrame:
    rank_exprs = [
        f"xxhash64({endpoint}, {seed}) AS {endpoint}_rank" for endpoint in ("a", "b")
    ]
    blocks = by_block(
        edges.selectExpr("*", *rank_exprs, f"pmod(hash(a, b), {n_blocks}) AS block"),
        n_blocks,
    )
    block_roots = blocks.applyInArrow(
        _find_block_roots, "node bigint, root bigint, root_rank bigint"
    )
    return block_roots.groupBy("node").agg(min_by("root", "root_rank").alias("root"))


def _find_block_roots(edges: pa.Table) -> pa.Table:
    """Map each node in one block to the minimum-rank node it is connected to."""
    endpoints = np.concatenate([edges["a"], edges["b"]])
    ranks, first_indices, inverse_indices = np.unique(
        np.concatenate([edges["a_rank"], edges["b_rank"]]),
        return_index=True,
        return_inverse=True,
    )
    a, b = np.split(inverse_indices, 2)
    root = np.arange(len(ranks))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints[first_indices]
    return pa.table({"node": nodes, "root": nodes[root], "root_rank": ranks[root]})
