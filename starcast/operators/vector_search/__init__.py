"""Maximum inner product search: find the top-scoring *item* vectors for each *query* vector.

``cells``
    clusters the items into cells and computes an upper bound on the scores in each cell.
``search``
    probes each query's best cell first, then only the cells that could still improve its top-k results.
``tiles``
    scores queries against the items of their cells in tiles of bounded size. Each tile emits only its top k per query.
"""

from starcast.operators.vector_search.search import (
    APPROXIMATE,
    EXACT,
    best_items,
    nearest_by_cosine,
)
from starcast.operators.vector_search.tiles import SearchSizes

__all__ = ["APPROXIMATE", "EXACT", "SearchSizes", "best_items", "nearest_by_cosine"]
