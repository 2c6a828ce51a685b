"""Exact BM25 document ranking that uses bit-sliced Bloom signatures to prune most candidates before scoring."""

from starcast.llm.search.index import SignatureIndex
from starcast.llm.search.scoring import Bm25

__all__ = ["Bm25", "SignatureIndex"]
