"""Per-task top-k search: compute score upper bounds from the signatures, prune, and rescore the remaining candidates.

Each task tracks the current top k documents per query. The k-th score is the pruning *threshold*: a document whose
upper bound is below it cannot be in the global top k.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import changes, offsets_of, concat_ranges, flags_to_offsets
from starcast.llm.search.blocks import IndexBlock, hash_terms
from starcast.llm.search.scoring import Bm25
from starcast.llm.search.signatures import TERM_FREQUENCY_LEVELS

HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)

# Process queries in chunks of about this many terms to limit the size of the term-document matrices.
_TERM_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class TopKScan:
    """Top-``k`` search for a batch of queries, given the corpus statistics ``n_documents`` and ``total_length``.

    ``queries`` has one ``query_id, term, weight`` row per distinct query term. Each query's rows must be contiguous.
    """

    queries: pa.Table
    k: int
    scoring: Bm25
    n_documents: int
    total_length: int

    def hits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` documents per query from the given index blocks."""
        for collector in self.run(batches):
            yield from collector.hits().to_batches()

    def run(self, batches: Iterable[pa.RecordBatch]) -> list["Contest"]:
        """Scan every block for all queries and return one top-k collector per chunk of queries."""
        query_indices = (
            self.queries["query_id"]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        offsets = flags_to_offsets(changes(query_indices))
        chunk_boundaries = flags_to_offsets(changes(offsets[:-1] // _TERM_CHUNK_SIZE))
        chunks = [
            offsets[start : stop + 1] for start, stop in pairwise(chunk_boundaries)
        ]
        collectors = [
            Contest(
                self.queries[chunk[0] : chunk[-1]],
                chunk - chunk[0],
                self.k,
                self.scoring,
            )
            for chunk in chunks
        ]
        for block in (
            IndexBlock(row) for batch in batches for row in batch.to_struct_array()
        ):
            length_factors = self.scoring.length_factors(
                block.lengths, self.n_documents, self.total_length
            )
            codes = block.codes_of(self.queries["term"])
            for collector, chunk in zip(collectors, chunks):
                collector.enter(block, length_factors, codes[chunk[0] : chunk[-1]])
        return collectors


class Contest:
    """Top-k collector for a chunk of queries. ``offsets`` delimits each query's rows in ``terms``."""

    def __init__(self, terms: pa.Table, offsets: np.ndarray, k: int, scoring: Bm25):
        self._query_ids = terms["query_id"].take(offsets[:-1])
        self._offsets = offsets
        self._hashes = hash_terms(terms["term"].combine_chunks())
        self._weights = terms["weight"].to_numpy()
        self._k, self._scoring = k, scoring
        # The query_id column stores query indices here; hits() maps them back to ids.
        self._best = HIT_SCHEMA.empty_table()
        self._floors = np.ones((len(self._query_ids), 1), np.int64)
        self.n_rescored = 0

    def hits(self) -> pa.Table:
        """Return at most ``k`` hits per query as a ``HIT_SCHEMA`` table."""
        return self._best.set_column(
            0, "query_id", self._query_ids.take(self._best["query_id"])
        )

    def enter(
        self, block: IndexBlock, length_factors: np.ndarray, codes: np.ndarray
    ) -> None:
        """Update the top k from a block, rescoring the highest upper bounds first to raise the thresholds early."""
        upper_bounds = self.bounds(block, length_factors)
        is_top_candidate = (
            upper_bounds >= np.sort(upper_bounds)[:, -2 * self._k :][:, :1]
        )
        for candidate_mask in (is_top_candidate, ~is_top_candidate):
            query_indices, doc_indices = np.nonzero(
                candidate_mask & (upper_bounds >= self._floors)
            )
            if len(query_indices):
                scores = self._rescore(
                    block, length_factors, codes, query_indices, doc_indices
                )
                new_hits = pa.table(
                    [query_indices, block.doc_ids.take(doc_indices), scores], HIT_SCHEMA
                )
                self._keep_best(new_hits.filter(scores > 0))
                self.n_rescored += len(query_indices)

    def bounds(self, block: IndexBlock, length_factors: np.ndarray) -> np.ndarray:
        """Return a score upper bound per query and document, using the highest term frequencies the signature allows."""
        max_saturation = self._scoring.saturation(
            np.minimum(TERM_FREQUENCY_LEVELS[:, None] - 1, block.lengths),
            length_factors,
        )
        upper_bounds = np.zeros((len(self._query_ids), len(length_factors)), np.int64)
        for chunk_start in range(0, len(self._hashes), 2 * _TERM_CHUNK_SIZE):
            chunk = slice(chunk_start, chunk_start + 2 * _TERM_CHUNK_SIZE)
            term_bounds = np.take_along_axis(
                max_saturation, block.levels(self._hashes[chunk]), axis=0
            )
            term_bounds *= self._weights[chunk, None]
            for query_index, (start, stop) in enumerate(
                pairwise((self._offsets - chunk_start).clip(0).tolist())
            ):
                upper_bounds[query_index] += term_bounds[start:stop].sum(axis=0)
        return upper_bounds

    def _rescore(
        self,
        block: IndexBlock,
        length_factors: np.ndarray,
        codes: np.ndarray,
        query_indices: np.ndarray,
        doc_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute the exact score for each (query, document) pair."""
        query_lengths = np.diff(self._offsets)[query_indices]
        scores = []
        for start, stop in pairwise(
            flags_to_offsets(changes(np.cumsum(query_lengths) // _TERM_CHUNK_SIZE**2))
        ):
            term_indices = concat_ranges(
                self._offsets[query_indices[start:stop]], query_lengths[start:stop]
            )
            term_doc_indices = np.repeat(
                doc_indices[start:stop], query_lengths[start:stop]
            )
            term_freqs = block.counts(term_doc_indices, codes[term_indices])
            term_scores = self._weights[term_indices] * self._scoring.saturation(
                term_freqs, length_factors[term_doc_indices]
            )
            scores.append(
                np.add.reduceat(term_scores, offsets_of(query_lengths[start:stop])[:-1])
            )
        return np.concatenate(scores)

    def _keep_best(self, new_hits: pa.Table) -> None:
        hits = pa.concat_tables([self._best, new_hits])
        order = pc.sort_indices(
            hits,
            [
                ("query_id", "ascending"),
                ("score", "descending"),
                ("doc_id", "ascending"),
            ],
        )
        hits = hits.take(order)
        query_indices = hits["query_id"].to_numpy()
        ranks = np.arange(1, len(hits) + 1) - np.searchsorted(
            query_indices, query_indices
        )
        self._floors[query_indices[ranks == self._k], 0] = hits["score"].to_numpy()[
            ranks == self._k
        ]
        self._best = hits.filter(ranks <= self._k)
