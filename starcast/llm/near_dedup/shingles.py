"""Weighted word shingles and their exact probability Jaccard similarity (Moulton and Jiang, ICDM 2018)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import changes, offsets_of, concat_ranges, flags_to_offsets
from starcast.llm.texts import TextBuffer, hash_windows, slices

_HASH_BITS = 51

# Floating-point tolerance, so that a similarity equal to the threshold always matches.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, as ``hashes`` and weights (``shares``) that sum to 1 per text."""

    hashes: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Shingles:
        """Build shingles from all windows of ``shingle_size`` words. A shorter or empty text yields one shingle."""
        hashes, weights, n_distinct = map(
            np.concatenate,
            zip(*(_count_shingles(batch, shingle_size) for batch in slices(texts))),
        )
        return cls(hashes, weights, offsets_of(n_distinct))

    def __len__(self) -> int:
        return len(self.offsets) - 1


def _count_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = TextBuffer.of(texts).words()
    n_words = np.diff(words.offsets)
    starts = offsets_of(np.maximum(n_words, shingle_size))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words.hashes
    n_shingles = np.diff(starts) - shingle_size + 1
    hashes = hash_windows(padded, shingle_size)[
        concat_ranges(starts[:-1], n_shingles)
    ] >> (64 - _HASH_BITS)
    packed_keys = np.sort(
        np.repeat(np.arange(len(texts)), n_shingles) << _HASH_BITS
        | hashes.view(np.int64)
    )
    run_offsets = flags_to_offsets(changes(packed_keys))
    text_ids = packed_keys[run_offsets[:-1]] >> _HASH_BITS
    hashes = packed_keys[run_offsets[:-1]] & ((1 << _HASH_BITS) - 1)
    return hashes, np.diff(run_offsets) / n_shingles[text_ids], np.bincount(text_ids)


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the probability Jaccard similarity of two texts from the weights of their common shingles.

    It is the sum over common ``i`` of ``1 / sum over all j of max(x[j] / x[i], y[j] / y[i])``. After sorting by
    ``x / y``, the second term is the larger before ``i`` and the first after it, so cumulative sums are sufficient.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def may_exceed_threshold(a, b, threshold: float):
    """Check whether two texts can exceed ``threshold`` if their shared weight fractions are at most ``a`` and ``b``.

    Uses the similarity upper bound ``ab / (a + b - ab)``. The fractions may be arrays or Spark columns.
    """
    return a * b * (1 + threshold) > threshold * (a + b)


def find_spanning_edges(
    shingles: Shingles, cluster_ids: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the graph of text pairs with similarity at or above ``threshold``.

    Texts with equal ``cluster_ids`` are treated as already connected. The traversal compares each text only with
    unvisited texts, so a large cluster of near-duplicates takes a few passes instead of an all-pairs comparison.
    """
    threshold -= TOLERANCE
    _, shingle_ids, doc_freqs = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    starts, sizes = shingles.offsets[:-1], np.diff(shingles.offsets)
    shared_fractions = np.add.reduceat(
        shingles.shares * (doc_freqs[shingle_ids] > 1), starts
    )
    unvisited, frontier, dense_weights = (
        np.flatnonzero(shared_fractions >= threshold),
        [],
        np.zeros(len(doc_freqs)),
    )
    candidates = None

    def visit_cluster(text_id: int) -> None:
        nonlocal unvisited
        in_cluster = cluster_ids[unvisited] == cluster_ids[text_id]
        frontier.extend(unvisited[in_cluster])
        unvisited = unvisited[~in_cluster]

    while len(unvisited):
        if not frontier:
            visit_cluster(unvisited[0])
            continue
        if candidates is not unvisited:
            candidates, entry_indices = unvisited, concat_ranges(
                starts[unvisited], sizes[unvisited]
            )
            candidate_shingle_ids, y, offsets = (
                shingle_ids[entry_indices],
                shingles.shares[entry_indices],
                offsets_of(sizes[unvisited]),
            )
        text_id = frontier.pop()
        text_slice = slice(starts[text_id], starts[text_id] + sizes[text_id])
        dense_weights[shingle_ids[text_slice]] = shingles.shares[text_slice]
        x = dense_weights[candidate_shingle_ids]
        dense_weights[shingle_ids[text_slice]] = 0
        x_overlap, y_overlap = np.add.reduceat(x, offsets[:-1]), np.add.reduceat(
            y * (x > 0), offsets[:-1]
        )
        for i in np.flatnonzero(may_exceed_threshold(x_overlap, y_overlap, threshold)):
            common = offsets[i] + np.flatnonzero(x[offsets[i] : offsets[i + 1]])
            if probability_jaccard(x[common], y[common]) >= threshold:
                visit_cluster(candidates[i])
                yield text_id, candidates[i]
