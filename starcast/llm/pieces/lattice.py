"""Best-path and n-best search over the lattice of all segmentations of a string into pieces.

The search follows Soong and Huang (ICASSP 1991) and Nagata (COLING 1994). A forward Viterbi pass computes the best
score up to each position. A* then extends paths backwards from the end, using those scores as its heuristic. The
heuristic is exact, so complete paths are produced best first and no dead end is explored.

An edge's score is the log-probability of its piece. For a BPE model, edges that match the pieces produced by the merges
score 0, so the best path is the model's own tokenization and the others are ranked by the likelihood of the pieces
they substitute.

Ties between paths are broken by the longer last piece, then the longer second-to-last piece, and so on.
"""

import heapq
from collections.abc import Iterator
from itertools import count, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from starcast.llm.arrays import (
    changes,
    offsets_of,
    offsets_to_segment_ids,
    concat_ranges,
    flags_to_offsets,
    stable_argsort,
)
from starcast.llm.pieces.merges import MergeTable
from starcast.llm.pieces.vocabulary import Vocabulary
from starcast.llm.texts import SEPARATOR, TextBuffer

UNREACHABLE_SCORE = -(1 << 60)

Path = tuple[int, list[int]]

# UTF-8 character length indexed by leading byte, or 0 for bytes that cannot start a character.
_UTF8_CHAR_LENGTHS = np.repeat([1, 0, 2, 3, 4, 0], [128, 64, 32, 16, 8, 8])


class Lattice:
    """Finds the best segmentations of valid UTF-8 strings for a given vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merges = (
            MergeTable(vocabulary.merge_ranks) if vocabulary.merge_ranks else None
        )
        nodes, pieces, transitions = {b"": -1}, [], []
        for piece in vocabulary.matchable:
            surface = vocabulary.surfaces[piece]
            for size in range(1, len(surface) + 1):
                if surface[:size] not in nodes:
                    nodes[surface[:size]] = len(transitions)
                    transitions.append(
                        256 * nodes[surface[: size - 1]] + surface[size - 1]
                    )
                    pieces.append(-1)
            pieces[nodes[surface]] = piece
        # Trie transition table: the position of "256 * node + byte" in the index is the child node for that byte.
        self._steps = pd.Index(transitions)
        self._piece_at_node = np.array(pieces, np.int32)

    def best_paths(
        self, strings: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each string's best path ids, best score, and second-best score (``UNREACHABLE_SCORE`` if none).

        The forward pass is vectorized across strings, so this works best on many short strings.
        """
        texts = TextBuffer.of(strings, SEPARATOR)
        starts, stops, pieces = self._edges(texts)
        text_starts = texts.offsets[:-1]
        text_ends = texts.offsets[1:] - 1
        depth = (
            np.arange(len(texts.data))
            - text_starts[offsets_to_segment_ids(texts.offsets)]
        )[stops]
        order = stable_argsort(depth)
        starts = starts[order]
        stops = stops[order]
        pieces = pieces[order]
        scores = self._scores(texts, starts, stops, pieces)

        best, second_best = np.full((2, len(texts.data)), UNREACHABLE_SCORE)
        best[text_starts], backpointers = 0, np.zeros(len(texts.data), np.int64)
        for low, high in pairwise(
            flags_to_offsets(changes(depth[order]) | changes(stops - starts))
        ):
            start = starts[low:high]
            stop = stops[low:high]
            score = scores[low:high]
            new, old = best[start] + score, best[stop]
            second_best[stop] = np.maximum(
                np.maximum(second_best[stop], second_best[start] + score),
                np.minimum(new, old),
            )
            better = np.flatnonzero(new >= old)
            best[stop[better]], backpointers[stop[better]] = new[better], low + better

        on_path, is_text_start = np.zeros((2, len(texts.data)), bool)
        is_text_start[text_starts], cursors = True, text_ends
        while len(cursors := cursors[~is_text_start[cursors]]):
            on_path[cursors] = True
            cursors = starts[backpointers[cursors]]
        piece_ends = np.flatnonzero(on_path)
        paths = pa.ListArray.from_arrays(
            np.searchsorted(piece_ends, texts.offsets), pieces[backpointers[piece_ends]]
        )
        return paths, best[text_ends], second_best[text_ends]

    def n_best_paths(self, strings: pa.Array, n: int) -> Iterator[list[Path]]:
        """Yield the score and ids of each string's ``n`` best paths, or of all its paths if there are fewer."""
        texts = TextBuffer.of(strings, SEPARATOR)
        starts, stops, pieces = self._edges(texts)
        order = stable_argsort(stops)
        in_edge_offsets = memoryview(
            offsets_of(np.bincount(stops, minlength=len(texts.data)))
        )
        scores = memoryview(self._scores(texts, starts, stops, pieces)[order])
        starts, pieces = memoryview(starts[order]), memoryview(pieces[order])
        forward = np.full(len(texts.data), UNREACHABLE_SCORE)
        forward[texts.offsets[:-1]] = 0
        forward = memoryview(forward)
        for start, stop, score in zip(starts, memoryview(stops[order]), scores):
            if forward[start] + score > forward[stop]:
                forward[stop] = forward[start] + score

        def search_backward(text_start: int, text_end: int) -> Iterator[Path]:
            # On equal cost, expand the path closest to the start first, so ties do not widen the search.
            heap = [(-forward[text_end], text_end, 0, None)]
            tiebreaker = count(1)
            while heap:
                cost, position, _, tail = heapq.heappop(heap)
                if position == text_start:
                    yield -cost, list(_iter_linked_list(tail))
                for edge in range(
                    in_edge_offsets[position], in_edge_offsets[position + 1]
                ):
                    loss = forward[position] - forward[starts[edge]] - scores[edge]
                    heapq.heappush(
                        heap,
                        (
                            cost + loss,
                            starts[edge],
                            next(tiebreaker),
                            (pieces[edge], tail),
                        ),
                    )
                if len(heap) > 16 * n:
                    # The heuristic is exact, so it is safe to prune the heap to its n best entries.
                    heap = heapq.nsmallest(n, heap)

        for text_start, stop in pairwise(texts.offsets.tolist()):
            yield list(islice(search_backward(text_start, stop - 1), n))

    def merged_lengths(self, strings: pa.Array) -> np.ndarray:
        """Return each string's best path length for a BPE model, computed from the merges without a search."""
        texts = TextBuffer.of(strings, SEPARATOR)
        boundaries, is_piece = self._merges.cut(texts)
        n_fallbacks = (
            np.diff(boundaries, append=len(texts.data))
            if len(self._vocabulary.byte_ids)
            else 1
        )
        return (
            np.diff(
                offsets_of(np.where(is_piece, 1, n_fallbacks))[
                    np.searchsorted(boundaries, texts.offsets)
                ]
            )
            - 1
        )

    def _scores(
        self,
        texts: TextBuffer,
        starts: np.ndarray,
        stops: np.ndarray,
        pieces: np.ndarray,
    ) -> np.ndarray:
        """Compute the score of each edge."""
        scores = self._vocabulary.scores[pieces]
        if self._merges:
            (boundaries, _), merged_stop = self._merges.cut(texts), np.zeros(
                len(texts.data), np.int64
            )
            merged_stop[boundaries[:-1]] = boundaries[1:]
            fallback_ids = [self._vocabulary.unknown_id, *self._vocabulary.byte_ids]
            scores[(merged_stop[starts] == stops) | np.isin(pieces, fallback_ids)] = 0
        return scores

    def _edges(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and id of every piece match, plus fallback edges for out-of-vocabulary characters.

        Edges with the same stop are ordered shortest first.
        """
        data, edges = texts.data, []
        widths = _UTF8_CHAR_LENGTHS[data]
        starts = np.flatnonzero(widths)
        nodes = np.full(len(starts), -1)
        needs_fallback = widths > 0
        for size in count(1):
            nodes = self._steps.get_indexer(256 * nodes + data[starts + size - 1])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            if not len(starts):
                break
            pieces = self._piece_at_node[nodes]
            match_starts = starts[pieces >= 0]
            pieces = pieces[pieces >= 0]
            edges.append((match_starts, match_starts + size, pieces))
            needs_fallback[match_starts[widths[match_starts] == size]] = False

        starts = np.flatnonzero(needs_fallback)
        if len(self._vocabulary.byte_ids):
            starts = concat_ranges(starts, widths[starts])
            fallbacks = starts, starts + 1, self._vocabulary.byte_ids[data[starts]]
        else:
            fallbacks = (
                starts,
                starts + widths[starts],
                np.full(len(starts), self._vocabulary.unknown_id, np.int32),
            )
        return tuple(map(np.concatenate, zip(fallbacks, *edges)))


def _iter_linked_list(node: tuple | None) -> Iterator[int]:
    while node:
        piece, node = node
        yield piece
