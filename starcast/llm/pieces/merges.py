"""Apply BPE merges to find a string's token boundaries, which are used to score its lattice edges.

A string starts as a sequence of characters. The adjacent pair of symbols that forms the lowest-ranked piece is merged,
leftmost first, until no pair forms a piece (Sennrich et al., ACL 2016).
"""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd

from starcast.llm.arrays import changes, offsets_to_segment_ids
from starcast.llm.texts import TextBuffer

_NO_MERGE = (1 << 31) - 1

# Strings of up to this many characters are merged in a vectorized batch, and longer ones individually. Both methods
# produce the same boundaries.
_SHORT_STRING = 64


class MergeTable:
    """BPE merge lookup built from piece ranks. Symbols have integer ids; -1 marks a character not in any piece."""

    def __init__(self, ranks: Mapping[str, int]):
        symbols = {
            text: symbol_id
            for symbol_id, text in enumerate(dict.fromkeys([*ranks, *"".join(ranks)]))
        }
        self._n_pieces = len(ranks)
        self._base = len(symbols) + 1
        merges = {
            symbols[piece[:split]] * self._base + symbols[piece[split:]]: piece
            for piece in ranks
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        characters = {
            ord(text): symbol_id
            for text, symbol_id in symbols.items()
            if len(text) == 1
        }
        # Index lookups return -1 for missing keys, which selects the sentinel appended to each array.
        self._pairs = pd.Index(list(merges), np.int64)
        self._characters = pd.Index(list(characters), np.int64)
        self._ranks = np.array([*map(ranks.get, merges.values()), _NO_MERGE])
        self._results = np.array([*map(symbols.get, merges.values()), -1])
        self._character_symbols = np.array([*characters.values(), -1])

    def cut(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the byte offset of each resulting segment and whether it is a piece.

        The other segments are out-of-vocabulary characters and the ``SEPARATOR`` that must terminate each text.
        """
        starts = np.flatnonzero(texts.data & 0xC0 != 0x80)
        utf32 = (
            texts.data.tobytes()
            .decode(errors="surrogateescape")
            .encode("utf-32-le", "surrogatepass")
        )
        symbols = self._character_symbols[
            self._characters.get_indexer(np.frombuffer(utf32, "<u4").astype(np.int64))
        ]
        offsets = np.searchsorted(starts, texts.offsets)
        text_ids = offsets_to_segment_ids(offsets)
        is_long = np.diff(offsets) > _SHORT_STRING

        keep_mask = np.ones(len(symbols), bool)
        short_indices = np.flatnonzero(~is_long[text_ids])
        for merged_indices in self._merge_side_by_side(
            symbols[short_indices], text_ids[short_indices], short_indices
        ):
            keep_mask[merged_indices] = False
        for start, stop in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            keep_mask[
                start + np.fromiter(self._merge_alone(symbols[start:stop]), np.int64)
            ] = False
        is_piece = ~np.roll(keep_mask, -1) | (
            (symbols >= 0) & (symbols < self._n_pieces)
        )
        return starts[keep_mask], is_piece[keep_mask]

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left * self._base + right)

    def _merge_side_by_side(
        self, symbols: np.ndarray, text_ids: np.ndarray, indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Apply one merge per string in each iteration, yielding the ``indices`` of the merged right-hand symbols."""
        pairs = self._find(symbols, np.roll(symbols, -1))
        while len(symbols):
            text_starts = np.flatnonzero(changes(text_ids))
            best = np.minimum.reduceat(
                self._ranks[pairs] << 32 | np.arange(len(pairs)), text_starts
            )
            has_merge = best >> 32 < _NO_MERGE
            left = best[has_merge] & 0xFFFFFFFF
            yield indices[left + 1]
            # The trailing separator never merges, so these neighbours always exist and merges never cross strings.
            symbols[left] = self._results[pairs[left]]
            pairs[left - 1] = self._find(symbols[left - 1], symbols[left])
            pairs[left] = self._find(symbols[left], symbols[left + 2])
            keep_mask = np.repeat(has_merge, np.diff(text_starts, append=len(symbols)))
            keep_mask[left + 1] = False
            active = np.flatnonzero(keep_mask)
            symbols = symbols[active]
            text_ids = text_ids[active]
            indices = indices[active]
            pairs = pairs[active]

    def _merge_alone(self, symbols: np.ndarray) -> Iterator[int]:
        """Merge a single string using a priority queue, yielding the index of each merged right-hand symbol."""
        pairs = self._find(symbols, np.roll(symbols, -1))
        queue = np.sort(
            (self._ranks[pairs] << 32 | np.arange(len(pairs)))[pairs >= 0]
        ).tolist()
        prev_idx, next_idx = (
            memoryview(np.roll(np.arange(len(pairs)), shift)) for shift in (1, -1)
        )
        symbols, pairs, ranks, results = map(
            memoryview, (symbols, pairs, self._ranks, self._results)
        )
        while queue:
            rank, left = divmod(heapq.heappop(queue), 1 << 32)
            if ranks[pairs[left]] != rank:
                continue
            yield (right := next_idx[left])
            symbols[left], pairs[right] = results[pairs[left]], -1
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for idx in (prev_idx[left], left):
                pair_key = symbols[idx] * self._base + symbols[next_idx[idx]]
                pairs[idx] = (
                    self._pairs.get_loc(pair_key) if pair_key in self._pairs else -1
                )
                if pairs[idx] >= 0:
                    heapq.heappush(queue, ranks[pairs[idx]] << 32 | idx)
