"""External-memory induced suffix sorting, following Bingmann, Fischer and Osipov (ALENEX 2013).

A suffix is *L-type* if it is greater than the next suffix and *S-type* otherwise. An *LMS* (leftmost S-type) suffix
is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, an ascending pass sorts the L-type
suffixes and a descending pass sorts the S-type ones: each suffix popped from a priority queue induces the suffix that
starts one symbol earlier. To sort the LMS suffixes, the same passes first rank the LMS substrings, and the reduced
text formed by those ranks is sorted recursively.

Each suffix is stored as a record holding its preceding symbols, a lexicographic name shared by suffixes that are
still tied, and the length of its longest common prefix (LCP) with the previous suffix in sort order. The text is
therefore read sequentially, except for a few lookups at the start of a block and in very long LMS substrings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm.arrays import changes, stable_argsort
from starcast.llm.suffix_dedup.disk import (
    SpillConfig,
    ExternalPriorityQueue,
    ExternalSorter,
)

_RANKED_DTYPE = np.dtype([("position", np.int64), ("rank", np.int64)])
_INDEX_BITS = 21


class DiskText:
    """A disk-backed sequence of symbols.

    ``bands`` holds the boundaries of the buckets, the symbol ranges that share a queue priority. A bucket is either a
    single symbol or small enough that all its suffixes fit in one block. LCP values are capped at ``depth`` symbols.
    """

    def __init__(
        self,
        blocks: Iterable[np.ndarray],
        bucket_bounds: np.ndarray,
        disk: SpillConfig,
        depth: int = 0,
    ):
        if 3 * disk.block >= 1 << _INDEX_BITS:
            raise ValueError(f"blocks of {disk.block} suffixes are too large to rank")
        self.bands = bucket_bounds
        self.disk = disk
        self.depth = depth
        symbol_dtype = np.min_scalar_type(max(bucket_bounds[-1] - 1, 0))
        self._n_carried = 12 if symbol_dtype.itemsize == 1 else 5
        self._all_but_one = f"V{(self._n_carried - 1) * symbol_dtype.itemsize}"
        padded = disk.array(
            chain([np.zeros(self._n_carried - 1)], blocks, [np.zeros(depth + 1)]),
            symbol_dtype,
        )
        self.symbols = padded[self._n_carried - 1 : -depth - 1]
        self._tails = sliding_window_view(padded, self._n_carried)
        self.heads = sliding_window_view(padded[self._n_carried - 1 :], depth)
        index_dtype = np.int32 if len(padded) < 1 << 31 else np.int64
        fields = [
            ("position", index_dtype),
            ("name", index_dtype),
            ("symbols", symbol_dtype, self._n_carried),
        ]
        self.tuple = np.dtype(
            [*fields, ("common", np.uint16), ("n_symbols", np.uint8), ("seed", bool)],
            align=True,
        )

    @classmethod
    def of_bytes(
        cls, blocks: Iterable[np.ndarray], disk: SpillConfig, depth: int
    ) -> DiskText:
        """Build a text over the byte alphabet, with one bucket per byte value."""
        return cls(blocks, np.arange(257), disk, depth)

    def __len__(self) -> int:
        return len(self.symbols)

    def suffixes_at(self, positions: np.ndarray) -> np.ndarray:
        """Create suffix records for ``positions``. The last entry of ``symbols`` is the suffix's first symbol."""
        suffixes = np.zeros(len(positions), self.tuple)
        suffixes["position"], suffixes["symbols"] = positions, self._tails[positions]
        suffixes["n_symbols"] = self._n_carried
        return suffixes

    def step_back(self, suffixes: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the suffixes that start one symbol before those at ``indices``, keeping the same names."""
        preceding = suffixes.take(indices)
        preceding["position"] -= 1
        symbols = preceding["symbols"]
        symbols[:, 1:].view(self._all_but_one)[:] = (
            symbols[:, :-1].view(self._all_but_one).copy()
        )
        preceding["n_symbols"] -= 1
        preceding["seed"] = False
        if len(to_refill := np.flatnonzero(preceding["n_symbols"] < 2)):
            preceding["symbols"][to_refill] = self._tails[
                preceding["position"][to_refill]
            ]
            preceding["n_symbols"][to_refill] = self._n_carried
        return preceding

    def valleys(self) -> Iterator[np.ndarray]:
        """Yield blocks of LMS positions in text order."""
        last_run_start = np.empty(0, np.int64)
        for start in range(0, len(self), self.disk.block):
            chunk = self.symbols[start : start + self.disk.block + 1]
            run_starts = np.concatenate(
                [last_run_start, start + 1 + np.flatnonzero(chunk[1:] != chunk[:-1])]
            )
            is_increase = self.symbols[run_starts] > self.symbols[run_starts - 1]
            yield run_starts[:-1][is_increase[1:] & ~is_increase[:-1]]
            last_run_start = run_starts[-1:]

    def common_prefix(
        self,
        prefixes: np.ndarray,
        other_prefixes: np.ndarray,
        max_positions: np.ndarray,
    ) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, capped at ``depth``."""
        mismatches = np.ones((len(prefixes), self.depth + 1), bool)
        np.not_equal(prefixes, other_prefixes, out=mismatches[:, :-1])
        return np.minimum(mismatches.argmax(axis=1), len(self) - max_positions)


def iter_sorted_suffixes(text: DiskText) -> Iterator[np.ndarray]:
    """Yield blocks of suffixes in descending order, with ``position`` and ``common`` (LCP with the previous one)."""
    if not len(text):
        return
    by_lms_substring = _induce_suffix_order(
        text, map(text.suffixes_at, text.valleys()), measure=False
    )
    ranks = _ranks(map(_filter_lms_suffixes, by_lms_substring), text.disk)
    if ranks.bands[-1] < len(ranks):
        ranks = _ranks(iter_sorted_suffixes(ranks), text.disk)
    yield from _induce_suffix_order(
        text, _sort_lms_suffixes(text, ranks.symbols), measure=text.depth > 0
    )


def _filter_lms_suffixes(suffixes: np.ndarray) -> np.ndarray:
    prev_symbol, symbol = suffixes["symbols"][:, -2:].T
    return suffixes.compress(~suffixes["seed"] & (prev_symbol > symbol))


def _ranks(descending: Iterable[np.ndarray], disk: SpillConfig) -> DiskText:
    """Build the reduced text: the dense rank of each suffix's name, ordered by position."""
    sorter, n_ranks, n_seen, last_name, sampled_ranks = (
        ExternalSorter(_RANKED_DTYPE, "position", disk),
        0,
        0,
        None,
        [],
    )
    for suffixes in filter(len, descending):
        is_new = changes(suffixes["name"])
        is_new[0] = suffixes["name"][0] != last_name
        ranked = np.empty(len(suffixes), _RANKED_DTYPE)
        ranked["position"], ranked["rank"] = suffixes["position"], n_ranks + np.cumsum(
            is_new
        )
        sorter.add(ranked)
        sampled_ranks += ranked["rank"][-n_seen % disk.block :: disk.block].tolist()
        n_ranks, n_seen, last_name = (
            int(ranked["rank"][-1]),
            n_seen + len(ranked),
            suffixes["name"][-1],
        )
    splitters = n_ranks - np.array(sampled_ranks, np.int64)
    bucket_bounds = np.unique(np.concatenate([[0], splitters, splitters + 1]))
    return DiskText(
        (n_ranks - ranked["rank"] for ranked in sorter.drain()), bucket_bounds, disk
    )


def _sort_lms_suffixes(text: DiskText, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield LMS suffixes in ascending order. Sort entries include each prefix, to compute LCPs between neighbours."""
    entry_dtype = np.dtype(
        [
            ("rank", np.int64),
            ("suffix", text.tuple),
            ("head", text.symbols.dtype, (text.depth,)),
        ]
    )
    sorter = ExternalSorter(entry_dtype, "rank", text.disk)
    n_seen = 0
    for positions in text.valleys():
        entries = np.empty(len(positions), entry_dtype)
        entries["rank"] = ranks[n_seen : n_seen + len(positions)]
        entries["suffix"], entries["head"] = (
            text.suffixes_at(positions),
            text.heads[positions],
        )
        sorter.add(entries)
        n_seen += len(positions)
    for entries in sorter.drain():
        suffixes = entries["suffix"].copy()
        prefixes = entries["head"]
        max_positions = np.maximum(suffixes["position"][1:], suffixes["position"][:-1])
        suffixes["name"] = entries["rank"]
        suffixes["common"][1:] = text.common_prefix(
            prefixes[1:], prefixes[:-1], max_positions
        )
        yield suffixes


def _induce_suffix_order(
    text: DiskText, lms_suffixes: Iterable[np.ndarray], measure: bool
) -> Iterator[np.ndarray]:
    """Yield all suffixes in the descending order induced by the LMS suffixes. L-type suffixes are flagged as seeds."""
    l_type_queue = ExternalPriorityQueue(text.tuple, text.disk)
    for block_index, suffixes in enumerate(
        _InductionPass(text, descending=False, measure=measure).run(lms_suffixes)
    ):
        reversed_block = suffixes.take(np.flatnonzero(~suffixes["seed"])[::-1])
        reversed_block["common"] = np.append(0, reversed_block["common"])[:-1]
        l_type_queue.append(-block_index, reversed_block)
    yield from _InductionPass(text, descending=True, measure=measure).run(
        l_type_queue.drain()
    )


class _InductionPass:
    """One induction pass over the alphabet. For each symbol, induced suffixes are ordered before seeds."""

    def __init__(self, text: DiskText, descending: bool, measure: bool):
        self._text = text
        self._descending = descending
        self._measure = measure
        self._is_one_symbol = np.diff(text.bands) == 1

    def run(self, seeds: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield sorted blocks of the seeds and all suffixes induced from them, with new names assigned."""
        text = self._text
        queue = ExternalPriorityQueue(self._text.tuple, self._text.disk)
        for suffixes in seeds:
            suffixes["seed"] = True
            buckets = self._bands(suffixes)
            queue.push(
                self._priorities(buckets) + self._is_one_symbol[buckets], suffixes
            )
        if not self._descending:
            # The empty suffix sorts first and induces the suffix at the last position.
            last_suffix = text.suffixes_at(np.array([len(text) - 1]))
            last_suffix["name"] = -1
            queue.push(self._priorities(self._bands(last_suffix)), last_suffix)

        n_names = 0
        last_key = None
        last_position = len(text)
        for suffixes in queue.drain():
            bucket = self._bands(suffixes[:1])[0]
            if self._is_one_symbol[bucket]:
                is_new = changes(suffixes["name"])
                should_induce = self._induces(suffixes)
                is_new[0] = (
                    bucket,
                    suffixes["seed"][0],
                    suffixes["name"][0],
                ) != last_key
                last_key = bucket, suffixes["seed"][0], suffixes["name"][-1]
            else:
                suffixes, is_new = self._complete_band(suffixes, bucket)
                should_induce = self._induces(suffixes) & ~self._stays_in(
                    suffixes, bucket
                )
            suffixes["name"] = n_names + np.cumsum(is_new)
            if self._measure:
                self._look_up_common(suffixes, last_position)
            n_names = suffixes["name"][-1]
            last_position = suffixes["position"][-1]
            if len(indices := np.flatnonzero(should_induce)):
                induced = self._induce(suffixes, indices)
                queue.push(self._priorities(self._bands(induced)), induced)
            yield suffixes

    def _bands(self, suffixes: np.ndarray) -> np.ndarray:
        symbols = suffixes["symbols"][:, -1].astype(np.int64)
        return (
            symbols
            if self._is_one_symbol.all()
            else np.searchsorted(self._text.bands, symbols, "right") - 1
        )

    def _priorities(self, buckets: np.ndarray) -> np.ndarray:
        return buckets * (-2 if self._descending else 2)

    def _induces(self, suffixes: np.ndarray) -> np.ndarray:
        """Return whether the suffix starting one symbol earlier has the type (L or S) that this pass sorts."""
        prev_symbol = suffixes["symbols"][:, -2].copy()
        symbol = suffixes["symbols"][:, -1].copy()
        sorts_later = prev_symbol < symbol if self._descending else prev_symbol > symbol
        return (sorts_later | (prev_symbol == symbol) & ~suffixes["seed"]) & (
            suffixes["position"] > 0
        )

    def _stays_in(self, suffixes: np.ndarray, bucket: int) -> np.ndarray:
        prev_symbol = suffixes["symbols"][:, -2].astype(np.int64)
        return (prev_symbol >= self._text.bands[bucket]) & (
            prev_symbol < self._text.bands[bucket + 1]
        )

    def _induce(self, suffixes: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Induce from the suffixes at ``indices``. Prepending the same symbol to two suffixes adds one to their LCP."""
        if not self._measure:
            return self._text.step_back(suffixes, indices)
        indices = indices[stable_argsort(suffixes["symbols"][:, -2][indices])]
        induced = self._text.step_back(suffixes, indices)
        same_symbol = np.flatnonzero(~changes(induced["symbols"][:, -1]))
        lcp = _range_minima(
            suffixes["common"], indices[same_symbol - 1] + 1, indices[same_symbol] + 1
        )
        induced["common"] = 0
        induced["common"][same_symbol] = np.minimum(lcp + 1, self._text.depth)
        return induced

    def _look_up_common(self, suffixes: np.ndarray, last_position: int) -> None:
        """Compute the LCP values that are still zero, where the previous suffix came from another block."""
        missing = np.flatnonzero(suffixes["common"] == 0)
        pos = suffixes["position"][missing]
        prev_pos = np.where(
            missing > 0, suffixes["position"][missing - 1], last_position
        )
        prefixes = self._text.heads
        suffixes["common"][missing] = self._text.common_prefix(
            prefixes[pos], prefixes[prev_pos], np.maximum(pos, prev_pos)
        )

    def _complete_band(
        self, queued: np.ndarray, bucket: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add the suffixes induced within a bucket, sort the bucket, and flag the suffixes that start a new name.

        An induced suffix inherits the order of its parent, so ties are broken by pointer doubling over parent links.
        """
        generations = [queued]
        parents = [np.arange(len(queued))]
        offset = 0
        while len(
            indices := np.flatnonzero(
                self._induces(generations[-1]) & self._stays_in(generations[-1], bucket)
            )
        ):
            parents.append(offset + indices)
            offset += len(generations[-1])
            generations.append(self._text.step_back(generations[-1], indices))
        suffixes = np.concatenate(
            [generation.view(np.uint8) for generation in generations]
        ).view(queued.dtype)
        parent = np.concatenate(parents)

        symbol = suffixes["symbols"][:, -1].astype(np.int64)
        symbol = symbol.max() - symbol if self._descending else symbol - symbol.min()
        priority = np.ones(len(suffixes), np.int64)
        name = np.zeros(len(suffixes), np.int64)
        priority[: len(queued)], name[: len(queued)] = 2 * queued["seed"], np.cumsum(
            changes(queued["name"])
        )
        order, is_new = _sort_pairs(3 * symbol + priority, name)
        name[order] = np.maximum.accumulate(is_new * np.arange(len(order)))
        slots = np.flatnonzero(order >= len(queued))
        for _ in range((len(generations) - 1).bit_length()):
            induced = order[slots]
            induced_order, is_new[slots] = _sort_pairs(
                name[induced], name[parent[induced]]
            )
            order[slots] = induced[induced_order]
            name[order[slots]] = np.maximum.accumulate(is_new[slots] * slots)
            parent[induced] = parent[parent[induced]]
        return suffixes.take(order), is_new


def _sort_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Argsort pairs of small integers, and flag each sorted pair that differs from the previous one."""
    packed = np.sort(
        (first << _INDEX_BITS | second) << _INDEX_BITS | np.arange(len(first))
    )
    return packed & ((1 << _INDEX_BITS) - 1), changes(packed >> _INDEX_BITS)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table."""
    levels = np.log2(stops - starts).astype(np.int64)
    minima = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    minima[0] = values
    for level in range(len(minima) - 1):
        width = 1 << level
        minima[level + 1] = minima[level]
        np.minimum(
            minima[level, :-width],
            minima[level, width:],
            out=minima[level + 1, :-width],
        )
    row_offsets = levels * len(values)
    return np.minimum(
        minima.take(row_offsets + starts),
        minima.take(row_offsets + stops - (1 << levels)),
    )
