"""Vectorized galloping intersection (Bentley and Yao, 1976; Demaine et al., SODA 2000) of many pairs of sorted lists.

In each pair, the shorter list is the probe side. Each of its values is searched for in the longer list, starting from
the previous result: exponential search until a step overshoots, then binary search within that last step.
"""

import numpy as np

from starcast.llm.arrays import concat_ranges

# All pairs advance in lockstep, so long probe lists are split into chunks of this size to avoid stragglers.
_SEARCH_CHUNK_SIZE = 32


def intersect(
    a: np.ndarray, a_offsets: np.ndarray, b: np.ndarray, b_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the *rank* of each value of ``a`` (its lower-bound index in ``b``), and whether it matches exactly.

    Both arrays hold one strictly increasing list per pair, starting at that pair's offset. The two lists of a pair must
    end in the same value or both be empty.
    """
    a_sizes = np.diff(a_offsets)
    b_sizes = np.diff(b_offsets)
    a_is_probe = a_sizes <= b_sizes
    ranks = np.zeros(len(a), np.int64)
    is_common = np.zeros(len(a), bool)

    # Where b is the probe side, derive the rank of each value of a by counting the values of b that precede it.
    probe_indices, lower_bounds = _galloping_search(
        b, b_offsets, a, a_offsets, ~a_is_probe
    )
    is_match = a[lower_bounds] == b[probe_indices]
    is_common[lower_bounds[is_match]] = True
    np.maximum.at(ranks, a_offsets[:-1][a_sizes > 0], b_offsets[:-1][a_sizes > 0])
    in_range = lower_bounds + is_match < len(a)
    np.maximum.at(
        ranks, (lower_bounds + is_match)[in_range], probe_indices[in_range] + 1
    )
    np.maximum.accumulate(ranks, out=ranks)

    probe_indices, lower_bounds = _galloping_search(
        a, a_offsets, b, b_offsets, a_is_probe
    )
    ranks[probe_indices], is_common[probe_indices] = (
        lower_bounds,
        b[lower_bounds] == a[probe_indices],
    )
    return ranks, is_common


def _galloping_search(
    short: np.ndarray,
    short_offsets: np.ndarray,
    long: np.ndarray,
    long_offsets: np.ndarray,
    pair_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For the pairs selected by ``pair_mask``, return each value's index in ``short`` and its rank in ``long``."""
    starts = short_offsets[:-1][pair_mask]
    stops = short_offsets[1:][pair_mask]
    n_chunks = -((starts - stops) // _SEARCH_CHUNK_SIZE)
    positions = np.repeat(starts, n_chunks) + _SEARCH_CHUNK_SIZE * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    chunk_ends = np.minimum(positions + _SEARCH_CHUNK_SIZE, np.repeat(stops, n_chunks))
    cursors = np.repeat(long_offsets[:-1][pair_mask], n_chunks)
    last_indices = np.repeat(long_offsets[1:][pair_mask] - 1, n_chunks)

    ranks = np.zeros(len(short), np.int64)
    while len(positions):
        ranks[positions] = cursors = _lower_bound(
            long, short[positions], cursors, last_indices
        )
        active = np.flatnonzero(positions + 1 < chunk_ends)
        positions = positions[active] + 1
        chunk_ends = chunk_ends[active]
        cursors = cursors[active]
        last_indices = last_indices[active]
    probe_indices = concat_ranges(starts, stops - starts)
    return probe_indices, ranks[probe_indices]


def _lower_bound(
    values: np.ndarray,
    targets: np.ndarray,
    starts: np.ndarray,
    last_indices: np.ndarray,
) -> np.ndarray:
    """For each target, return the first index at or after its start whose value is greater than or equal to it.

    Requires ``values[last_indices] >= targets``.
    """
    low, high, step = starts.copy(), starts.copy(), 1
    galloping = np.flatnonzero(values[high] < targets)
    while len(galloping):
        low[galloping], high[galloping] = high[galloping] + 1, np.minimum(
            high[galloping] + step, last_indices[galloping]
        )
        galloping = galloping[values[high[galloping]] < targets[galloping]]
        step = 2 * step
    bisecting = np.flatnonzero(low < high)
    while len(bisecting):
        middle = (low[bisecting] + high[bisecting]) // 2
        is_below = values[middle] < targets[bisecting]
        low[bisecting[is_below]], high[bisecting[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        bisecting = bisecting[low[bisecting] < high[bisecting]]
    return low
