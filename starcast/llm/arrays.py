"""NumPy helpers for the work inside tasks."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble whole numbers into 64 evenly spread bits. Different numbers stay different."""
    bits = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    return bits


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one stops."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in one array."""
    offsets = offsets_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value starts a run of equal ones."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def flags_to_offsets(starts_run: np.ndarray) -> np.ndarray:
    """The offsets of the runs whose first elements are flagged."""
    return np.append(np.flatnonzero(starts_run), len(starts_run))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """The indices that sort whole numbers and keep ties in order. It takes linear time if their range is narrow."""
    if len(values):
        values = values - values.min()
        values = values.astype(np.min_scalar_type(values.max()), copy=False)
    return np.argsort(values, kind="stable")
