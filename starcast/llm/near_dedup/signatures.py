"""ProbMinHash signatures (Ertl, IEEE TKDE 2022) and LSH banding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starcast.llm.arrays import GOLDEN_RATIO_64, mix64, offsets_to_segment_ids
from starcast.llm.near_dedup.shingles import Shingles
from starcast.llm.texts import per_text

_BANDED_SIGNATURE_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "buckets": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. Shingles are weighted by their frequency in the text.
        threshold: Minimum probability Jaccard similarity for two texts to match. If no shingle repeats within a
            text, this is the ordinary Jaccard similarity.
        n_bands: Number of LSH bands per signature. With the defaults, the false negative rate is 1 in 20,000 for a
            pair exactly at the threshold, and 1 in two million for a pair at 0.85.
        band_size: Number of registers per band.
        seed: Seed for the hash functions.
        tile_shingles: Approximate number of shingles compared in one tile. Does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_size: int = 5
    seed: int = 0
    tile_shingles: int = 300_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )


def signatures(shingles: Shingles, n_registers: int, seed: int) -> np.ndarray:
    """Compute ProbMinHash signatures, one row per text.

    The probability that two rows agree in a register equals the probability Jaccard similarity of their texts.

    Each shingle generates a Poisson process seeded by its hash, with its weight as the rate. Each arrival is assigned
    to a random register, which stores the shingle with the earliest arrival. A shingle stops once its arrival time
    exceeds that of every register of its text, so a long text costs about one arrival per shingle, not one per register.
    """
    min_times = np.full((len(shingles), n_registers), np.inf)
    flat_min_times = min_times.ravel()
    register_values = np.zeros(min_times.size, np.uint64)
    shingle_seeds = mix64(shingles.hashes.view(np.uint64) ^ mix64(np.array([seed])))
    text_ids = offsets_to_segment_ids(shingles.offsets)
    rates = shingles.shares
    elapsed = np.zeros(len(shingle_seeds))
    n_drawn = 0
    while len(shingle_seeds):
        # A short text has few shingles and needs hundreds of arrivals, so later iterations draw them in batches.
        draw_indices = np.arange(
            n_drawn, n_drawn + max(1, n_drawn // 2), dtype=np.uint64
        )
        random_bits = mix64(shingle_seeds + draw_indices[:, None] * GOLDEN_RATIO_64)
        wait_times = np.log(2.0**32 / ((random_bits >> 32).view(np.int64) + 0.5))
        arrivals = (
            elapsed
            + (wait_times.cumsum(axis=0) if len(draw_indices) > 1 else wait_times)
            / rates
        )
        registers = text_ids * n_registers + (
            (random_bits & 0xFFFFFFFF).view(np.int64) * n_registers >> 32
        )
        np.minimum.at(flat_min_times, registers.ravel(), arrivals.ravel())
        min_indices = np.flatnonzero(arrivals == flat_min_times[registers])
        register_values[registers.take(min_indices)] = shingle_seeds[
            min_indices % len(shingle_seeds)
        ]
        active = np.flatnonzero(arrivals[-1] < min_times.max(axis=1)[text_ids])
        shingle_seeds = shingle_seeds[active]
        text_ids = text_ids[active]
        rates = rates[active]
        elapsed = arrivals[-1][active]
        n_drawn += len(draw_indices)
    return register_values.reshape(min_times.shape)


def banded(text: Column | str, settings: NearDedupSettings) -> Column:
    """Return a struct column with each text's ``n_shingles`` and LSH ``buckets``, one per signature band."""
    n_registers = settings.n_bands * settings.band_size

    def compute_buckets(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, settings.shingle_words)
        register_hashes = mix64(
            signatures(shingles, n_registers, settings.seed)
            + np.arange(n_registers, dtype=np.uint64)
        )
        buckets = (
            register_hashes.reshape(-1, settings.band_size).sum(axis=1).view(np.int64)
        )
        bucket_lists = pa.ListArray.from_arrays(
            settings.n_bands * np.arange(len(texts) + 1), buckets
        )
        return pa.StructArray.from_arrays(
            [np.diff(shingles.offsets), bucket_lists], type=_BANDED_SIGNATURE_TYPE
        )

    return per_text(compute_buckets, _BANDED_SIGNATURE_TYPE, text)
