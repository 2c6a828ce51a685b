"""Per-language Bloom filters of n-grams, bit-sliced so that one lookup queries every language.

All filters share the same length and hash functions, and row ``i`` holds bit ``i`` of each. The AND of an n-gram's rows
is therefore a bitmask of the languages that contain it, plus a few false positives.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, shiftrightunsigned

from starcast.llm.language.grams import NGrams

N_HASHES = 3


@dataclass(frozen=True)
class LanguageFilter:
    """The trained Bloom filters for a list of ``languages``.

    Attributes:
        masks: bit ``j`` of ``masks[i]`` is the filter of language ``8 * i + j``. The filter length is a power of two.
        false_positive_rates: for each language, the probability that its filter matches an n-gram it does not contain.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, languages: list[str], masks: np.ndarray) -> "LanguageFilter":
        """Build an instance from ``masks``, estimating each false positive rate from the filter's fill ratio."""
        n_set_bits = [
            np.count_nonzero(masks[lang_index // 8] & 1 << lang_index % 8)
            for lang_index in range(len(languages))
        ]
        return cls(
            languages, masks, (np.array(n_set_bits) / masks.shape[1]) ** N_HASHES
        )

    def hits(self, ngrams: NGrams) -> np.ndarray:
        """Count the n-grams that match the filter for each language and text, including false positives."""
        row_indices = _bloom_row_indices_numpy(ngrams.hashes, self.masks.shape[1])
        hits = []
        for lang_index in range(len(self.languages)):
            if lang_index % 8 == 0:
                match_masks = np.bitwise_and.reduce(
                    self.masks[lang_index // 8].take(row_indices)
                )
            hits.append(
                ngrams.per_text(
                    np.diff(
                        _count_set_bits_before(
                            match_masks & 1 << lang_index % 8, ngrams.offsets
                        )
                    )
                )
            )
        return np.array(hits).reshape(
            len(self.languages), len(ngrams.words.offsets) - 1
        )

    def shares(self, ngrams: NGrams, ngram_counts: np.ndarray) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains, corrected for false positives.

        A true fraction ``s`` has an expected hit rate of ``s + (1 - s) * rate``. Without the correction, texts that fit
        no language well would be assigned to languages with many n-grams, whose filters are fuller.
        """
        fp_rates = self.false_positive_rates[:, None]
        hit_rates = self.hits(ngrams) / np.maximum(ngram_counts, 1)
        return np.divide(
            hit_rates - fp_rates,
            1 - fp_rates,
            out=np.zeros_like(hit_rates),
            where=fp_rates < 1,
        ).clip(0, 1)


def bloom_row_indices(ngram_hash: Column, n_rows: int) -> Column:
    """Return the Bloom filter row indices for an n-gram hash. Must match ``_bloom_row_indices_numpy``."""
    base = ngram_hash.bitwiseAND(0xFFFFFFFF)
    step = shiftrightunsigned(ngram_hash, 32).bitwiseOR(1)
    return array([(base + i * step) % n_rows for i in range(N_HASHES)])


def _bloom_row_indices_numpy(hashes: np.ndarray, n_rows: int) -> np.ndarray:
    base = hashes.astype(np.uint32)
    step = (hashes >> 32).astype(np.uint32) | 1
    return np.stack([(base + i * step) & (n_rows - 1) for i in range(N_HASHES)])


def _count_set_bits_before(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Count the set ``bits`` before each position, using popcounts over 64-bit words."""
    packed = np.packbits(bits, bitorder="little")
    words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
    word_indices = positions >> 6
    bit_offsets = (positions & 63).astype(np.uint64)
    prefix_sums = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
    return prefix_sums[word_indices] + np.bitwise_count(
        words[word_indices] & (np.uint64(1) << bit_offsets) - np.uint64(1)
    )
