"""Bit-sliced Bloom signatures of documents (Faloutsos and Christodoulakis, TOIS 1984; Goodwin et al., SIGIR 2017).

A document's signature is a Bloom filter of its terms. Signatures are stored transposed: a *slice* contains one bit
from each document, so ANDing the few slices that a term hashes to gives a bitmap of all documents that may contain
it. There are no false negatives.

Membership alone gives loose score bounds, so a term is inserted once for each term frequency *level* it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starcast.llm.arrays import mix64, concat_ranges

# Minimum term frequency of each level: 1 through 4, then growing by roughly 1.5x per level.
TERM_FREQUENCY_LEVELS = np.unique(
    [base << shift for base in (1, 3) for shift in range(32)]
)

# Minimum signature bits per entry, which limits the false positive rate to about 1%.
_BITS_PER_ENTRY = 10
_N_HASHES = 4


def count_levels_reached(term_freqs: np.ndarray) -> np.ndarray:
    """Return the number of levels each term frequency reaches, which is the term's number of Bloom filter entries."""
    return np.searchsorted(TERM_FREQUENCY_LEVELS, term_freqs, "right")


def signature_bits(n_entries: np.ndarray) -> np.ndarray:
    """Return each signature's bit length, rounded up to a power of two so similar-sized documents can share slices."""
    return 1 << np.ceil(np.log2(np.maximum(_BITS_PER_ENTRY * n_entries, 256))).astype(
        np.int64
    )


@dataclass(frozen=True)
class BitSlicedSignatures:
    """Equal-length signatures for ``n_documents`` documents. Each row of ``bits`` is a slice, packed into bytes."""

    bits: np.ndarray
    n_documents: int

    @classmethod
    def build(
        cls,
        n_bits: int,
        doc_indices: np.ndarray,
        term_hashes: np.ndarray,
        n_levels: np.ndarray,
    ) -> BitSlicedSignatures:
        """Build signatures by inserting each term at its first ``n_levels`` levels.

        ``doc_indices`` gives each term's zero-based document index and must be sorted in ascending order.
        """
        n_documents = int(doc_indices[-1]) + 1
        signatures = np.zeros(n_documents * n_bits, bool)
        bit_offsets = np.repeat(doc_indices * n_bits, n_levels)
        levels = concat_ranges(np.zeros_like(n_levels), n_levels)
        for slice_indices in _iter_slice_indices(
            np.repeat(term_hashes, n_levels), levels, n_bits
        ):
            signatures[bit_offsets + slice_indices] = True
        return cls(
            np.packbits(signatures.reshape(n_documents, n_bits).T, axis=1), n_documents
        )

    @classmethod
    def read(cls, packed: bytes, n_documents: int) -> BitSlicedSignatures:
        """Deserialize signatures from the raw bytes of ``bits``."""
        return cls(
            np.frombuffer(packed, np.uint8).reshape(-1, (n_documents + 7) // 8),
            n_documents,
        )

    def levels(self, term_hashes: np.ndarray) -> np.ndarray:
        """Estimate the number of levels each term reaches in each document. Never underestimates."""
        n_levels = np.zeros((len(term_hashes), self.n_documents), np.uint8)
        active_terms = np.arange(len(term_hashes))
        doc_bitmaps = np.full((len(term_hashes), self.bits.shape[1]), 0xFF, np.uint8)
        for level in range(len(TERM_FREQUENCY_LEVELS) - 1):
            for slice_indices in _iter_slice_indices(
                term_hashes[active_terms], np.array(level), len(self.bits)
            ):
                doc_bitmaps &= self.bits[slice_indices]
            has_match = doc_bitmaps.any(axis=1)
            active_terms = active_terms[has_match]
            doc_bitmaps = doc_bitmaps[has_match]
            if not len(active_terms):
                break
            n_levels[active_terms] += np.unpackbits(
                doc_bitmaps, axis=1, count=self.n_documents
            )
        return n_levels


def _iter_slice_indices(
    term_hashes: np.ndarray, levels: np.ndarray, n_bits: int
) -> Iterator[np.ndarray]:
    """Yield the entries' slice indices for each hash function, using double hashing."""
    hashes = mix64(term_hashes + levels.astype(np.uint64))
    step = hashes >> 32 | 1
    for _ in range(_N_HASHES):
        yield (hashes & np.uint64(n_bits - 1)).view(np.int64)
        hashes += step
