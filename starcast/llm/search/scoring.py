"""Tokenization and BM25 scoring. Integer arithmetic keeps scores and ties independent of summation order."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, ln

from starcast.llm.texts import EncodedParts, TextBuffer

# The lookup table maps each term byte to its normalized form and each delimiter to zero.
_TERM_BYTES = (string.digits + string.ascii_letters).encode() + bytes(
    range(0x80, 0x100)
)
_BYTE_NORMALIZATION_TABLE = np.zeros(256, np.uint8)
_BYTE_NORMALIZATION_TABLE[list(_TERM_BYTES)] = list(_TERM_BYTES.lower())


def tokenize_terms(texts: pa.Array) -> EncodedParts:
    """Split texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z. Nulls yield no terms."""
    return TextBuffer.of(texts).runs(_BYTE_NORMALIZATION_TABLE)


@dataclass(frozen=True)
class Bm25:
    """BM25 scorer. A document's score is the sum of ``weight`` times ``saturation`` over the distinct query terms.

    Attributes:
        k1_tenths: the saturation parameter k1, in tenths. k1 is the term frequency at which a term contributes half
            its maximum score in a document of average length.
        b_percent: the document length normalization parameter b, as a percentage.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative, and b must be a percentage: {self}"
            )

    @staticmethod
    def weight(doc_freq: Column, n_documents: int) -> Column:
        """Return a term's inverse document frequency, in thousandths. The result is never negative."""
        return floor(1000 * ln(lit(2.0 * n_documents + 2) / (2 * doc_freq + 1)))

    def length_factors(
        self, lengths: np.ndarray, n_documents: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length normalization factor for ``k1``, as a percentage.

        Uses Python integers because the intermediate products can overflow 64 bits.
        """
        relative_lengths = [
            self.b_percent * length * n_documents // total_length
            for length in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(relative_lengths, np.int64)

    def saturation(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequency, in millionths. Score upper bounds rely on it being non-decreasing."""
        return (
            1_000_000_000
            * term_freqs
            // np.maximum(1000 * term_freqs + self.k1_tenths * length_factors, 1)
        )
