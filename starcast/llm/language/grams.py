"""Extract character n-grams of up to ``MAX_NGRAM_ORDER`` characters from lowercased words, including word boundaries.

A word consists of letters and combining marks, which many scripts use for vowels. Precomposed and decomposed accents
produce the same n-grams.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import GOLDEN_RATIO_64, mix64
from starcast.llm.texts import EncodedParts, TextBuffer

MAX_NGRAM_ORDER = 4

# Lowercases ASCII letters and keeps non-ASCII bytes. All other ASCII bytes map to zero and act as word separators.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte >= 0x80 or chr(byte).isalpha() else 0
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)

# NFC normalization is quadratic in the length of a run of combining marks, so very long words are normalized in chunks.
_WORD_CHUNK_PATTERN = re.compile("[^ ]{1,256}")


@dataclass(frozen=True)
class NGrams:
    """The ``words`` of a batch of texts and their n-gram ``hashes``. ``offsets`` marks each distinct word's first hash."""

    words: EncodedParts
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NGrams:
        """Extract and hash the n-grams of ``texts``.

        Every letter is an n-gram and every n-gram contains a letter, so a text has none if and only if it has no letters.
        """
        words = TextBuffer.of(texts).runs(_BYTE_NORMALIZATION_TABLE)
        joined_words = " " + TextBuffer.of(words.distinct, b" ").data.tobytes().decode(
            errors="replace"
        )
        code_points = np.frombuffer(
            _normalize_nfc(joined_words).encode("utf-32-le"), np.uint32
        )
        characters, is_letter = _normalize_code_points(
            np.pad(code_points, (0, MAX_NGRAM_ORDER))
        )

        hashes = np.empty((len(code_points), MAX_NGRAM_ORDER), np.uint64)
        is_valid = np.empty((len(code_points), MAX_NGRAM_ORDER), bool)
        window_hashes = np.ones(len(code_points), np.uint64)
        has_letter = False
        within_word = True
        for order in range(MAX_NGRAM_ORDER):
            last_chars = characters[order : order + len(code_points)]
            hashes[:, order] = window_hashes = (
                window_hashes * GOLDEN_RATIO_64 + last_chars
            )
            has_letter = has_letter | is_letter[order : order + len(code_points)]
            is_valid[:, order] = has_letter & within_word
            within_word = within_word & ((last_chars != 0) | (order == 0))
        indices = np.flatnonzero(is_valid)
        return cls(
            words,
            mix64(hashes.take(indices)),
            np.searchsorted(
                indices, MAX_NGRAM_ORDER * np.flatnonzero(code_points == 0x20)
            ),
        )

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, given per distinct word, over all the words of each text."""
        return np.diff(
            np.append(0, np.cumsum(word_values.take(self.words.codes)))[
                self.words.offsets
            ]
        )


def _normalize_nfc(text: str) -> str:
    """Normalize space-separated words to Unicode NFC, which never adds or removes a space."""
    if unicodedata.is_normalized("NFC", text):
        return text
    return _WORD_CHUNK_PATTERN.sub(
        lambda match: unicodedata.normalize("NFC", match[0]), text
    )


def _normalize_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points, with zero for anything but letters and marks, and a mask of the letters."""
    counts = np.bincount(code_points)
    lowercase = np.zeros(len(counts), np.uint64)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            lowercase[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return lowercase.take(code_points), is_letter.take(code_points)
