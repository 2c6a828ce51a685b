"""Count statistics over full texts. Words are split on ASCII whitespace; words and lines are compared by 64-bit hash."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starcast.llm.arrays import changes, mix64, offsets_to_segment_ids
from starcast.llm.texts import (
    TextBuffer,
    HashedWords,
    hash_spans,
    hash_windows,
    per_text,
)

# Byte values included in each count. A code point is counted once, by its leading byte.
_BYTE_CLASSES = {
    "word_chars": bytes(
        [*range(0x09), *range(0x0E, 0x20), *range(0x21, 0x80), *range(0xC0, 0x100)]
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
    "n_stops": b".",
}
_REPEAT_WINDOW = 3

COUNT_FIELDS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_distinct_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_COUNTS_TYPE = pa.struct(dict.fromkeys(COUNT_FIELDS, pa.int64()))


def compute_text_counts(text: Column | str) -> Column:
    """Return a struct of the ``COUNT_FIELDS`` for a text. All counts are zero for a null text.

    Lines without words are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words``
    counts words that belong to a word trigram occurring more than once in the text.
    """
    return per_text(_count_batch, _COUNTS_TYPE, text)


def _count_batch(column: pa.Array) -> pa.Array:
    texts = TextBuffer.of(column)
    words = texts.words()
    word_text_ids = offsets_to_segment_ids(words.offsets)
    histograms = np.bincount(
        256 * offsets_to_segment_ids(texts.offsets) + texts.data,
        minlength=256 * len(texts),
    ).reshape(-1, 256)
    counts = {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }

    stops = np.flatnonzero(texts.data == ord("\n"))
    starts = np.append(0, stops[:-1] + 1)
    has_word = np.searchsorted(words.starts, stops) > np.searchsorted(
        words.starts, starts
    )
    line_hashes = hash_spans(texts.data, starts[has_word], stops[has_word])
    line_text_ids = texts.text_at(starts[has_word])

    counts["n_words"] = np.diff(words.offsets)
    counts["n_distinct_words"] = _n_distinct(words.hashes, word_text_ids, len(texts))
    counts["n_lines"] = np.bincount(line_text_ids, minlength=len(texts))
    counts["n_dup_lines"] = counts["n_lines"] - _n_distinct(
        line_hashes, line_text_ids, len(texts)
    )
    counts["n_repeat_words"] = np.bincount(
        word_text_ids[_flag_repeated_words(words, word_text_ids)], minlength=len(texts)
    )
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_FIELDS], type=_COUNTS_TYPE
    )


def _n_distinct(hashes: np.ndarray, text_ids: np.ndarray, n_texts: int) -> np.ndarray:
    composite_keys = hashes ^ mix64(text_ids)
    order = np.argsort(composite_keys)
    return np.bincount(
        text_ids[order[changes(composite_keys[order])]], minlength=n_texts
    )


def _flag_repeated_words(words: HashedWords, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to an n-gram repeated within the same text."""
    ngram_starts = np.flatnonzero(
        text_ids[: 1 - _REPEAT_WINDOW] == text_ids[_REPEAT_WINDOW - 1 :]
    )
    ngram_keys = hash_windows(words.hashes, _REPEAT_WINDOW)[ngram_starts] ^ mix64(
        text_ids[ngram_starts]
    )
    order = np.argsort(ngram_keys)
    is_first = changes(ngram_keys[order])
    repeated_starts = ngram_starts[order[~(is_first & np.roll(is_first, -1))]]
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_repeated
