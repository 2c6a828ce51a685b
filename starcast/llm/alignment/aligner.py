"""A column function that encodes full texts with two tokenizers, A and B, and aligns their tokens by byte offset.

If neither tokenizer merges across word boundaries, a text's alignment is the concatenation of its words' alignments.
Encoding dominates the cost, so each task encodes and aligns each distinct word once and caches the frequent ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, try_validate_utf8
from pyspark.sql.pandas.types import from_arrow_type

from starcast.llm.alignment.galloping import intersect
from starcast.llm.alignment.tokenizer_files import Tokenizer
from starcast.llm.arrays import offsets_of
from starcast.llm.texts import EncodedParts, TextBuffer, slices

_INT_LIST_TYPE = pa.list_(pa.int32())
ALIGNMENT_TYPE = pa.struct(
    dict.fromkeys(
        ["a_ids", "b_ids", "a_stops", "b_stops", "overlap_starts", "overlap_stops"],
        _INT_LIST_TYPE,
    )
)

# Lookup table of UTF-8 leading bytes that can never start a whitespace character. U+0085 and U+00A0 start with 0xC2,
# and all other non-ASCII whitespace starts with 0xE1 to 0xE3.
_IS_WORD_START_BYTE = np.arange(256) > 0x20
_IS_WORD_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False

_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 4096
_MEMORY_BYTES = 64 << 20


def align(text: Column | str, a: Tokenizer, b: Tokenizer) -> Column:
    """Encode the text, prefixed with a space, with both tokenizers and return a struct of tokens and their alignment.

    ``a_ids``, ``b_ids``
        the token ids, excluding special tokens.
    ``a_stops``, ``b_stops``
        one entry per *group*: the number of tokens on each side before a byte offset where both sides end a token.
    ``overlap_starts``, ``overlap_stops``
        one entry per A token: the range of B tokens that overlap it by at least one byte.

    All six arrays are empty if the text is null, empty or invalid UTF-8, or if either side's tokens do not decode back
    to it exactly. Texts are never truncated, and identical texts produce identical results.
    """

    @arrow_udf(from_arrow_type(ALIGNMENT_TYPE))
    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(a, b)
        for batch in batches:
            yield from map(aligner.align, slices(batch, _SLICE_BYTES))

    return align_batches(coalesce(try_validate_utf8(text), lit("")))


class Aligner:
    """Computes token alignments for Arrow arrays of non-null texts."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self._sides = _LoadedTokenizer(a), _LoadedTokenizer(b)
        self._keeps_words_apart = a.keeps_words_apart and b.keeps_words_apart
        self._known = self._align_words(pa.array([], pa.large_binary()))

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Return one alignment struct per text, as documented in the ``align`` column function."""
        words = self._words(texts)
        cache_rows = self._look_up(words.distinct)[words.codes]
        offsets = words.offsets
        n_invalid_words = np.diff(
            offsets_of(
                self._known["a_ids"].value_lengths().to_numpy()[cache_rows] == 0
            )[offsets]
        )
        if n_invalid_words.any():
            cache_rows = cache_rows[np.repeat(n_invalid_words == 0, np.diff(offsets))]
            offsets = offsets_of(np.diff(offsets) * (n_invalid_words == 0))
        return _concat_word_alignments(
            self._known.select(ALIGNMENT_TYPE.names).take(cache_rows), offsets
        )

    def _words(self, column: pa.Array) -> EncodedParts:
        """Prefix each non-empty text with a space, and split it before every single space between two words."""
        column = column.cast(pa.binary())
        texts = TextBuffer.of(
            pc.if_else(
                pc.equal(column, b""),
                column,
                pc.binary_replace_slice(column, 0, 0, " "),
            ),
            b"",
        )
        data = texts.data
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._keeps_words_apart:
            is_boundary[1:-2] = (
                (data[:-2] > 0x20)
                & (data[1:-1] == 0x20)
                & _IS_WORD_START_BYTE.take(data[2:])
            )
        is_boundary[texts.offsets] = True
        return texts.cut(np.flatnonzero(is_boundary))

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache row of each distinct word, aligning and caching any misses.

        Eviction keeps the oldest entries, since the words seen first tend to be the most frequent.
        """
        if self._known.nbytes > _MEMORY_BYTES:
            self._known = self._known[: len(self._known) // 2]
        word_indices = (
            pc.index_in(self._known["word"], value_set=words).fill_null(-1).to_numpy()
        )
        cache_rows = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_rows[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [self._known, self._align_words(words.take(misses))]
        )
        return cache_rows

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        """Return each ``word`` with its alignment fields, which are empty if either tokenizer fails to round-trip it."""
        encoded = [tokenizer.encode(words) for tokenizer in self._sides]
        is_lossless = pc.and_(
            *(
                pc.equal(tokenizer.spell(ids), words)
                for tokenizer, ids in zip(self._sides, encoded)
            )
        )
        a_ids, b_ids = encoded = [
            _clear_lists(ids, ~is_lossless.to_numpy(zero_copy_only=False))
            for ids in encoded
        ]
        a_ends, b_ends = (
            np.cumsum(tokenizer.sizes[ids.values.to_numpy()])
            for tokenizer, ids in zip(self._sides, encoded)
        )
        a_offsets = a_ids.offsets.to_numpy()
        b_offsets = b_ids.offsets.to_numpy()

        ranks, is_common = intersect(a_ends, a_offsets, b_ends, b_offsets)
        a_word_starts, b_word_starts = (
            np.repeat(offsets[:-1], np.diff(a_offsets))
            for offsets in (a_offsets, b_offsets)
        )
        overlap_stops = ranks + 1 - b_word_starts
        common_indices = np.flatnonzero(is_common)
        group_offsets = np.searchsorted(common_indices, a_offsets)
        positions = {
            "a_stops": (
                group_offsets,
                common_indices + 1 - a_word_starts[common_indices],
            ),
            "b_stops": (group_offsets, overlap_stops[common_indices]),
            "overlap_starts": (
                a_offsets,
                np.append(0, ranks + is_common)[:-1] - b_word_starts,
            ),
            "overlap_stops": (a_offsets, overlap_stops),
        }
        list_columns = {
            name: pa.ListArray.from_arrays(*parts).cast(_INT_LIST_TYPE)
            for name, parts in positions.items()
        }
        return pa.record_batch(
            {"word": words, "a_ids": a_ids, "b_ids": b_ids} | list_columns
        )


class _LoadedTokenizer:
    """A loaded tokenizer. ``sizes`` holds the byte length of each token."""

    def __init__(self, tokenizer: Tokenizer):
        self._encode = tokenizer.encoder()
        self._surfaces = pa.array(tokenizer.surfaces, pa.large_binary())
        self.sizes = pc.binary_length(self._surfaces).to_numpy()

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of token ids."""
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            strings[start : start + _WORDS_PER_CALL]
            for start in range(0, len(strings), _WORDS_PER_CALL)
        )
        return pa.chunked_array(
            [pa.array(self._encode(batch), _INT_LIST_TYPE) for batch in batches],
            _INT_LIST_TYPE,
        ).combine_chunks()

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self._surfaces.take(ids.values))
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))


def _concat_word_alignments(
    words: pa.RecordBatch, offsets: np.ndarray
) -> pa.StructArray:
    """Concatenate each text's word alignments, shifting positions by the token count of the preceding words."""

    def count_preceding_tokens(ids: pa.ListArray) -> np.ndarray:
        starts = ids.offsets.to_numpy()
        return starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))

    a_shift = count_preceding_tokens(words["a_ids"])
    b_shift = count_preceding_tokens(words["b_ids"])
    fields = []
    shifts = {
        "a_stops": a_shift,
        "b_stops": b_shift,
        "overlap_starts": b_shift,
        "overlap_stops": b_shift,
    }
    for name in ALIGNMENT_TYPE.names:
        starts, values = words[name].offsets.to_numpy(), words[name].values.to_numpy()
        if name in shifts:
            values = values + np.repeat(shifts[name], np.diff(starts))
        fields.append(pa.ListArray.from_arrays(starts[offsets], values))
    return pa.StructArray.from_arrays(fields, type=ALIGNMENT_TYPE)


def _clear_lists(lists: pa.ListArray, mask: np.ndarray) -> pa.ListArray:
    sizes = lists.value_lengths().to_numpy()
    return pa.ListArray.from_arrays(
        offsets_of(sizes * ~mask), lists.values.filter(np.repeat(~mask, sizes))
    )
