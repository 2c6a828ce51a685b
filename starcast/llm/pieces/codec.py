"""Column functions that encode and decode full texts in a single pass without a shuffle.

A piece cannot span two bytes that are never adjacent in any vocabulary piece, so a text's lattice splits at those
boundaries into independent *units*, mostly words. Units are deduplicated per batch and searched once. The n best paths
of a text differ from its best path only in the n - 1 units whose second-best path has the lowest score loss, and are
stored as edits to the best path.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
)

from starcast.llm.arrays import offsets_of
from starcast.llm.pieces.lattice import UNREACHABLE_SCORE, Lattice
from starcast.llm.pieces.vocabulary import SCORE_UNIT, Vocabulary
from starcast.llm.texts import TextBuffer, per_text

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "n_replaced": pa.int32(), "ids": _IDS_TYPE}
)
_N_BEST_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_TYPE = pa.struct(
    {"ids": _IDS_TYPE, "n_best": _N_BEST_TYPE, "lossless": pa.bool_()}
)

_SLICE_BYTES = 2 << 20
_SHORT_UNIT = 256
_NO_ALTERNATIVE = (1 << 31) - 1


def encode(text: Column | str, vocabulary: Vocabulary, n_best: int = 1) -> Column:
    """Encode a text as a struct of its best ``ids``, its ``n_best`` segmentations and a ``lossless`` round-trip flag.

    Each segmentation has a ``score`` and a list of ``edits`` relative to ``ids``; use ``segmentations`` to apply them.
    Segmentations are sorted best first, and fewer than ``n_best`` are returned only if no more exist. Ties for ``ids``
    are broken in favor of longer trailing pieces. For a BPE model, ``ids`` follows the model's merges and has score 0,
    except that U+2581 is not treated as a space.

    Texts are not truncated or normalized, so all valid UTF-8 is ``lossless`` if the vocabulary has byte fallback.
    A null text is treated as empty and has a single segmentation with no ids. The result depends only on the text:
    duplicate rows get identical results, other columns are ignored, and empty input produces empty output.
    """
    if n_best < 1:
        raise ValueError(f"n_best must be positive, not {n_best}")
    codec = PieceCodec(vocabulary)
    return per_text(
        lambda texts: codec.encode(texts, n_best),
        _ENCODED_TYPE,
        make_valid_utf8(text),
        _SLICE_BYTES,
    )


def count_pieces(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of ``ids`` that ``encode`` produces for a text."""
    return per_text(
        PieceCodec(vocabulary).count, pa.int64(), make_valid_utf8(text), _SLICE_BYTES
    )


def segmentations(encoded: Column) -> Column:
    """Expand an ``encode`` result into the ``score`` and full ``ids`` of each segmentation."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["n_replaced"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_path(path: Column) -> Column:
        ids = aggregate(
            sort_array(path["edits"], asc=False), encoded["ids"], apply_edit
        )
        return struct(path["score"].alias("score"), ids.alias("ids"))

    return transform(encoded["n_best"], expand_path)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces decode to an empty string, null and out-of-range ids are treated as the unknown piece, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    codec = PieceCodec(vocabulary)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield codec.decode(batch[start : start + 256])

    return make_valid_utf8(decode_batches(ids).cast("string"))


class PieceCodec:
    """Encodes and decodes Arrow arrays using a given vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lattice = Lattice(vocabulary)
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())
        self._separates = np.ones((256, 256), bool)
        self._separates[:, 0x80:0xC0] = False
        for piece_id in vocabulary.matchable:
            for byte_pair in pairwise(vocabulary.surfaces[piece_id]):
                self._separates[byte_pair] = False

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the pieces in each text's best path."""
        units, unit_codes, offsets = self._split(texts)
        if self._vocabulary.merge_ranks:
            lengths = self._lattice.merged_lengths(units)
        else:
            lengths = self._best_paths(units)[0].value_lengths().to_numpy()
        return pa.array(np.diff(offsets_of(lengths[unit_codes])[offsets]))

    def encode(self, texts: pa.Array, n: int) -> pa.Array:
        """Encode texts as the structs documented in the ``encode`` column function."""
        units, unit_codes, offsets = self._split(texts)
        paths, best_scores, second_scores = self._best_paths(units)
        unit_paths = paths.take(unit_codes)
        piece_offsets = unit_paths.offsets.to_numpy()
        ids = pa.ListArray.from_arrays(piece_offsets[offsets], unit_paths.values)

        candidates = _select_lowest_loss_units(
            np.minimum(best_scores - second_scores, _NO_ALTERNATIVE)[unit_codes],
            offsets,
            n - 1,
        )
        codes = np.unique(unit_codes[candidates[candidates >= 0]])
        alternatives = {}
        results = zip(
            codes,
            paths.take(codes).to_pylist(),
            self._lattice.n_best_paths(units.take(codes), n),
        )
        for code, best_ids, ranked in results:
            losses = [
                (ranked[0][0] - score, len(best_ids), alt_ids)
                for score, alt_ids in ranked
                if alt_ids != best_ids
            ]
            alternatives[code] = losses[: n - 1]

        n_best = []
        scores = np.diff(offsets_of(best_scores[unit_codes])[offsets])
        edit_starts = piece_offsets[candidates] - piece_offsets[offsets[:-1], None]
        for score, indices, starts in zip(
            scores.tolist(), candidates, edit_starts.tolist()
        ):
            choices = [
                (start, alternatives[unit_codes[idx]])
                for idx, start in zip(indices, starts)
                if idx >= 0
            ]
            n_best.append(
                [
                    ((score - loss) * SCORE_UNIT, edits)
                    for loss, edits in _combine_n_best(choices, n)
                ]
            )
        lossless = pc.equal(self.decode(ids), texts.cast(pa.binary()).fill_null(b""))
        return pa.StructArray.from_arrays(
            [ids, pa.array(n_best, _N_BEST_TYPE), lossless], type=_ENCODED_TYPE
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        flat = np.where(
            (flat >= 0) & (flat < len(self._surfaces)),
            flat,
            self._vocabulary.unknown_id,
        )
        offsets = offsets_of(ids.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._surfaces.take(flat), mask=ids.is_null()
            ),
            b"",
        )
        if not self._vocabulary.leading_space:
            return decoded
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )

    def _split(self, column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into units and return the distinct units, each unit's dictionary code, and per-text offsets."""
        column = column.cast(pa.binary())
        if self._vocabulary.leading_space:
            column = pc.if_else(
                pc.equal(column, b""),
                column,
                pc.binary_replace_slice(column, 0, 0, " "),
            )
        texts = TextBuffer.of(column, ending=b"")
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._separates.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.data)]
        units = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        return (
            units.dictionary,
            units.indices.to_numpy(),
            np.searchsorted(boundaries, texts.offsets),
        )

    def _best_paths(
        self, units: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Run ``Lattice.best_paths``, but search the rare long units individually so they do not slow the batch."""
        is_long = pc.binary_length(units).to_numpy() > _SHORT_UNIT
        paths, best_scores, second_scores = self._lattice.best_paths(
            units.filter(~is_long)
        )
        if not is_long.any():
            return paths, best_scores, second_scores
        long_paths = [
            [*top2, (UNREACHABLE_SCORE, [])]
            for top2 in self._lattice.n_best_paths(units.filter(is_long), 2)
        ]
        input_order = np.argsort(np.argsort(is_long, kind="stable"))
        return (
            pa.concat_arrays(
                [paths, pa.array([top2[0][1] for top2 in long_paths], _IDS_TYPE)]
            ).take(input_order),
            np.append(best_scores, [top2[0][0] for top2 in long_paths])[input_order],
            np.append(second_scores, [top2[1][0] for top2 in long_paths])[input_order],
        )


def _select_lowest_loss_units(
    losses: np.ndarray, offsets: np.ndarray, n: int
) -> np.ndarray:
    """Return the indices of each text's ``n`` lowest-loss units, padded with -1 if too few have an alternative."""
    selected = np.full((len(offsets) - 1, n), -1)
    nonempty_texts = np.flatnonzero(np.diff(offsets))
    packed_keys = losses << 32 | np.arange(len(losses))
    for rank in range(n):
        loss, indices = np.divmod(
            np.minimum.reduceat(packed_keys, offsets[nonempty_texts]), 1 << 32
        )
        selected[nonempty_texts, rank] = np.where(loss < _NO_ALTERNATIVE, indices, -1)
        packed_keys[indices] |= _NO_ALTERNATIVE << 32
    return selected


def _combine_n_best(choices: list[tuple[int, list]], n: int) -> list[tuple[int, list]]:
    """Return the loss and edits of the ``n`` lowest-loss combinations, using at most one alternative per start."""
    combined = [(0, [])]
    for start, alternatives in choices:
        extended = [
            (loss + delta, [*edits, (start, *edit)])
            for loss, edits in combined
            for delta, *edit in alternatives
        ]
        combined = heapq.nsmallest(n, combined + extended)
    return combined
