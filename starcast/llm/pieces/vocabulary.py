"""The pieces of a SentencePiece model and their scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# Scores are stored as integer multiples of this unit, so sums and tie comparisons are exact.
SCORE_UNIT = 2.0**-20

# SentencePiece's space marker, its surface form for unknown characters, and their penalty relative to the rarest piece.
_SPACE_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Maps each piece id to its surface form and its score in multiples of ``SCORE_UNIT``.

    Attributes:
        surfaces: the bytes that each id decodes to. Empty for control pieces.
        scores: the log-probability of each id.
        matchable: the ids that can be matched against input text.
        byte_ids: the byte fallback id for each byte value. Empty if out-of-vocabulary characters map to ``unknown_id``.
        leading_space: whether a space is prepended to each text, so its first word is tokenized like the others.
        merge_ranks: for a BPE model, the merge rank of each piece's text. Ranks are not necessarily unique.
    """

    surfaces: Sequence[bytes]
    scores: np.ndarray
    matchable: Sequence[int]
    byte_ids: np.ndarray
    unknown_id: int
    leading_space: bool
    merge_ranks: Mapping[str, int] | None = None

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Load a SentencePiece model file. Only the driver needs the file and the ``sentencepiece`` package.

        A unigram model stores log-probabilities. A BPE model stores only its merge order, most frequent first, so
        piece probabilities are estimated from that order using Zipf's law. The lattice applies these scores only to
        pieces that the merges do not produce, so its best path matches the model's own tokenization.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ids = range(len(model))
        surfaces = [
            model.id_to_piece(i).replace(_SPACE_MARKER, " ").encode() for i in ids
        ]
        byte_ids = [i for i in ids if model.is_byte(i)]
        for i in ids:
            if model.is_control(i):
                surfaces[i] = b""
            elif model.is_byte(i):
                surfaces[i] = bytes([int(surfaces[i][1:-1], 16)])
        surfaces[model.unk_id()] = _UNKNOWN_SURFACE.encode()
        special_checks = (
            model.is_control,
            model.is_byte,
            model.is_unknown,
            model.is_unused,
        )
        matchable = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]

        piece_scores = np.array([model.get_score(i) for i in matchable])
        merge_ranks = None
        if (piece_scores == np.rint(piece_scores)).all():
            ranks = np.unique_inverse(-piece_scores).inverse_indices.tolist()
            merge_ranks = {
                surfaces[i].decode(): rank for i, rank in zip(matchable, ranks)
            }
            zipf_weights = 1 / np.arange(1, len(matchable) + 1)
            piece_scores = np.log(zipf_weights / zipf_weights.sum())
        scores = np.full(len(ids), piece_scores.min() - _UNKNOWN_PENALTY)
        scores[matchable] = piece_scores
        return cls(
            surfaces,
            np.rint(scores / SCORE_UNIT).astype(np.int64),
            matchable,
            np.array(sorted(byte_ids, key=surfaces.__getitem__), np.int32),
            model.unk_id(),
            leading_space=model.normalize("a").startswith(_SPACE_MARKER),
            merge_ranks=merge_ranks,
        )
