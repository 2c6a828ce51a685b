"""SentencePiece encoding, n-best segmentation and decoding."""

from starcast.llm.pieces.codec import count_pieces, decode, encode, segmentations
from starcast.llm.pieces.vocabulary import Vocabulary

__all__ = ["Vocabulary", "count_pieces", "decode", "encode", "segmentations"]
