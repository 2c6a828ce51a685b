"""Align the output of two tokenizers on the same texts, and count the aligned token id pairs across a corpus."""

from starcast.llm.alignment.aligner import align
from starcast.llm.alignment.links import LinkCensus
from starcast.llm.alignment.tokenizer_files import (
    ByteLevelBpe,
    SentencePiece,
    Tokenizer,
)

__all__ = ["ByteLevelBpe", "LinkCensus", "SentencePiece", "Tokenizer", "align"]
