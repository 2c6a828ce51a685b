"""Load tokenizers from files, along with the byte sequence for each token ID.

Only the driver reads the file. Its contents are serialized with the tasks, so executors need the tokenizer library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Protocol

Encoder = Callable[[list[str]], list[list[int]]]

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): byte for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}


class Tokenizer(Protocol):
    """The tokenizer interface required for alignment.

    Attributes:
        surfaces: the byte sequence for each token ID.
        keeps_words_apart: whether splitting text before a single space between two words leaves its tokens unchanged.
    """

    surfaces: Sequence[bytes]
    keeps_words_apart: bool

    def encoder(self) -> Encoder:
        """Load the tokenizer and return a function that encodes space-prefixed strings without special tokens."""


class ByteLevelBpe:
    """A byte-level BPE tokenizer in the ``tokenizers`` JSON format. Special token strings are encoded as plain text."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        vocab = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level tokenizer")
        id_to_bytes = {
            token_id: bytes(map(_CHAR_TO_BYTE.__getitem__, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        self.surfaces = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self.keeps_words_apart = (
            pre_tokenizer.get("use_regex", False)
            and not config["normalizer"]
            and all(token["special"] for token in added_tokens)
        )

    def encoder(self) -> Encoder:
        """See ``Tokenizer``. Parallelism is disabled by default so that each task uses only its own core."""
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


class SentencePiece:
    """A ``sentencepiece`` model, which represents a space as U+2581 and a fallback byte as ``<0xHH>``."""

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()
        model = self._load()
        self.surfaces = [
            (
                bytes([int(piece[1:-1], 16)])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]
        self.keeps_words_apart = not any(
            b" " in surface.lstrip(b" ") for surface in self.surfaces
        )

    def encoder(self) -> Encoder:
        """See ``Tokenizer``. The input's leading space is stripped if the model adds its own dummy prefix."""
        model = self._load()
        prefix_len = int(model.normalize("a").startswith("▁"))
        return lambda texts: model.encode(
            [text[prefix_len:] for text in texts], num_threads=1
        )

    def _load(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self._definition)
