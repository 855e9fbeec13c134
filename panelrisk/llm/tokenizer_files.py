"""Tokenizer files, read on the driver and sent to executors as bytes."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from importlib.metadata import version
from pathlib import Path
from typing import NamedTuple

import sentencepiece
import tokenizers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_NAME = "piece_bpe_32k.model"
LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}
MAX_FILE_BYTES = 128 << 20


class TokenizerFile(NamedTuple):
    """The contents of a tokenizer file and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str | None = None) -> TokenizerFile:
        """Read the tokenizer at ``path``, defaulting to ``DEFAULT_NAME`` in ``$TOKENIZER_DIR``."""
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Pass the path of a tokenizer, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_NAME}"
            )
        file = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_NAME))
        if file.suffix not in LIBRARIES:
            raise ValueError(
                f"A tokenizer file ends with one of {sorted(LIBRARIES)}, but got {file.name}"
            )
        if file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{file.name} is too large to send to every executor")
        return cls(LIBRARIES[file.suffix], file.read_bytes())

    def version_digest(self) -> str:
        """Return a digest of the file contents and library version, since either can change token counts."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()


def load_sentencepiece_processor(
    content: bytes,
) -> sentencepiece.SentencePieceProcessor:
    """Load a SentencePiece processor from a serialized model."""
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def make_token_counter(library: str, content: bytes) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text, without added special tokens, truncation or padding."""
    if library == "sentencepiece":
        processor = load_sentencepiece_processor(content)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
