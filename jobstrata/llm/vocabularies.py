"""Tokenizer file loading. Files are read on the driver and broadcast, so executors need no local copy."""

import os
from pathlib import Path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MAX_VOCABULARY_BYTES = 64 * 2**20


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, raising ValueError if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_bytes()
