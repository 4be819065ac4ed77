"""Byte-level BPE vocabularies given as rank files, for use inside tasks."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import tiktoken

#: How the vocabulary splits text before merging: contractions, letters, digits, other signs, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteVocabulary:
    """A tokenizer without special tokens, and the length in bytes of each of its tokens."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size = max(ranks.values()) + 1
        self.lengths = np.zeros(self.size, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)


_LOADED: dict[int, ByteVocabulary] = {}


def vocabulary(ranks_file: bytes) -> ByteVocabulary:
    """This Python worker's vocabulary, built once."""
    key = hash(ranks_file)
    if key not in _LOADED:
        _LOADED[key] = ByteVocabulary(ranks_file)
    return _LOADED[key]


def read_ranks(path: str) -> bytes:
    return Path(path).read_bytes()
