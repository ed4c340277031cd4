"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import tiktoken

# How the vocabulary's texts are split before merging; a token never crosses a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The token that the vocabulary has besides those of its file, numbered after them.
# It stands for itself in texts: they are split at it before anything else.
ADDED = "<|endoftext|>"


class Encoder:
    """Ids of whole texts, in time that does not depend on how many different words there are."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._ids = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        added = max(ranks.values()) + 1
        self._added = array("I", [added]).tobytes()
        self.lengths = array("I", [0] * added + [len(ADDED)])
        for token, i in ranks.items():
            self.lengths[i] = len(token)

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit numbers."""
        if ADDED in text:
            return self._added.join(map(self.encode, text.split(ADDED)))
        return array("I", self._ids.encode_ordinary(text)).tobytes()


@lru_cache(maxsize=1)
def encoder(ranks_path: str) -> Encoder:
    """The process's encoder for a file of base64 tokens and their ranks."""
    return Encoder(ranks_path)
