"""Checksums of word sequences, put together from those of single words.

A dictionary holds distinct words, each between two delimiters, with the word's
CRC-32 and length. One pass of an Aho-Corasick automaton over a text finds the
words in order. The CRC-32 of two strings in a row follows from their own
checksums and the second one's length, so a sequence of words is never written
out or read again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np

# A to Z become a to z; all other ASCII characters but letters and digits become spaces.
_AS_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_SPACE = 32

# Bytes of text that are worked on at a time, but for a text that is longer alone.
SLICE_BYTES = 2_000_000


def _tables() -> list[np.ndarray]:
    """What 1, 2, 4, ... zero bytes do to a checksum, for each value of its four bytes."""
    after_zero = lambda crc: zlib.crc32(b"\0", crc) ^ zlib.crc32(b"\0")
    steps = [np.array([[after_zero(v << 8 * j) for v in range(256)] for j in range(4)], np.uint32)]
    while len(steps) < 32:
        steps.append(_apply(steps[-1], steps[-1]))
    return steps


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24])


_ZERO_BYTES = _tables()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of pairs of strings, from both checksums and the second string's length."""
    first = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        these = np.flatnonzero(length >> power & 1)
        first[these] = _apply(_ZERO_BYTES[power], first[these])
    return first ^ second


class WordReader:
    """Finds the words of texts with a dictionary that grows by what it has read.

    Words that the dictionary lacks are computed on the spot, so its size,
    bounded by `most_words`, only matters for speed.
    """

    def __init__(self, most_words: int = 100_000):
        self.most_words = most_words
        self.numbers: dict[bytes, int] = {}
        self.scanned = 0  # words that the automaton has
        self.automaton = None
        # Of each word: its checksum, that of a space and the word, and both strings' length.
        self.payload = np.empty((0, 3), np.int64)

    def read(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Payloads of all words in order, and where each text's words begin and end among them."""
        joined = b" " + b" ".join(texts).translate(_AS_WORDS) + b" "
        in_word = np.frombuffer(joined, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        begins, ends = edges[::2], edges[1::2]
        numbers = np.full(len(ends), -1, np.int64)
        if self.automaton:
            found = np.fromiter(chain.from_iterable(self.automaton.iter(joined.decode("latin-1"))), np.int64)
            numbers[np.searchsorted(ends, found[::2])] = found[1::2]
        new = np.flatnonzero(numbers < 0)
        if len(new):
            words = [joined[a:b] for a, b in zip(begins[new].tolist(), ends[new].tolist())]
            numbers[new] = self._add(words)
        payload = self.payload[numbers]
        self._learn()
        starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return payload, np.searchsorted(begins, starts)

    def _add(self, words: list[bytes]) -> list[int]:
        known, numbers = len(self.numbers), self.numbers
        found = [numbers.setdefault(word, len(numbers)) for word in words]
        fresh = list(numbers)[known:]
        rows = [(zlib.crc32(w), zlib.crc32(b" " + w), len(w) + 1) for w in fresh]
        self.payload = np.concatenate([self.payload, np.array(rows, np.int64).reshape(-1, 3)])
        return found

    def _learn(self) -> None:
        """Build the automaton anew once the known words have doubled; forget what is too much."""
        if len(self.numbers) > self.most_words:
            self.numbers = dict(list(self.numbers.items())[:self.most_words])
            self.payload = self.payload[:self.most_words]
        if len(self.numbers) >= min(2 * self.scanned + 1, self.most_words) > self.scanned:
            self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for word, number in self.numbers.items():
                self.automaton.add_word(f" {word.decode('latin-1')} ", number)
            self.automaton.make_automaton()
            self.scanned = len(self.numbers)


def runs_of_words(payload: np.ndarray, limits: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Checksums of all runs of 1, 2, ... `most` words joined by spaces, and each text's limits among them."""
    crc, spaced, length = payload[:, 0].astype(np.uint32), payload[:, 1].astype(np.uint32), payload[:, 2]
    text = np.repeat(np.arange(len(limits) - 1), np.diff(limits))
    runs, last = crc, np.arange(len(crc))
    for words in range(1, most + 1):
        if words > 1:
            longer = last + 1 < len(crc)
            runs, last = runs[longer], last[longer] + 1
            inside = text[last] == text[last - 1]
            runs, last = runs[inside], last[inside]
            runs = joined_crc(runs, spaced[last], length[last])
        yield runs, np.searchsorted(text[last], np.arange(len(limits)))


def slices(texts: Sequence[bytes], most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that have about `most_bytes` together."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most_bytes:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)
