"""Vectorised views of document texts as UTF-8 bytes, for use inside tasks.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts of a record batch are joined into blocks of
bounded size, so that numpy works on a few megabytes at a time whatever the
number or length of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
BLOCK_TEXTS = 1 << 14

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 12, 0xD6E8FEB86659FD93, np.uint64), dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts as UTF-8; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def text_blocks(texts: list[bytes], limit: int = BLOCK_BYTES, most: int = BLOCK_TEXTS) -> Iterator[tuple[int, int]]:
    """Ranges [first, last) of texts of at most ``limit`` bytes and ``most`` texts; a longer text stands alone."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and (size + len(text) > limit or i - first == most):
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


class WordBlock:
    """Hashed words of a few documents.

    ``hashes`` holds one 64-bit hash per word, ``doc`` the word's document
    (counted from 0 in the block) and ``bounds`` the first word of each
    document, with the total at the end. ``space`` tells for every byte whether it
    separates words.
    """

    def __init__(self, texts: list[bytes], space: np.ndarray = SPACE):
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        space = space[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.bounds = np.searchsorted(starts, text_starts)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        if len(starts):
            at = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
            letters = (data + np.uint64(1)) * _POWERS[at % len(_POWERS)]
            letters[space] = 0
            self.hashes = mix64(np.add.reduceat(letters, starts) + _WORD_FACTOR * (ends - starts).astype(np.uint64))
        else:
            self.hashes = np.zeros(0, np.uint64)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, hash) of every run of ``width`` words; a shorter document is one run of all its words."""
        size = len(self.hashes)
        padded = np.append(self.hashes, np.zeros(width, np.uint64))
        runs = np.zeros(size, np.uint64)
        for factor, j in zip(_POWERS[1:], range(width)):
            runs += padded[j:j + size] * factor
        counts, first = np.diff(self.bounds), self.bounds[:-1]
        whole = np.arange(size) <= (self.bounds[1:] - width)[self.doc]
        for i in np.flatnonzero((counts > 0) & (counts < width)).tolist():
            own = self.hashes[first[i]:self.bounds[i + 1]]
            runs[first[i]], whole[first[i]] = (own * _POWERS[1:len(own) + 1]).sum(dtype=np.uint64), True
        return self.doc[whole], mix64(runs[whole])
