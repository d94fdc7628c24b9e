"""Prediction by partial matching: probabilities of bytes from a trie of byte contexts.

A byte is predicted from the longest context in which it was seen. Every shorter
context costs an escape: each different byte seen in a context gives up half of
one of its counts for bytes that are new there. Bytes that a longer context would
have predicted are excluded from the shorter one. The trie is held as sorted
arrays: a gram is the context, latest byte first, followed by the predicted byte,
packed into 64 bits.
"""

from __future__ import annotations

import numpy as np

#: Context bytes; with the predicted byte a gram has ORDER + 1 bytes.
ORDER = 5
_BYTE = np.uint64(8)


def byte_grams(data: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Gram of every byte of ``data`` after the first ``order`` bytes."""
    size = len(data) - order
    grams = np.zeros(size, np.uint64)
    for back in range(1, order + 1):
        grams = (grams << _BYTE) | data[order - back:order - back + size]
    return (grams << _BYTE) | data[order:]


def shorten(grams: np.ndarray, order: int, shorter: int) -> np.ndarray:
    """Grams with only the latest ``shorter`` of their ``order`` context bytes."""
    context = grams >> np.uint64(8 * (order - shorter + 1))
    return (context << _BYTE) | (grams & np.uint64(255))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in a sorted table, whether the key is there)."""
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)


class Contexts:
    """Counts of one context length: grams, and per context the total, the distinct bytes and what a longer context excludes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, shorter: Contexts | None):
        self.grams, self.counts = grams, counts
        contexts = grams >> _BYTE
        first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])) if len(grams) else np.zeros(0, np.int64)
        self.contexts = contexts[first]
        self.distinct = np.diff(np.append(first, len(grams)))
        self.totals = np.add.reduceat(counts, first) if len(grams) else counts
        if shorter is not None and len(grams):
            # How often the shorter context saw the bytes that this context knows.
            length = self.length = shorter.length + 1
            at, _ = find(shorter.grams, shorten(grams, length, length - 1))
            self.excluded = np.add.reduceat(shorter.counts[at], first)
        else:
            self.length = 0 if shorter is None else shorter.length + 1
            self.excluded = np.zeros(len(self.contexts), counts.dtype)


def build_contexts(grams: np.ndarray, counts: np.ndarray, order: int,
                   start: tuple[Contexts, ...] = ()) -> tuple[Contexts, ...]:
    """Tables of all context lengths up to ``order`` from counted grams, continuing the short ones in ``start``."""
    tables = list(start)
    for length in range(len(start), order + 1):
        tables.append(Contexts(*summed(shorten(grams, order, length), counts), tables[-1] if tables else None))
    return tuple(tables)


def gram_costs(grams: np.ndarray, tables: tuple[Contexts, ...]) -> np.ndarray:
    """Log10 probability of each gram's last byte after its context."""
    order = len(tables) - 1
    cost = np.zeros(len(grams))
    todo = np.arange(len(grams))
    excluded, seen = np.zeros(len(grams)), np.zeros(len(grams))
    for length in range(order, -1, -1):
        table = tables[length]
        keys = shorten(grams[todo], order, length)
        at, known = find(table.contexts, keys >> _BYTE)
        if len(table.contexts):
            left = np.where(known, table.distinct[at] - seen[todo], 0)
            mass = np.where(left > 0, table.totals[at] - excluded[todo], 1)
            place, hit = find(table.grams, keys)
            with np.errstate(divide="ignore"):
                cost[todo] += np.where(hit, np.log10((table.counts[place] - 0.5) / mass),
                                       np.where(known & (left > 0), np.log10(0.5 * np.maximum(left, 1) / mass), 0))
            seen[todo] = np.where(known, table.distinct[at], 0)
            excluded[todo] = np.where(known, table.excluded[at], 0)
            todo = todo[~hit]
    cost[todo] -= np.log10(256 - seen[todo])
    return cost
