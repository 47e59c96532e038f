"""64-bit ids of byte strings inside a text, computed for all positions at once.

A prefix table turns the id of any span into two lookups, so overlapping spans
(q-grams, words, chunks, shingles) cost the same as disjoint ones.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1) modulo 2 ** 64, grown by doubling."""
    table = _powers[base]
    while len(table) < size:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
        _powers[base] = table
    return table[:size]


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value, so that comparisons and masks see all of them."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def prefix_table(data: np.ndarray) -> np.ndarray:
    """The table that `span_ids` reads; `data` holds the bytes of one text."""
    table = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOLS[data] * _power_table(_BASE, len(data)), out=table[1:])
    return table


def span_ids(table: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """An id per span [start, end); equal bytes have equal ids."""
    shift = _power_table(_INVERSE, len(table))
    return scramble((table[ends] - table[starts]) * shift[starts])


def gram_ids(table: np.ndarray, size: int) -> np.ndarray:
    """The ids of all spans of `size` bytes, by start."""
    count = max(0, len(table) - size)
    return scramble((table[size:] - table[:count]) * _power_table(_INVERSE, count)) if count else np.zeros(0, np.uint64)


def lower_ascii(text: bytes) -> np.ndarray:
    """The bytes of a text with A-Z in lower case."""
    return np.frombuffer(text.lower(), np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space (0x20, 0x09-0x0D)."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def shingle_ids(text: bytes, words: int) -> np.ndarray:
    """The distinct runs of `words` words of a lower-cased text, sorted.

    A text with fewer words has its whole sequence as one shingle, and one
    without words has none.
    """
    data = lower_ascii(text)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    ids = span_ids(prefix_table(data), starts, ends)
    size = min(words, len(ids))
    rolled = np.zeros(len(ids) - size + 1, np.uint64)
    for place in range(size):
        rolled = scramble(rolled * np.uint64(_BASE) + ids[place : place + len(rolled)])
    return np.unique(rolled)
