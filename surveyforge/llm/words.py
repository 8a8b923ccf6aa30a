"""Word and shingle hashes of whole Arrow text batches, without a Python object per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; ``A`` to ``Z`` count as ``a`` to ``z``. Work memory follows ``SEGMENT``, not the longest
text, unless a single word is longer than that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 20
SHINGLE = 5

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (finaliser of the SplitMix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        _powers[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n, SEGMENT), base, np.uint64)]))
                      for base in (np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64)))]
    return _powers


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the row bounds in them; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and each row's bounds among the words."""
    hashes, starts, ends, lo = [], [], [], 0
    while lo < len(raw):
        hi = lo + SEGMENT
        if hi < len(raw):
            gaps = np.flatnonzero(_SPACE[raw[lo:hi]])
            row = bounds[np.searchsorted(bounds, hi, "right") - 1]
            cut = max(lo + gaps[-1] + 1 if len(gaps) else lo, row)
            while cut <= lo:  # one word fills the segment: take it whole
                after = np.flatnonzero(_SPACE[raw[hi:hi + SEGMENT]])
                row = bounds[np.searchsorted(bounds, hi)]
                cut = min(hi + after[0] if len(after) else len(raw) if hi + SEGMENT >= len(raw) else lo, row)
                if not len(after) and row > hi + SEGMENT:
                    cut, hi = lo, hi + SEGMENT
            hi = cut
        hi = min(hi, len(raw))
        part = raw[lo:hi]
        solid = ~_SPACE[part]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        inner = bounds[np.searchsorted(bounds, lo, "right"):np.searchsorted(bounds, hi)] - lo
        first[inner] |= solid[inner]  # a new row starts a new word
        last[inner - 1] |= solid[inner - 1]
        a, b = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LOWER[part] * up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[b + 1] - sums[a]) * down[a] + (b - a).astype(np.uint64)))
        starts.append(a + lo)
        ends.append(b + lo + 1)
        lo = hi
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    at = np.concatenate(starts)
    return np.concatenate(hashes), at, np.concatenate(ends), np.searchsorted(at, bounds)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each word (fewer at the end of the input)."""
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + padded[k:k + len(words)]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Each text's sorted set of shingle hashes; a text of fewer words is one shingle, no words none."""
    for piece in slices(texts):
        words, _, _, rows = word_hashes(*text_buffer(piece))
        runs = sequence_hashes(words, size)
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            else:
                yield sequence_hashes(words[a:b], size)[:1]


def slices(texts: pa.Array, size: int = 4 * SEGMENT) -> Iterator[pa.Array]:
    """Runs of rows with about ``size`` bytes of text, one row at least."""
    _, bounds = text_buffer(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + size, "right")) - 1)
        yield texts.slice(lo, hi - lo)
        lo = hi
