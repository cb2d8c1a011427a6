"""Vectorised splitting and hashing of text inside Spark tasks.

Arrow batches are cut into slices of bounded size. Within a slice all texts lie in one byte array, so
words, their hashes and the hashes of word sequences come from a few numpy passes instead of a loop
over words. A prefix sum of ``value[byte] * base**position`` gives the hash of any byte range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Words between white space, and words of digits, letters and everything beyond ASCII.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes; a one-to-one mapping."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 ... base ** (n - 1)`` modulo 2**64; every step doubles the known part."""
    found = np.ones(n, dtype=np.uint64)
    known, factor = 1, np.array([base])
    while known < n:
        found[known : 2 * known] = found[: min(known, n - known)] * factor
        known, factor = 2 * known, factor * factor
    return found


class RangeHashes:
    """Hashes of byte ranges that depend on the bytes only, not on their position."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        self.back = powers(_INVERSE, len(data) + 1)
        np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def slices(batch: pa.RecordBatch, text: int, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """``(first row, texts as UTF-8)`` of consecutive slices; null texts are empty. A longer text is a slice of its own."""
    column = batch.column(text).cast(pa.binary())
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(column), 0)).cumsum()
    first = 0
    while first < len(sizes):
        done = sizes[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(sizes, done + max_bytes, side="right")))
        yield first, [t or b"" for t in column.slice(first, end - first).to_pylist()]
        first = end


@dataclass
class Words:
    """Words of several texts in order. ``first[d]`` is the first word of text ``d``; ``first[-1]`` counts all words."""

    hashes: np.ndarray
    text_no: np.ndarray
    first: np.ndarray

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words that stay within a text, and the number of each run's first word."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.full(count, n, dtype=np.uint64)
        for i in range(n):
            total = total * _BASE + self.hashes[i : i + count]
        inside = np.flatnonzero(self.text_no[:count] == self.text_no[n - 1 :])
        return mixed(total[inside]), inside

    def shingles(self, text: int, n: int) -> np.ndarray:
        """Distinct hashes of the runs of ``n`` words of one text, in order; a shorter text is one run."""
        own = self.hashes[self.first[text] : self.first[text + 1]]
        size = min(n, len(own))
        if not size:
            return np.empty(0, np.uint64)
        total = np.full(len(own) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            total = total * _BASE + own[i : i + len(total)]
        return np.unique(mixed(total))


def split_words(texts: list[bytes], kind: np.ndarray = SPACED) -> Words:
    """Words of the lower-cased (A-Z) texts; ``kind`` says for every byte value whether it belongs to a word."""
    data = LOWER[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
    inside = np.concatenate(([False], kind[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    first = np.searchsorted(starts, text_starts)
    return Words(
        RangeHashes(data)(starts, ends),
        np.repeat(np.arange(len(texts)), np.diff(first)),
        first,
    )
