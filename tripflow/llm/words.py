"""Word and shingle hashes of whole text columns, computed batch-wise with numpy.

A word is a maximal run of word bytes of the UTF-8 text; which bytes those are is given
by a byte table. Hashes have 64 bits and depend on nothing but the word, so that they
agree across tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijective scrambling of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_table(separators: set[int]) -> np.ndarray:
    """A random value for each byte; 0 for separators; A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _POWER)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


#: Words end at ASCII white space only.
SPACED = _byte_table({0x20, *range(0x09, 0x0E)})
#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = _byte_table(set(range(128)) - {*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"})

_powers = np.empty((2, 0), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        base = np.empty((2, max(n, SLICE_BYTES)), np.uint64)
        base[0], base[1] = _POWER, _INVERSE
        base[:, 0] = 1
        _powers = np.cumprod(base, axis=1)
    return _powers


@dataclass
class Words:
    """The words of consecutive texts: those of text i are ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The number of its text, for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about a quarter of a megabyte: first text, bytes, and byte offsets of the texts.

    A longer text is a run of its own. NULL counts as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """The hashed words of the texts that lie at ``offsets`` in ``data``."""
    n = len(data)
    if not n:
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    values = table[data]
    inside = values != 0
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    powers = _powers_to(n)
    values *= powers[0, :n]
    sums = np.cumsum(values)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[stops] - before) * powers[1, starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int, whole_if_short: bool = True) -> Words:
    """The hashes of each ``size`` consecutive words of a text, in order, repeats included.

    A text of fewer words, but not none, has its whole sequence as one shingle, or none
    if ``whole_if_short`` is false.
    """
    counts = words.counts()
    made = np.maximum(counts - size + 1, (counts > 0).astype(counts.dtype) if whole_if_short else 0)
    bounds = np.concatenate([[0], np.cumsum(made)])
    total = int(bounds[-1])
    at = np.arange(total) + np.repeat(words.bounds[:-1] - bounds[:-1], made)
    stop = np.repeat(words.bounds[1:], made)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    out = np.zeros(total, np.uint64)
    for j in range(size):
        step = np.uint64(pow(_STEP, j + 1, 1 << 64))
        out += np.where(at + j < stop, padded[at + j] * step, np.uint64(0))
    return Words(mix(out), bounds)


def distinct(rows: Words) -> Words:
    """Each text's distinct hashes, in ascending order."""
    owners = rows.owners()
    order = np.lexsort((rows.hashes, owners))
    hashes = rows.hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return Words(hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owners[new], minlength=len(rows.bounds) - 1))]))


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``size`` words from each word on, and whether these lie in one text."""
    n = len(words.hashes)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    out = np.full(n, size, np.uint64)
    for j in range(size):
        out += padded[j : j + n] * np.uint64(pow(_STEP, j + 1, 1 << 64))
    left = np.repeat(words.bounds[1:], words.counts()) - np.arange(n)
    return mix(out), left >= size


def winnowed(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the smallest hash of a shorter run among the ``size`` words from it on.

    Two equal runs of ``size`` words have the same value. Neighbouring runs mostly share it,
    so that few distinct values stand for a text. The second array is that of ``runs``.
    """
    short = (size + 1) // 2
    grams, _ = runs(words, short)
    n, width = len(grams), size - short + 1
    padded = np.concatenate([grams, np.full(width, np.iinfo(np.uint64).max, np.uint64)])
    low = grams
    for j in range(1, width):
        low = np.minimum(low, padded[j : j + n])
    return mix(low + np.uint64(size)), np.repeat(words.bounds[1:], words.counts()) - np.arange(n) >= size
