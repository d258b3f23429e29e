"""Words and word shingles of whole Arrow batches, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Hashes depend on the bytes alone, so they agree between tasks and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
# A slice has fewer rows than this, so that a row number fits beside a 48-bit hash.
SLICE_ROWS = 1 << 15

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=_U)) | _U(1)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(n, _BASE, _U), np.full(n, _INVERSE, _U)
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        return self.up, self.down


_POWERS = _Powers()


@dataclass(frozen=True)
class Words:
    """Words of some texts: row i has the words ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte positions in the row's text
    ends: np.ndarray


def slices(texts: pa.Array, *more: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """Cut equally long binary arrays into slices of bounded size, row by row in step."""
    columns = (texts, *more)
    sizes = sum(np.diff(_offsets(c)) for c in columns)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + SLICE_BYTES, "right"))
        stop = min(max(stop, start + 1), start + SLICE_ROWS - 1, len(texts))
        yield tuple(c.slice(start, stop - start) for c in columns)
        start = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, np.int64)
    raw = np.frombuffer(texts.buffers()[1], np.int32)
    return raw[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of a slice of binary texts; null texts have no words.

    With ``lower``, the letters A to Z count as lower-case ones.
    """
    offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    data = _LOWER[data] if lower else data
    offsets = offsets - offsets[0]
    size = len(data)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~_BLANK[data]
    edge = np.zeros(size + 1, bool)  # where a text begins or ends
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    up, down = _POWERS.upto(size + 1)
    sums = np.zeros(size + 1, _U)
    np.cumsum(_VALUE[data] * up[:size], out=sums[1:])
    first = np.searchsorted(starts, offsets)
    own = np.repeat(offsets[:-1], np.diff(first))
    return Words(mix((sums[ends] - sums[starts]) * down[starts]), first, starts - own, ends - own)


def hash_shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words within a row, and the first one of each row.

    A row of one to four words has a single shingle of all its words.
    """
    counts = np.diff(words.first)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, _U)])
    n = len(words.hashes)
    total = np.zeros(n, _U)
    left = np.repeat(words.first[1:], counts) - np.arange(n)  # words from here to the row's end
    for j in range(SHINGLE_WORDS):
        total += np.where(left > j, padded[j:n + j], _U(0)) * _FACTORS[j]
    keep = left >= SHINGLE_WORDS
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    keep[words.first[short]] = True
    number = np.concatenate([[0], np.cumsum(keep)])
    return mix(total[keep]), number[words.first]
