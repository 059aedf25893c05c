"""Words and word shingles of whole Arrow batches, hashed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64 bits and depend on
the text alone, so every task and every run gets the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = [9, 10, 11, 12, 13, 32]
_IS_WORD = np.ones(256, bool)
_IS_WORD[SPACES] = False
_ODD = np.random.default_rng(11).integers(0, 2**63, 4352, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Value of each byte, white space as nothing; the same with A-Z as a-z; factor of each place in a shingle.
_AS_WRITTEN, _PLACE = _ODD[:256].copy(), _ODD[256:]
_AS_WRITTEN[SPACES] = 0
_BYTE = _AS_WRITTEN.copy()
_BYTE[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 19


class Words(NamedTuple):
    """Words of several texts: text i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text starts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about size bytes of text, so memory doesn't follow the row count."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        cuts = np.unique(np.searchsorted(at, np.arange(0, at[-1] + size, size), "left").clip(0, len(batch)))
        for a, b in pairwise(np.unique([0, *cuts, len(batch)])):
            yield batch.slice(a, b - a)


def words(data: np.ndarray, at: np.ndarray, fold: bool = True) -> Words:
    """Split the texts data[at[i]:at[i + 1]] into words and hash these; fold takes A-Z as a-z."""
    value = _BYTE if fold else _AS_WRITTEN
    inside = _IS_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[:-1][np.diff(at) > 0]
    starts[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    s, e = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = np.zeros(len(s), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(s, np.arange(0, len(data), _BLOCK)), len(s)))
    for a, b in pairwise(cuts):
        low, high = s[a], e[b - 1]
        first = s[a:b] - low
        place = np.arange(high - low) - np.repeat(first, np.diff(np.append(first, high - low)))
        powers = np.multiply.accumulate(np.full(place.max() + 1, _STEP))
        hashes[a:b] = np.add.reduceat(value[data[low:high]] * powers[place], first)
    return Words(mix(hashes), s, e, np.searchsorted(s, at))


def shingles(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n words in a row, repeats included, and where each text's begin.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    h, count = w.hashes, np.diff(w.bounds)
    number = np.where(count >= n, count - n + 1, count > 0)
    at = np.append(0, np.cumsum(number))
    total = np.zeros(len(h), np.uint64)
    for k in range(min(n, len(h))):
        total[: len(h) - k] += h[k:] * _PLACE[k]
    out = total[np.repeat(w.bounds[:-1] - at[:-1], number) + np.arange(at[-1])]
    for c in range(1, n):
        rows = np.flatnonzero(count == c)
        out[at[rows]] = np.uint64(c) + sum((h[w.bounds[rows] + k] * _PLACE[k] for k in range(c)), np.uint64(0))
    return mix(out), at
