"""Word hashes of whole Arrow batches, shared by the operators that compare texts.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. One
numpy pass over the bytes of many texts hashes every word, so no Python loop runs
over words. A text is never cut: a batch is split between texts only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

_space = np.zeros(256, bool)
_space[[32, 9, 10, 11, 12, 13]] = True
_byte = _BYTE.copy()
_byte[65:91] = _BYTE[97:123]  # A-Z hash as a-z

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("_powers", _BASE), ("_inverse_powers", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _powers, _inverse_powers


@dataclass
class Words:
    """The words of consecutive texts: text i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word, counted from the slice's first text
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray  # first byte of each text
    data: np.ndarray
    sums: np.ndarray

    def text(self, first: int, last: int) -> str:
        """The text from word ``first`` to word ``last``, inclusive."""
        return self.data[self.starts[first]:self.ends[last]].tobytes().decode("utf-8", "replace")


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of an Arrow string array; a null text has no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~_space[data]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[:n - 1] if n else False
    ends = inside[:n] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverse = _tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * inverse[starts])
    return Words(hashes, starts, stops, np.searchsorted(starts, offsets), offsets, data, sums)


def hash_prefixes(words: Words, size: int) -> np.ndarray:
    """A hash of the first ``size`` bytes of each word, or of all of a shorter one."""
    stops = np.minimum(words.starts + size, words.ends)
    return mix((words.sums[stops] - words.sums[words.starts]) * _inverse_powers[words.starts] + np.uint64(size))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch between rows, so that each part holds about ``size`` bytes of text, or one longer text."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield batch.slice(first, last - first)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text, as sorted 64-bit hashes with their bounds.

    A text with fewer words than ``size`` has all its words as its one shingle; a
    text without words has none.
    """
    counts = np.diff(words.bounds)
    h = words.hashes
    rolling = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for k in range(size):
        rolling += h[k:k + len(rolling)] * np.uint64(2 * k + 3)
    rolling = mix(rolling)
    sets, bounds = [], np.zeros(len(counts) + 1, np.int64)
    for i, n in enumerate(counts):
        first = words.bounds[i]
        if n >= size:
            s = np.sort(rolling[first:first + n - size + 1])
            if len(s) > 1:
                s = s[np.concatenate(([True], s[1:] != s[:-1]))]
        elif n:
            s = mix((h[first:first + n] * (np.arange(n, dtype=np.uint64) * np.uint64(2) + np.uint64(3))).sum(keepdims=True) + np.uint64(n))
        else:
            s = h[:0]
        sets.append(s)
        bounds[i + 1] = bounds[i] + len(s)
    return np.concatenate(sets) if sets else h[:0], bounds
