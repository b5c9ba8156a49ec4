"""Document fingerprints that tell what changed: invertible Bloom lookup tables of paragraph digests.

A text's paragraphs (sentences and lines) are hashed, and each digest is added to three
cells, one in each third of a table. Subtracting the tables of two versions cancels what they
share, and peeling cells that hold a single digest recovers the digests that differ.
Tables are compared at a small size first. If peeling gets stuck, both are compared at four times the size.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_PARAGRAPH = re.compile(r"[^.!?\n]*[^.!?\n\s][^.!?\n]*")
_LOW = np.uint64((1 << 16) - 1)
_ROUNDS = 100
SMALLEST_FOLD = 4


def paragraph_digests(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The digest of each distinct paragraph and the number of its text; the last 16 bits check the others."""
    hashes, owners = [], []
    for i, text in enumerate(texts):
        found = {xxhash.xxh3_64_intdigest(p.strip().encode("utf-8", "replace")) >> 16 for p in _PARAGRAPH.findall(text or "")}
        hashes += found
        owners += [i] * len(found)
    high = np.array(hashes, np.uint64)
    return high << np.uint64(16) | _check(high), np.array(owners, np.int64)


def _check(high: np.ndarray) -> np.ndarray:
    return (high * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40) & _LOW


class Tables:
    """The tables of many texts side by side: table i has ``sizes[i]`` cells in each of its thirds."""

    def __init__(self, sizes: np.ndarray, digests: np.ndarray | None = None, owners: np.ndarray | None = None) -> None:
        self.sizes, self.bounds = sizes, np.concatenate([[0], np.cumsum(3 * sizes)])
        self.counts = np.zeros(self.bounds[-1], np.int64)
        self.keys = np.zeros(self.bounds[-1], np.uint64)
        if digests is not None:
            self._add(digests, owners, np.ones(len(digests), np.int64))

    def _cells(self, digests: np.ndarray, owners: np.ndarray) -> np.ndarray:
        size = self.sizes[owners]
        mixed = digests * np.uint64(0xBF58476D1CE4E5B9)
        thirds = [(x % size.astype(np.uint64)).astype(np.int64) for x in (digests >> np.uint64(16), digests >> np.uint64(32), mixed >> np.uint64(24))]
        return np.stack([self.bounds[owners] + k * size + x for k, x in enumerate(thirds)])

    def _add(self, digests: np.ndarray, owners: np.ndarray, signs: np.ndarray) -> None:
        for cells in self._cells(digests, owners):
            np.add.at(self.counts, cells, signs)
            np.bitwise_xor.at(self.keys, cells, digests)

    def minus(self, other: Tables) -> Tables:
        left = Tables(self.sizes)
        left.counts, left.keys = self.counts - other.counts, self.keys ^ other.keys
        return left

    def folded(self, sizes: np.ndarray) -> Tables:
        """The same digests in tables of these smaller sizes: as all sizes are powers of two, a cell there is a sum of cells here."""
        small, owner = Tables(sizes), np.repeat(np.arange(len(self.sizes)), 3 * self.sizes)
        third, cell = np.divmod(np.arange(len(owner)) - self.bounds[owner], self.sizes[owner])
        place = small.bounds[owner] + third * sizes[owner] + cell % sizes[owner]
        np.add.at(small.counts, place, self.counts)
        np.bitwise_xor.at(small.keys, place, self.keys)
        return small

    def numbers(self) -> np.ndarray:
        """How many digests each table holds."""
        return np.add.reduceat(self.counts, self.bounds[:-1]) // 3

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out every digest that stands alone in a cell, round by round, in all tables at once.

        Returns the digests, their tables, their signs, and which tables got empty.
        """
        rest = Tables(self.sizes)
        rest.counts, rest.keys = self.counts.copy(), self.keys.copy()
        owner = np.repeat(np.arange(len(self.sizes)), 3 * self.sizes)
        found = [(rest.keys[:0], owner[:0], rest.counts[:0])]
        for _ in range(_ROUNDS):  # a wrong digest that passes its check could go round for ever
            alone = np.flatnonzero(np.abs(rest.counts) == 1)
            keys, owners = rest.keys[alone], owner[alone]
            right = (keys & _LOW == _check(keys >> np.uint64(16))) & (rest._cells(keys, owners) == alone).any(0)
            keys, owners, signs = keys[right], owners[right], rest.counts[alone[right]]
            if not len(keys):
                break
            order = np.lexsort((keys, owners))
            new = np.concatenate([[True], (np.diff(owners[order]) != 0) | (keys[order][1:] != keys[order][:-1])])
            keys, owners, signs = keys[order][new], owners[order][new], signs[order][new]
            rest._add(keys, owners, -signs)
            found.append((keys, owners, signs))
        left = np.zeros(len(self.sizes), bool)
        left[owner[(rest.counts != 0) | (rest.keys != 0)]] = True
        keys, owners, signs = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((keys, owners))
        keys, owners, signs = keys[order], owners[order], signs[order]
        left[owners[1:][(keys[1:] == keys[:-1]) & (owners[1:] == owners[:-1])]] = True  # a wrong digest went in and out
        return keys, owners, signs, ~left


def fingerprints(texts: list[str | None]) -> list[str]:
    """For each text the smallest table, by doubling, from which all digests can be read back, as base64.

    A cell takes 4 bytes for its count and 8 for the digests. Only the set of paragraphs counts.
    """
    digests, owners = paragraph_digests(texts)
    n = np.bincount(owners, minlength=len(texts))
    sizes = 1 << np.ceil(np.log2(np.maximum(1.3 * n / 3, 1))).astype(np.int64)
    while not (whole := (tables := Tables(sizes, digests, owners)).peel()[3]).all():
        sizes = np.where(whole, sizes, 2 * sizes)
    return [base64.b64encode(tables.counts[a:b].astype("<u4").tobytes() + tables.keys[a:b].astype("<u8").tobytes()).decode()
            for a, b in zip(tables.bounds, tables.bounds[1:])]


def _decoded(prints: list[str]) -> Tables:
    packed = [base64.b64decode(p) for p in prints]
    tables = Tables(np.array([len(p) // 36 for p in packed], np.int64))
    for i, (p, a, b) in enumerate(zip(packed, tables.bounds, tables.bounds[1:])):
        tables.counts[a:b] = np.frombuffer(p[:4 * (b - a)], "<u4")
        tables.keys[a:b] = np.frombuffer(p[4 * (b - a):], "<u8")
    return tables


def likenesses(left: list[str | None], right: list[str | None]) -> np.ndarray:
    """For each pair of fingerprints, twice the shared paragraphs over the paragraphs of both, from 0 to 1.

    Both tables are folded to a small size and subtracted, which leaves the paragraphs that differ.
    Where these are too many to be peeled out, larger folds are tried. Two texts without any
    paragraph are alike; without a fingerprint, the likeness is not a number.
    """
    result = np.array([np.nan if a is None or b is None else 1.0 for a, b in zip(left, right)])
    open_pairs = np.array([i for i, (a, b) in enumerate(zip(left, right)) if a != b and a is not None and b is not None], np.int64)
    if not len(open_pairs):
        return result
    a, b = _decoded([left[i] for i in open_pairs]), _decoded([right[i] for i in open_pairs])
    most = np.minimum(a.sizes, b.sizes)
    sizes = np.minimum(SMALLEST_FOLD, most)
    while True:
        _, owners, _, whole = a.folded(sizes).minus(b.folded(sizes)).peel()
        if (whole | (sizes == most)).all():
            break
        sizes = np.where(whole, sizes, np.minimum(4 * sizes, most))
    differing = np.bincount(owners, minlength=len(open_pairs))
    if not whole.all():  # more differs than the smaller table can tell: list both texts
        (keys_a, own_a, _, _), (keys_b, own_b, _, _) = a.peel(), b.peel()
        each = np.stack([np.concatenate([own_a, own_b]).astype(np.uint64), np.concatenate([keys_a, keys_b])])
        pairs, times = np.unique(each, axis=1, return_counts=True)
        listed = np.bincount(pairs[0, times == 1].astype(np.int64), minlength=len(open_pairs))
        differing = np.where(whole, differing, listed)
    result[open_pairs] = 1 - differing / np.maximum(a.numbers() + b.numbers(), 1)
    return result


def text_fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text, as a string. A null text counts as an empty one.

    Several fingerprints in one ``select`` share a Python worker, as the function isn't one of iterators.
    """
    @arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([p for at in range(0, len(texts), 500) for p in fingerprints(texts[at:at + 500].to_pylist())], pa.string())

    return fingerprint(text)


def fingerprint_likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; not a number if one is null."""
    @arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        parts = [likenesses(a[at:at + 500].to_pylist(), b[at:at + 500].to_pylist()) for at in range(0, len(a), 500)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return compare(left, right)
