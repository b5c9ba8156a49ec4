"""Distinct n-gram indicators of whole texts, and bounded samples of labelled texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from boardwise.llm.words import SLICE_BYTES, Words, hash_prefixes, hash_words

BITS = 18
SIZE = 1 << BITS


def parts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split texts between rows, so that each part holds about ``size`` bytes, or one longer text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    block = (ends[1:] - ends[0]) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(texts)]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield texts.slice(first, last - first)


class _Distinct:
    """Sorts out the distinct numbers below SIZE without sorting them."""

    def __init__(self) -> None:
        self.seen = np.zeros(SIZE, bool)

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        self.seen[numbers] = True
        found = np.flatnonzero(self.seen).astype(np.int32)
        self.seen[found] = False
        return found


def character_ngrams(texts: pa.Array, sizes: tuple[int, ...] = (3, 4)) -> Iterator[np.ndarray]:
    """For each text its distinct byte n-grams, and whether any word stands three times in a row."""
    distinct = _Distinct()
    for part in parts(texts):
        words = hash_words(part)
        h, bounds, data = words.hashes, words.bounds, words.data.astype(np.uint64)
        tripled = np.flatnonzero((h[2:] == h[1:-1]) & (h[1:-1] == h[:-2])) if len(h) > 2 else h[:0]
        grams = []
        for n in sizes:
            g = np.full(max(0, len(data) - n + 1), n, np.uint64)
            for k in range(n):
                g = g * np.uint64(257) + data[k:k + len(g)]
            grams.append(((g * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int32))
        for i in range(len(part)):
            first, last = words.offsets[i], words.offsets[i + 1]
            found = [g[first:max(first, last - n + 1)] for g, n in zip(grams, sizes)]
            at = np.searchsorted(tripled, bounds[i])
            if at < len(tripled) and tripled[at] + 2 < bounds[i + 1]:
                found.append(np.arange(SIZE - 8, SIZE, dtype=np.int32))
            yield distinct(np.concatenate(found))


def word_prefixes(texts: pa.Array, sizes: tuple[int, ...] = (4, 5, 6)) -> Iterator[np.ndarray]:
    """For each text its distinct words and word beginnings."""
    distinct = _Distinct()
    for part in parts(texts):
        words: Words = hash_words(part)
        found = np.stack([words.hashes, *(hash_prefixes(words, n) for n in sizes)], 1)
        found = (found >> np.uint64(64 - BITS)).astype(np.int32)
        for first, last in zip(words.bounds, words.bounds[1:]):
            yield distinct(found[first:last].ravel())


def labelled_features(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str,
                      features: Callable[[pa.Array], Iterator[np.ndarray]], max_rows: int,
                      ) -> tuple[list[np.ndarray], np.ndarray]:
    """The features and labels of at most ``max_rows`` labelled texts, chosen by a hash of their id.

    Rows whose label is neither 0 nor 1 are left out.
    """
    @arrow_udf("array<int>")
    def extract(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(list(features(batch)), pa.list_(pa.int32()))

    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "label").limit(max_rows)
    )
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id").select("id", "label", extract("text").alias("features"))
        .toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    )
    lists = rows["features"].combine_chunks()
    return [x.values.to_numpy() for x in lists], rows["label"].to_numpy().astype(np.int64)
