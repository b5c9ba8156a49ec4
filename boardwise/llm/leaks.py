"""Benchmark items in training documents, also when edited.

Pairs of successive words are the seeds. An alignment that reaches the wanted score can't
break its matches often, so it holds a known number of an item's pairs close together. Only
passages where that many may lie within reach are cut out of the documents. These are joined to
the items on each item's rarest pairs alone: as many as leave too few others for an alignment
without one of them. So common pairs join nothing, and no copy is lost. Smith-Waterman
alignment of the words then scores how much of the item a passage holds.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwise.llm.features import parts
from boardwise.llm.stored import stored
from boardwise.llm.words import Words, hash_words, mix

SEGMENT, STRIDE = 64, 48
LONGEST = 640
LEAST_WORDS = 3
_BITS = 24


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of two successive words by the place of the first; a pair that leaves its text is marked False."""
    h = words.hashes
    inside = np.ones(max(0, len(h) - 1), bool)
    edges = words.bounds[1:-1]
    inside[edges[(edges > 0) & (edges < len(h))] - 1] = False
    return mix(h[:-1] + h[1:] * np.uint64(3)), inside


def _filter(segments: DataFrame) -> bytes:
    """For each hash prefix of a pair the fewest pairs that an item with it needs, 0 where none has it.

    The table has a fixed size however many items there are, and is compressed for the way to the tasks.
    """
    found = segments.select(F.explode("grams").alias("gram"), "need").groupBy(
        F.shiftrightunsigned("gram", 64 - _BITS).alias("place")).agg(F.min("need").alias("need")).toArrow()
    need = np.zeros(1 << _BITS, np.uint8)
    need[found["place"].to_numpy()] = found["need"].to_numpy()
    return zlib.compress(need.tobytes(), 1)


def _rarest(segments: DataFrame, passages: DataFrame) -> DataFrame:
    """The pairs of each segment that the fewest passages have: one more than an alignment can do without."""
    spread = passages.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("spread"))
    own = segments.select("item", "segment", "need", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    place = F.row_number().over(Window.partitionBy("item", "segment").orderBy("spread", "gram"))
    return (own.join(spread, "gram", "left").withColumn("place", place)
            .where(F.col("spread").isNotNull() & (F.col("place") <= F.col("size") - F.col("need") + 1)).select("item", "segment", "gram").distinct())


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The pairs of documents and benchmark items where a passage aligns with the item.

    Returns ``id_col``, ``item_col``, ``score`` and ``passage``, the best one. A match of words
    counts 1, a difference or gap -1; ``score`` is their sum over the item's words, so
    a whole copy scores 1. Every pair that scores at least ``min_score`` is found. Long items count by
    their best segment of 64 words. A sum below three can't be told from chance and matches
    nothing, nor do null texts or rows without an id. Documents or items that share an id count
    as one with several texts. Long texts are cut into overlapping passages, so none is too long.
    """
    segments = stored(
        benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
        .mapInArrow(_segments(min_score), f"item {benchmark.select(item_col).dtypes[0][1]}, text string, need int, grams array<long>")
        .distinct().withColumn("segment", F.xxhash64("text")), "items")
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    reach = 2 * SEGMENT - _least_sum(SEGMENT, min_score)  # the most words that an alignment spans
    passages = stored(source.mapInArrow(
        _passages(_filter(segments), reach), f"id {source.dtypes[0][1]}, start long, passage string, grams array<long>"), "passages")
    pairs = passages.select("id", "start", F.explode("grams").alias("gram")).join(
        _rarest(segments, passages), "gram").select("id", "start", "item", "segment").distinct()
    scored = (
        pairs.join(passages.drop("grams"), ["id", "start"]).join(segments.drop("grams", "need"), ["item", "segment"])
        .select("id", "item", "passage", "text")
        .mapInArrow(_aligner(min_score), f"id {source.dtypes[0][1]}, item {segments.dtypes[0][1]}, passage string, score double")
        .where(F.col("score") >= min_score)
    )
    return scored.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(
        F.max("score").alias("score"), F.max_by("passage", F.struct("score", "passage")).alias("passage"))


def _least_sum(words: int, min_score: float) -> int:
    """The least sum of matches and differences with which an item of so many words is found."""
    return max(math.ceil(min_score * words - 1e-9), LEAST_WORDS)


def _segments(min_score: float):
    """Items in segments, with their pairs and how many of these every alignment has.

    Each difference breaks the matched words once at most, so a sum of s leaves s - 1 pairs whole.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text")):
                words = hash_words(pa.array([text.as_py()], pa.string()))
                grams, n = _pairs(words)[0].view(np.int64), len(words.hashes)
                for first in range(0, max(n - SEGMENT, 0) + STRIDE, STRIDE) if n > SEGMENT else [0]:
                    last = min(first + SEGMENT, n)
                    if last - first >= LEAST_WORDS:
                        rows.append((item, words.text(first, last - 1), _least_sum(last - first, min_score) - 1, grams[first:last - 1].tolist()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([pa.array(columns[0], batch.column("item").type), pa.array(columns[1], pa.string()),
                                   pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.list_(pa.int64()))],
                                  names=["item", "text", "need", "grams"])
    return cut


def _passages(table: bytes, reach: int):
    """The stretches of texts that may hold enough pairs of one item within ``reach`` words.

    A pair counts as one over the fewest that its items need, so enough pairs of any item add up
    to 1. An alignment can start with a pair, so its stretch starts at one. Long stretches are split with overlap.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        need = np.frombuffer(zlib.decompress(table), np.uint8)
        share = np.append(0.0, 1 / np.arange(1, 256))
        for batch in batches:
            ids, starts, texts, found, done = [], [], [], [], 0
            for part in parts(batch.column("text")):
                words = hash_words(part)
                grams, inside = _pairs(words)
                hits = np.flatnonzero(inside & (need[grams >> np.uint64(64 - _BITS)] > 0))
                total = np.append(0.0, np.cumsum(share[need[grams[hits] >> np.uint64(64 - _BITS)]]))
                own = np.searchsorted(words.bounds, hits, "right") - 1
                stops = np.searchsorted(hits, np.minimum(hits + reach, words.bounds[own + 1]))
                full = np.flatnonzero(total[stops] - total[:-1] > 1 - 1e-6)
                k = 0
                while k < len(full):
                    a = last = full[k]
                    while k < len(full) and own[full[k]] == own[a] and hits[full[k]] - hits[last] < reach and hits[full[k]] - hits[a] < LONGEST:
                        last, k = full[k], k + 1
                    ids.append(done + own[a])
                    starts.append(int(hits[a] - words.bounds[own[a]]))
                    texts.append(words.text(hits[a], min(words.bounds[own[a] + 1], hits[last] + reach) - 1))
                    found.append(np.unique(grams[hits[a:stops[last]]].view(np.int64)).tolist())
                done += len(part)
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(ids, pa.int64())), "start": pa.array(starts, pa.int64()),
                "passage": pa.array(texts, pa.string()), "grams": pa.array(found, pa.list_(pa.int64()))})
    return cut


def _aligner(least: float):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = lru_cache(20_000)(alignment)
        for batch in batches:
            scores = [score(p, t, least) for p, t in zip(batch.column("passage").to_pylist(), batch.column("text").to_pylist())]
            yield pa.record_batch([*batch.select(["id", "item", "passage"]).columns, pa.array(scores, pa.float64())],
                                  names=["id", "item", "passage", "score"])
    return align


def alignment(passage: str, item: str, least: float = 0.0) -> float:
    """The best local alignment of the words of two texts, over the number of the item's words.

    It is 0 where the texts share too few words to reach ``least``, or the best sum is below three.
    """
    words = hash_words(pa.array([passage, item]))
    long, short = words.hashes[:words.bounds[1]], words.hashes[words.bounds[1]:]
    if np.isin(short, long).sum() < least * len(short):
        return 0.0
    steps = np.arange(len(long) + 1)
    row, best = np.zeros(len(long) + 1, np.int64), 0
    for word in short:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(long == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # gaps in the item cost 1 a word
        best = max(best, int(row.max()))
    return best / len(short) if best >= LEAST_WORDS else 0.0
