"""Ranked lexical search of whole tables, term by term, with a limit on who can still win.

Each document is first reduced to the counted terms that any item asks for. A task then inverts
batches of documents and scores an item's terms one after another, the rarest first. As
soon as all terms that are left can't lift a new document to the k-th best partial score, no new
document is taken up; those that are scored already go on and get their exact scores.
All arithmetic is in whole numbers, so every run ranks alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boardwise.llm.stored import stored
from boardwise.llm.terms import split_terms, term_bytes
from boardwise.llm.words import slices

TERM_BYTES = term_bytes(digits=True)
SCALE = 1_000_000_000


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 1_000_000, id_col: str = "doc_id",
           text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of each item: ``item_col``, ``rank`` from 1, ``id_col``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased. A
    document's score adds up, over the item's different terms, how rare the term is times how
    often it stands in the document, damped by the document's length against the mean. Only
    scores above 0 count, and equal ones rank by id. Null and empty texts have no terms, match
    nothing and count for no mean; an item without terms has no rows. Rows that share an id are
    ranked one by one, on both sides.

    Items are taken in blocks of about ``block_terms`` terms, so that no task holds all of a
    long list; the documents are read once for each block.
    """
    found = [_search_block(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), block, k, kind)
             for kind in [items.select(item_col).schema[0].dataType]
             for block in _blocks(items.select(item_col, item_text_col), block_terms)]
    if not found:
        found = [docs.limit(0).select(F.lit(None).cast(items.select(item_col).schema[0].dataType).alias("item"), F.lit(1).alias("rank"),
                                      F.col(id_col).alias("id"), F.lit(0).cast("long").alias("score"))]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _blocks(items: DataFrame, block_terms: int) -> Iterator[list[tuple[object, list[str]]]]:
    """The items with their different terms, some at a time."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        terms = sorted(set(split_terms(pa.array([text], pa.string()), TERM_BYTES)[0].to_pylist()))
        if terms:
            block.append((item, terms))
            size += len(terms)
        if size >= block_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, items: list[tuple[object, list[str]]], k: int, item_type) -> DataFrame:
    terms = pa.array(sorted({t for _, own in items for t in own}), pa.large_string())
    number = {t: i for i, t in enumerate(terms.to_pylist())}
    counted = stored(_counted_terms(docs, terms), "counted-terms")
    corpus = _corpus(counted, len(terms))
    wanted = [np.array([number[t] for t in own]) for _, own in items]
    id_type = docs.schema["id"].dataType

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in items]
        for batch in batches:
            index = Index(batch, corpus)
            for terms, item in zip(wanted, best):
                item.add(*index.best(terms, k, item.least))
        for i, item in enumerate(best):
            if len(item.scores):
                yield pa.record_batch([pa.array([i] * len(item.scores), pa.int32()), item.ids, pa.array(item.scores)], names=["item", "id", "score"])

    each = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    names = docs.sparkSession.createDataFrame(list(enumerate(item for item, _ in items)), f"number int, name {item_type.simpleString()}")
    return (
        counted.where("size(terms) > 0").select("id", "words", "terms", "counts")
        .mapInArrow(rank, f"item int, id {id_type.simpleString()}, score long")
        .withColumn("rank", F.row_number().over(each)).where(F.col("rank") <= k)
        .join(names, F.col("item") == F.col("number")).select(F.col("name").alias("item"), "rank", "id", "score"))


def _counted_terms(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """Per document its number of words, and how often it has each of ``terms``, by their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                words, sizes = split_terms(part.column("text"), TERM_BYTES)
                found = pc.index_in(words, terms)
                known = found.is_valid().to_numpy(zero_copy_only=False)
                owner = np.repeat(np.arange(len(sizes)), sizes)[known]
                pairs, counts = np.unique(owner * len(terms) + found.drop_null().to_numpy().astype(np.int64), return_counts=True)
                bounds = pa.array(np.searchsorted(pairs, np.arange(len(sizes) + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (pairs % len(terms), counts)]
                yield pa.record_batch([part.column("id"), pa.array(sizes, pa.int64()), *lists], names=["id", "words", "terms", "counts"])

    return docs.mapInArrow(count, f"id {docs.schema['id'].dataType.simpleString()}, words long, terms array<int>, counts array<int>")


class Corpus:
    """What the scores need of all documents: how many have words, how many words these are, and each term's weight."""

    def __init__(self, size: int, words: int, spread: np.ndarray) -> None:
        self.size, self.words = size, max(words, 1)
        self.weights = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * n + 1))) for n in spread.tolist()], np.int64)


def _corpus(counted: DataFrame, terms: int) -> Corpus:
    total = counted.where("words > 0").agg(F.count("*"), F.coalesce(F.sum("words"), F.lit(0))).first()
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    spread = np.zeros(terms, np.int64)
    spread[found["term"].to_numpy()] = found["count"].to_numpy()
    return Corpus(*total, spread)


class Best:
    """The best documents so far for one item."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), None

    @property
    def least(self) -> int:
        """The score that a document needs to be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: pa.Array) -> None:
        if len(scores):
            self.scores = np.concatenate([self.scores, scores])
            self.ids = pa.concat_arrays([self.ids, ids]) if self.ids is not None else ids
            order = pc.sort_indices(pa.table({"score": self.scores, "id": self.ids}), [("score", "descending"), ("id", "ascending")])[:self.k]
            self.scores, self.ids = self.scores[order.to_numpy()], self.ids.take(order)


class Index:
    """An inverted index over a batch of documents with counted terms."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus) -> None:
        self.ids, self.weights = batch.column("id"), corpus.weights
        terms = batch.column("terms").flatten().to_numpy()
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        docs = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("terms")).to_numpy())
        damping = 10 + 90 * batch.column("words").to_numpy() * corpus.size // corpus.words
        order = np.argsort(terms, kind="stable")
        self.docs = docs[order]
        self.gains = (SCALE * counts // (1000 * counts + 8 * damping[docs]))[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))
        used = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(self.weights), np.int64)  # the most that a term can add to any score
        self.most[used] = np.maximum.reduceat(self.gains, self.starts[used]) * self.weights[used] if len(used) else 0

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, pa.Array]:
        """Scores and ids of the documents that are among the ``k`` best of the batch and score ``least`` or more."""
        terms = terms[self.most[terms] > 0]
        terms = terms[np.argsort(-self.weights[terms], kind="stable")]
        left = np.append(np.cumsum(self.most[terms][::-1])[::-1], 0)  # what the terms from each one on can add
        scores = np.zeros(len(self.ids), np.int64)
        done = 0
        while done < len(terms) and least <= left[done]:
            own = slice(self.starts[terms[done]], self.starts[terms[done] + 1])
            scores[self.docs[own]] += self.weights[terms[done]] * self.gains[own]
            done += 1
            least = max(least, _kth(scores[scores > 0], k))
        taken = np.flatnonzero(scores)
        exact = scores[taken]
        for term in terms[done:] if len(taken) else ():
            first, last = self.starts[term], self.starts[term + 1]
            place = first + np.searchsorted(self.docs[first:last], taken)
            hit = np.flatnonzero(place < last)
            hit = hit[self.docs[place[hit]] == taken[hit]]
            exact[hit] += self.weights[term] * self.gains[place[hit]]
        good = exact >= max(least, _kth(exact, k))
        return exact[good], self.ids.take(pa.array(taken[good]))


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
