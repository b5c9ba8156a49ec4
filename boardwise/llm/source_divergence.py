"""How far the sources of a language differ from one another in the words they use.

``CountVectorizer`` counts the words of each language's documents as sparse vectors, over
all words that enough documents have. Its vocabulary lies in the memory of Spark's driver, so the words
of a large language are dealt into slices by their hash, and each slice is counted by itself.
The vectors are added up per source without ever being made dense, and sources are compared on
words that at least one of them has; what all other words add follows from their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boardwise.llm.stored import stored
from boardwise.llm.terms import split_terms, term_bytes
from boardwise.llm.words import slices
from boardwise.session import scratch_folder

TERM_BYTES = term_bytes(digits=False)
ALL_TERMS = 2**31 - 1


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, slice_terms: int = 500_000,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare each source of a language with the others, and list the words that mark it.

    Words are runs of letters and characters beyond ASCII, with A-Z lower-cased; a language
    keeps those of at least ``min_docs`` of its documents. A word's share in a group is one more
    than its count over all counts plus the number of kept words, in billionths, plus 1. The
    difference f of shares p and q is their squared distance over q, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has a row
    for each other source of the language, with f added up over all kept words. Part ``term`` has
    the ``top`` words that are more frequent in the source than in its language. Equal values
    rank by item. Null texts, languages and sources count as empty strings. A source without any
    kept word is compared too, a language with one source has no pairs, and one without kept
    words has differences of 0. Repeated rows count each time.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = _source_counts(docs, min_docs, slice_terms)
    totals = docs.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    kept = {r.lang: r.terms for r in counts.groupBy("lang").agg(F.countDistinct("term").alias("terms")).collect()}
    languages: dict[str, dict[str, int]] = {}  # as many entries as the result has sources, each of which has a row per other source
    for row in totals.collect():
        languages.setdefault(row.lang, {})[row.source] = row.n or 0

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compared = {lang: Language(lang, sources, kept[lang], top) for lang, sources in languages.items() if lang in kept}
        for batch in batches:
            names = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(names):
                compared[lang].add(batch.filter(pa.array(names == lang)))
        for language in compared.values():
            yield from language.rows()

    found = stored(
        counts.groupBy("lang", "term").agg(F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"))
        .mapInArrow(compare, "lang string, source string, part string, item string, value long"), "differences")
    groups = docs.select("lang", "source").distinct()
    pairs = (
        groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item").withColumn("part", F.lit("pair"))
        .join(found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")
        .select("lang", "source", "part", "item", F.coalesce("value", F.lit(0)).alias("value")))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return found.where("part = 'term'").withColumn("rank", ranked).where(F.col("rank") <= top).unionByName(pairs.withColumn("rank", ranked))


def _shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """One more than each count over ``total``, in billionths, plus 1; three digits at a time, so that no number gets too large."""
    share, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        share, rest = 1000 * share + 1000 * rest // total, 1000 * rest % total
    return share + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Language:
    """The sources of one language, compared on the terms that a task has seen."""

    def __init__(self, name: str, sources: dict[str, int], terms: int, top: int) -> None:
        self.name, self.top, self.sources = name, top, list(sources)
        self.number = {s: i for i, s in enumerate(sources)}
        self.totals = np.array([*sources.values()], np.int64) + terms
        self.total = sum(sources.values()) + terms
        self.none = _shares(np.zeros_like(self.totals), self.totals)  # the share of a word that a source doesn't have
        self.sums = np.zeros((len(sources), len(sources)), np.int64)
        self.marking = pa.table({"source": pa.array([], pa.int64()), "term": pa.array([], pa.string()), "value": pa.array([], pa.int64())})

    def add(self, batch: pa.RecordBatch) -> None:
        """Take up terms, each with the sources that have it and its counts there."""
        step = max(1, 4_000_000 // len(self.sources))
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            coded = part.column("sources").flatten().dictionary_encode()
            source = np.array([self.number[s] for s in coded.dictionary.to_pylist()], np.int64)[coded.indices.to_numpy()]
            counts = part.column("counts").flatten().to_numpy()
            sizes = pc.list_value_length(part.column("sources")).to_numpy()
            term = np.repeat(np.arange(len(sizes)), sizes)
            shares = _shares(counts, self.totals[source])
            self._compare_pairs(term, source, shares, len(sizes))
            whole = _shares(np.add.reduceat(counts, np.cumsum(sizes) - sizes), self.total)[term]
            marks = np.flatnonzero(shares > whole)
            self._keep(source[marks], part.column("term").take(pa.array(term[marks])), _difference(shares[marks], whole[marks]))

    def _compare_pairs(self, term: np.ndarray, source: np.ndarray, shares: np.ndarray, terms: int) -> None:
        """Add up the differences of each two sources, over the terms that one of them has and then over all others."""
        table, has = np.tile(self.none, (terms, 1)), np.zeros((terms, len(self.sources)), bool)
        table[term, source], has[term, source] = shares, True
        seen = np.zeros_like(self.sums)
        for i in range(len(self.sources)):
            own = np.flatnonzero(has[:, i])
            mine, lacking = table[own, i][:, None], ~has[own]
            self.sums[i] += _difference(mine, table[own]).sum(0)
            self.sums[:, i] += (_difference(self.none, mine) * lacking).sum(0)
            seen[i] += len(own)
            seen[:, i] += lacking.sum(0)
        self.sums += (terms - seen) * _difference(self.none[:, None], self.none)

    def _keep(self, source: np.ndarray, terms: pa.Array, values: np.ndarray) -> None:
        marking = pa.concat_tables([self.marking, pa.table({"source": source, "term": terms, "value": values})])
        marking = marking.sort_by([("source", "ascending"), ("value", "descending"), ("term", "ascending")])
        source = marking["source"].to_numpy()
        self.marking = marking.filter(pa.array(np.arange(len(source)) - np.searchsorted(source, source) < self.top)).combine_chunks()

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The sums of all pairs so far, and the terms that mark each source most."""
        names = pa.array(self.sources, pa.string())
        for i, sums in enumerate(self.sums):
            yield self._batch("pair", pa.array([self.sources[i]] * len(sums), pa.string()), names, pa.array(sums))
        for batch in self.marking.to_batches():
            yield self._batch("term", names.take(batch.column("source")), batch.column("term"), batch.column("value"))

    def _batch(self, part: str, source: pa.Array, item: pa.Array, value: pa.Array) -> pa.RecordBatch:
        fixed = [pa.array([x] * len(source), pa.string()) for x in (self.name, part)]
        return pa.record_batch([fixed[0], source, fixed[1], item, value], names=["lang", "source", "part", "item", "value"])


def _source_counts(docs: DataFrame, min_docs: int, slice_terms: int) -> DataFrame:
    """How often each source uses each kept word of its language: lang, source, term, n."""
    spark = docs.sparkSession
    parts = {lang: 1 + n // slice_terms for lang, n in _term_numbers(docs).items()}
    first = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
    folder, result = scratch_folder(spark, "terms"), scratch_folder(spark, "source-counts")
    dealt = _terms(docs, {lang: (first[lang], n) for lang, n in parts.items()})
    dealt.write.partitionBy("slice").parquet(folder)
    schema = "lang string, source string, term string, n long"
    spark.createDataFrame([], schema).write.parquet(result)
    for lang, n in parts.items():
        for number in range(first[lang], first[lang] + n):
            own = spark.read.schema(dealt.schema).parquet(folder).where(F.col("slice") == number).select("source", "terms")
            sums = _summed_vectors(own, min_docs)
            if sums is not None:
                sums.select(F.lit(lang).alias("lang"), "source", "term", "n").write.mode("append").parquet(result)
    return spark.read.schema(schema).parquet(result)


def _summed_vectors(docs: DataFrame, min_docs: int) -> DataFrame | None:
    """Count the words of documents as sparse vectors and add these up per source; None if no word is frequent enough."""
    docs = docs.select("source", F.split("terms", " ").alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=ALL_TERMS).fit(docs)
    names = model.vocabulary
    if not names:
        return None
    terms = docs.sparkSession.createDataFrame(pa.table({"number": pa.array(range(len(names)), pa.int32()), "term": pa.array(names, pa.string())}))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column("source").dictionary_encode()
            sizes = pc.list_value_length(batch.column("numbers")).to_numpy()
            keys = np.repeat(coded.indices.to_numpy().astype(np.int64), sizes) * len(names) + batch.column("numbers").flatten().to_numpy()
            keys, place = np.unique(keys, return_inverse=True)
            sums = np.bincount(place, batch.column("counts").flatten().to_numpy(), len(keys))  # doubles, exact below 2 ** 53
            yield pa.record_batch([coded.dictionary.take(pa.array(keys // len(names))), pa.array(keys % len(names), pa.int32()),
                                   pa.array(sums.astype(np.int64))], names=["source", "number", "n"])

    vector = F.unwrap_udt("vector")
    return (
        model.transform(docs).select("source", vector["indices"].alias("numbers"), vector["values"].alias("counts"))
        .mapInArrow(add_up, "source string, number int, n long").groupBy("source", "number").agg(F.sum("n").alias("n")).join(terms, "number"))


def _term_numbers(docs: DataFrame, sample: int = 1024) -> dict[str, int]:
    """About how many different words each language has.

    If the hashes of words are spread evenly, the ``sample``-th smallest one tells how many there are.
    """
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                for part in slices(batch.filter(pc.equal(batch.column("lang"), lang)), "text", 1 << 22):
                    words = split_terms(part.column("text"), TERM_BYTES)[0].unique().to_pylist()
                    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
                    least[lang] = np.unique(np.concatenate([least.get(lang, hashes[:0]), hashes]))[:sample]
        for lang, hashes in least.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(hashes), pa.string()), "hash": (hashes >> np.uint64(1)).astype(np.int64)})

    each = Window.partitionBy("lang").orderBy("hash")
    found = (
        docs.mapInArrow(smallest, "lang string, hash long").distinct().withColumn("n", F.row_number().over(each)).where(F.col("n") <= sample)
        .groupBy("lang").agg(F.max("n").alias("n"), F.max("hash").alias("last")))
    return {r.lang: r.n if r.n < sample else int(r.n * 2**63 / r.last) for r in found.collect()}


def _terms(docs: DataFrame, parts: dict[str, tuple[int, int]]) -> DataFrame:
    """The words of each document, joined by spaces, in a row for each slice that its language has in ``parts``."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                words, sizes = split_terms(part.column("text"), TERM_BYTES)
                first, number = np.array([parts.get(lang, (0, 1)) for lang in part.column("lang").to_pylist()], np.int64).T
                owner = np.repeat(np.arange(len(sizes)), sizes)
                place = first[owner]
                if number.max() > 1:
                    coded = words.dictionary_encode()
                    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()]
                    place += (hashes % number[owner].astype(np.uint64)).astype(np.int64)
                    order = np.lexsort((place, owner))
                    owner, place, words = owner[order], place[order], words.take(pa.array(order))
                starts = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
                texts = pa.ListArray.from_arrays(pa.array([*starts, len(owner)], pa.int32()), words.cast(pa.string()))
                rows = part.select(["lang", "source"]).take(pa.array(owner[starts]))
                yield pa.record_batch([*rows.columns, pa.array(place[starts], pa.int32()), pc.binary_join(texts, " ")], names=["lang", "source", "slice", "terms"])

    return docs.mapInArrow(split, "lang string, source string, slice int, terms string")
