"""Near-duplicate documents: MinHash signatures matched by a multi-index Hamming join.

A document's signature holds ``CHUNKS * CHUNK`` MinHash values. Two signatures that
differ in at most ``CHUNKS - 1`` values must, by the pigeonhole principle, have an equal
chunk. So every chunk is indexed under a hash of its values; all pairs within that
distance meet under some key, and most that are further apart do too: at a similarity
of 0.8, a pair misses every key with a probability of about 0.00003. The chunks are long,
because the texts that meet without being similar grow with the square of the corpus. At
a similarity of 0.3, one pair in 40 meets.

Pairs that meet are confirmed on their whole shingle sets. Groups of copies never
expand into all pairs:

* Texts with equal shingle sets form one class, and only its smallest id goes on.
* Under each key the members are first compared with one of them, a different one
  under each key, and confirmed links merge into components.
* Then only pairs from different components that share a key are compared, under the
  smallest key they share.

Before texts are compared, two bounds drop what cannot reach the similarity. A document
goes if more of its shingles than the similarity allows are in no other candidate. And each
document has a row of bits that tell whether an odd number of its shingles falls into
each of ``PARITIES`` buckets. A shingle that only one of two documents has changes one
bit, so two documents differ in at least as many shingles as bits. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwise.llm.components import connected_components
from boardwise.llm.stored import stored
from boardwise.llm.words import hash_words, mix, shingles, slices

CHUNKS = 34
CHUNK = 6
PARITIES = 1024
_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, (CHUNKS, CHUNK), dtype=np.uint64) | np.uint64(1)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether it is that
    document). A text with fewer words than a shingle counts as one shingle. A null
    or empty text links with nothing and is its own component. Rows that share an id
    are one document. A row without an id stays unlinked: its component is null, and
    it is kept. Ids are integers.
    """
    percent = round(100 * similarity)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(docs.mapInArrow(
        _sketcher(shingle_words), "id long, n long, digest binary, keys array<long>, parities array<long>"), "sketches")
    classes = stored(
        sketches.where("n > 0 and id is not null").groupBy("digest").agg(
            F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys"),
            F.first("parities").alias("parities")), "classes")

    keys = classes.select("id", F.explode("keys").alias("key"))
    # id ^ key orders the members of each key differently, so the keys differ in their hubs
    shared = keys.groupBy("key").agg(
        F.count("*").alias("members"), F.min(F.expr("id ^ key")).alias("hub")
    ).where("members > 1").select("key", F.expr("hub ^ key").alias("hub"))
    met = stored(keys.join(shared, "key"), "keys")

    ids = met.select("id").distinct()
    texts = stored(docs.join(ids, "id", "left_semi"), "candidates")
    own = (
        texts.mapInArrow(_shingle_rows(shingle_words), "id long, shingle long").groupBy("shingle")
        .agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
        .groupBy("id").agg(F.count("*").alias("own"))
    )
    sizes = stored(
        classes.drop("digest").join(ids, "id", "left_semi")
        .join(own, "id", "left").where(f"100 * (n - coalesce(own, 0)) >= {percent} * n").drop("own"), "sizes")

    # a similarity of s leaves at most (1 - s) / (1 + s) of both sizes' sum unshared
    differing = " + ".join(f"bit_count(a.parities[{i}] ^ b.parities[{i}])" for i in range(PARITIES // 64))
    possible = f"{100 + percent} * ({differing}) <= {100 - percent} * (a.n + b.n)"

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(
            pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
            .select("a", "b", "left", "right")
            .mapInArrow(_confirmer(shingle_words, percent), "a long, b long"), "confirmed")

    a, b = sizes.alias("a"), sizes.alias("b")
    to_hub = (
        met.where("id <> hub").select(F.least("id", "hub").alias("x"), F.greatest("id", "hub").alias("y")).distinct()
        .join(a, F.expr("x = a.id")).join(b, F.expr(f"y = b.id and {possible}"))
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
    )
    links = confirmed(to_hub)
    parts = connected_components(links)

    labelled = stored(
        met.select("key", "id").join(sizes.select("id"), "id").join(parts.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id")), "labelled")
    open_keys = labelled.join(_homes(labelled.groupBy("key", "component").count()), "key").join(sizes, "id")
    across = (
        open_keys.where("component <> home").alias("a").join(
            open_keys.alias("b"),
            F.expr("a.key = b.key and a.component <> b.component and (b.component = b.home or a.id < b.id) and "
                   f"{possible} and a.key = array_min(array_intersect(a.keys, b.keys))"))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    )
    found = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
    parts = connected_components(found.unionByName(confirmed(across)))

    members = classes.select("digest", "id").join(parts, F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    return (
        sketches.select("id", "n", "digest").join(members, "digest", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def _homes(counts: DataFrame) -> DataFrame:
    """The largest component of each key that has several; of equal ones always the same, as both sides of a join must agree."""
    return counts.groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("home"), F.count("*").alias("parts")
    ).where("parts > 1").select("key", "home")


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, bounds = shingles(hash_words(part.column("text")), size)
                n = np.diff(bounds)
                full = n > 0
                at = bounds[:-1][full]
                keys = np.zeros((len(n), CHUNKS), np.uint64)
                digest = np.zeros((len(n), 2), np.uint64)
                if len(at):
                    for chunk, multipliers in enumerate(_MULTIPLIERS):
                        key = np.full(len(at), chunk, np.uint64)
                        for m in multipliers:
                            key = mix(key * np.uint64(65537) + np.minimum.reduceat(sets * m, at))
                        keys[full, chunk] = key
                    digest[full, 0] = np.add.reduceat(sets, at)
                    digest[full, 1] = np.add.reduceat(mix(sets), at)
                buckets = np.repeat(np.arange(len(n)) * PARITIES, n) + (mix(sets) >> np.uint64(32)).astype(np.int64) % PARITIES
                odd = (np.bincount(buckets, minlength=len(n) * PARITIES) & 1).astype(np.uint8)
                yield pa.record_batch({
                    "id": part.column("id"), "n": pa.array(n, pa.int64()),
                    "digest": pa.array([d.tobytes() if f else None for d, f in zip(digest, full)], pa.binary()),
                    "keys": _lists(keys.view(np.int64).ravel(), CHUNKS),
                    "parities": _lists(np.packbits(odd).view(np.int64), PARITIES // 64)})
    return sketch


def _lists(values: np.ndarray, length: int) -> pa.ListArray:
    """Lists of ``length`` values each."""
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, length, dtype=np.int32), values)


def _shingle_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets, bounds = shingles(hash_words(part.column("text")), size)
                ids = np.repeat(part.column("id").to_numpy(zero_copy_only=False), np.diff(bounds))
                yield pa.record_batch({"id": pa.array(ids, pa.int64()), "shingle": pa.array(sets.view(np.int64))})
    return rows


def _confirmer(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "left"):
                left, at = shingles(hash_words(part.column("left")), size)
                right, to = shingles(hash_words(part.column("right")), size)
                similar = np.zeros(part.num_rows, bool)
                for i in range(part.num_rows):
                    x, y = left[at[i]:at[i + 1]], right[to[i]:to[i + 1]]
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    similar[i] = common > 0 and 100 * common >= percent * (len(x) + len(y) - common)
                yield part.select(["a", "b"]).filter(pa.array(similar))
    return confirm
