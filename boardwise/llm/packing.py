"""Packing documents into training sequences, each next to lexically related ones.

All documents are first sorted by their rarest words that other documents have too, so
that related ones follow each other wherever they came from. Where many share the rarest
word, the next ones tell them apart. Every task then indexes its documents in shards, each
with an inverted index of token ids that ranks by BM25; document frequencies and the mean
length are those of all documents. A sequence starts with a seed document; the best unused
neighbours of what the window holds fill it. What doesn't fit any more starts the next sequence, so no window
has padding. The last tokens of a task are cut into sequences of power-of-two lengths, which
need none either.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwise.llm.features import parts
from boardwise.llm.stored import stored

SHARD_DOCUMENTS = 512
SHARD_TOKENS = 4_000_000
TELLING_WORDS = 16
ROUTE_WORDS = 6
PART_BYTES = 1 << 22
_HEAD = struct.Struct("<QB")


#: How the byte-level vocabulary splits text into pieces before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer:
    """Token ids and telling words of many texts at once, under a byte-level tokenizer file.

    The vocabulary runs in ``tiktoken``, which gives the same ids several times faster. It
    splits a text before each single space, so the distinct words of many texts can be
    encoded once, in one go. Texts with longer white space or control tokens are encoded whole.
    """

    def __init__(self, path: str, end_id: int) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        other = [b for b in range(256) if b not in plain]  # these stand in the file as characters from 256 on
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.whole = re.compile("|".join([r"\s(?:\s|$)", *map(re.escape, special)]))
        self.after_space = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
        self.after_space[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self.end = np.array([end_id], "<u4")

    def encode(self, text: str, special: str | tuple = ()) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special=special or set(), disallowed_special=()).astype("<u4", copy=False)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that each follow a space, and how many each word has."""
        if not words:
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        ids = self.encode(" " + " ".join(words))
        return ids, np.diff(np.append(np.flatnonzero(self.after_space[ids]), len(ids)))

    def __call__(self, texts: pa.Array) -> Iterator[tuple[bytes, list[int]]]:
        """For each text its ids with the end id, as ``_read`` takes them, and hashes of its telling words."""
        rows = [t or "" for t in texts.to_pylist()]
        split = [not self.whole.search(t) for t in rows]
        lists = pc.split_pattern(pa.array([t if s else "" for t, s in zip(rows, split)], pa.large_string()), " ")
        bounds, pieces = lists.offsets.to_numpy(), lists.flatten()
        later = np.ones(len(pieces), bool)
        later[bounds[:-1]] = False  # the first word of a text has no space before it
        coded = pieces.filter(pa.array(later)).dictionary_encode()
        words = coded.dictionary.to_pylist()
        tokens, sizes = self._words(words)
        order = np.argsort(-_telling(tokens, sizes), kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        places = np.empty(len(pieces), np.int64)
        places[later] = coded.indices.to_numpy()
        ranks = rank[places[later]]
        # a text that can't be split is all in its first word
        places[~later] = len(words) + np.arange(len(rows))
        first = [self.encode(t.split(" ", 1)[0]) if s else self.encode(t, "all") for t, s in zip(rows, split)]
        tokens, sizes = np.concatenate([tokens, *first]), np.append(sizes, [len(f) for f in first]).astype(np.int64)
        own = sizes[places]
        ends = np.cumsum(own)
        ids = tokens[np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(sizes) - sizes)[places] - (ends - own), own)]
        edges = np.append(0, ends)[bounds]
        for i, text in enumerate(rows):
            if split[i]:
                chosen = [words[k] for k in order[np.unique(ranks[bounds[i] - i:bounds[i + 1] - i - 1])[:TELLING_WORDS]]]
            else:
                own_words = sorted(set(text.split()))
                chosen = [own_words[k] for k in np.argsort(-_telling(*self._words(own_words)), kind="stable")[:TELLING_WORDS]]
            yield _written(np.append(ids[edges[i]:edges[i + 1]], self.end)), list({_word_hash(w) for w in chosen})


def _written(ids: np.ndarray) -> bytes:
    """Ids as compressed bytes, after their number and how many bytes each takes: two where all are small enough, else four.

    Tokens are stored and shuffled several times, so they are compressed here, once.
    """
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return _HEAD.pack(len(ids), width) + pa.compress(ids.astype(f"<u{width}").tobytes(), "zstd", asbytes=True)


def _read(data: bytes) -> np.ndarray:
    number, width = _HEAD.unpack_from(data)
    return np.frombuffer(pa.decompress(data[_HEAD.size:], number * width, "zstd"), f"<u{width}").astype("<u4")


def _telling(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How rare words may be, from their ids alone: vocabularies list tokens from frequent to rare."""
    total, ends = np.append(0.0, np.cumsum(np.log(tokens + 1.0))), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _word_hash(word: str) -> int:
    """Equal for a word in any case and with any punctuation around it."""
    return int.from_bytes(blake2b(re.sub(r"^\W+|\W+$", "", word).lower().encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@dataclass
class Corpus:
    """What BM25 needs to know of all documents: their number and mean length, and how many have each token id."""

    size: int
    mean_length: float
    spread: np.ndarray


class Index:
    """A BM25 inverted index over the token ids of one shard."""

    def __init__(self, docs: list[np.ndarray], corpus: Corpus, k1: float = 1.2, b: float = 0.75) -> None:
        own = [np.unique(d, return_counts=True) for d in docs]
        terms = np.concatenate([t for t, _ in own])
        counts = np.concatenate([c for _, c in own])
        self.bounds = np.cumsum([0, *(len(t) for t, _ in own)])
        lengths = np.array([len(d) for d in docs], np.float64)
        doc = np.repeat(np.arange(len(docs)), np.diff(self.bounds))
        own_terms, number, here = np.unique(terms, return_inverse=True, return_counts=True)
        spread = corpus.spread[own_terms]
        rarity = np.log((corpus.size - spread + 0.5) / (spread + 0.5))
        weight = rarity[number] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * lengths[doc] / corpus.mean_length))
        order = np.argsort(number, kind="stable")
        self.docs, self.weights = doc[order], weight[order].astype(np.float32)
        self.starts = np.concatenate([[0], np.cumsum(here)])
        self.terms = number
        self.useful = rarity > 0  # a term that most documents have tells nothing
        self.size = len(docs)

    def scores(self, seed: int) -> np.ndarray:
        """The score of every document of the shard for the terms of one of them."""
        terms = self.terms[self.bounds[seed]:self.bounds[seed + 1]]
        terms = terms[self.useful[terms]]
        starts, lengths = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
        return np.bincount(self.docs[places], self.weights[places], self.size)


def related_order(docs: list[np.ndarray], corpus: Corpus, window: int, filled: int = 0) -> Iterator[int]:
    """Every document once, in the order in which a stream of full windows takes them."""
    index, unused = Index(docs, corpus), np.ones(len(docs), bool)
    current, related = 0, np.zeros(len(docs))
    for left in range(len(docs), 0, -1):
        unused[current] = False
        yield current
        if left == 1:
            return
        if filled + len(docs[current]) >= window:  # the window is full, and the rest of this one is the next seed
            related = np.zeros(len(docs))
        filled = (filled + len(docs[current])) % window
        related += index.scores(current)
        current = int(np.argmax(np.where(unused, related, -np.inf)))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut all documents into pieces and lay these into sequences of at most ``window`` tokens.

    A document is its token ids, from the tokenizer file ``tokenizer`` (by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names), then ``end_id``. Each id
    lies in exactly one piece. Returns a row per piece: ``id_col``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` there. A null text counts as an
    empty one, which is ``end_id`` alone. Rows that share an id are packed one by one.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = docs.select(id_col).dtypes[0][1]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, row = Tokenizer(tokenizer, end_id), TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for part in parts(batch.column(1), PART_BYTES):
                tokens, words = zip(*encode(part.cast(pa.large_string())))
                yield pa.record_batch([batch.column(0).slice(done, len(part)), pa.array(range(row, row + len(part)), pa.int64()),
                                       pa.array(tokens, pa.binary()), pa.array(words, pa.list_(pa.int64()))], names=["id", "row", "tokens", "words"])
                done, row = done + len(part), row + len(part)

    encoded = stored(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        tokenize, f"id {kind}, row long, tokens binary, words array<long>"), "tokens")
    corpus = _corpus(encoded)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer(corpus, window, TaskContext.get().partitionId() << 33)
        ids, shard, size = [], [], 0
        for batch in batches:
            for name, tokens in zip(batch.column(0), batch.column(1).to_pylist()):
                ids.append(name)
                shard.append(_read(tokens))
                size += len(shard[-1])
                if len(shard) == SHARD_DOCUMENTS or size > SHARD_TOKENS:
                    yield writer.shard(ids, shard, id_col)
                    ids, shard, size = [], [], 0
        yield writer.shard(ids, shard, id_col, last=True)

    parts_wanted = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        encoded.select("id", "row", "tokens").join(_places(encoded, parts_wanted), "row")
        .repartitionById(parts_wanted, "part").sortWithinPartitions("place").select("id", "tokens").mapInArrow(
            pack, f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"))


def _places(encoded: DataFrame, parts_wanted: int) -> DataFrame:
    """The partition of each document and its place there, in the order of the rarest words that it shares.

    Only hashes of words travel here, so the order is known before any tokens move. The row's
    number splits even a large group of equal texts.
    """
    words = encoded.select("row", F.explode("words").alias("word"))
    spread = words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    routes = words.join(spread, "word").groupBy("row").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("n", "word"))), 1, ROUTE_WORDS).alias("route"))
    ordered = encoded.select("row").join(routes, "row", "left").repartitionByRange(parts_wanted, "route", "row").sortWithinPartitions("route", "row")
    return stored(ordered.select("row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "places")


def _corpus(encoded: DataFrame) -> Corpus:
    """Count all documents, their tokens, and the documents of each token id; the result is as large as the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread, docs, length = np.zeros(1 << 16, np.int64), 0, 0
        for batch in batches:
            for tokens in batch.column(0).to_pylist():
                ids = _read(tokens)
                terms = np.unique(ids)
                if terms[-1] >= len(spread):
                    spread = np.append(spread, np.zeros(int(terms[-1]) + 1, np.int64))
                spread[terms] += 1
                docs, length = docs + 1, length + len(ids)
        terms = np.flatnonzero(spread)
        yield pa.record_batch({"term": pa.array([-2, -1, *terms.tolist()], pa.int64()), "n": pa.array([docs, length, *spread[terms].tolist()], pa.int64())})

    found = encoded.select("tokens").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, n = found["term"].to_numpy(), found["n"].to_numpy()
    spread = np.zeros(max(int(terms.max(initial=0)), 0) + 1, np.int64)
    spread[terms[terms >= 0]] = n[terms >= 0]
    size, length = int(n[terms == -2].sum()), int(n[terms == -1].sum())
    return Corpus(size, max(length / max(size, 1), 1.0), spread)


class _Writer:
    """Cuts a stream of documents at the ends of windows, and the rest of the task by powers of two."""

    def __init__(self, corpus: Corpus, window: int, first: int) -> None:
        self.corpus, self.window, self.sequence, self.filled = corpus, window, first, 0
        self.open: list[list] = []  # the pieces of the sequence that isn't full yet

    def shard(self, ids: list, docs: list[np.ndarray], id_col: str, last: bool = False) -> pa.RecordBatch:
        rows: list[list] = []
        for i in related_order(docs, self.corpus, self.window, self.filled) if docs else ():
            at = 0
            while at < len(docs[i]):
                piece = docs[i][at:at + self.window - self.filled]
                self.open.append([ids[i], at, piece, len(docs[i])])
                at += len(piece)
                self.filled += len(piece)
                if self.filled == self.window:
                    self._close(rows, self.window)
        while last and self.filled:
            self._close(rows, 1 << (self.filled.bit_length() - 1))
        columns = list(zip(*rows)) or [()] * 7
        names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        kind = ids[0].type if ids else rows[0][0].type if rows else None
        first = pa.array([x.as_py() for x in columns[0]], kind or pa.int64())
        return pa.record_batch([first, *(pa.array(c, pa.int64()) for c in columns[1:])], names=[id_col, *names])

    def _close(self, rows: list[list], length: int) -> None:
        """Write a sequence of the first ``length`` open tokens; the others stay open."""
        offset, left = 0, []
        for name, start, tokens, total in self.open:
            piece = tokens[:length - offset]
            if len(piece):
                rows.append([name, start, len(piece), zlib.crc32(piece.tobytes()), total, self.sequence, offset])
            if len(piece) < len(tokens):
                left.append([name, start + len(piece), tokens[len(piece):], total])
            offset += len(piece)
        self.open, self.filled, self.sequence = left, self.filled - length, self.sequence + 1
