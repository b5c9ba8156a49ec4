"""Lexical search, source divergence and byte-pair encoding on small rows that are made up here, odd ones included."""
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boardwise.llm.byte_pairs import _parts, byte_pairs, decode_text, default_vocabulary, encode_text
from boardwise.llm.lexical_search import search
from boardwise.llm.source_divergence import source_divergence
from tests.llm import plain


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def invented(seed, rows, words=40, longest=30):
    draw = random.Random(seed)
    return [" ".join(f"w{int(draw.paretovariate(0.7)) % words}" for _ in range(draw.randrange(longest))) for _ in range(rows)]


DOCUMENTS = [*enumerate(invented(1, 300)), (300, None), (301, ""), (302, "?!"), (303, "W1 w1"), (304, "W1 w1"), (305, "É é w1"),
             (306, " ".join(invented(2, 2000)))]
ITEMS = [*enumerate(invented(3, 12, longest=12)), (12, None), (13, ""), (14, "é w39 w1"), (15, "unheard-of"), (15, "W1")]


def test_search_ranks_like_scoring_every_document(spark):
    docs = table(spark, [(d, t, 7) for d, t in DOCUMENTS], "doc_id long, text string, score long").repartition(5)
    items = table(spark, [(i, t, 7) for i, t in ITEMS], "item_id long, text string, rank long")
    expected = plain.ranking(DOCUMENTS, ITEMS)
    assert sorted(map(tuple, search(docs, items).collect())) == expected
    assert sorted(map(tuple, search(docs, items, block_terms=5).collect())) == expected


def test_search_without_documents_or_items(spark):
    docs, items = table(spark, DOCUMENTS, "doc_id long, text string"), table(spark, ITEMS, "item_id long, text string")
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []


def test_search_with_text_ids(spark):
    docs, items = table(spark, [("b", "x y"), ("a", "x y"), ("c", "z")], "doc_id string, text string"), table(spark, [("i", "x")], "item_id string, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in search(docs, items).orderBy("rank").collect()] == [("i", 1, "a"), ("i", 2, "b")]


SOURCES = [(text, *random.Random(i).choice([("en", "a"), ("en", "b"), ("en", None), (None, "a"), (None, "b"), ("fr", "a")]))
           for i, text in enumerate(t.replace("w", "w" + "x" * (len(t) % 3)).translate({ord(str(d)): "abcdefghij"[d] for d in range(10)}) for t in invented(4, 200))]
SOURCES += [(None, "en", "silent"), ("", "de", "a"), ("Eins", "de", "b"), ("É é É", "en", "a")] + [("Zebra zebra", "en", "b")] * 5


def test_divergence_equals_dense_comparison(spark):
    docs = table(spark, [(*row, "x") for row in SOURCES], "text string, lang string, source string, term string").repartition(4)
    expected = plain.divergence(SOURCES)
    assert sorted(map(tuple, source_divergence(docs).collect())) == expected
    assert sorted(map(tuple, source_divergence(docs, slice_terms=10).collect())) == expected  # words in slices


def test_divergence_without_documents_or_words(spark):
    docs = table(spark, [(None, "en", "a"), ("1 2", "en", "b")], "text string, lang string, source string")
    assert source_divergence(docs.limit(0)).collect() == []
    assert sorted(map(tuple, source_divergence(docs).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


ODD_TEXTS = ["", None, " ", "   a", "a  b", "a   b", "a \n b", "a\n ", "\t\n x  \n", "x<|endoftext|> y", "a\n <|endoftext|>", "a" * 5000, "ab" * 40_000,
             "don't we'll I'M", "naïve 漢字 😀 ①²", "\x00\x1c\x85"]


def test_encoding_equals_merging_pair_by_pair(spark):
    draw = random.Random(5)
    texts = ODD_TEXTS + ["".join(draw.choice(letters) for _ in range(draw.randrange(60)))
                         for letters in (" \n\t aabehst.,'1 é漢\x1c\x85😀", "abehst the in") for _ in range(3000)]
    library = Tokenizer.from_file(default_vocabulary())
    rows = table(spark, list(enumerate(texts)), "id int, text string").select("id", encode_text(F.col("text")).alias("ids"))
    for row in rows.select("id", "ids", decode_text(F.col("ids")).alias("text")).collect():
        ids = library.encode(texts[row.id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_texts_are_encoded_in_small_parts():
    texts = pa.array(["some words " * 100] * 6000)
    parts = list(_parts(texts))
    assert pa.concat_arrays(parts).equals(texts)
    assert max(part.nbytes for part in parts) < 1_200_000


def test_decoding_partial_characters_and_unknown_ids():
    pairs = byte_pairs(default_vocabulary())
    ids, bounds = pairs.encode(pa.array(["漢字"]))
    cut = pairs.decode(np.append(ids[:1], [4_000_000_000, 50_257]), np.array([0, 3])).to_pylist()
    assert cut == [Tokenizer.from_file(default_vocabulary()).decode(ids[:1].tolist())]


def test_a_vocabulary_that_merging_cannot_follow_is_refused(tmp_path):
    with open(default_vocabulary(), encoding="utf-8") as file:
        content = json.load(file)
    content["model"]["merges"].reverse()
    path = os.path.join(tmp_path, "reversed.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump(content, file)
    with pytest.raises(ValueError):
        byte_pairs(path)
