"""The operators applied to whole tables: each query takes a session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwise.llm import byte_pairs, language, leaks, lexical_search, near_duplicates, packing, private_data, quality, source_divergence, toxicity, web_archive
from boardwise.session import scratch_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(parts: int):
    """The part of the data, from 0, that a document belongs to; one part is held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, score, passage."""
    return leaks.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, and the one of each that is kept."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), similarity=0.8, shingle_words=2)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, from a model that has not seen the held-out ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, root, "labels").where(_fold(5) != 0))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """The private data of each document: counts and places of the exact formats, and all spans."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = docs.select("doc_id", private_data.private_spans(private_data.fit_selector(docs), F.col("text")).alias("found"))
    exact = F.filter("found", lambda s: s["exact"])

    def count(kind):
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(count(kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, from a model that has not seen the held-out labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    characters = toxicity.character_model(docs)
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels").where(_fold(5) != 0), characters)
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.toxicity_score(characters, model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, from dictionaries that hold nothing of the held-out ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    dictionaries = language.language_dictionaries(docs.where(_fold(4) != 2))
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language.identify_language(dictionaries, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and list their records."""
    archives = web_archive.write_archives(_table(spark, root, "pages"), scratch_folder(spark, "warc"))
    return web_archive.read_archives(archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best: item_id, rank, doc_id, score."""
    return lexical_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence.source_divergence(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode each document to token ids and decode these again; digests of both."""
    encoded = _table(spark, root, "documents").select("doc_id", byte_pairs.encode_text(F.coalesce("text", F.lit(""))).alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_text(F.col("ids")), 256).alias("decoded_sha256"))
