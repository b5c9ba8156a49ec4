"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes it as Parquet
and hands what it reads back to the next. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwise.llm.language import identify_language, language_dictionaries
from boardwise.llm.leaks import find_leaks
from boardwise.llm.near_duplicates import near_duplicates
from boardwise.llm.packing import pack_documents
from boardwise.llm.private_data import fit_selector, redact_text
from boardwise.llm.stored import stored


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    dictionaries = language_dictionaries(docs)
    return docs.where(identify_language(dictionaries, F.col("text"))["accepted"])


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    repeated = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    leaked = find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and secrets by their kind, and count the characters again."""
    clean = docs.withColumn("text", redact_text(fit_selector(docs), F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents into training sequences, next to related ones."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_texts),
    ("benchmarks", without_benchmarks),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
