"""The corpus pipeline: from raw documents to sampled training pieces.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps, which is
stored and read again as the next stage's ``docs``. All but the last return the
columns of ``documents``. :func:`run` applies the stages to the stored documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.llm import decontaminate, language, pieces, simhash, substrings
from ranklane.llm.common import stored, table
from ranklane.llm.queries import piece_model


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that no language model recognises."""
    return language.identify(docs, language.learn_languages(docs)).where("accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: that with the smallest
    id, null ids last. Documents that share an id are told apart by their text."""
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))
    first = simhash.near_duplicates(keyed.select("_key", "text"), key="_key").select(F.col("component_id").alias("_key")).distinct()
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that earlier documents hold, and documents of which nothing is left."""
    cleaned = substrings.remove_repeats(docs)
    left = cleaned.where("n_removed < n_words or n_words = 0")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    return decontaminate.without_passages(docs, decontaminate.find_passages(docs, table(spark, sf_dir, "benchmark")))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of each document."""
    return pieces.sample_pieces(docs, piece_model())


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("substring dedup", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding and decoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage_" + name.split()[0].lower())
    return docs
