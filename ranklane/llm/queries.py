"""Jobs ``job(spark, root)`` over the stored tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.llm import decontaminate, language, neighbours, pieces, quality, scoring, simhash, substrings, toxicity, urls
from ranklane.llm.common import table

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def fold(folds: int) -> Column:
    """A document's fold by the CRC-32 of its id, to hold documents out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontaminate.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with close SimHash fingerprints."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by rules and by the trust of its host."""
    return urls.judge_pages(table(spark, root, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the words that stay."""
    cleaned = substrings.remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learned from six of seven folds."""
    documents = table(spark, root, "documents").select("doc_id", "text", (fold(7) == 2).alias("held_out"))
    scored = scoring.score_texts(documents.withColumn("learn", ~F.col("held_out")))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    documents = table(spark, root, "documents").select("doc_id", "text", "lang", (fold(4) == 2).alias("held_out"))
    models = language.learn_languages(documents.where(~F.col("held_out")))
    return language.identify(documents.drop("lang"), models).drop("text")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from four of five folds of the labelled ones."""
    documents = table(spark, root, "documents").select("doc_id", "text", (fold(5) == 0).alias("held_out"))
    labels = table(spark, root, "labels").select("doc_id", "toxic").where(fold(5) != 0)
    model = toxicity.learn_toxicity(documents, labels)
    return toxicity.score_toxicity(documents, model).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good every document is, learned from four of five folds of the labelled ones.
    One is kept from a score of 0.3, as losing a good document costs more than keeping a bad one."""
    documents = table(spark, root, "documents").select("doc_id", "text", (fold(5) == 0).alias("held_out"))
    labels = table(spark, root, "labels").select("doc_id", "quality").where(fold(5) != 0)
    return quality.score_quality(documents, quality.learn_quality(documents, labels), threshold=0.3).drop("text")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return pieces.sample_pieces(table(spark, root, "documents").select("doc_id", "text"), piece_model())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(neighbours.build_index(vectors), vectors.where("vec_id % 50 = 0"))
