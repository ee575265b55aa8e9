"""The corpus operators applied to the tables of a folder; each job takes (spark, folder)."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (decontaminate, embeddings, langid, linededup, nearest, packing, quality, simhash, substrings, surrogates,
                           toxicity)
from tidewatch.tables import read_table


def outside_fold(folds: int, fold: int) -> Column:
    """Whether a document may be learnt from: its doc_id's fold is not the held-out one."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds)) != fold


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies: each document's fingerprint and the smallest doc_id of its group."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).drop("row", "root")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item and the number of its words found."""
    return decontaminate.contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("row")


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages of lines that stood earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return linededup.remove_repeats(docs, ("n_lines", "n_removed"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    learn = outside_fold(5, 0)
    docs = langid.with_language(read_table(spark, folder, "documents").select("doc_id", "text", "lang"), learn)
    return docs.select("doc_id", (~learn).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                       F.col("language.score").alias("score"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), with_ids=False)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and which vector of each is kept."""
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once passages of earlier documents are cut, with their checksum."""
    return substrings.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labelled ones."""
    learn = outside_fold(4, 2)
    found = quality.with_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), learn)
    return found.select("doc_id", (~learn).alias("held_out"), "text_score", "page_score", "score",
                        (F.col("score") >= 0.5).alias("keep"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document and its toxic spans, learnt from three quarters of the labelled ones."""
    learn = outside_fold(4, 2)
    found = toxicity.with_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), learn)
    return found.select("doc_id", (~learn).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data and secrets replaced.

    The key comes from the setting spark.tidewatch.surrogateKey; without it, each run makes its own.
    """
    key = spark.conf.get("spark.tidewatch.surrogateKey", None) or secrets.token_hex(32)
    return surrogates.with_surrogates(read_table(spark, folder, "documents"), key.encode())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest inner products for every hundredth embedding."""
    return nearest.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
