"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet, and returns documents of
the same columns; the last returns the packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import decontaminate, langid, linededup, packing, simhash
from tidewatch.llm.common import stored
from tidewatch.llm.jobs import outside_fold
from tidewatch.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return langid.keep_known(docs, outside_fold(5, 0))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of lines that stood earlier in the corpus; n_chars follows the text."""
    cut = linededup.remove_repeats(docs)
    return cut.select(*[F.length("text").cast(docs.schema[name].dataType).alias(name) if name == "n_chars"
                        else cut[name] for name in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 2,048."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each but the last is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
