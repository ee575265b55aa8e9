"""Word counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import space_tokens, words
from tidewatch.operators.ranking import top_per_group


def line_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``tokens``: the line split at single spaces (see ``space_tokens``)."""
    return lines.withColumn("tokens", space_tokens(F.col(line_col)))


def word_pairs(lines: DataFrame, time_col: str = "arrived_at", line_col: str = "line") -> DataFrame:
    """One ``(time, word, 1)`` row per token, empty tokens included."""
    return lines.select(time_col, F.explode(space_tokens(F.col(line_col))).alias("word"),
                        F.lit(1).alias("n"))


def window_word_counts(lines: DataFrame, window: str = "5 seconds", time_col: str = "arrived_at",
                       line_col: str = "line", delay: str | None = None) -> DataFrame:
    """Tokens per window and word: window, word, count (sum of the pairs' 1s)."""
    pairs = word_pairs(lines, time_col, line_col)
    if delay:
        pairs = pairs.withWatermark(time_col, delay)
    return (pairs.groupBy(F.window(time_col, window).alias("window"), "word")
            .agg(F.sum("n").cast("bigint").alias("count")))


def total_word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tokens per word over all lines."""
    return (lines.select(F.explode(space_tokens(F.col(line_col))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("count")))


def top_words(lines: DataFrame, k: int = 3, window: str = "1 minute", time_col: str = "arrived_at",
              line_col: str = "line") -> DataFrame:
    """The ``k`` most frequent non-empty words per window, ties by word ascending."""
    counts = (lines.select(F.window(time_col, window).alias("window"),
                           F.explode(words(F.col(line_col))).alias("word"))
              .groupBy("window", "word").agg(F.count("*").alias("count")))
    ranked = top_per_group(counts, ["window"], [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("window", "rank", "word", "count")


def distinct_words(lines: DataFrame, window: str = "1 minute", time_col: str = "arrived_at",
                   line_col: str = "line", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty words per window holding a line (HyperLogLog++,
    relative standard deviation ``rsd``); a window of empty lines gives 0."""
    tokens = lines.select(F.window(time_col, window).alias("window"),
                          F.explode_outer(words(F.col(line_col))).alias("word"))
    return (tokens.groupBy("window")
            .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")))
