"""Jobs over the line-based text feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import words
from tidewatch.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "socket_lines")


def socket_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with its single-space tokens."""
    return words.line_tokens(_lines(spark, folder)).select("arrived_at", "connection", "line", "tokens")


def word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One (word, 1) pair per token."""
    return words.word_pairs(_lines(spark, folder))


def window_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 5-second window of arrival time."""
    return words.window_word_counts(_lines(spark, folder))


def word_counts_total(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the whole feed."""
    return words.total_word_counts(_lines(spark, folder))


def top_words_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent words of each minute."""
    return words.top_words(_lines(spark, folder), 3, "1 minute")


def distinct_words_per_window_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words per minute."""
    return words.distinct_words(_lines(spark, folder), "1 minute")


# --- oracle SQL (DuckDB, tables registered as views under their names) --------------

TOKENS_SQL = """
WITH tokenized AS (
  SELECT arrived_at, connection, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM socket_lines
), pairs AS (
  SELECT arrived_at, arrived_at AT TIME ZONE 'UTC' AS arrived_utc, unnest(tokens) AS word FROM tokenized
)
"""

SOCKET_LINE_TOKENS_SQL = TOKENS_SQL + "SELECT arrived_at, connection, line, tokens FROM tokenized"

WORD_PAIRS_SQL = TOKENS_SQL + "SELECT arrived_at, word, CAST(1 AS INTEGER) AS n FROM pairs"

WINDOW_WORD_COUNTS_SQL = TOKENS_SQL + """
SELECT {'start': time_bucket(INTERVAL '5 seconds', arrived_utc),
        'end': time_bucket(INTERVAL '5 seconds', arrived_utc) + INTERVAL '5 seconds'} AS "window",
       word, count(*) AS "count"
FROM pairs GROUP BY ALL"""

WORD_COUNTS_TOTAL_SQL = TOKENS_SQL + 'SELECT word, count(*) AS "count" FROM pairs GROUP BY word'

TOP_WORDS_PER_MINUTE_SQL = TOKENS_SQL + """, counts AS (
  SELECT {'start': time_bucket(INTERVAL '1 minute', arrived_utc),
          'end': time_bucket(INTERVAL '1 minute', arrived_utc) + INTERVAL '1 minute'} AS "window",
         word, count(*) AS "count"
  FROM pairs WHERE word <> '' GROUP BY ALL)
SELECT "window", CAST(row_number() OVER (PARTITION BY "window" ORDER BY "count" DESC, word) AS INTEGER) AS "rank",
       word, "count"
FROM counts QUALIFY "rank" <= 3"""
