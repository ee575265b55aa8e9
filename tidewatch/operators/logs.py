"""Application log records: decoding and the two error rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.codecs import utf8_text
from tidewatch.functions.text import has_substring

# The upper-case rule keeps messages, the lower-case rule flags them; both are
# case-sensitive substring tests, so TERRORS matches the first and not the second.
UPPER_ERROR = "ERROR"
LOWER_ERROR = "error"


def decode_logs(records: DataFrame) -> DataFrame:
    """Keys and values as UTF-8 text (invalid sequences as U+FFFD), nothing dropped."""
    return records.select("kafka_offset", "topic", "kafka_partition", "kafka_ts",
                          utf8_text(F.col("key")).alias("key"),
                          utf8_text(F.col("value")).alias("value"))


def error_messages(logs: DataFrame, pattern: str = UPPER_ERROR) -> DataFrame:
    """Stateless filter: messages whose value contains ``pattern``; null never matches."""
    return logs.filter(has_substring(F.col("value"), pattern)).select("key", "value")


def error_flags(logs: DataFrame, pattern: str = LOWER_ERROR) -> DataFrame:
    """One flag per message: does its value contain ``pattern`` (null for null)."""
    return logs.select("kafka_offset", has_substring(F.col("value"), pattern).alias("is_error"))


def error_counts(logs: DataFrame, window: str = "1 minute", time_col: str = "kafka_ts") -> DataFrame:
    """Per window: messages, and how many match each error rule."""
    value = F.col("value")
    return (logs.groupBy(F.window(time_col, window).alias("window"))
            .agg(F.count("*").alias("messages"),
                 F.count_if(has_substring(value, UPPER_ERROR)).alias("upper_errors"),
                 F.count_if(has_substring(value, LOWER_ERROR)).alias("lower_errors")))


# A log line: optional leading spaces, "yyyy-MM-dd HH:mm:ss", the level, "[service]".
LOG_LINE = r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} (\S+) \[([^\]]*)\]"


def level_counts(logs: DataFrame, window: str = "1 minute", time_col: str = "kafka_ts") -> DataFrame:
    """Messages per window, service and level (upper-cased, so ERROR, Error and error
    are one level). Lines not in the log layout, and null values, have null service
    and level and form a group of their own."""
    value = F.col("value")
    matched = value.rlike(LOG_LINE)
    level = F.when(matched, F.upper(F.regexp_extract(value, LOG_LINE, 1)))
    service = F.when(matched, F.regexp_extract(value, LOG_LINE, 2))
    return (logs.groupBy(F.window(time_col, window).alias("window"), service.alias("service"),
                         level.alias("level"))
            .agg(F.count("*").alias("messages")))
