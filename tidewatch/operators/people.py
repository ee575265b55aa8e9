"""Person CSV lines: typed rows, quarantine and per-window name counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.codecs import utc_time
from tidewatch.functions.csvline import csv_fields, field_value, int32_text
from tidewatch.operators.windows import window_counts

# The person files' counting window.
PERSON_WINDOW = "10 minutes"


def _split(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.length("line") > 0)
            .select("*", F.inline(F.array(F.struct(csv_fields(F.col("line")).alias("_f"))))))


def parse_people(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name")) -> DataFrame:
    """Typed rows of every non-empty line: name, age, timestamp by position.

    Missing and empty fields are null, extra fields ignored; age is a 32-bit integer
    written as an optional minus and digits, timestamp ``yyyy-MM-dd HH:mm:ss`` in UTC.
    """
    f = F.col("_f")
    return _split(lines).select(
        *keep, field_value(f, 1).alias("name"),
        int32_text(field_value(f, 2)).alias("age"),
        utc_time(field_value(f, 3)).alias("timestamp"))


def reject_people(lines: DataFrame) -> DataFrame:
    """Non-empty lines with a problem and the first one found: ``field_count``
    (not exactly three fields), ``bad_age`` (non-empty and not a 32-bit integer) or
    ``bad_timestamp`` (empty or not a valid time)."""
    f = F.col("_f")
    age = field_value(f, 2)
    ts = field_value(f, 3)
    reason = (F.when(F.size(f) != 3, F.lit("field_count"))
              .when(age.isNotNull() & int32_text(age).isNull(), F.lit("bad_age"))
              .when(utc_time(ts).isNull(), F.lit("bad_timestamp")))
    return (_split(lines).select("line_id", "file_name", "line_no", "line", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def name_counts(people: DataFrame, window: str = PERSON_WINDOW, delay: str | None = None,
                min_age_exclusive: int | None = None) -> DataFrame:
    """Rows with a timestamp per window and name, optionally only those older than
    ``min_age_exclusive``: window, name, count."""
    rows = people.filter(F.col("timestamp").isNotNull())
    if min_age_exclusive is not None:
        rows = rows.filter(F.col("age") > min_age_exclusive)
    return window_counts(rows, "timestamp", window, ["name"], delay)


def paired_name_counts(people: DataFrame, window: str = PERSON_WINDOW, over: int = 20) -> DataFrame:
    """Both counts in one pass: all rows, and rows with age above ``over``."""
    rows = people.filter(F.col("timestamp").isNotNull())
    return (rows.groupBy(F.window("timestamp", window).alias("window"), "name")
            .agg(F.count("*").alias("count"),
                 F.count_if(F.col("age") > over).alias(f"count_over_{over}")))
