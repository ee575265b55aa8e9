"""One row a minute from the order, log and page feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.codecs import utf8_text
from tidewatch.functions.text import has_substring
from tidewatch.operators.logs import UPPER_ERROR
from tidewatch.operators.pages import shows
from tidewatch.schemas import ATTEMPT_STATE, SUCCESS_STATE

FIGURES = ("attempts", "successes", "log_messages", "error_messages", "page_hits")


def order_figures(events: DataFrame, delay: str | None = None) -> DataFrame:
    """attempts and successes per minute of trade time."""
    return _per_minute(events, "trade_time", delay, attempts=F.col("state") == ATTEMPT_STATE, successes=F.col("state") == SUCCESS_STATE)


def log_figures(records: DataFrame, delay: str | None = None) -> DataFrame:
    """log_messages and error_messages per minute of arrival."""
    error = has_substring(utf8_text(F.col("value")), UPPER_ERROR)
    return _per_minute(records, "kafka_ts", delay, log_messages=F.lit(True), error_messages=error)


def page_figures(snapshots: DataFrame, watches: DataFrame, delay: str | None = None) -> DataFrame:
    """page_hits per minute of fetching: pairs of a snapshot and a watch of its url whose keyword it shows."""
    keywords = watches.groupBy("url").agg(F.collect_list("keyword").alias("keywords"))
    html = utf8_text(F.col("body"))
    hits = F.size(F.filter(F.coalesce("keywords", F.array().cast("array<string>")), lambda keyword: shows(html, keyword)))
    return _per_minute(snapshots.join(keywords, "url", "left"), "fetched_at", delay, page_hits=hits)


def _per_minute(rows: DataFrame, time: str, delay: str | None, **figures) -> DataFrame:
    timed = rows.withWatermark(time, delay) if delay else rows
    sums = [F.coalesce(F.sum(figure.cast("long")), F.lit(0)).alias(name) for name, figure in figures.items()]
    return timed.groupBy(F.window(time, "1 minute").alias("window")).agg(*sums)


def minute_board(*feeds: DataFrame) -> DataFrame:
    """All feeds' figures side by side; a feed with nothing in a minute shows zeros there.

    Columns: window, attempts, successes, success_rate (null without attempts), log_messages,
    error_messages, page_hits.
    """
    aligned = [feed.select("window", *[F.col(name) if name in feed.columns else F.lit(0).cast("long").alias(name) for name in FIGURES]) for feed in feeds]
    sums = reduce(DataFrame.union, aligned).groupBy("window").agg(*[F.sum(name).alias(name) for name in FIGURES])
    rate = F.try_divide(F.col("successes").cast("double"), F.col("attempts")).alias("success_rate")
    return sums.select("window", "attempts", "successes", rate, "log_messages", "error_messages", "page_hits")
