"""Tumbling-window aggregates over event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.schemas import ATTEMPT_STATE, SUCCESS_STATE

# The order monitor's tumbling window and its watermark delay: a minute closes once
# the latest trade time is 30 seconds past its end.
ORDER_WINDOW = "1 minute"
ORDER_DELAY = "30 seconds"


def count_by_dimension(events: DataFrame, dimension: str, *, time_col: str = "trade_time",
                       window: str = ORDER_WINDOW, delay: str | None = ORDER_DELAY) -> DataFrame:
    """Events per window, ``dimension``, term_type and state, in the shared layout
    ``window, groupBy, term_type, state, count, groupByType``.

    Null dimension, term_type or state values form groups of their own; rows with a
    null time never reach a window. The watermark (``delay``) matters to streams
    only: in append mode each window is emitted once, when the watermark passes its end.
    """
    timed = events.withWatermark(time_col, delay) if delay else events
    return (timed.groupBy(F.window(time_col, window).alias("window"),
                          F.col(dimension).alias("groupBy"), "term_type", "state")
            .agg(F.count("*").alias("count"))
            .withColumn("groupByType", F.lit(dimension)))


def count_by_dimensions(events: DataFrame, weighted: dict[str, Column], *,
                        time_col: str = "trade_time", window: str = ORDER_WINDOW) -> DataFrame:
    """Counts for several dimensions in one pass, in the shared layout.

    ``weighted`` maps each dimension column to a weight column: how many times an event
    counts for that dimension (0 leaves it out). Each event becomes one row per
    dimension and a single partial aggregation sums the weights, so the input is read
    and shuffled once however many dimensions there are.
    """
    per_dim = F.explode(F.array(*[
        F.struct(F.lit(dim).alias("groupByType"), F.col(dim).alias("groupBy"), w.cast("bigint").alias("w"))
        for dim, w in weighted.items()])).alias("_d")
    rows = (events.select(F.window(time_col, window).alias("window"), "term_type", "state", per_dim)
            .filter(F.col("_d.w") > 0))
    return (rows.groupBy("window", F.col("_d.groupBy").alias("groupBy"), "term_type", "state",
                         F.col("_d.groupByType").alias("groupByType"))
            .agg(F.sum("_d.w").alias("count"))
            .select("window", "groupBy", "term_type", "state", "count", "groupByType"))


def success_counts(events: DataFrame, keys: list[str | Column], *, time_col: str = "trade_time",
                   window: str = ORDER_WINDOW, attempt: Column | None = None,
                   success: Column | None = None, delay: str | None = None) -> DataFrame:
    """attempts, successes and success_rate (successes / attempts, null when no
    attempt) per window and ``keys``. States other than the two count in neither.
    ``delay`` sets a watermark, for streams."""
    attempt = attempt if attempt is not None else F.col("state") == ATTEMPT_STATE
    success = success if success is not None else F.col("state") == SUCCESS_STATE
    timed = events.withWatermark(time_col, delay) if delay else events
    counts = (timed.groupBy(F.window(time_col, window).alias("window"), *keys)
              .agg(F.count_if(attempt).alias("attempts"), F.count_if(success).alias("successes")))
    return counts.withColumn(
        "success_rate", F.try_divide(F.col("successes").cast("double"), F.col("attempts")))


def sliding_counts(events: DataFrame, dimension: str, *, length: str = "5 minutes",
                   step: str = "1 minute", time_col: str = "trade_time") -> DataFrame:
    """Events per sliding window (``length`` long, starting every ``step``) and
    ``dimension``: window, groupBy, count, groupByType. Each event falls in
    length/step windows; the expansion happens before the partial aggregation."""
    return (events.groupBy(F.window(time_col, length, step).alias("window"),
                           F.col(dimension).alias("groupBy"))
            .agg(F.count("*").alias("count"))
            .withColumn("groupByType", F.lit(dimension)))


def window_counts(rows: DataFrame, time_col: str, window: str, keys: list[str | Column],
                  delay: str | None = None) -> DataFrame:
    """Rows per window and ``keys``: window, keys..., count."""
    timed = rows.withWatermark(time_col, delay) if delay else rows
    return (timed.groupBy(F.window(time_col, window).alias("window"), *keys)
            .agg(F.count("*").alias("count")))
