"""How far behind its partition's watermark each event arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Offsets per block of the parallel prefix maximum.
BLOCK_OFFSETS = 1 << 20


def prior_max(events: DataFrame, *, value: str = "trade_time", partition: str = "kafka_partition",
              order: str = "kafka_offset", block: int = BLOCK_OFFSETS,
              out: str = "prior_max") -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows (by ``order``) of the
    same ``partition``, null for the first.

    A two-level prefix scan, so no task ever holds a whole topic partition: each
    partition is cut into blocks of ``block`` offsets; block maxima are scanned in a
    small table of one row per block, and rows are scanned only within their block.
    """
    blocked = events.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    inside = Window.partitionBy(partition, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # Block maxima are combined before they move; only the scan within blocks shuffles rows.
    per_block = blocked.groupBy(partition, "_blk").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(partition).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(partition, "_blk", F.max("_bmax").over(before).alias("_before"))
    joined = (blocked.withColumn("_inside", F.max(value).over(inside))
              .join(per_block, [partition, "_blk"], "left"))
    return (joined.withColumn(out, F.greatest("_inside", "_before"))
            .drop("_blk", "_inside", "_before"))


def with_watermark_lag(events: DataFrame, delay_seconds: int = 30, **kwargs) -> DataFrame:
    """Add ``watermark`` (prior maximum trade time minus the delay) and ``late``
    (trade time strictly before the watermark; false for a partition's first event)."""
    scanned = prior_max(events, **kwargs)
    watermark = F.col("prior_max") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return (scanned.withColumn("watermark", watermark)
            .withColumn("late", F.coalesce(F.col("trade_time") < F.col("watermark"), F.lit(False)))
            .drop("prior_max"))


def delay_seconds(arrived: str = "kafka_ts", happened: str = "trade_time"):
    """Whole seconds from ``happened`` to ``arrived``, rounded down."""
    micros = F.unix_micros(F.col(arrived)) - F.unix_micros(F.col(happened))
    return F.floor(micros / F.lit(1_000_000))
