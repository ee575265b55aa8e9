"""Ranked and outlier views over windowed counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(counts: DataFrame, group: list[str], order: list[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark limit each group within a task before the
    shuffle (a partial window group limit), so only k rows per group and task move.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (counts.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))


def spikes(counts: DataFrame, key: str, value: str = "count", sigmas: int = 3) -> DataFrame:
    """Rows whose ``value`` exceeds the key's mean plus ``sigmas`` population
    standard deviations; adds mean, stddev and z. Keys with stddev 0 give no rows.

    The statistics are a partial aggregate per key joined back (AQE broadcasts them
    when their measured size is small), so no task holds all rows of a busy key. The test itself is exact
    integer arithmetic on n, sum and sum of squares: with d = n*value - sum, a row is
    a spike when d > 0 and d^2 > sigmas^2 * (n*sumsq - sum^2), so no rounding decides
    a row on the edge.
    """
    big = "decimal(38,0)"
    v = F.col(value).cast(big)
    stats = (counts.groupBy(key)
             .agg(F.count("*").cast(big).alias("_n"), F.sum(v).alias("_s"), F.sum(v * v).alias("_q"),
                  F.avg(value).alias("mean"), F.stddev_pop(value).alias("stddev")))
    joined = counts.join(stats, key)
    d = F.col("_n") * v - F.col("_s")
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    flagged = (spread > 0) & (d > 0) & (d * d > F.lit(sigmas * sigmas).cast(big) * spread)
    return (joined.filter(flagged)
            .withColumn("z", (F.col(value) - F.col("mean")) / F.col("stddev"))
            .drop("_n", "_s", "_q"))
