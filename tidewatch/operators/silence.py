"""Merchants that stop sending orders for far longer than usual."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewatch.schemas import ATTEMPT_STATE
from tidewatch.session import materialize

LEAST_SECONDS, TIMES_USUAL, LEAST_ATTEMPTS = 600, 10, 10


def silences(events: DataFrame, watched: DataFrame, least_seconds: int = LEAST_SECONDS) -> DataFrame:
    """Silences of the merchants in ``watched`` (merchant_id, each once):
    merchant_id, silent_from, silent_to, seconds, usual_seconds.

    A silence lies between two attempts, or between the last one and the latest event of all, when
    ``silent_to`` is null. It counts from ``least_seconds`` on and if it is longer than ten times
    the merchant's usual time between attempts; merchants with fewer than ten attempts have none.

    Attempts are first counted in stretches of ``least_seconds``: a silence never fits inside one,
    so only each stretch's first and last attempt matter, however busy the merchant is.
    """
    stretch = F.floor(F.unix_seconds("trade_time") / least_seconds)
    attempt = F.when(F.col("state") == ATTEMPT_STATE, F.unix_seconds("trade_time"))
    stretches = materialize(events.groupBy("merchant_id", stretch.alias("stretch")).agg(
        F.min(attempt).alias("first"), F.max(attempt).alias("last"), F.count(attempt).alias("attempts"),
        F.max(F.unix_seconds("trade_time")).alias("latest")))
    end = stretches.agg(F.max("latest")).first()[0]
    merchant = Window.partitionBy("merchant_id")
    rows = stretches.where("attempts > 0").join(watched, "merchant_id", "left_semi").select(
        "merchant_id", "last", F.lead("first").over(merchant.orderBy("stretch")).alias("next"),
        F.sum("attempts").over(merchant).alias("attempts"), (F.max("last").over(merchant) - F.min("first").over(merchant)).alias("active"))
    seconds = F.coalesce("next", F.lit(end)) - F.col("last")
    return rows.withColumn("seconds", seconds).where(
        (F.col("attempts") >= LEAST_ATTEMPTS) & (F.col("seconds") >= least_seconds)
        & (F.col("seconds") * (F.col("attempts") - 1) > TIMES_USUAL * F.col("active"))).select(
        "merchant_id", F.timestamp_seconds("last").alias("silent_from"), F.timestamp_seconds("next").alias("silent_to"),
        "seconds", (F.col("active") / (F.col("attempts") - 1)).alias("usual_seconds"))


def stream_silences(events: DataFrame, watched: DataFrame, delay: str = "30 seconds", least_seconds: int = LEAST_SECONDS) -> DataFrame:
    """The same alerts from a stream, while the merchant is still silent.

    A timer in event time fires once the watermark, which the events of all merchants move, has
    passed the time at which the merchant's silence counts; its row has no ``silent_to``. The
    merchant's next attempt gives a second row with it. ``usual_seconds`` is that up to the silence.
    """
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last, n = state.get if state.exists else (None, None, 0)
        if state.hasTimedOut:
            now = state.getCurrentWatermarkMs() // 1000
            out = pd.DataFrame({"silent_from": [last], "silent_to": [None], "seconds": [now - last], "usual_seconds": [(last - first) / (n - 1)]})
        else:
            times = np.sort(np.concatenate([b["at"].to_numpy() for b in batches]))
            if n:
                times = np.append(last, times[times > last])  # a late attempt ends no silence
            first, counts = first if n else int(times[0]), max(n, 1) + np.arange(len(times))
            gaps, before, active = np.diff(times), counts[:-1], times[:-1] - first
            found = np.flatnonzero((before >= LEAST_ATTEMPTS) & (gaps >= least_seconds) & (gaps * (before - 1) > TIMES_USUAL * active))
            out = pd.DataFrame({"silent_from": times[found], "silent_to": times[found + 1], "seconds": gaps[found],
                                "usual_seconds": active[found] / np.maximum(before[found] - 1, 1)})
            last, n = int(times[-1]), int(counts[-1])
            state.update((first, last, n))
            if n >= LEAST_ATTEMPTS:
                wait = max(least_seconds, TIMES_USUAL * (last - first) // (n - 1) + 1)
                state.setTimeoutTimestamp(max(1000 * (last + wait), state.getCurrentWatermarkMs() + 1))
        yield out.astype({"silent_to": "Int64"}).assign(merchant_id=key[0])

    timed = events.withWatermark("trade_time", delay)
    attempts = timed.where(F.col("state") == ATTEMPT_STATE).join(watched, "merchant_id").select(
        "merchant_id", "trade_time", F.unix_seconds("trade_time").alias("at"))
    found = attempts.groupBy("merchant_id").applyInPandasWithState(
        step, "silent_from long, silent_to long, seconds long, usual_seconds double, merchant_id string",
        "first long, last long, n long", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("merchant_id", F.timestamp_seconds("silent_from").alias("silent_from"),
                        F.timestamp_seconds("silent_to").alias("silent_to"), "seconds", "usual_seconds")
