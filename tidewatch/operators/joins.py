"""Joins of events with lookup tables and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.schemas import ATTEMPT_STATE, SUCCESS_STATE


def join_lookup(events: DataFrame, lookup: DataFrame, key: str, salts: int = 32) -> DataFrame:
    """Inner equi-join of ``events`` with ``lookup`` on ``key``; the key appears once.

    Null keys never match. A key listed twice in the lookup pairs twice, since this
    is a join and not a membership test. In a batch, Spark broadcasts a lookup that is
    small in bytes and otherwise splits skewed keys at run time. It doesn't re-plan
    streams, so there the lookup is salted, and a hot key spreads over ``salts`` tasks
    however long the list grows. There are no more salts than shuffle partitions, since
    each copies the whole lookup in every micro-batch.
    """
    if events.isStreaming:
        partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return salted_join(events, lookup, key, min(salts, partitions))
    return events.join(lookup, on=key)


def salted_join(events: DataFrame, lookup: DataFrame, key: str, salts: int) -> DataFrame:
    """Inner equi-join with each lookup row copied once per salt and each event
    given one salt from a hash of its columns, so one key's events spread over
    ``salts`` tasks while every event still meets each of its lookup rows once."""
    salted_events = events.withColumn("_salt", F.pmod(F.xxhash64(*events.columns), F.lit(salts)))
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_events.join(copies, on=[key, "_salt"], how="inner").drop("_salt")


def _time_bucket(col, seconds: int):
    return F.floor(F.unix_seconds(col) / F.lit(seconds))


def attempt_success_pairs(events: DataFrame, within_seconds: int = 3600,
                          attempt_state: str = ATTEMPT_STATE,
                          success_state: str = SUCCESS_STATE) -> DataFrame:
    """Pair each attempt event with each success event of the same non-null id
    whose trade time is at or after the attempt's and at most ``within_seconds`` later.

    The join key is ``(id, time bucket)``: a success falls in the attempt's bucket or
    the next one, so each attempt is offered to both and each pair is found exactly
    once. The bucket splits a much-reused id across many tasks.
    """
    attempts = (events.filter((F.col("state") == attempt_state) & F.col("id").isNotNull())
                .select("id", F.col("kafka_offset").alias("attempt_offset"),
                        F.col("trade_time").alias("attempt_time"), "merchant_id"))
    attempts = attempts.withColumn(
        "_bucket", F.explode(F.array(_time_bucket(F.col("attempt_time"), within_seconds),
                                     _time_bucket(F.col("attempt_time"), within_seconds) + 1)))
    successes = (events.filter((F.col("state") == success_state) & F.col("id").isNotNull())
                 .select(F.col("id").alias("_sid"), F.col("kafka_offset").alias("success_offset"),
                         F.col("trade_time").alias("success_time"))
                 .withColumn("_sbucket", _time_bucket(F.col("success_time"), within_seconds)))
    cond = ((attempts["id"] == successes["_sid"]) & (attempts["_bucket"] == successes["_sbucket"])
            & (successes["success_time"] >= attempts["attempt_time"])
            & (successes["success_time"]
               <= attempts["attempt_time"] + F.make_dt_interval(secs=F.lit(within_seconds))))
    return _pair_columns(attempts.join(successes, cond, "inner"))


def attempt_success_counts(events: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """How many pairs of :func:`attempt_success_pairs` share their times, id and merchant:
    attempt_time, merchant_id, seconds, pairs.

    Repeated events are counted before the join, so a much-reused id sends one row per
    distinct time and the join lists no copies.
    """
    # The counts take the place of the offsets in the pairs.
    counted = (events.filter(F.col("state").isin(ATTEMPT_STATE, SUCCESS_STATE) & F.col("id").isNotNull())
               .withColumn("merchant_id", F.when(F.col("state") == ATTEMPT_STATE, F.col("merchant_id")))
               .groupBy("id", "state", "merchant_id", "trade_time").agg(F.count("*").alias("kafka_offset")))
    return (attempt_success_pairs(counted, within_seconds)
            .select("attempt_time", "merchant_id", "seconds",
                    (F.col("attempt_offset") * F.col("success_offset")).alias("pairs")))


def stream_attempt_success_pairs(events: DataFrame, within_seconds: int = 3600,
                                 delay: str = "30 seconds",
                                 attempt_state: str = ATTEMPT_STATE,
                                 success_state: str = SUCCESS_STATE) -> DataFrame:
    """The same pairing as a join of two watermarked streams.

    Both sides carry a watermark and the condition bounds the success time by the
    attempt time, so Spark evicts join state once no later partner can arrive.
    """
    attempts = (events.filter((F.col("state") == attempt_state) & F.col("id").isNotNull())
                .select("id", F.col("kafka_offset").alias("attempt_offset"),
                        F.col("trade_time").alias("attempt_time"), "merchant_id")
                .withWatermark("attempt_time", delay))
    successes = (events.filter((F.col("state") == success_state) & F.col("id").isNotNull())
                 .select(F.col("id").alias("_sid"), F.col("kafka_offset").alias("success_offset"),
                         F.col("trade_time").alias("success_time"))
                 .withWatermark("success_time", delay))
    cond = F.expr(f"id = _sid AND success_time >= attempt_time AND "
                  f"success_time <= attempt_time + INTERVAL {within_seconds} SECONDS")
    return _pair_columns(attempts.join(successes, cond, "inner"))


def _pair_columns(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "id", "attempt_offset", "success_offset", "attempt_time", "success_time", "merchant_id",
        (F.unix_seconds("success_time") - F.unix_seconds("attempt_time")).alias("seconds"))
