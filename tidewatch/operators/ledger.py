"""Whole orders, settlement totals and repaired counts from order events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.lateness import prior_max
from tidewatch.operators.windows import ORDER_WINDOW
from tidewatch.schemas import ATTEMPT_STATE, SUCCESS_STATE
from tidewatch.session import materialize

# Event times are whole seconds, so this keeps events exactly an hour apart together.
ORDER_GAP = "1 hour 1 millisecond"
COUNT_KEYS = ["window", "groupBy", "term_type", "state"]


def lifecycles(events: DataFrame, gap: str = ORDER_GAP) -> DataFrame:
    """Whole orders from events without redelivered copies (kafka_offset, id, state, merchant_id, trade_time).

    Ids are used again: an event more than an hour after the last one of its id starts a new order.
    Columns: id, first_time, last_time, merchant_id of the first event, attempts, success_time and
    succeeded. Events without an id are left out. On a stream, set a watermark on trade_time; an
    order is then given out once an hour has passed since its last event.
    """
    parts = events.where(F.col("id").isNotNull()).select(
        "id", "trade_time", "merchant_id", "kafka_offset", (F.col("state") == ATTEMPT_STATE).cast("long").alias("attempts"),
        F.when(F.col("state") == SUCCESS_STATE, F.col("trade_time")).alias("success_time"))
    if not events.isStreaming:  # one row for each second of an id, so that a busy id stays small
        parts = parts.groupBy("id", "trade_time").agg(
            F.min_by("merchant_id", "kafka_offset").alias("merchant_id"), F.min("kafka_offset").alias("kafka_offset"),
            F.sum("attempts").alias("attempts"), F.min("success_time").alias("success_time"))
    orders = parts.groupBy("id", F.session_window("trade_time", gap)).agg(
        F.min("trade_time").alias("first_time"), F.max("trade_time").alias("last_time"),
        F.min_by("merchant_id", F.struct("trade_time", "kafka_offset")).alias("merchant_id"),
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"), F.min("success_time").alias("success_time"))
    return orders.select("id", "first_time", "last_time", "merchant_id", "attempts", "success_time",
                         F.col("success_time").isNotNull().alias("succeeded"))


def settlement_totals(events: DataFrame) -> DataFrame:
    """Successful orders and their amounts per UTC day, and within it per group, agent and merchant.

    ``events`` holds no redelivered copies. ``level`` names the row's level, so that a null id is
    told from a subtotal; the rows of every level add up to the same totals. Columns: day, level,
    group_id, agent_id, merchant_id, orders, amount.
    """
    day = F.to_date(F.timestamp_seconds(F.unix_seconds("trade_time")))
    merchants = (events.where(F.col("state") == SUCCESS_STATE)
                 .groupBy(day.alias("day"), "group_id", "agent_id", "merchant_id")
                 .agg(F.count("*").alias("orders"), F.sum("money").alias("amount")))
    # Only the merchants' totals are copied for each level, not the events.
    day, group, agent, merchant = (F.col(name) for name in ("day", "group_id", "agent_id", "merchant_id"))
    totals = merchants.groupingSets([[day], [day, group], [day, group, agent], [day, group, agent, merchant]], day, group, agent, merchant).agg(
        F.grouping_id().alias("left_out"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    level = F.element_at(F.array(*map(F.lit, ("merchant", "agent", "?", "group", "?", "?", "?", "day"))), F.col("left_out").cast("int") + 1)
    return totals.select("day", level.alias("level"), "group_id", "agent_id", "merchant_id", "orders", "amount")


def missed_counts(events: DataFrame, listings: DataFrame, delay_seconds: int = 30) -> DataFrame:
    """Groups of the merchant counts that lack events which came after their minute had closed.

    ``listings`` is (merchant_id, listings), how often each merchant is watched. A minute has
    closed when an earlier event of the same topic partition lies ``delay_seconds`` or more past
    its end. Columns: those of the counts with ``published``, the events in time, before ``count``,
    all events.
    """
    paired = materialize(events.join(listings, "merchant_id").select(
        "kafka_offset", "kafka_partition", "trade_time", "merchant_id", "term_type", "state", "listings"))
    rows = prior_max(paired).select("*", F.window("trade_time", ORDER_WINDOW).alias("window"))
    missed = F.coalesce(F.unix_seconds("prior_max") - delay_seconds >= F.unix_seconds("window.end"), F.lit(False))
    groups = rows.groupBy("window", F.col("merchant_id").alias("groupBy"), "term_type", "state").agg(
        F.sum(F.when(missed, 0).otherwise(F.col("listings"))).alias("published"), F.sum("listings").alias("count"))
    return groups.where("published < count").withColumn("groupByType", F.lit("merchant_id"))


def corrected_counts(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """The published counts with each row that has a correction replaced, and groups that were never published added.

    Correcting a corrected table again changes nothing.
    """
    columns = [*COUNT_KEYS, "count", "groupByType"]
    both = (published.select(*columns, F.lit(0).alias("_new"))
            .union(corrections.select(*columns, F.lit(1).alias("_new"))))
    best = F.max_by(F.struct("count"), "_new")
    return both.groupBy(*COUNT_KEYS, "groupByType").agg(best.alias("_best")).select(*COUNT_KEYS, "_best.count", "groupByType")
