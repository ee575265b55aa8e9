"""Where and when orders fail: outages of merchants, hot spots, and successes that contradict their attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import has_substring
from tidewatch.operators.logs import UPPER_ERROR
from tidewatch.schemas import ATTEMPT_STATE, SUCCESS_STATE
from tidewatch.session import materialize

# The parts of an order that a success should repeat from its attempt.
COMPARED = ("money", "bank_no", "agent_id", "merchant_id", "group_id", "term_type")
SEGMENTS = ("bank_no", "agent_id", "group_id", "merchant_id")


def _bucket(time: Column, seconds: int) -> Column:
    return F.floor(time / seconds)


def state_conflicts(events: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """(success_offset, field, attempt_offset, id, attempt_value, success_value): what a success says otherwise than its attempt.

    The attempt is the latest of the same id at or up to ``within_seconds`` before the success;
    without one there is no row. Null equals null only.

    Each attempt also stands in the stretch of time after its own, so a success finds it within
    its stretch, and a much-reused id spreads over many tasks.
    """
    second, attempt = F.unix_seconds("trade_time"), F.col("state") == ATTEMPT_STATE
    own = _bucket(second, within_seconds)
    rows = (events.where(F.col("id").isNotNull() & F.col("state").isin(ATTEMPT_STATE, SUCCESS_STATE))
            .select("id", "kafka_offset", *COMPARED, second.alias("second"), attempt.alias("attempt"),
                    F.explode(F.when(attempt, F.array(own, own + 1)).otherwise(F.array(own))).alias("bucket")))
    # At the same time, attempts come first.
    before = Window.partitionBy("id", "bucket").orderBy("second", F.col("attempt").desc(), "kafka_offset")
    last = F.last(F.when(F.col("attempt"), F.struct("second", "kafka_offset", *COMPARED)), ignorenulls=True).over(before)
    pairs = rows.withColumn("from", last).where(~F.col("attempt") & (F.col("second") - F.col("from.second") <= within_seconds))
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"from.{name}").cast("string").alias("attempt_value"),
                                F.col(name).cast("string").alias("success_value")) for name in COMPARED])
    return (pairs.select(F.col("kafka_offset").alias("success_offset"), F.col("from.kafka_offset").alias("attempt_offset"), "id", F.inline(fields))
            .where(~F.col("attempt_value").eqNullSafe(F.col("success_value")))
            .select("success_offset", "field", "attempt_offset", "id", "attempt_value", "success_value"))


def hot_spots(events: DataFrame, window: str = "1 hour", k: int = 10) -> DataFrame:
    """The segments of each window that miss the most successes, as far as position ``k``; equal ones share theirs.

    A segment is one value of a field of SEGMENTS with one term_type. It misses what it has fewer
    than its attempts would give at the window's overall rate. Positions follow from whole numbers,
    missing successes times all attempts of the window, so no rounding decides them.
    """
    segments = F.array(*[F.struct(F.lit(name).alias("groupByType"), F.col(name).alias("groupBy")) for name in SEGMENTS])
    counts = materialize(
        events.where(F.col("state").isin(ATTEMPT_STATE, SUCCESS_STATE))
        .select(F.window("trade_time", window).alias("window"), "term_type", "state", F.inline(segments))
        .groupBy("window", "groupByType", "groupBy", "term_type")
        .agg(F.count_if(F.col("state") == ATTEMPT_STATE).alias("attempts"), F.count_if(F.col("state") == SUCCESS_STATE).alias("successes")))
    overall = (counts.where(F.col("groupByType") == SEGMENTS[0]).groupBy("window")
               .agg(F.sum("attempts").alias("all_attempts"), F.sum("successes").alias("all_successes")))
    whole = {name: F.col(name).cast("decimal(19,0)") for name in ("attempts", "successes", "all_attempts", "all_successes")}
    short = whole["attempts"] * whole["all_successes"] - whole["successes"] * whole["all_attempts"]
    found = counts.join(overall, "window").withColumn("short", short).where("short > 0")
    return (found.withColumn("position", F.rank().over(Window.partitionBy("window").orderBy(F.col("short").desc())))
            .where(F.col("position") <= k)
            .select("window", "groupByType", "groupBy", "term_type", "attempts", "successes",
                    (F.col("short").cast("double") / F.col("all_attempts")).alias("missing"), F.col("position").cast("long").alias("position")))


def attempts_with_outcome(events: DataFrame, watched: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """(merchant_id, second, kafka_offset, id, failed) of the attempts of ``watched`` merchants (merchant_id, each once).

    An attempt failed if no success of its id lies within ``within_seconds`` before or after it.
    Successes are summed up per id and stretch of time, so each attempt looks at one row.
    """
    rows = materialize(events.where(F.col("id").isNotNull() & F.col("state").isin(ATTEMPT_STATE, SUCCESS_STATE))
                       .select("kafka_offset", "id", "state", "merchant_id", F.unix_seconds("trade_time").alias("second"))
                       .withColumn("bucket", _bucket(F.col("second"), within_seconds)))
    near = rows.where(F.col("state") == SUCCESS_STATE).select("id", "second", "bucket", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("away"))
    reach = near.groupBy("id", (F.col("bucket") + F.col("away")).alias("bucket")).agg(
        F.max(F.when(F.col("away") >= 0, F.col("second") + within_seconds)).alias("until"),
        F.min(F.when(F.col("away") <= 0, F.col("second") - within_seconds)).alias("since"))
    attempts = rows.where(F.col("state") == ATTEMPT_STATE).join(watched, "merchant_id", "left_semi")
    succeeded = (F.col("second") <= F.col("until")) | (F.col("second") >= F.col("since"))
    return attempts.join(reach, ["id", "bucket"], "left").select(
        "merchant_id", "second", "kafka_offset", "id", (~F.coalesce(succeeded, F.lit(False))).alias("failed"))


def outages(events: DataFrame, watched: DataFrame, logs: DataFrame, least_orders: int = 3, block_seconds: int = 3600) -> DataFrame:
    """Unbroken runs of failed attempts of a merchant with at least ``least_orders`` different ids.

    Returns first_offset, merchant_id, failed_from, failed_to, orders, recovered_at (the merchant's
    next attempt, null if there is none) and errors, the error messages of ``logs`` meanwhile.

    A run is known by the last attempt before it that didn't fail. That is looked up within blocks
    of time, and across them in a table of one row a block, so no task holds a busy merchant.
    """
    attempts = materialize(attempts_with_outcome(events, watched).withColumn("block", _bucket(F.col("second"), block_seconds)))
    good = F.when(~F.col("failed"), F.struct("second", "kafka_offset"))
    inside = Window.partitionBy("merchant_id", "block").orderBy("second", "kafka_offset").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("merchant_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (attempts.groupBy("merchant_id", "block").agg(F.max(good).alias("good"))
              .select("merchant_id", "block", F.max("good").over(earlier).alias("carried")))
    runs = attempts.withColumn("good", F.last(good, ignorenulls=True).over(inside)).join(blocks, ["merchant_id", "block"])
    # The attempt that ends a run has the same one before it.
    failed = F.col("failed")
    found = materialize(
        runs.groupBy("merchant_id", F.coalesce("good", "carried").alias("after")).agg(
            F.min(F.when(failed, F.struct("second", "kafka_offset"))).alias("first"), F.max(F.when(failed, F.col("second"))).alias("to"),
            F.count_distinct(F.when(failed, F.col("id"))).alias("orders"), F.max(F.when(~failed, F.col("second"))).alias("recovered"))
        .where(F.col("orders") >= least_orders)
        .select(F.col("first.kafka_offset").alias("first_offset"), "merchant_id", F.col("first.second").alias("from"), "to", "orders", "recovered"))
    errors = errors_between(found.select("first_offset", "from", "to"), logs)
    return found.join(errors, "first_offset", "left").select(
        "first_offset", "merchant_id", F.timestamp_seconds("from").alias("failed_from"), F.timestamp_seconds("to").alias("failed_to"), "orders",
        F.timestamp_seconds("recovered").alias("recovered_at"), F.coalesce("errors", F.lit(0)).alias("errors"))


def errors_between(spans: DataFrame, logs: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """(first_offset, errors): error messages from second ``from`` to second ``to`` of each span, both included.

    Messages are counted per second first, so a span meets at most one row for each of its seconds.
    """
    second = F.unix_seconds("kafka_ts")
    counts = (logs.where(has_substring(F.col("value").cast("string"), UPPER_ERROR)).groupBy(second.alias("second"))
              .agg(F.count("*").alias("n"), F.count_if(F.unix_micros("kafka_ts") == second * 1_000_000).alias("sharp"))
              .withColumn("block", _bucket(F.col("second"), block_seconds)))
    pieces = spans.withColumn("block", F.explode(F.sequence(_bucket(F.col("from"), block_seconds), _bucket(F.col("to"), block_seconds))))
    # Of the last second, only its very beginning belongs to the span.
    n = F.when(F.col("second") < F.col("to"), F.col("n")).otherwise(F.col("sharp"))
    return (pieces.join(counts, "block").where(F.col("second").between(F.col("from"), F.col("to")))
            .groupBy("first_offset").agg(F.sum(n).alias("errors")))
