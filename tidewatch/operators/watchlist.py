"""The merchant watch list: watched rows, its change log and its history."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.pages import previous_in_order
from tidewatch.schemas import WATCHED_TYPE
from tidewatch.session import materialize


def watched_rows(watch: DataFrame, watched_type: str = WATCHED_TYPE) -> DataFrame:
    """Rows whose ``org_type`` is exactly ``watched_type``: org_type, merchant_id.

    A plain filter and projection; on a JDBC frame both reach the database scan.
    """
    return watch.filter(F.col("org_type") == watched_type).select("org_type", "merchant_id")


def watched_merchant_ids(watch: DataFrame, watched_type: str = WATCHED_TYPE) -> DataFrame:
    """Distinct watched merchant ids, for counting each event once."""
    return (watched_rows(watch, watched_type).filter(F.col("merchant_id").isNotNull())
            .select("merchant_id").distinct())


def watch_multiplicity(watch: DataFrame, watched_type: str = WATCHED_TYPE) -> DataFrame:
    """merchant_id -> listings: how many watched rows name each merchant."""
    return (watched_rows(watch, watched_type).filter(F.col("merchant_id").isNotNull())
            .groupBy("merchant_id").agg(F.count("*").alias("listings")))


def duplicate_watched_merchants(watch: DataFrame, watched_type: str = WATCHED_TYPE) -> DataFrame:
    """Merchants on two or more watched rows: merchant_id, rows, ids (ascending)."""
    rows = watch.filter((F.col("org_type") == watched_type) & F.col("merchant_id").isNotNull())
    return (rows.groupBy("merchant_id")
            .agg(F.count("*").alias("rows"), F.sort_array(F.collect_list("id")).alias("ids"))
            .filter(F.col("rows") >= 2))


def _last_changes(changes: DataFrame) -> DataFrame:
    order = F.struct("changed_at", "change_id")
    return (changes.groupBy("id")
            .agg(F.max_by(F.struct("op", "org_type", "merchant_id"), order).alias("_last")))


def apply_changes(watch: DataFrame, changes: DataFrame) -> DataFrame:
    """The watch table after its change log: id, org_type, merchant_id.

    A row's final values come from its last change by (changed_at, change_id):
    insert and update set them, delete removes the row. Unchanged rows keep their
    stored values. Applying the same log again gives the same table.
    """
    last = _last_changes(changes)
    merged = watch.select("id", "org_type", "merchant_id").join(last, "id", "full_outer")
    changed = F.col("_last").isNotNull()
    return (merged.filter(~changed | (F.col("_last.op") != "delete"))
            .select("id",
                    F.when(changed, F.col("_last.org_type")).otherwise(F.col("org_type")).alias("org_type"),
                    F.when(changed, F.col("_last.merchant_id")).otherwise(F.col("merchant_id"))
                    .alias("merchant_id")))


def watch_list_history(watch: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every watch row with the span it was in force.

    Columns: id, org_type, merchant_id, valid_from, valid_to; null bounds are open.
    A version holds at instant T when valid_from <= T < valid_to. Edits of one row at
    one instant leave only the last (by change_id) in force; deleted spans are absent.
    """
    per_row = Window.partitionBy("id").orderBy("changed_at", "change_id")
    versions = (changes.select("id", "op", "org_type", "merchant_id", "changed_at", "change_id")
                .withColumn("valid_to", F.lead("changed_at").over(per_row))
                .withColumnRenamed("changed_at", "valid_from"))
    edits = (versions.filter(F.col("op") != "delete")
             .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
             .select("id", "org_type", "merchant_id", "valid_from", "valid_to"))
    first_change = changes.groupBy("id").agg(F.min("changed_at").alias("valid_to"))
    originals = (watch.select("id", "org_type", "merchant_id")
                 .join(first_change, "id", "left")
                 .select("id", "org_type", "merchant_id",
                         F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"))
    return originals.unionByName(edits)


START = "0001-01-01"


def merge_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """``history`` with ``changes`` merged in by id, earlier versions kept.

    Both the result and ``history`` have id, org_type, merchant_id, valid_from and valid_to: one row
    for each stretch in which a row was listed with the same values, null where it is open. A watch
    table with null bounds is a history without changes. Of several changes to one id at one
    instant, the last by change_id counts; a change that alters nothing ends no stretch. Merging
    the same changes again changes nothing. Changes of one instant come in one call.
    """
    values = F.struct("org_type", "merchant_id")
    nothing = F.lit(None).cast("struct<org_type:string,merchant_id:string>")

    def at(time: str, state, rank) -> list:
        return ["id", F.coalesce(time, F.lit(START).cast("timestamp")).alias("at"), state.alias("state"), F.struct(*rank).alias("rank")]

    begins = history.select(*at("valid_from", values, (F.lit(1), F.lit(0).cast("long"))))
    ends = history.where("valid_to is not null").select(*at("valid_to", nothing, (F.lit(0), F.lit(0).cast("long"))))
    edits = changes.select(*at("changed_at", F.when(F.col("op") != "delete", values), (F.lit(2), F.col("change_id"))))
    # max_by skips no nulls here: the state travels in a struct.
    states = (begins.union(ends).union(edits).groupBy("id", "at")
              .agg(F.max_by(F.struct("state"), F.col("rank")).alias("now")))
    turns = (previous_in_order(states, "id", ["at"], "now", "at")
             .where(~F.col("now.state").eqNullSafe(F.col("_prev.state"))).select("id", "at", "now"))
    turns = materialize(turns.withColumn("stretch", F.struct("at", "now")))
    closed = (previous_in_order(turns, "id", ["at"], "stretch", "at")
              .select("id", F.col("_prev").alias("stretch"), F.col("at").alias("valid_to")))
    still = turns.groupBy("id").agg(F.max_by("stretch", "at").alias("stretch")).withColumn("valid_to", F.lit(None).cast("timestamp"))
    begin = F.col("stretch.at")
    return closed.union(still).where("stretch.now.state is not null").select(
        "id", "stretch.now.state.org_type", "stretch.now.state.merchant_id",
        F.when(begin > F.lit(START).cast("timestamp"), begin).alias("valid_from"), "valid_to")


def unchanged_history(watch: DataFrame) -> DataFrame:
    """The watch table as a history in which every row has always been listed."""
    never = F.lit(None).cast("timestamp")
    return watch.select("id", "org_type", "merchant_id", never.alias("valid_from"), never.alias("valid_to"))


def join_history(events: DataFrame, history: DataFrame, at: str = "kafka_ts",
                 watched_type: str = WATCHED_TYPE) -> DataFrame:
    """Pair each event with every watched version of its merchant in force at ``at``.

    An as-of join: equality on the merchant plus the version's span around ``at``.
    Spark broadcasts a history that is small in bytes, so that the events don't shuffle.
    """
    watched = (history.filter(F.col("org_type") == watched_type)
               .select(F.col("merchant_id").alias("_wm"), F.col("org_type"),
                       "valid_from", "valid_to"))
    t = F.col(at)
    cond = ((F.col("merchant_id") == F.col("_wm"))
            & (F.col("valid_from").isNull() | (F.col("valid_from") <= t))
            & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return events.join(watched, cond, "inner").drop("_wm", "valid_from", "valid_to")


def audit(watch: DataFrame, events: DataFrame) -> DataFrame:
    """Each watch-list row with the orders that it matches and those that it misses through spelling alone.

    Returns id, org_type, merchant_id, events, last_event and missed_events: the events whose
    merchant_id differs only in spaces at its ends or in the case of A to Z. A row without a
    merchant_id matches nothing. Events are counted per spelling before any join.
    """
    def plain(name: str) -> Column:
        return F.translate(F.trim(name), ascii_uppercase, ascii_lowercase)

    exact = materialize(events.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
                        .agg(F.count("*").alias("events"), F.max("trade_time").alias("last_event")))
    alike = exact.groupBy(plain("merchant_id").alias("_plain")).agg(F.sum("events").alias("_alike"))
    rows = watch.select("id", "org_type", "merchant_id", plain("merchant_id").alias("_plain"))
    n = F.coalesce("events", F.lit(0))
    return (rows.join(exact, "merchant_id", "left").join(alike, "_plain", "left")
            .select("id", "org_type", "merchant_id", n.alias("events"), "last_event", (F.coalesce("_alike", F.lit(0)) - n).alias("missed_events")))
