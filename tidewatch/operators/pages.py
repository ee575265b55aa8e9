"""Fetched web pages: decoding, keyword tests and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.codecs import utf8_text
from tidewatch.session import materialize


def decode_pages(snapshots: DataFrame) -> DataFrame:
    """Bodies as UTF-8 text (invalid sequences as U+FFFD); nothing else changes."""
    return snapshots.select("snapshot_id", "url", "fetched_at", "http_status",
                            utf8_text(F.col("body")).alias("html"))


def shows(html, keyword) -> F.Column:
    """The keyword occurs as a run of code points in the raw HTML, markup included.

    No case folding, entity decoding or Unicode normalisation; null html is false.
    """
    kw = keyword if isinstance(keyword, F.Column) else F.lit(keyword)
    return F.coalesce(html.contains(kw), F.lit(False))


def keyword_matches(snapshots: DataFrame, keyword: str) -> DataFrame:
    """One row per snapshot: snapshot_id, url, fetched_at, matched."""
    html = utf8_text(F.col("body"))
    return snapshots.select("snapshot_id", "url", "fetched_at", shows(html, keyword).alias("matched"))


def keyword_alerts(snapshots: DataFrame, keyword: str, sender: str, recipients: list[str],
                   subject: str) -> DataFrame:
    """One alert row per matching snapshot, addressed to fixed recipients; the body is the url."""
    rcpt = F.array(*[F.lit(r) for r in recipients]).cast("array<string>")
    return (snapshots.filter(shows(utf8_text(F.col("body")), keyword))
            .select("snapshot_id", "url", F.lit(sender).alias("sender"), rcpt.alias("recipients"),
                    F.lit(subject).alias("subject"), F.col("url").alias("body")))


def watched_snapshots(snapshots: DataFrame, watches: DataFrame) -> DataFrame:
    """Each snapshot paired with every watch of its exact url, with ``matched``.

    Spark broadcasts a watch table that is small in bytes, and the bodies are dropped as
    soon as the keyword test is done.
    """
    w = watches.select("watch_id", F.col("url").alias("_wurl"), "keyword", "sender",
                       "recipients", "subject")
    joined = snapshots.join(w, snapshots["url"] == F.col("_wurl"), "inner")
    return (joined.withColumn("matched", shows(utf8_text(F.col("body")), F.col("keyword")))
            .drop("_wurl", "body"))


def watch_alerts(snapshots: DataFrame, watches: DataFrame) -> DataFrame:
    """One alert per matching pair of snapshot and watch."""
    pairs = watched_snapshots(snapshots, watches).filter("matched")
    return pairs.select("snapshot_id", "watch_id", "url", "fetched_at", "sender", "recipients",
                        "subject", F.col("url").alias("body"))


def addressed(alerts: DataFrame) -> DataFrame:
    """One message for each alert of :func:`watch_alerts` and different recipient; null recipients get none."""
    recipients = F.array_distinct(F.filter("recipients", lambda r: r.isNotNull()))
    return alerts.select("snapshot_id", "watch_id", F.explode(recipients).alias("recipient"), "sender", "subject", "body")


def unaddressed(alerts: DataFrame) -> DataFrame:
    """The alerts that no one would receive."""
    return alerts.where(~F.coalesce(F.exists("recipients", lambda r: r.isNotNull()), F.lit(False)))


def previous_in_order(rows: DataFrame, key: str, order: list[str], value: str, time_col: str,
                      block_seconds: int = 86_400, out: str = "_prev") -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` under ``order``
    (null for the first).

    Rows are cut into time blocks per key: a lag runs within each block, and the first
    row of a block takes the last value of the key's previous non-empty block from a
    table of one row per block. No task holds all rows of a key, however long it runs.
    """
    blocked = rows.withColumn("_blk", F.floor(F.unix_seconds(time_col) / F.lit(block_seconds)))
    inside = Window.partitionBy(key, "_blk").orderBy(*order)
    scanned = (blocked.withColumn("_lag", F.lag(value).over(inside))
               .withColumn("_pos", F.row_number().over(inside)))
    last = (blocked.groupBy(key, "_blk")
            .agg(F.max_by(F.col(value), F.struct(*order)).alias("_last")))
    before = Window.partitionBy(key).orderBy("_blk")
    last = last.select(key, "_blk", F.lag("_last").over(before).alias("_before"))
    # Plain join: the scanned side is already partitioned and sorted on (key, block).
    joined = scanned.join(last, [key, "_blk"], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_before")).otherwise(F.col("_lag"))
    return joined.withColumn(out, prev).drop("_blk", "_lag", "_pos", "_before")


def keyword_transitions(snapshots: DataFrame, watches: DataFrame) -> DataFrame:
    """Snapshots that match while the previous snapshot of the url did not (or that
    match and are the first): watch_id, snapshot_id, url, fetched_at, keyword.

    The bodies are scanned once: the keyword test's small result is materialized
    before the ordered scan reads it twice.
    """
    pairs = materialize(watched_snapshots(snapshots, watches).select(
        "watch_id", "snapshot_id", "url", "fetched_at", "keyword", "matched"))
    ordered = previous_in_order(pairs, "watch_id", ["fetched_at", "snapshot_id"], "matched", "fetched_at")
    return (ordered.filter(F.col("matched") & ~F.coalesce(F.col("_prev"), F.lit(False)))
            .select("watch_id", "snapshot_id", "url", "fetched_at", "keyword"))


def watch_status(snapshots: DataFrame, watches: DataFrame) -> DataFrame:
    """Latest snapshot of each watch's url (greatest fetched_at, then snapshot_id)
    and whether it shows the keyword; never-fetched watches get nulls."""
    pairs = watched_snapshots(snapshots, watches)
    latest = (pairs.groupBy("watch_id")
              .agg(F.max_by(F.struct(F.col("snapshot_id").alias("last_snapshot_id"),
                                     F.col("fetched_at").alias("last_fetched_at"),
                                     "http_status", "matched"),
                            F.struct("fetched_at", "snapshot_id")).alias("_l")))
    base = watches.select("watch_id", "url", "keyword")
    return (base.join(latest, "watch_id", "left")
            .select("watch_id", "url", "keyword", "_l.last_snapshot_id", "_l.last_fetched_at",
                    "_l.http_status", "_l.matched"))


def notices(snapshots: DataFrame, watches: DataFrame) -> DataFrame:
    """Each different line of a watched page that holds the watch's keyword, with the snapshot that first carried it.

    Returns watch_id, notice, url, keyword, snapshot_id, first_seen and snapshots, the number of
    snapshots with the line. Spaces, tabs and carriage returns at a line's ends don't count. On a
    stream, the state remembers every notice, so one that comes back isn't new.
    """
    w = watches.select("watch_id", F.col("url").alias("_wurl"), "keyword")
    lines = F.transform(F.split(utf8_text(F.col("body")), "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    found = F.array_distinct(F.filter(lines, lambda line: line.contains(F.col("keyword"))))
    carried = (snapshots.join(w, snapshots["url"] == F.col("_wurl"))
               .select("watch_id", "url", "keyword", "snapshot_id", "fetched_at", F.explode(found).alias("notice")))
    return (carried.groupBy("watch_id", "notice", "url", "keyword")
            .agg(F.min(F.struct("fetched_at", "snapshot_id")).alias("_first"), F.count("*").alias("snapshots"))
            .select("watch_id", "notice", "url", "keyword", "_first.snapshot_id", F.col("_first.fetched_at").alias("first_seen"), "snapshots"))
