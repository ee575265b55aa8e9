"""Jobs over fetched web pages and page watches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import pages
from tidewatch.tables import read_table

# Defaults of the single-keyword watcher: the keyword and addressing of its alerts.
DEFAULT_KEYWORD = "Sonderprüfung"
DEFAULT_SENDER = "alerts@monitor.example"
DEFAULT_RECIPIENTS = ["ops@monitor.example"]
DEFAULT_SUBJECT = "Keyword seen: Sonderprüfung"


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_snapshots")


def _watches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_watches")


def page_bodies_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Page bodies as text, never failing on bad bytes."""
    return pages.decode_pages(_snapshots(spark, folder))


def page_keyword_matches(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Every snapshot tested for the keyword in its raw HTML."""
    return pages.keyword_matches(_snapshots(spark, folder), keyword)


def page_keyword_alerts(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                        sender: str = DEFAULT_SENDER, recipients: list[str] | None = None,
                        subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """One alert per snapshot showing the keyword."""
    return pages.keyword_alerts(_snapshots(spark, folder), keyword, sender,
                                DEFAULT_RECIPIENTS if recipients is None else recipients, subject)


def page_watch_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per snapshot and watch whose keyword it shows."""
    return pages.watch_alerts(_snapshots(spark, folder), _watches(spark, folder))


def page_keyword_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts only when a watched page starts showing its keyword."""
    return pages.keyword_transitions(_snapshots(spark, folder), _watches(spark, folder))


def page_watch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each watch's latest snapshot and whether it shows the keyword."""
    return pages.watch_status(_snapshots(spark, folder), _watches(spark, folder))


# --- oracle SQL (DuckDB, tables registered as views under their names) --------------
# A keyword that is valid UTF-8 occurs in the decoded text exactly when its bytes occur
# in the raw body (the replacement of invalid bytes never splits a valid sequence), so
# the SQL tests the hex of the body for the keyword's hex at a byte boundary.


def _shows_sql(body: str, keyword: str) -> str:
    return f"coalesce(regexp_matches(hex({body}), '^(..)*' || hex(encode({keyword}))), false)"


PAGE_KEYWORD_MATCHES_SQL = f"""
SELECT snapshot_id, url, fetched_at, {_shows_sql("body", "'Sonderprüfung'")} AS matched
FROM page_snapshots"""

PAGE_KEYWORD_ALERTS_SQL = f"""
SELECT snapshot_id, url, '{DEFAULT_SENDER}' AS sender, {DEFAULT_RECIPIENTS!r}::VARCHAR[] AS recipients,
       '{DEFAULT_SUBJECT}' AS subject, url AS body
FROM page_snapshots WHERE {_shows_sql("body", f"'{DEFAULT_KEYWORD}'")}"""

_WATCHED_SQL = f"""
WITH watched AS (
  SELECT s.snapshot_id, w.watch_id, s.url, s.fetched_at, s.http_status, w.keyword, w.sender,
         w.recipients, w.subject, {_shows_sql("s.body", "w.keyword")} AS matched
  FROM page_snapshots s JOIN page_watches w ON s.url = w.url)
"""

PAGE_WATCH_ALERTS_SQL = _WATCHED_SQL + """
SELECT snapshot_id, watch_id, url, fetched_at, sender, recipients, subject, url AS body
FROM watched WHERE matched"""

PAGE_KEYWORD_TRANSITIONS_SQL = _WATCHED_SQL + """, ordered AS (
  SELECT *, lag(matched) OVER (PARTITION BY watch_id ORDER BY fetched_at, snapshot_id) AS previous
  FROM watched)
SELECT watch_id, snapshot_id, url, fetched_at, keyword FROM ordered
WHERE matched AND NOT coalesce(previous, false)"""

PAGE_WATCH_STATUS_SQL = _WATCHED_SQL + """, latest AS (
  SELECT * FROM watched
  QUALIFY row_number() OVER (PARTITION BY watch_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1)
SELECT w.watch_id, w.url, w.keyword, l.snapshot_id AS last_snapshot_id, l.fetched_at AS last_fetched_at,
       l.http_status, l.matched
FROM page_watches w LEFT JOIN latest l ON w.watch_id = l.watch_id"""
