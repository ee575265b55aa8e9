"""Jobs that look into what went wrong: outages, hot spots, contradicting messages, a mistyped watch list and new page notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewatch.operators import failures, orders, pages, watchlist
from tidewatch.plans.orders import ORDER_EVENTS_SQL
from tidewatch.session import run_folder
from tidewatch.streaming.runners import AVAILABLE_NOW, run_until_done
from tidewatch.tables import read_table, stream_table


def merchant_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches in which every order of a watched merchant failed, with the errors logged meanwhile."""
    events = orders.deduplicated_orders(read_table(spark, folder, "order_messages"))
    watched = watchlist.watched_merchant_ids(read_table(spark, folder, "watch_merchants"))
    return failures.outages(events, watched, read_table(spark, folder, "log_records"))


def order_failure_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Each hour's banks, agents, groups and merchants, by terminal type, that miss the most successes."""
    return failures.hot_spots(orders.decode_orders(read_table(spark, folder, "order_messages"), ()))


def order_state_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose success names another amount, merchant, bank, agent, group or terminal than their attempt."""
    return failures.state_conflicts(orders.deduplicated_orders(read_table(spark, folder, "order_messages")))


def watch_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Watch-list rows with the orders that they match and those that they miss through spelling alone."""
    events = orders.decode_orders(read_table(spark, folder, "order_messages"), ())
    return watchlist.audit(read_table(spark, folder, "watch_merchants"), events)


def page_new_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Notices about watched keywords, each once, with the fetched page that first carried it."""
    out = run_folder(spark, "page_new_notices")
    writer = notices_writer(stream_table(spark, folder, "page_snapshots"), read_table(spark, folder, "page_watches"),
                            f"{out}/table", f"{out}/checkpoint", AVAILABLE_NOW)
    run_until_done(writer, "page_new_notices")
    return read_notices(spark, f"{out}/table")


NOTICE = ("watch_id long, notice string, url string, keyword string, snapshot_id long, first_seen timestamp, "
          "snapshots long, batch long")


def notices_writer(snapshots: DataFrame, watches: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> DataStreamWriter:
    """New and changed notices of each micro-batch, in a folder of its own under ``path``; a repeated batch replaces its folder.

    The checkpoint remembers the notices over restarts. :func:`read_notices` shows them as of now.
    """
    def publish(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch={batch}")

    writer = (pages.notices(snapshots, watches).writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**trigger) if trigger else writer


def read_notices(spark: SparkSession, path: str) -> DataFrame:
    """Every notice that :func:`notices_writer` has written, as its latest micro-batch left it."""
    rows = spark.read.schema(NOTICE).parquet(path)
    latest = rows.groupBy("watch_id", "notice").agg(
        F.max_by(F.struct("url", "keyword", "snapshot_id", "first_seen", "snapshots"), "batch").alias("last"))
    return latest.select("watch_id", "notice", "last.*")


# --- the same in DuckDB SQL over the tables, for comparison ---------------------------------

_ONCE_SQL = ORDER_EVENTS_SQL + """, once AS (
  SELECT *, epoch(trade_time) AS second FROM order_events
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY kafka_offset) = 1)"""

MERCHANT_OUTAGES_SQL = _ONCE_SQL + """, attempts AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM once s WHERE s.id = a.id AND s.state = '2' AND abs(s.second - a.second) <= 3600) AS failed
  FROM once a WHERE state = '1' AND id IS NOT NULL AND merchant_id IN (SELECT merchant_id FROM watched WHERE merchant_id IS NOT NULL)
), runs AS (
  SELECT *, lead(trade_time) OVER merchant AS next_time,
         count_if(NOT failed) OVER (PARTITION BY merchant_id ORDER BY trade_time, kafka_offset) AS run
  FROM attempts WINDOW merchant AS (PARTITION BY merchant_id ORDER BY trade_time, kafka_offset)
), outages AS (
  SELECT first(kafka_offset ORDER BY trade_time, kafka_offset) AS first_offset, merchant_id, min(trade_time) AS failed_from,
         max(trade_time) AS failed_to, count(DISTINCT id) AS orders, last(next_time ORDER BY trade_time, kafka_offset) AS recovered_at
  FROM runs WHERE failed GROUP BY merchant_id, run HAVING count(DISTINCT id) >= 3)
SELECT *, (SELECT count(*) FROM log_records WHERE contains(CAST(value AS VARCHAR), 'ERROR')
             AND epoch_us(kafka_ts) BETWEEN epoch_us(failed_from) AND epoch_us(failed_to)) AS errors
FROM outages"""

ORDER_FAILURE_HOTSPOTS_SQL = ORDER_EVENTS_SQL + """, cut AS (
  SELECT *, time_bucket(INTERVAL '1 hour', trade_time) AS hour, state = '1' AS attempt, state = '2' AS success FROM order_events
), segments AS (
""" + " UNION ALL ".join(f"""
  SELECT hour, '{name}' AS "groupByType", {name} AS "groupBy", term_type, count_if(attempt) AS attempts, count_if(success) AS successes
  FROM cut GROUP BY ALL""" for name in failures.SEGMENTS) + """
), overall AS (SELECT hour, count_if(attempt) AS a, count_if(success) AS s FROM cut GROUP BY hour
), short AS (SELECT *, attempts * s - successes * a AS short FROM segments JOIN overall USING (hour))
SELECT {'start': hour, 'end': hour + INTERVAL '1 hour'} AS "window", "groupByType", "groupBy", term_type,
       CAST(attempts AS BIGINT) AS attempts, CAST(successes AS BIGINT) AS successes, CAST(short AS DOUBLE) / a AS missing,
       rank() OVER (PARTITION BY hour ORDER BY short DESC) AS position
FROM short WHERE short > 0 QUALIFY position <= 10"""

ORDER_STATE_CONFLICTS_SQL = _ONCE_SQL + """, pairs AS (
  SELECT s.kafka_offset AS success_offset, a.kafka_offset AS attempt_offset, s.id, s AS success, a AS attempt
  FROM once s JOIN once a ON s.id = a.id AND s.state = '2' AND a.state = '1' AND s.second - a.second BETWEEN 0 AND 3600
  QUALIFY row_number() OVER (PARTITION BY s.kafka_offset ORDER BY a.trade_time DESC, a.kafka_offset DESC) = 1)
""" + " UNION ALL ".join(f"""
SELECT success_offset, '{name}' AS field, attempt_offset, id, CAST(attempt.{name} AS VARCHAR) AS attempt_value,
       CAST(success.{name} AS VARCHAR) AS success_value
FROM pairs WHERE attempt.{name} IS DISTINCT FROM success.{name}""" for name in failures.COMPARED)

WATCH_LIST_AUDIT_SQL = ORDER_EVENTS_SQL + """, spelled AS (
  SELECT merchant_id, trade_time, translate(trim(merchant_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
  FROM order_events)
SELECT w.id, w.org_type, w.merchant_id,
       (SELECT count(*) FROM spelled e WHERE e.merchant_id = w.merchant_id) AS events,
       (SELECT max(trade_time) FROM spelled e WHERE e.merchant_id = w.merchant_id) AS last_event,
       (SELECT count(*) FROM spelled e WHERE e.merchant_id <> w.merchant_id AND e.plain
          = translate(trim(w.merchant_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS missed_events
FROM watch_merchants w"""
