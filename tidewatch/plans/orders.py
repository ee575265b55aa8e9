"""Jobs over the order topic and the merchant watch list.

Every job starts from the raw topic records and decodes them with
:func:`tidewatch.operators.orders.decode_orders`, so the decode rules are the same
everywhere. Windows are tumbling and aligned to the epoch (whole minutes, hours,
UTC days).
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import joins, orders, ranking, watchlist
from tidewatch.operators.lateness import delay_seconds, with_watermark_lag
from tidewatch.operators.windows import (count_by_dimension, count_by_dimensions, sliding_counts,
                                         success_counts)
from tidewatch.schemas import ATTEMPT_STATE, ORDER_FIELDS, SUCCESS_STATE
from tidewatch.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_messages")


def _watch(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watch_merchants")


def _events(spark: SparkSession, folder: str, keep=orders.RECORD_KEEP) -> DataFrame:
    return orders.decode_orders(_records(spark, folder), keep)


def watched_events_of(events: DataFrame, watch: DataFrame) -> DataFrame:
    """Events joined with the watched rows of their merchant (one row per pair)."""
    return joins.join_lookup(events, watchlist.watched_rows(watch), "merchant_id")


def merchant_counts_of(events: DataFrame, watch: DataFrame) -> DataFrame:
    """Per-minute counts of watched merchants; the watermark comes after the join,
    so only watched merchants move it."""
    return count_by_dimension(watched_events_of(events, watch), "merchant_id")


# --- decoding -------------------------------------------------------------------

def order_events_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order events, one per decodable record."""
    return _events(spark, folder)


def order_messages_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot become order events, with the reason."""
    return orders.reject_orders(_records(spark, folder))


def order_events_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Order events without redelivered copies (first delivery of each value kept)."""
    return orders.deduplicated_orders(_records(spark, folder))


def order_topic_health(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly health of each topic partition: records, decoded, rejected, max delay."""
    return orders.topic_health(_records(spark, folder))


def order_unknown_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields outside the declared order schema."""
    return orders.unknown_order_fields(_records(spark, folder))


# --- watch list -----------------------------------------------------------------

def watched_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """The watched rows' org_type and merchant_id."""
    return watchlist.watched_rows(_watch(spark, folder))


def watch_list_duplicate_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants watched on more than one row."""
    return watchlist.duplicate_watched_merchants(_watch(spark, folder))


def watch_list_current(spark: SparkSession, folder: str) -> DataFrame:
    """The watch table after applying its change log."""
    return watchlist.apply_changes(_watch(spark, folder), read_table(spark, folder, "watch_changes"))


def watched_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Order events of watched merchants with the watched row's org_type."""
    events = _events(spark, folder, ("kafka_offset",))
    return watched_events_of(events, _watch(spark, folder)).select(
        "kafka_offset", *ORDER_FIELDS, "org_type")


def order_watch_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Order events with every watch-list row of their merchant, any type."""
    lookup = _watch(spark, folder).select("org_type", "merchant_id", F.col("id").alias("watch_id"))
    events = _events(spark, folder, ("kafka_offset",))
    return joins.join_lookup(events, lookup, "merchant_id").select(
        "kafka_offset", *ORDER_FIELDS, "org_type", "watch_id")


# --- per-minute counts ------------------------------------------------------------

def merchant_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute order counts by watched merchant, terminal type and state."""
    return merchant_counts_of(_events(spark, folder), _watch(spark, folder))


def bank_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute order counts by bank, terminal type and state."""
    return count_by_dimension(_events(spark, folder), "bank_no")


def order_counts_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute order counts by agent, terminal type and state."""
    return count_by_dimension(_events(spark, folder), "agent_id")


def order_counts_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute order counts by merchant group, terminal type and state."""
    return count_by_dimension(_events(spark, folder), "group_id")


def order_counts_all_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Watched-merchant and bank counts in one table, told apart by groupByType.

    One pass: each event carries how often its merchant is listed (0 when unwatched),
    counts once for its bank and that many times for its merchant.
    """
    listings = watchlist.watch_multiplicity(_watch(spark, folder))
    events = _events(spark, folder).join(listings, "merchant_id", "left")
    return count_by_dimensions(events, {
        "merchant_id": F.coalesce(F.col("listings"), F.lit(0)),
        "bank_no": F.lit(1),
    })


def bank_order_counts_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute bank counts after dropping redelivered copies."""
    return count_by_dimension(orders.deduplicated_orders(_records(spark, folder)), "bank_no")


def merchant_order_counts_live_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant counts where each event meets the watch list as it stood at its
    arrival (kafka_ts), replaying the list's change log."""
    history = watchlist.watch_list_history(_watch(spark, folder),
                                           read_table(spark, folder, "watch_changes"))
    paired = watchlist.join_history(_events(spark, folder), history, at="kafka_ts")
    return count_by_dimension(paired, "merchant_id")


def order_counts_kafka_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant counts as keyless JSON messages (null fields left out, UTC times)."""
    counts = merchant_order_counts(spark, folder)
    return as_kafka_messages(counts)


def as_kafka_messages(rows: DataFrame) -> DataFrame:
    """One ``key`` (null) / ``value`` (JSON object of the row) message per row."""
    opts = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "ignoreNullFields": "true"}
    return rows.select(F.lit(None).cast("binary").alias("key"),
                       F.to_json(F.struct(*rows.columns), opts).alias("value"))


# --- rates, amounts, rankings -------------------------------------------------------

def order_counts_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Watched-merchant counts over 5-minute windows starting every minute."""
    paired = watched_events_of(_events(spark, folder), _watch(spark, folder))
    return sliding_counts(paired, "merchant_id")


def order_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily success rate per bank: success events over attempt events."""
    return success_counts(_events(spark, folder), ["bank_no"], window="1 day")


def order_success_rates_by_terminal(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute success rate per terminal type over all merchants, to tell a failing
    terminal channel from a failing merchant."""
    return success_counts(_events(spark, folder), ["term_type"], window="1 minute")


def merchant_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute success rate of each watched merchant."""
    paired = watched_events_of(_events(spark, folder), _watch(spark, folder))
    return success_counts(paired, ["merchant_id"], window="1 minute")


def success_rate_alerts(spark: SparkSession, folder: str, threshold: float = 0.5,
                        min_attempts: int = 5) -> DataFrame:
    """Minutes where a watched merchant's success rate is below ``threshold`` on at
    least ``min_attempts`` attempts."""
    rates = merchant_success_rates(spark, folder)
    return rates.filter((F.col("attempts") >= min_attempts) & (F.col("success_rate") < threshold))


def merchant_success_rate_drops(spark: SparkSession, folder: str, min_attempts: int = 5,
                                share: float = 0.5) -> DataFrame:
    """Minutes with at least ``min_attempts`` attempts where a watched merchant's success rate
    is below ``share`` of its own usual rate, that over all its minutes together."""
    return rate_drops(merchant_success_rates(spark, folder), min_attempts, share)


def rate_drops(rates: DataFrame, min_attempts: int, share: float) -> DataFrame:
    """The drops among per-minute rates. Both sides are compared as whole numbers, so that no
    rounding decides a minute that lies exactly on the edge."""
    part, whole = Fraction(str(share)).as_integer_ratio()
    usual = rates.groupBy("merchant_id").agg(F.sum("successes").alias("_s"), F.sum("attempts").alias("_a"))

    def product(number: int, *columns: str):
        return reduce(mul, [F.col(name).cast("decimal(12,0)") for name in columns], F.lit(number).cast("decimal(12,0)"))

    below = product(whole, "successes", "_a") < product(part, "_s", "attempts")
    return (rates.filter(F.col("attempts") >= min_attempts).join(usual, "merchant_id").filter(below)
            .select("window", "merchant_id", "attempts", "successes", "success_rate", (F.col("_s") / F.col("_a")).alias("usual_rate")))


def order_amounts_per_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute count and exact total of successful order amounts per bank."""
    ok = _events(spark, folder).filter(F.col("state") == SUCCESS_STATE)
    return (ok.groupBy(F.window("trade_time", "1 minute").alias("window"), "bank_no")
            .agg(F.count("*").alias("successes"), F.sum("money").alias("amount"),
                 F.count("money").alias("priced")))


def merchant_top_counts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` watched merchants with most events per hour (each event once)."""
    watched = watchlist.watched_merchant_ids(_watch(spark, folder))
    events = _events(spark, folder).join(watched, "merchant_id", "left_semi")
    counts = (events.groupBy(F.window("trade_time", "1 hour").alias("window"), "merchant_id")
              .agg(F.count("*").alias("count")))
    top = ranking.top_per_group(counts, ["window"],
                                [F.col("count").desc(), F.col("merchant_id").asc()], k)
    return top.select("window", "rank", "merchant_id", "count")


def order_count_anomalies(spark: SparkSession, folder: str, sigmas: int = 3) -> DataFrame:
    """Merchant minutes whose event count exceeds mean + ``sigmas`` * stddev of the
    merchant's per-minute counts."""
    events = _events(spark, folder).filter(F.col("merchant_id").isNotNull())
    counts = (events.groupBy("merchant_id", F.window("trade_time", "1 minute").alias("window"))
              .agg(F.count("*").alias("count")))
    return ranking.spikes(counts, "merchant_id", "count", sigmas).select(
        "merchant_id", "window", "count", "mean", "stddev", "z")


# --- lateness and pairs ---------------------------------------------------------------

def late_order_events(spark: SparkSession, folder: str, delay: int = 30) -> DataFrame:
    """Events behind their partition's watermark (a windowed stream drops them)."""
    return late_events_of(_events(spark, folder), delay)


def late_events_of(events: DataFrame, delay: int = 30) -> DataFrame:
    """The late ones of typed events, such as those in the table that the decoding stream writes."""
    return with_watermark_lag(events, delay).filter("late").select(
        "kafka_offset", "kafka_partition", "id", "merchant_id", "trade_time", "watermark",
        (F.unix_seconds("watermark") - F.unix_seconds("trade_time")).alias("behind_seconds"))


def order_event_lateness(spark: SparkSession, folder: str, delay: int = 30) -> DataFrame:
    """Hourly arrival delays and how many events a watermark would drop."""
    return event_lateness_of(_events(spark, folder), delay)


def event_lateness_of(events: DataFrame, delay: int = 30) -> DataFrame:
    """The hourly delays of typed events."""
    lagged = with_watermark_lag(events, delay).withColumn("_delay", delay_seconds())
    return (lagged.groupBy(F.window("trade_time", "1 hour").alias("window"))
            .agg(F.count("*").alias("events"), F.count_if("late").alias("late_events"),
                 F.max("_delay").alias("max_delay_seconds"),
                 F.count_if(F.col("_delay") > 60).alias("over_minute")))


def order_state_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each attempt paired with each success of the same id within one hour."""
    return joins.attempt_success_pairs(_events(spark, folder))


def order_success_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempt hour and merchant: pairs, mean and max seconds to success."""
    return success_latency_of(_events(spark, folder))


def success_latency_of(events: DataFrame) -> DataFrame:
    """The latency of typed events; pairs are counted, never listed, however often an id is used."""
    pairs = joins.attempt_success_counts(events)
    return (pairs.groupBy(F.window("attempt_time", "1 hour").alias("window"), "merchant_id")
            .agg(F.sum("pairs").alias("pairs"),
                 (F.sum(F.col("seconds") * F.col("pairs")) / F.sum("pairs")).alias("avg_seconds"),
                 F.max("seconds").alias("max_seconds")))


def order_latest_states(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state per order id: greatest trade_time, ties to greatest offset."""
    events = _events(spark, folder, ("kafka_offset",)).filter(F.col("id").isNotNull())
    return latest_states_of(events)


def latest_states_of(events: DataFrame) -> DataFrame:
    """The newest event per id; a partial aggregate, so a busy id costs nothing extra."""
    latest = F.max_by(F.struct("state", "merchant_id", "bank_no", "money", "trade_time",
                               "kafka_offset"), F.struct("trade_time", "kafka_offset"))
    return events.groupBy("id").agg(latest.alias("_l")).select("id", "_l.*")


# --- estimates --------------------------------------------------------------------------

def order_distinct_ids_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct order ids per hour and bank (HyperLogLog++)."""
    return (_events(spark, folder).groupBy(F.window("trade_time", "1 hour").alias("window"), "bank_no")
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("distinct_orders")))


def order_money_quantiles_approx(spark: SparkSession, folder: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 95th percentile of attempt amounts per hour and bank."""
    rows = _events(spark, folder).filter((F.col("state") == ATTEMPT_STATE) & F.col("money").isNotNull())
    q = F.percentile_approx("money", [0.5, 0.95], accuracy)
    return (rows.groupBy(F.window("trade_time", "1 hour").alias("window"), "bank_no")
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("window", "bank_no", "n", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p95")))


# --- oracle SQL (DuckDB, tables registered as views under their names) --------------
# Each constant states what the job of the same name returns; tests compare the two.

ORDER_EVENTS_SQL = """
WITH rec AS (
  SELECT kafka_offset, kafka_partition, kafka_ts, value, try(decode(value)) AS txt
  FROM order_messages
), doc AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS jtxt FROM rec
), obj AS (
  SELECT *, json_extract_string(jtxt, '$.trade_time') AS tt FROM doc WHERE json_type(jtxt) = 'OBJECT'
), order_events AS (
  SELECT kafka_offset, kafka_partition, kafka_ts, value,
         json_extract_string(jtxt, '$.id') AS id,
         TRY_CAST(json_extract_string(jtxt, '$.money') AS DECIMAL(18,2)) AS money,
         json_extract_string(jtxt, '$.state') AS state,
         json_extract_string(jtxt, '$.bank_no') AS bank_no,
         json_extract_string(jtxt, '$.agent_id') AS agent_id,
         json_extract_string(jtxt, '$.merchant_id') AS merchant_id,
         json_extract_string(jtxt, '$.group_id') AS group_id,
         json_extract_string(jtxt, '$.term_type') AS term_type,
         try_strptime(tt, '%Y-%m-%d %H:%M:%S') AS trade_time
  FROM obj
  WHERE regexp_full_match(coalesce(tt, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(tt, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), watched AS (
  SELECT org_type, merchant_id FROM watch_merchants WHERE org_type = '1'
)
"""

EVENT_COLUMNS_SQL = "id, money, state, bank_no, agent_id, merchant_id, group_id, term_type, trade_time"


def _minute_counts_sql(source: str, dim: str, label: str) -> str:
    return f"""
SELECT {{'start': time_bucket(INTERVAL '1 minute', trade_time),
         'end': time_bucket(INTERVAL '1 minute', trade_time) + INTERVAL '1 minute'}} AS "window",
       {dim} AS "groupBy", term_type, state, count(*) AS "count", '{label}' AS "groupByType"
FROM {source} GROUP BY ALL"""


ORDER_EVENTS_DECODED_SQL = ORDER_EVENTS_SQL + f"""
SELECT kafka_offset, kafka_partition, kafka_ts, {EVENT_COLUMNS_SQL} FROM order_events"""

ORDER_MESSAGES_REJECTED_SQL = ORDER_EVENTS_SQL + """
SELECT r.kafka_offset, r.kafka_partition, r.kafka_ts, r.value,
  CASE WHEN r.value IS NULL THEN 'null_value'
       WHEN octet_length(r.value) = 0 THEN 'empty'
       WHEN r.jtxt IS NULL THEN 'not_json'
       WHEN json_type(r.jtxt) <> 'OBJECT' THEN 'not_object'
       ELSE 'bad_time' END AS reason
FROM doc r ANTI JOIN order_events e ON r.kafka_offset = e.kafka_offset"""

ORDER_EVENTS_DEDUPLICATED_SQL = ORDER_EVENTS_SQL + f"""
SELECT kafka_offset, kafka_partition, kafka_ts, {EVENT_COLUMNS_SQL} FROM order_events
QUALIFY row_number() OVER (PARTITION BY value ORDER BY kafka_offset) = 1"""

WATCHED_MERCHANTS_SQL = "SELECT org_type, merchant_id FROM watch_merchants WHERE org_type = '1'"

WATCH_LIST_DUPLICATE_MERCHANTS_SQL = """
SELECT merchant_id, count(*) AS "rows", list(id ORDER BY id) AS ids
FROM watch_merchants WHERE org_type = '1' AND merchant_id IS NOT NULL
GROUP BY merchant_id HAVING count(*) >= 2"""

WATCH_LIST_CURRENT_SQL = """
WITH last AS (
  SELECT id, op, org_type, merchant_id FROM watch_changes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT coalesce(l.id, w.id) AS id,
       CASE WHEN l.id IS NULL THEN w.org_type ELSE l.org_type END AS org_type,
       CASE WHEN l.id IS NULL THEN w.merchant_id ELSE l.merchant_id END AS merchant_id
FROM watch_merchants w FULL OUTER JOIN last l ON w.id = l.id
WHERE l.id IS NULL OR l.op <> 'delete'"""

WATCHED_ORDER_EVENTS_SQL = ORDER_EVENTS_SQL + """
SELECT e.kafka_offset, e.id, e.money, e.state, e.bank_no, e.agent_id, e.merchant_id, e.group_id,
       e.term_type, e.trade_time, w.org_type
FROM order_events e JOIN watched w ON e.merchant_id = w.merchant_id"""

ORDER_WATCH_ENRICHMENT_SQL = ORDER_EVENTS_SQL + """
SELECT e.kafka_offset, e.id, e.money, e.state, e.bank_no, e.agent_id, e.merchant_id, e.group_id,
       e.term_type, e.trade_time, w.org_type, w.id AS watch_id
FROM order_events e JOIN watch_merchants w ON e.merchant_id = w.merchant_id"""

MERCHANT_ORDER_COUNTS_SQL = ORDER_EVENTS_SQL + ", pairs AS (SELECT e.* FROM order_events e JOIN watched w " \
    "ON e.merchant_id = w.merchant_id)" + _minute_counts_sql("pairs", "merchant_id", "merchant_id")

BANK_ORDER_COUNTS_SQL = ORDER_EVENTS_SQL + _minute_counts_sql("order_events", "bank_no", "bank_no")

ORDER_COUNTS_BY_AGENT_SQL = ORDER_EVENTS_SQL + _minute_counts_sql("order_events", "agent_id", "agent_id")

ORDER_COUNTS_BY_GROUP_SQL = ORDER_EVENTS_SQL + _minute_counts_sql("order_events", "group_id", "group_id")

ORDER_COUNTS_ALL_DIMENSIONS_SQL = ORDER_EVENTS_SQL + ", pairs AS (SELECT e.* FROM order_events e JOIN watched w " \
    "ON e.merchant_id = w.merchant_id)" + _minute_counts_sql("pairs", "merchant_id", "merchant_id") + \
    "\nUNION ALL" + _minute_counts_sql("order_events", "bank_no", "bank_no")

BANK_ORDER_COUNTS_DEDUPLICATED_SQL = ORDER_EVENTS_SQL + """, firsts AS (
  SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY value ORDER BY kafka_offset) = 1)""" + \
    _minute_counts_sql("firsts", "bank_no", "bank_no")


def _rates_sql(source: str, key: str, width: str) -> str:
    return f"""
SELECT {{'start': time_bucket(INTERVAL '{width}', trade_time),
         'end': time_bucket(INTERVAL '{width}', trade_time) + INTERVAL '{width}'}} AS "window", {key},
       CAST(count_if(coalesce(state = '1', false)) AS BIGINT) AS attempts, CAST(count_if(coalesce(state = '2', false)) AS BIGINT) AS successes,
       CASE WHEN count_if(coalesce(state = '1', false)) = 0 THEN NULL
            ELSE count_if(coalesce(state = '2', false))::DOUBLE / count_if(coalesce(state = '1', false)) END AS success_rate
FROM {source} GROUP BY ALL"""


ORDER_SUCCESS_RATES_SQL = ORDER_EVENTS_SQL + _rates_sql("order_events", "bank_no", "1 day")

ORDER_SUCCESS_RATES_BY_TERMINAL_SQL = ORDER_EVENTS_SQL + _rates_sql("order_events", "term_type", "1 minute")

MERCHANT_SUCCESS_RATES_SQL = ORDER_EVENTS_SQL + ", pairs AS (SELECT e.* FROM order_events e JOIN watched w " \
    "ON e.merchant_id = w.merchant_id)" + _rates_sql("pairs", "merchant_id", "1 minute")

SUCCESS_RATE_ALERTS_SQL = "SELECT * FROM (" + MERCHANT_SUCCESS_RATES_SQL + \
    ") WHERE attempts >= 5 AND success_rate < 0.5"

ORDER_AMOUNTS_PER_BANK_SQL = ORDER_EVENTS_SQL + """
SELECT {'start': time_bucket(INTERVAL '1 minute', trade_time),
        'end': time_bucket(INTERVAL '1 minute', trade_time) + INTERVAL '1 minute'} AS "window", bank_no,
       count(*) AS successes, CAST(sum(money) AS DECIMAL(28,2)) AS amount, count(money) AS priced
FROM order_events WHERE state = '2' GROUP BY ALL"""

MERCHANT_TOP_COUNTS_SQL = ORDER_EVENTS_SQL + """, counts AS (
  SELECT {'start': time_bucket(INTERVAL '1 hour', trade_time),
          'end': time_bucket(INTERVAL '1 hour', trade_time) + INTERVAL '1 hour'} AS "window",
         merchant_id, count(*) AS "count"
  FROM order_events WHERE merchant_id IN (SELECT merchant_id FROM watched) GROUP BY ALL)
SELECT "window", CAST(row_number() OVER (PARTITION BY "window" ORDER BY "count" DESC, merchant_id) AS INTEGER) AS "rank",
       merchant_id, "count"
FROM counts QUALIFY "rank" <= 10"""

_LATENESS_SQL = """, lagged AS (
  SELECT *, max(trade_time) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL '30 seconds' AS watermark
  FROM order_events)"""

LATE_ORDER_EVENTS_SQL = ORDER_EVENTS_SQL + _LATENESS_SQL + """
SELECT kafka_offset, kafka_partition, id, merchant_id, trade_time, watermark,
       CAST(epoch(watermark) - epoch(trade_time) AS BIGINT) AS behind_seconds
FROM lagged WHERE trade_time < watermark"""

ORDER_EVENT_LATENESS_SQL = ORDER_EVENTS_SQL + _LATENESS_SQL + """
SELECT {'start': time_bucket(INTERVAL '1 hour', trade_time),
        'end': time_bucket(INTERVAL '1 hour', trade_time) + INTERVAL '1 hour'} AS "window",
       count(*) AS events, CAST(count_if(trade_time < watermark) AS BIGINT) AS late_events,
       CAST(max(floor((epoch_us(kafka_ts) - epoch_us(trade_time)) / 1000000.0)) AS BIGINT) AS max_delay_seconds,
       CAST(count_if(floor((epoch_us(kafka_ts) - epoch_us(trade_time)) / 1000000.0) > 60) AS BIGINT) AS over_minute
FROM lagged GROUP BY ALL"""

_PAIRS_SQL = """, pairs AS (
  SELECT a.id, a.kafka_offset AS attempt_offset, s.kafka_offset AS success_offset,
         a.trade_time AS attempt_time, s.trade_time AS success_time, a.merchant_id,
         CAST(epoch(s.trade_time) - epoch(a.trade_time) AS BIGINT) AS seconds
  FROM order_events a JOIN order_events s
    ON a.id = s.id AND a.state = '1' AND s.state = '2'
   AND s.trade_time >= a.trade_time AND s.trade_time <= a.trade_time + INTERVAL '1 hour')"""

ORDER_STATE_PAIRS_SQL = ORDER_EVENTS_SQL + _PAIRS_SQL + "\nSELECT * FROM pairs"

ORDER_SUCCESS_LATENCY_SQL = ORDER_EVENTS_SQL + _PAIRS_SQL + """
SELECT {'start': time_bucket(INTERVAL '1 hour', attempt_time),
        'end': time_bucket(INTERVAL '1 hour', attempt_time) + INTERVAL '1 hour'} AS "window", merchant_id,
       count(*) AS pairs, avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
FROM pairs GROUP BY ALL"""

ORDER_LATEST_STATES_SQL = ORDER_EVENTS_SQL + """
SELECT id, state, merchant_id, bank_no, money, trade_time, kafka_offset FROM order_events
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY trade_time DESC, kafka_offset DESC) = 1"""

ORDER_UNKNOWN_FIELDS_SQL = ORDER_EVENTS_SQL + """, keyed AS (
  SELECT DISTINCT kafka_offset, unnest(json_keys(jtxt)) AS field FROM doc WHERE json_type(jtxt) = 'OBJECT')
SELECT field, count(*) AS records, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
FROM keyed
WHERE field NOT IN ('id', 'money', 'state', 'bank_no', 'agent_id', 'merchant_id', 'group_id', 'term_type', 'trade_time')
GROUP BY field"""

ORDER_TOPIC_HEALTH_SQL = ORDER_EVENTS_SQL + """
SELECT {'start': time_bucket(INTERVAL '1 hour', r.kafka_ts AT TIME ZONE 'UTC'),
        'end': time_bucket(INTERVAL '1 hour', r.kafka_ts AT TIME ZONE 'UTC') + INTERVAL '1 hour'} AS "window",
       r.kafka_partition, count(*) AS records, count(e.kafka_offset) AS decoded,
       count(*) - count(e.kafka_offset) AS rejected,
       CAST(max(floor((epoch_us(r.kafka_ts) - epoch_us(e.trade_time)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM rec r LEFT JOIN order_events e ON r.kafka_offset = e.kafka_offset
GROUP BY ALL"""

ORDER_COUNTS_SLIDING_SQL = ORDER_EVENTS_SQL + """, pairs AS (
  SELECT e.* FROM order_events e JOIN watched w ON e.merchant_id = w.merchant_id),
starts AS (
  SELECT merchant_id, time_bucket(INTERVAL '1 minute', trade_time) - to_minutes(t.k) AS s
  FROM pairs CROSS JOIN range(5) AS t(k))
SELECT {'start': s, 'end': s + INTERVAL '5 minutes'} AS "window", merchant_id AS "groupBy",
       count(*) AS "count", 'merchant_id' AS "groupByType"
FROM starts GROUP BY ALL"""

ORDER_COUNT_ANOMALIES_SQL = ORDER_EVENTS_SQL + """, counts AS (
  SELECT merchant_id, {'start': time_bucket(INTERVAL '1 minute', trade_time),
                       'end': time_bucket(INTERVAL '1 minute', trade_time) + INTERVAL '1 minute'} AS "window",
         count(*) AS "count"
  FROM order_events WHERE merchant_id IS NOT NULL GROUP BY ALL),
stats AS (
  SELECT merchant_id, CAST(count(*) AS HUGEINT) AS n, CAST(sum("count") AS HUGEINT) AS s,
         CAST(sum("count" * "count") AS HUGEINT) AS q, avg("count") AS mean, stddev_pop("count") AS sd
  FROM counts GROUP BY merchant_id)
SELECT c.merchant_id, c."window", c."count", st.mean AS mean, st.sd AS stddev, (c."count" - st.mean) / st.sd AS z
FROM counts c JOIN stats st USING (merchant_id)
WHERE st.n * st.q - st.s * st.s > 0 AND st.n * c."count" - st.s > 0
  AND (st.n * c."count" - st.s) * (st.n * c."count" - st.s) > 9 * (st.n * st.q - st.s * st.s)"""

MERCHANT_ORDER_COUNTS_LIVE_LOOKUP_SQL = ORDER_EVENTS_SQL + """, edits AS (
  SELECT id, op, org_type, merchant_id, changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to
  FROM watch_changes),
versions AS (
  SELECT w.id, w.org_type, w.merchant_id, NULL::TIMESTAMPTZ AS valid_from, f.first_change AS valid_to
  FROM watch_merchants w LEFT JOIN (SELECT id, min(changed_at) AS first_change FROM watch_changes GROUP BY id) f
    ON w.id = f.id
  UNION ALL
  SELECT id, org_type, merchant_id, valid_from, valid_to FROM edits
  WHERE op <> 'delete' AND (valid_to IS NULL OR valid_to > valid_from)),
pairs AS (
  SELECT e.* FROM order_events e JOIN versions v
    ON e.merchant_id = v.merchant_id AND v.org_type = '1'
   AND (v.valid_from IS NULL OR v.valid_from <= e.kafka_ts) AND (v.valid_to IS NULL OR e.kafka_ts < v.valid_to))""" + \
    _minute_counts_sql("pairs", "merchant_id", "merchant_id")
