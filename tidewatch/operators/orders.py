"""Order topic records: decoding, quarantine, deduplication and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.codecs import (decimal_from_text, is_json_document, is_utf8, json_documents,
                                        single_object, utc_time)
from tidewatch.schemas import ORDER_FIELDS

RECORD_KEEP = ("kafka_offset", "kafka_partition", "kafka_ts")

_PARSED = "_order"


def _parsed_orders(records: DataFrame) -> DataFrame:
    """Attach the parsed order struct and the reject reason (null when decodable).

    The parse sits under a one-row generator so that filters on its result are not
    pushed below it and the JSON is parsed once per record.
    """
    text = F.col("value").cast("string")
    utf8_ok = is_utf8(F.col("value"))
    parsed = json_documents(text, [(f, "string") for f in ORDER_FIELDS])
    staged = (records.select("*", F.inline(F.array(F.struct(
        utf8_ok.alias("_utf8_ok"), parsed.alias("_docs")))))
        .withColumn(_PARSED, single_object(F.col("_docs"))).drop("_docs"))
    obj = F.col(_PARSED)
    is_object = F.col("_utf8_ok") & obj.isNotNull()
    trade_time = utc_time(obj["trade_time"])
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.length(F.col("value")) == 0, F.lit("empty"))
              .when(is_object & trade_time.isNull(), F.lit("bad_time"))
              .when(is_object, F.lit(None).cast("string"))
              .when(F.col("_utf8_ok") & is_json_document(text), F.lit("not_object"))
              .otherwise(F.lit("not_json")))
    return staged.select("*", trade_time.alias("_trade_time"), reason.alias("_reason"))


def _event_columns() -> list[Column]:
    obj = F.col(_PARSED)
    cols = []
    for field in ORDER_FIELDS:
        if field == "money":
            cols.append(decimal_from_text(obj["money"]).alias("money"))
        elif field == "trade_time":
            cols.append(F.col("_trade_time").alias("trade_time"))
        else:
            cols.append(obj[field].alias(field))
    return cols


def decode_orders(records: DataFrame, keep: tuple[str, ...] = RECORD_KEEP) -> DataFrame:
    """Typed order events: one per record whose value is a UTF-8 JSON object with a
    valid ``yyyy-MM-dd HH:mm:ss`` trade time (UTC).

    Fields are taken by exact name and kept as given; ``money`` becomes
    ``decimal(18,2)`` from a number or numeric string, else null. ``keep`` names the
    record columns carried in front of the nine order fields.
    """
    parsed = _parsed_orders(records)
    return (parsed.filter(F.col("_reason").isNull())
            .select(*keep, *_event_columns()))


def reject_orders(records: DataFrame) -> DataFrame:
    """Records that :func:`decode_orders` leaves out, with the first reason found:
    ``null_value``, ``empty``, ``not_json``, ``not_object`` or ``bad_time``."""
    parsed = _parsed_orders(records)
    return (parsed.filter(F.col("_reason").isNotNull())
            .select("kafka_offset", "kafka_partition", "kafka_ts", "value",
                    F.col("_reason").alias("reason")))


def value_digest(col: str = "value") -> Column:
    """SHA-256 of the value bytes: the identity of a message for deduplication.

    Grouping on the digest instead of the value keeps the shuffle to 32 bytes per
    record, however long the messages are.
    """
    return F.unhex(F.sha2(F.col(col), 256))


def first_deliveries(records: DataFrame, order_col: str = "kafka_offset") -> DataFrame:
    """Keep, per distinct value, only the record with the smallest ``order_col``.

    A partial (map-side) ``min_by`` per digest, so a message redelivered many times
    collapses before the shuffle; the value bytes themselves do not travel.
    """
    cols = [c for c in records.columns if c != "value"]
    best = (records.withColumn("_digest", value_digest())
            .groupBy("_digest")
            .agg(F.min_by(F.struct(*cols), F.col(order_col)).alias("_r")))
    return best.select("_r.*")


def stream_first_deliveries(records: DataFrame, event_time: str = "kafka_ts",
                            delay: str = "10 minutes") -> DataFrame:
    """Streaming form of :func:`first_deliveries`: copies arriving within the
    watermark delay of the first are dropped, and the digest state is evicted once
    the watermark passes, so it stays bounded."""
    return (records.withColumn("_digest", value_digest())
            .withWatermark(event_time, delay)
            .dropDuplicatesWithinWatermark(["_digest"])
            .drop("_digest"))


def deduplicated_orders(records: DataFrame) -> DataFrame:
    """Order events after dropping redelivered copies (identical value bytes)."""
    decodable = _parsed_orders(records).filter(F.col("_reason").isNull())
    first = first_deliveries(decodable.select(*RECORD_KEEP, "value", _PARSED, "_trade_time"))
    return first.select(*RECORD_KEEP, *_event_columns())


def unknown_order_fields(records: DataFrame, known: list[str] = ORDER_FIELDS) -> DataFrame:
    """Top-level field names outside ``known`` in records whose value is a JSON
    object, whatever their trade time: field, records, first_offset, last_offset.

    The key list is null for anything but a JSON object; the whole text must be one
    JSON document (no trailing text).
    """
    text = F.col("value").cast("string")
    keys = F.when(is_utf8(F.col("value")) & is_json_document(text),
                  F.array_distinct(F.json_object_keys(text)))
    known_arr = F.array(*[F.lit(k) for k in known])
    fields = records.select("kafka_offset", F.explode(F.array_except(keys, known_arr)).alias("field"))
    return (fields.groupBy("field")
            .agg(F.count("*").alias("records"),
                 F.min("kafka_offset").alias("first_offset"),
                 F.max("kafka_offset").alias("last_offset")))


def topic_health(records: DataFrame, window: str = "1 hour") -> DataFrame:
    """Per window of arrival time and topic partition: records, how many decode to
    order events and how many are rejected, and the largest arrival delay (whole
    seconds from trade time to arrival) among the decoded."""
    parsed = _parsed_orders(records)
    ok = F.col("_reason").isNull()
    delay = F.floor((F.unix_micros("kafka_ts") - F.unix_micros("_trade_time")) / F.lit(1_000_000))
    return (parsed.groupBy(F.window("kafka_ts", window).alias("window"), "kafka_partition")
            .agg(F.count("*").alias("records"), F.count_if(ok).alias("decoded"),
                 F.count_if(~ok).alias("rejected"),
                 F.max(F.when(ok, delay)).alias("max_delay_seconds")))
