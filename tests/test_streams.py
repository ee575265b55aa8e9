"""Streaming behaviour: scripted micro-batches, restarts and batch/stream parity."""

import json
import os
import tempfile
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tidewatch.operators import orders
from tidewatch.plans import orders as order_jobs

RECORD_DDL = ("kafka_offset bigint, topic string, kafka_partition int, kafka_ts timestamp, "
              "timestamp_type int, key binary, value binary")


def order_value(t, merchant="a", state="1", oid="o1", bank="b1"):
    """A made-up order message for these tests."""
    return json.dumps({"id": oid, "money": 1.0, "state": state, "bank_no": bank, "agent_id": "g",
                       "merchant_id": merchant, "group_id": "x", "term_type": "t",
                       "trade_time": t}).encode()


class FileFeed:
    """A folder a test adds Parquet files to, one file per micro-batch."""

    def __init__(self, spark, ddl, root):
        self.spark, self.ddl, self.n = spark, ddl, 0
        self.path = os.path.join(root, "in")
        os.makedirs(self.path)
        self.schema = spark.createDataFrame([], ddl).schema

    def add(self, rows_or_frame):
        frame = (rows_or_frame if hasattr(rows_or_frame, "write")
                 else self.spark.createDataFrame(rows_or_frame, self.ddl))
        tmp = os.path.join(self.path, f".tmp-{self.n}")
        frame.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = os.path.join(self.path, f"batch-{self.n:04d}.parquet")
        os.rename(os.path.join(tmp, part), target)
        stamp = time.time() - 1000 + self.n
        os.utime(target, (stamp, stamp))
        self.n += 1

    def stream(self):
        return (self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", "1")
                .option("pathGlobFilter", "batch-*.parquet").parquet(self.path))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidewatch-test-")


def rec(offset, value, ts=datetime(2026, 6, 1)):
    return (offset, "orders", 0, ts, 0, None, value)


def test_duplicate_watch_rows_double_counts(spark):
    events = orders.decode_orders(spark.createDataFrame(
        [rec(0, order_value("2026-06-01 00:00:10", "a"))], RECORD_DDL))
    watch = spark.createDataFrame([(1, "1", "a"), (2, "1", "a"), (3, "2", "a"), (4, "1", None)],
                                  "id bigint, org_type string, merchant_id string")
    counts = order_jobs.merchant_counts_of(events, watch).collect()
    assert [r["count"] for r in counts] == [2]


def _split_topic(spark, folder, feed, parts):
    records = spark.read.parquet(f"{folder}/order_messages.parquet")
    lo, hi = records.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        feed.add(records.filter((F.col("kafka_offset") >= lo + i * step)
                                & (F.col("kafka_offset") < lo + (i + 1) * step)))


class CsvFolder:
    """A folder a test drops CSV text files into, one file per micro-batch."""

    def __init__(self, root):
        self.path = os.path.join(root, "csv")
        os.makedirs(self.path)
        self.n = 0

    def add(self, lines):
        target = os.path.join(self.path, f"people-{self.n:04d}.csv")
        with open(target + ".tmp", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        os.rename(target + ".tmp", target)
        stamp = time.time() - 1000 + self.n
        os.utime(target, (stamp, stamp))
        self.n += 1


def _csv_stream(spark, folder):
    from tidewatch.sources.files import line_files_stream
    return line_files_stream(spark, folder, max_files_per_trigger=1)


LOG_DDL = RECORD_DDL
