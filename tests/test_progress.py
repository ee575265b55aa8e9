"""Dropped rows, open windows and deliveries of streams that run to their end."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidewatch.operators.windows import count_by_dimension
from tidewatch.streaming import outbox
from tidewatch.tables import read_table

START = datetime(2026, 6, 1, tzinfo=timezone.utc)
EVENT = "merchant_id string, term_type string, state string, trade_time timestamp, arrived timestamp"


def test_a_repeated_delivery_sends_nothing_twice(spark, tmp_path):
    messages = spark.range(40, numPartitions=4).select("id", F.lit("ü\n\"x\"").alias("text"))

    @F.udf("string")
    def breaks(k):
        if k == 39:
            raise ValueError("connection lost")
        return str(k)

    with pytest.raises(Exception, match="connection lost"):  # three of the four tasks may have written by then
        outbox.deliver(messages.withColumn("text", breaks("id")), f"{tmp_path}/box", "monday")
    for _ in range(2):
        outbox.deliver(messages, f"{tmp_path}/box", "monday")
    assert sorted(map(tuple, outbox.sent(spark, f"{tmp_path}/box", "id long, text string").collect())) == [(k, "ü\n\"x\"") for k in range(40)]
    outbox.deliver(messages.limit(3), f"{tmp_path}/box", "tuesday")
    assert outbox.sent(spark, f"{tmp_path}/box", "id long, text string").count() == 43
