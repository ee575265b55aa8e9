"""Inputs that only look valid, and fields of great length. All records are made up for the tests."""

from datetime import datetime

import pytest

from tidewatch.functions.csvline import csv_fields, field_value, int32_text
from tidewatch.operators import orders
from pyspark.sql import functions as F

RECORD = ("kafka_offset bigint, topic string, kafka_partition int, kafka_ts timestamp, timestamp_type int, "
          "key binary, value binary")
GOOD = '{"id":"1","money":1.50,"state":"1","merchant_id":"m","trade_time":"2026-06-01 00:00:00"}'


def records(spark, values):
    return spark.createDataFrame([(k, "t", 0, datetime(2026, 6, 1), 0, None, bytearray(v.encode())) for k, v in enumerate(values)], RECORD)


def test_year_of_five_digits(spark):
    assert orders.decode_orders(records(spark, [GOOD.replace("2026", "+12026")])).count() == 0


def test_long_quoted_field(spark):
    long, broken = 'a""b,' * 40_000, "x\ny z"
    lines = spark.createDataFrame([(f'1,"{long}",30',), (f'2,"{broken}",30\r',)], "line string")
    fields = csv_fields(F.col("line"))
    first, second = lines.select(field_value(fields, 2).alias("name"), int32_text(field_value(fields, 3)).alias("age")).collect()
    assert first["name"] == long.replace('""', '"') and first["age"] == 30
    assert second["name"] == broken and second["age"] is None
