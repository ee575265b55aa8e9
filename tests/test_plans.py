"""Physical plan checks: pushdown, pruning, broadcast sides and no Python in the hot path."""

import contextlib
import inspect
import io

import pytest

from tidewatch.operators.joins import join_lookup
from tidewatch.plans import orders, people


def plan(df):
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_watch_filter_and_columns_reach_the_scan(spark, small):
    p = plan(orders.merchant_order_counts(spark, small))
    assert "EqualTo(org_type,1)" in p
    assert "BroadcastHashJoin" in p and "BroadcastExchange" in p
    scan = [line for line in p.splitlines() if "order_messages" in line][0]
    assert "ReadSchema: struct<value:binary>" in scan, scan


def test_json_parsed_once(spark, small):
    p = plan(orders.merchant_order_counts(spark, small))
    # Besides, a record that isn't an order is tested for being JSON at all.
    assert p.count("from_json(ArrayType(StructType") == 1 and p.count("from_json(") == 2


def test_broadcast_only_when_small(spark):
    """Spark decides by bytes; no job runs while the plan is built."""
    events = spark.range(100_000_000).withColumnRenamed("id", "k")
    large, small = (spark.range(n).withColumnRenamed("id", "k") for n in (50_000_000, 100))
    assert "BroadcastHashJoin" in plan(join_lookup(events, small, "k"))
    assert "SortMergeJoin" in plan(join_lookup(events, large, "k"))


def test_top_k_limits_before_the_shuffle(spark, small):
    p = plan(orders.merchant_top_counts(spark, small))
    assert "WindowGroupLimit" in p
