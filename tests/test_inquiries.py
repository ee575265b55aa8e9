"""Outages, contradicting messages and page notices on rows made up for the tests."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import failures
from tidewatch.plans import inquiries
from tidewatch.tables import read_table

START = datetime(2026, 6, 1, tzinfo=timezone.utc)


def at(seconds):
    return START + timedelta(seconds=seconds)


def notices_one_by_one(snapshots, watches):
    """{(watch_id, notice): (first snapshot, number of snapshots)}"""
    found = {}
    for page in sorted(snapshots, key=lambda r: (r["fetched_at"], r["snapshot_id"])):
        text = bytes(page["body"] or b"").decode("utf-8", "replace")
        for watch in (w for w in watches if w["url"] == page["url"]):
            for notice in {line.strip(" \t\r") for line in text.split("\n")}:
                if watch["keyword"] in notice:
                    first, n = found.get((watch["watch_id"], notice), (page["snapshot_id"], 0))
                    found[watch["watch_id"], notice] = first, n + 1
    return found


def test_notices_of_the_table(spark, folder):
    want = notices_one_by_one(read_table(spark, folder, "page_snapshots").collect(), read_table(spark, folder, "page_watches").collect())
    found = inquiries.page_new_notices(spark, folder).collect()
    assert {(r["watch_id"], r["notice"]): (r["snapshot_id"], r["snapshots"]) for r in found} == want
    assert len(found) == len(want)


@pytest.mark.parametrize("block", [600, 100_000])
def test_outages(spark, block):
    pick = random.Random(block)
    rows = [(k, f"{pick.choice('mn')}", f"i{pick.randrange(250)}", pick.choice("1112"), pick.randrange(60_000) // 10 * 10) for k in range(700)]
    wins = [(i, t) for _, _, i, state, t in rows if state == "2"]
    want = set()
    for merchant in "mn":
        run = []
        attempts = sorted((t, k, i) for k, m, i, state, t in rows if m == merchant and state == "1")
        for t, k, i in [*attempts, (None, None, None)]:
            if t is not None and not any(i == j and abs(t - u) <= 3600 for j, u in wins):
                run.append((t, k, i))
                continue
            if len({r[2] for r in run}) >= 3:
                errors = sum(run[0][0] <= e <= run[-1][0] for e in range(5, 60_000, 50)) + sum(run[0][0] <= e + 0.5 <= run[-1][0] for e in range(0, 60_000, 100))
                want.add((run[0][1], merchant, run[0][0], run[-1][0], len({r[2] for r in run}), t, errors))
            run = []
    events = spark.createDataFrame([(*row[:4], at(row[4])) for row in rows], "kafka_offset long, merchant_id string, id string, state string, trade_time timestamp")
    logs = [(at(e), b"an ERROR") for e in range(5, 60_000, 50)] + [(at(e + 0.5), b"ERRORS") for e in range(0, 60_000, 100)] + [(at(7), None), (at(8), b"error")]
    watched = spark.createDataFrame([("m",), ("n",), ("x",)], "merchant_id string")
    found = failures.outages(events, watched, spark.createDataFrame(logs, "kafka_ts timestamp, value binary"), block_seconds=block)
    seconds = [F.unix_seconds(name) - int(START.timestamp()) for name in ("failed_from", "failed_to", "recovered_at")]
    assert len(want) > 10 and {tuple(r) for r in found.select(
        "first_offset", "merchant_id", *seconds[:2], "orders", seconds[2], "errors").collect()} == want


def test_success_is_held_against_its_latest_attempt(spark):
    events = [(1, "a", "1", 0, "12.00", "m"), (2, "a", "1", 3599, "13.00", None), (3, "a", "2", 3600, "12.00", None), (4, "a", "2", 7200, "13.00", "m"),
              (5, "b", "2", 50, "1.00", "m"), (6, "b", "1", 50, "1.00", "n"), (7, "c", "1", 0, None, "m"), (8, "c", "2", 3600, None, "m"),
              (9, "d", "1", 0, "1.00", "m"), (10, "d", "2", 3601, "2.00", "m")]
    rows = spark.createDataFrame([(k, i, s, at(t), money, m) for k, i, s, t, money, m in events],
                                 "kafka_offset long, id string, state string, trade_time timestamp, money string, merchant_id string")
    rows = rows.withColumn("money", F.col("money").cast("decimal(18,2)")).withColumns({n: F.lit("x") for n in ("bank_no", "agent_id", "group_id", "term_type")})
    assert {tuple(r) for r in failures.state_conflicts(rows).collect()} == {
        (3, "money", 2, "a", "13.00", "12.00"), (5, "merchant_id", 6, "b", "n", "m")}
