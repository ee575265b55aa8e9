"""Column functions and operators on small hand-made rows, odd ones included."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.codecs import utc_time, utf8_text
from tidewatch.functions.csvline import csv_fields, field_value, int32_text
from tidewatch.functions.text import space_tokens
from tidewatch.operators import logs, orders, people, windows

RECORD_DDL = ("kafka_offset bigint, topic string, kafka_partition int, kafka_ts timestamp, "
              "timestamp_type int, key binary, value binary")


def records(spark, values):
    ts = datetime(2026, 6, 1)
    return spark.createDataFrame(
        [(i, "t", 0, ts, 0, None, None if v is None else bytearray(v)) for i, v in enumerate(values)], RECORD_DDL)


@pytest.mark.parametrize("line,tokens", [
    ("a b", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a b  ", ["a", "b"]),
    ("", [""]), ("   ", []), ("a\tb", ["a\tb"]), ("Alpha alpha,", ["Alpha", "alpha,"]), (None, None),
])
def test_space_tokens(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "line string").select(space_tokens(F.col("line"))).first()[0]
    assert got == tokens


def test_order_decoding_rules(spark):
    # Made-up order messages for this test, several deliberately corrupted.
    values = [
        b'{"id":"a","money":2.00,"state":"1","merchant_id":"m","trade_time":"2026-06-01 00:00:10"}',
        b'{"id":"b","money":"3.5","trade_time":"2026-06-01 00:00:10","extra":{"x":1}}',
        b'{"id":"c","money":true,"trade_time":"2026-06-01 00:00:10"}',
        b'{"id":"d","trade_time":"2026-06-31 25:61:00"}',
        b'{"id":"e","trade_time":""}',
        b'{"id":"f"}',
        b'{"Id":"g","trade_time":"2026-06-01 00:00:10"}',
        b'', None, b'{oops', b'[]', b'"ping"', b'42', b'null', b'\xff\xfe{}',
        b'{"id":"h","state":" 2","merchant_id":" M_1","trade_time":"2026-06-01 00:00:11"}',
        b'{"id":"i","trade_time":"2026-06-01 00:00:10"} xyz',
        b'{"id":"j","trade_time":"2026-06-01 00:00:10"}{"id":"k"}',
        b'{"id":"l","trade_time":"2026-06-01 00:00:10"},{"id":"m"}',
        b'  {"id":"n","trade_time":"2026-06-01 00:00:10"}\n',
    ]
    df = records(spark, values)
    dec = {r["kafka_offset"]: r for r in orders.decode_orders(df, ("kafka_offset",)).collect()}
    rej = {r["kafka_offset"]: r["reason"] for r in orders.reject_orders(df).collect()}
    assert set(dec) | set(rej) == set(range(len(values))) and not set(dec) & set(rej)
    assert str(dec[0]["money"]) == "2.00" and dec[0]["trade_time"] == datetime(2026, 6, 1, 0, 0, 10)
    assert str(dec[1]["money"]) == "3.50"
    assert dec[2]["money"] is None and dec[2]["id"] == "c"
    assert dec[6]["id"] is None
    assert dec[15]["state"] == " 2" and dec[15]["merchant_id"] == " M_1"
    assert dec[19]["id"] == "n"
    assert rej == {3: "bad_time", 4: "bad_time", 5: "bad_time", 7: "empty", 8: "null_value", 9: "not_json",
                   10: "not_object", 11: "not_object", 12: "not_object", 13: "not_object", 14: "not_json",
                   16: "not_json", 17: "not_json", 18: "not_json"}


def test_times_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = spark.createDataFrame([("2026-06-01 10:00:00",)], "s string").select(
            F.unix_seconds(utc_time(F.col("s")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == int((datetime(2026, 6, 1, 10) - datetime(1970, 1, 1)).total_seconds())


def test_utf8_replacement_follows_maximal_subparts(spark):
    # Made-up byte strings with deliberately invalid UTF-8.
    raw = [b"ab\xffcd", b"\xe6\x97", b"\xed\xa0\x80x", b"\xf0\x9f\x98", b"", None, "straße 日志".encode()]
    got = [r[0] for r in spark.createDataFrame([(None if b is None else bytearray(b),) for b in raw], "b binary")
           .select(utf8_text(F.col("b"))).collect()]
    assert got == [None if b is None else b.decode("utf-8", "replace") for b in raw]


def test_error_rules(spark):
    # Made-up log messages.
    texts = [b"disk ERROR", b"disk error", b"disk Error", b"TERRORS", b"terrors", None, b""]
    df = logs.decode_logs(records(spark, texts))
    kept = sorted(r["value"] for r in logs.error_messages(df).collect())
    assert kept == ["TERRORS", "disk ERROR"]
    flags = dict(logs.error_flags(df).collect())
    assert [flags[i] for i in range(len(texts))] == [False, True, False, False, True, None, False]


@pytest.mark.parametrize("line,fields", [
    ("ann,21,2026-06-01 00:00:00", ["ann", "21", "2026-06-01 00:00:00"]),
    (',27,x', ["", "27", "x"]),
    ('"smith, jo",30,t', ["smith, jo", "30", "t"]),
    ('"say ""hi""",1,t', ['say "hi"', "1", "t"]),
    ('"ab"c,1', ['"ab"c', "1"]),
    ("a,b,", ["a", "b", ""]),
    ("only", ["only"]),
])
def test_csv_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")).alias("f"))
    n = df.select(F.size("f")).first()[0]
    got = df.select(*[F.coalesce(field_value(F.col("f"), i + 1), F.lit("")) for i in range(n)]).first()
    assert list(got) == fields


@pytest.mark.parametrize("text,value", [
    ("21", 21), ("-5", -5), ("+5", None), (" 5", None), ("x", None), ("2147483648", None), ("-2147483648", -2147483648),
])
def test_int32_text(spark, text, value):
    assert spark.createDataFrame([(text,)], "s string").select(int32_text(F.col("s"))).first()[0] == value


def test_name_counts_hand_made(spark):
    # Made-up person CSV lines, two of them malformed on purpose.
    lines = ["ann,21,2026-06-01 00:00:00", "ann,20,2026-06-01 00:09:59", "ann,30,2026-06-01 00:10:00",
             "bo,,2026-06-01 00:01:00", "bo,x,2026-06-01 00:02:00", "cy,40,bad", ""]
    df = spark.createDataFrame([(i, "f.csv", i, line) for i, line in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, line string")
    rows = people.parse_people(df)

    def counts(frame):
        return sorted((r["window"]["start"].strftime("%H:%M"), r["name"], r["count"]) for r in frame.collect())
    assert counts(people.name_counts(rows)) == [("00:00", "ann", 2), ("00:00", "bo", 2), ("00:10", "ann", 1)]
    assert counts(people.name_counts(rows, min_age_exclusive=20)) == [("00:00", "ann", 1), ("00:10", "ann", 1)]
    rejected = {r["line_id"]: r["reason"] for r in people.reject_people(df).collect()}
    assert rejected == {4: "bad_age", 5: "bad_timestamp"}


def test_counts_keep_null_groups_and_window_edges(spark):
    # Made-up order messages on window edges, with null groups.
    vals = [json.dumps({"bank_no": b, "term_type": t, "state": s, "trade_time": tt}).encode()
            for b, t, s, tt in [(None, None, None, "2026-06-01 00:00:59"), (None, None, None, "2026-06-01 00:01:00"),
                                ("b", "t", "1", "2026-06-01 00:00:00")]]
    got = {(r["window"]["start"].strftime("%H:%M"), r["groupBy"], r["count"]) for r in
           windows.count_by_dimension(orders.decode_orders(records(spark, vals)), "bank_no").collect()}
    assert got == {("00:00", None, 1), ("00:00", "b", 1), ("00:01", None, 1)}


def test_line_files_batch_read(spark, tmp_path):
    from tidewatch.sources.files import line_files
    (tmp_path / "a.csv").write_text("ann,21,2026-06-01 00:00:00\n,5,x\n", encoding="utf-8")
    rows = people.parse_people(line_files(spark, str(tmp_path)), ("file_name",)).collect()
    assert {(r["file_name"], r["name"], r["age"]) for r in rows} == {("a.csv", None, 5), ("a.csv", "ann", 21)}


def test_salted_join_equals_plain_join(spark):
    from tidewatch.operators.joins import salted_join
    events = spark.createDataFrame([(i, "hot" if i % 3 else f"m{i % 7}") for i in range(300)], "n int, m string")
    lookup = spark.createDataFrame([("hot", 1), ("hot", 2), ("m1", 3), (None, 4)], "m string, w int")
    plain = sorted(tuple(r) for r in events.join(lookup, "m").collect())
    salted = sorted(tuple(r) for r in salted_join(events, lookup, "m", 8).select("m", "n", "w").collect())
    assert salted == plain
    assert sum(1 for r in plain if r[0] == "hot") == 400


def test_command_line_lists_and_runs_a_job(small, tmp_path):
    import os
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    listed = subprocess.run([sys.executable, "-m", "tidewatch", "list"], capture_output=True, text=True,
                            env=env, timeout=120, check=True).stdout
    assert "merchant_order_counts\t" in listed and "page_watch_status\t" in listed
    out = str(tmp_path / "counts")
    subprocess.run([sys.executable, "-m", "tidewatch", "run", "watch_list_current", "--tables", small,
                    "--out", out, "--master", "local[2]"], capture_output=True, text=True, env=env,
                   timeout=300, check=True)
    assert any(f.endswith(".parquet") for f in os.listdir(out))
