"""Property tests: the tokenizer and CSV splitter against plain-Python rules on random text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from tidewatch.functions.csvline import csv_fields, unquote
from tidewatch.functions.text import space_tokens

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

token_text = st.lists(st.sampled_from(["a", "B", " ", "  ", "\t", "é", ",", "日"]), max_size=12).map("".join)
csv_text = st.lists(st.sampled_from(["a", "b", ",", '"', '""', " ", "1"]), max_size=14).map("".join)


@SETTINGS
@given(st.lists(token_text, min_size=50, max_size=200))
def test_space_tokens_match_java_split(spark, lines):
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["t"] for r in frame.select("i", space_tokens(F.col("line")).alias("t")).collect()}
    assert [got[i] for i in range(len(lines))] == [brute.java_split(line) for line in lines]


@SETTINGS
@given(st.lists(csv_text, min_size=50, max_size=200))
def test_csv_fields_match_the_splitting_rule(spark, lines):
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    fields = F.transform(csv_fields(F.col("line")), unquote)
    got = {r["i"]: r["f"] for r in frame.select("i", fields.alias("f")).collect()}
    assert [got[i] for i in range(len(lines))] == [[v for v, _ in brute.csv_split(line)] for line in lines]
