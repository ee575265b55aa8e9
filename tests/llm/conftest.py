"""Rows for the corpus operators; all texts are made up for the tests."""

import os
import sys

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from texts import prose


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of (doc_id, text, lang), with further columns whose names operators use themselves."""
    def make(rows):
        names = ("text", "lang", "row", "Lines", "gone", "n", "language")
        schema = StructType([StructField("doc_id", LongType()), *(StructField(n, StringType()) for n in names)])
        return spark.createDataFrame([(*row, *[None] * (3 - len(row)), "x", None, "y", "z", None) for row in rows], schema)

    return make


@pytest.fixture
def odd_rows():
    """Null ids and texts, blank and very long texts, repeated rows and repeated ids."""
    return [(None, None), (None, "a b c"), (1, None), (2, ""), (3, " \n\n\n "), (4, prose(4, 60_000)),
            (5, prose(5)), (5, prose(5)), (5, prose(6)), (7, prose(5)), (8, "…!?"), (9, "wörd")]
