"""Tokenising text lines and literal substring tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Split at every single U+0020, like Java's ``String.split(" ")``.

    Leading and inner empty tokens stay, trailing ones go; the empty line gives
    ``[""]`` and a line of only spaces gives ``[]``. Tabs and other white space are
    ordinary characters. Null gives null.
    """
    trimmed = F.rtrim(line)  # rtrim removes U+0020 only
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def words(line: Column) -> Column:
    """The non-empty space tokens of a line."""
    return F.filter(space_tokens(line), lambda t: t != "")


def has_substring(text: Column, literal: str | Column) -> Column:
    """Case-sensitive literal substring test; null text gives null."""
    lit = literal if isinstance(literal, Column) else F.lit(literal)
    return text.contains(lit)
