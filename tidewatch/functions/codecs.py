"""Decoding Kafka-style binary keys and values, JSON objects and event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text layout of event times in the order topic and the CSV files.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def utf8_text(col: Column) -> Column:
    """Bytes as UTF-8 text; each invalid sequence becomes U+FFFD (maximal subparts).

    Null stays null and zero bytes give the empty text; decoding never fails.
    """
    return F.make_valid_utf8(col.cast("string"))


def is_utf8(col: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(col.cast("string"))


def utc_time(text: Column, pattern: str = TIME_PATTERN) -> Column:
    """Parse ``text`` laid out as ``pattern`` as a UTC instant, else null.

    The parser is strict (no 2026-06-31, no 25:61, no padding). The zone is written
    into the text before parsing, so the result does not depend on the session zone.
    Text longer or shorter than the pattern, such as a five-digit year, gives null.
    """
    return F.when(F.length(text) == len(pattern),
                  F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z")))


# Spark's JSON reader also takes single quotes and NaN unless told not to.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Follows the text inside the brackets; it is read only if nothing in the text ends them early.
_LAST = '{"_end":"1"}'


def _in_brackets(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f",{_LAST}]"))


def json_documents(text: Column, fields: list[tuple[str, str]]) -> Column:
    """Parse ``text`` and an end mark, in brackets, as an array of structs of the named fields.

    The text must be valid JSON throughout, so trailing text or a second value make
    the whole parse null; :func:`single_object` then picks out exactly one object.
    Field names match exactly, including case; unknown fields are ignored.
    """
    struct = ",".join(f"`{name}`:{kind}" for name, kind in fields)
    return F.from_json(_in_brackets(text), f"array<struct<{struct},_end:string>>", _STRICT)


def single_object(documents: Column) -> Column:
    """The one object of :func:`json_documents`' result, else null (several values,
    an array, string, number or literal)."""
    return F.when((F.size(documents) == 2) & (F.get(documents, F.lit(1))["_end"] == "1"), F.get(documents, F.lit(0)))


def is_json_document(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value of any kind."""
    values = F.from_json(_in_brackets(text), "array<string>", _STRICT)
    return F.coalesce(F.get(values, F.lit(1)) == _LAST, F.lit(False))


def decimal_from_text(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """A number written as JSON number or numeric string, as a decimal, else null."""
    return text.try_cast(f"decimal({precision},{scale})")
