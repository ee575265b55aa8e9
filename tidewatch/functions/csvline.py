"""Splitting comma-separated lines with double-quoted fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its comma: either wholly wrapped in double quotes (commas allowed
# inside, a doubled quote standing for one quote) and ending at a comma or the end of
# the line, or any run of characters up to the next comma. The line gets a leading
# comma so that every match consumes its separator and none is empty. The quantifiers never
# give back what they took, so a field's length costs no stack.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
_QUOTED = r'\A"(?:[^"]++|"")*+"\z'


def csv_fields(line: Column) -> Column:
    """The raw fields of a line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove wrapping quotes and undouble inner quotes of a wholly quoted field."""
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)\A"(.*)"\z', 1), '""', '"')
    return F.when(field.rlike(_QUOTED), inner).otherwise(field)


def field_value(fields: Column, position: int) -> Column:
    """The ``position``-th field (1-based), unquoted; missing or empty gives null."""
    return F.nullif(unquote(F.try_element_at(fields, F.lit(position))), F.lit(""))


def int32_text(text: Column) -> Column:
    """An optional minus sign and digits that fit a 32-bit integer, else null."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))
