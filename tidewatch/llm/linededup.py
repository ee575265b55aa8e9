"""Repeated passages of lines, found by overlapping windows of three lines.

Every three consecutive lines of a document are hashed as one window. A window that stood
earlier in the corpus, in order of doc_id and position, is a repeat; the lines it covers
are removed, and overlapping repeats merge into one removed stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import free_name, text_hash

WINDOW = 3


def _windows(docs: DataFrame) -> DataFrame:
    """(doc_id, row, pos, h1, h2) of each window with any text in it."""
    lines = docs.where(F.col("text").isNotNull()).select(
        "doc_id", text_hash().alias("row"), F.split("text", "\n").alias("lines"))
    each = lines.where(F.size("lines") >= WINDOW).select(
        "doc_id", "row", "lines", F.explode(F.sequence(F.lit(0), F.size("lines") - WINDOW)).alias("pos"))
    line = [F.get("lines", F.col("pos") + k) for k in range(WINDOW)]
    # Two hashes over different orders of the lines: 128 bits in all.
    return each.where(F.length(F.trim(F.concat(*line))) > 0).select(
        "doc_id", "row", "pos", F.xxhash64(*line).alias("h1"), F.xxhash64(F.lit(1), *line[::-1]).alias("h2"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, row, starts): where each document has windows that occurred earlier."""
    windows = _windows(docs)
    place = F.struct("doc_id", "row", "pos")
    first = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return (windows.join(first, ["h1", "h2"]).where(place > F.col("first"))
            .groupBy("doc_id", "row").agg(F.collect_set("pos").alias("starts")))


def remove_repeats(docs: DataFrame, counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with every line removed that a repeated window covers; other columns are unchanged.

    ``counts`` names two columns to add: lines before, and lines removed. Null texts stay null
    (0 lines). Texts of fewer than three lines, and windows of blank lines, are never repeats.
    Rows that repeat both doc_id and text count as one document and get the same result. A
    text left without lines is empty.
    """
    row, lines, gone, kept = (free_name(docs, name) for name in ("row", "lines", "gone", "kept"))
    found = repeated_windows(docs).select(
        F.col("doc_id").alias("found_id"), F.col("row").alias("found_row"),
        F.array_distinct(F.flatten(F.transform("starts", lambda s: F.array(*[s + k for k in range(WINDOW)])))).alias(gone))
    rows = docs.withColumn(row, text_hash())
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["found_id"]) & (rows[row] == found["found_row"]), "left")
    split = joined.withColumn(lines, F.split("text", "\n"))
    some = split.withColumn(kept, F.when(F.col(gone).isNotNull(), F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), gone)))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda p: F.get(F.col(lines), p)), "\n"))
    columns = [text.alias(name) if name == "text" else F.col(f"`{name}`") for name in docs.columns]
    if counts:
        columns += [F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias(counts[0]),
                    F.coalesce(F.size(gone), F.lit(0)).alias(counts[1])]
    return some.select(*columns)
