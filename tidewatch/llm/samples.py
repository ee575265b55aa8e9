"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int,
             max_chars: int = 20_000, columns: tuple[str, ...] = ("text",)) -> pd.DataFrame:
    """``columns`` and ``label`` of up to ``per_class`` documents of each class, chosen by hash of doc_id.

    Only rows with a doc_id, a label of 0 or 1 and a text of at most ``max_chars``, and where
    ``learn``, a condition on doc_id, holds. The bounds keep the sample within the driver's memory.
    """
    known = (labels.where(learn & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.max(label).alias(label)))
    # Each task passes on at most the sample, so no task sees a whole class.
    ones, zeros = (known.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (1, 0))
    chosen = ones.union(zeros).select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
    rows = docs.where(F.length("text") <= max_chars).select("doc_id", *columns)
    return (rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .select(*columns, "label").toPandas())
