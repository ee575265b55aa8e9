"""Helpers that the corpus operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.session import run_folder


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the cluster's shared folder and read it back.

    The expensive work above it then runs once, and a lost executor costs only a reread.
    The files go when the application ends.
    """
    spark = frame.sparkSession
    path = run_folder(spark, "table")
    frame.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, base: str) -> str:
    """A column name that ``frame`` doesn't have yet, whatever its case."""
    taken = {name.lower() for name in frame.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_hash(text: str = "text") -> Column:
    """Tells rows that share a doc_id apart; null and empty texts differ."""
    return F.xxhash64(F.col(text), F.col(text).isNull())


def merge_labels(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the groups of ``a[k]`` and ``b[k]`` for every k, in place.

    ``root[i]`` is the smallest index of i's group before and after the call.
    """
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(up := root[root], root):
            root[:] = up
