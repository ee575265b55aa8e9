"""Tables kept up to date by a stream, merged by key.

Each micro-batch appends its rows, already collapsed by key, as one delta folder;
now and then the deltas are compacted into a new base. Readers merge the latest base
with the deltas written after it. A batch costs as much as its own rows, not the
whole table, and a retried batch writes a newer attempt of its own delta that
replaces the older one for readers, so nothing counts twice and nothing is deleted.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Reducer = Callable[[DataFrame], DataFrame]


def attempt_folder(root: str, batch_id: int, name: str = "batch_id") -> str:
    """A new folder for one attempt at writing batch ``batch_id`` under ``root``.

    Nothing is overwritten: a retried batch writes a newer attempt beside the old one,
    and readers take the newest committed attempt of each batch.
    """
    return f"{root.rstrip('/')}/{name}={batch_id}/attempt={time.time_ns()}"


def committed_batches(spark: SparkSession, root: str, name: str = "batch_id") -> dict[int, str]:
    """``{batch id: folder of its newest attempt}`` for the batches under ``root``.

    An attempt counts once its job has committed, which leaves a _SUCCESS file; a root
    that doesn't exist yet has no batches, and any other failure to list it is raised.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}=*/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    newest: dict[int, int] = {}
    for status in found:
        attempt = status.getPath().getParent()
        batch = int(attempt.getParent().getName().split("=", 1)[1])
        newest[batch] = max(newest.get(batch, 0), int(attempt.getName().split("=", 1)[1]))
    return {b: f"{root.rstrip('/')}/{name}={b}/attempt={a}" for b, a in newest.items()}


def read_batches(spark: SparkSession, root: str, schema, with_batch_id: bool = True) -> DataFrame:
    """The newest attempt of every batch under ``root`` in one scan, with its ``batch_id``."""
    folders = committed_batches(spark, root)
    if not folders:
        frame = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
    else:
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch_id=([0-9]+)/", 1).cast("bigint")
        frame = spark.read.schema(schema).parquet(*folders.values()).withColumn("batch_id", batch)
    return frame if with_batch_id else frame.drop("batch_id")


class MergeTable:
    """A table at ``root`` holding ``delta/batch_id=<n>/attempt=<t>`` and
    ``base/upto=<n>/attempt=<t>`` folders.

    ``reduce`` collapses rows of equal key into one (it must be associative, like a
    sum of counts or a latest-by-order pick), so merging deltas in any grouping gives
    the same table.
    """

    def __init__(self, spark: SparkSession, root: str, schema, reduce: Reducer):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.reduce = reduce

    def _rows(self, frame: DataFrame) -> DataFrame:
        return frame.select(*self.schema.fieldNames())

    def write_batch(self, batch_id: int, rows: DataFrame) -> None:
        """Write one micro-batch's rows, collapsed by key, as delta ``batch_id``."""
        self._rows(self.reduce(rows)).write.parquet(attempt_folder(f"{self.root}/delta", batch_id))

    def _base(self, before: int | None = None) -> tuple[DataFrame | None, int]:
        bases = {u: f for u, f in committed_batches(self.spark, f"{self.root}/base", "upto").items()
                 if before is None or u < before}
        if not bases:
            return None, -1
        upto = max(bases)
        return self.spark.read.schema(self.schema).parquet(bases[upto]), upto

    def current(self, before: int | None = None) -> DataFrame:
        """The table now: the latest base merged with every later delta; with
        ``before``, the table as batch ``before`` found it (earlier batches only)."""
        base, upto = self._base(before)
        parts = [base] if base is not None else []
        later = {b: f for b, f in committed_batches(self.spark, f"{self.root}/delta").items()
                 if b > upto and (before is None or b < before)}
        if later:
            parts.append(self.spark.read.schema(self.schema).parquet(*later.values()))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        merged = parts[0]
        for part in parts[1:]:
            merged = merged.unionByName(part)
        return self._rows(self.reduce(merged)) if len(parts) > 1 or base is None else merged

    def compact(self) -> int | None:
        """Write the current table as a new base covering every delta so far."""
        deltas = committed_batches(self.spark, f"{self.root}/delta")
        if not deltas:
            return None
        upto = max(deltas)
        self._rows(self.current()).write.parquet(attempt_folder(f"{self.root}/base", upto, "upto"))
        return upto


def add_counts(keys: list[str], value: str = "count") -> Reducer:
    """Reducer: counts of equal keys are added."""
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))
    return reduce


def keep_max(keys: list[str], value: str) -> Reducer:
    """Reducer: the greatest ``value`` per key."""
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max(value).alias(value))
    return reduce


def keep_latest(key: str, order: list[str]) -> Reducer:
    """Reducer: per key, the row greatest by ``order`` wins, whatever arrived first."""
    def reduce(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c != key]
        best = F.max_by(F.struct(*rest), F.struct(*order))
        return rows.groupBy(key).agg(best.alias("_b")).select(key, "_b.*")
    return reduce
