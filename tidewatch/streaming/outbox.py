"""Delivering messages exactly once: a data source whose batches go out together or not at all.

Each task writes its messages to a file of its own under ``<path>/messages``. They count as sent
once the batch is committed, which lists its files in one small file named for the batch. A batch
that fails leaves files that no list names; one that is repeated after it was committed finds its
list and adds nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage


@dataclass
class Written(WriterCommitMessage):
    file: str


class _Writer:
    """``batch`` names the delivery; on a stream, Spark numbers the batches."""

    def __init__(self, path: str, batch: str | None = None):
        self.path, self.batch = path.rstrip("/"), batch

    def _put(self, file: str, text: str) -> None:
        store, path = fs.FileSystem.from_uri(f"{self.path}/{file}")
        store.create_dir(path.rsplit("/", 1)[0])
        with store.open_output_stream(f"{path}.part") as out:
            out.write(text.encode())
        store.move(f"{path}.part", path)  # a file appears whole or not at all

    def write(self, rows: Iterator[Row]) -> Written:
        lines = [json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False) for row in rows]
        file = f"{uuid.uuid4().hex}.json" if lines else ""
        if lines:
            self._put(f"messages/{file}", "\n".join(lines) + "\n")
        return Written(file)

    def commit(self, messages: list[Written | None], batch: int | str | None = None) -> None:
        name = self.batch if batch is None else batch
        store, path = fs.FileSystem.from_uri(f"{self.path}/sent/{name}.json")
        if store.get_file_info(path).type == fs.FileType.NotFound:
            self._put(f"sent/{name}.json", "".join(json.dumps({"batch": str(name), "file": m.file}) + "\n" for m in messages if m and m.file))

    def abort(self, messages: list[Written | None], batch: int | None = None) -> None:
        """Nothing was sent, so there is nothing to take back."""


class BatchWriter(_Writer, DataSourceWriter):
    pass


class StreamWriter(_Writer, DataSourceStreamWriter):
    pass


class Outbox(DataSource):
    """Format ``outbox`` with the options ``path``, a shared folder, and, in a batch, ``delivery``, its name."""

    @classmethod
    def name(cls) -> str:
        return "outbox"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return BatchWriter(self.options["path"], self.options["delivery"])

    def streamWriter(self, schema, overwrite: bool) -> DataSourceStreamWriter:
        return StreamWriter(self.options["path"])


def deliver(messages: DataFrame, path: str, delivery: str) -> None:
    """Send ``messages`` as the delivery of that name; repeating it sends nothing twice."""
    messages.sparkSession.dataSource.register(Outbox)
    messages.write.format("outbox").option("path", path).option("delivery", delivery).mode("append").save()


def sent(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All messages sent so far."""
    lists = spark.read.schema("batch string, file string").json(f"{path}/sent")
    messages = spark.read.schema(schema).json(f"{path}/messages", pathGlobFilter="*.json")
    return messages.withColumn("_file", F.col("_metadata.file_name")).join(
        lists.select(F.col("file").alias("_file")), "_file", "left_semi").drop("_file")
