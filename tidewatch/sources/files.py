"""Files arriving in folders: CSV person files, text lines and fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def line_files_stream(spark: SparkSession, folder: str, *,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each new file's lines as rows of ``file_name, line``.

    The file stream's log picks up each file once and remembers it across restarts.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.load(folder)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("line")))


def line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of the same files."""
    return (spark.read.format("text").load(folder)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("line")))


def arrival_stamped(lines: DataFrame, column: str = "arrived_at") -> DataFrame:
    """Stamp each row with the time it was read (the processing time)."""
    return lines.withColumn(column, F.current_timestamp())
