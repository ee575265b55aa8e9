"""Reading the monitor's tables from a folder of Parquet files, as batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in ``folder`` (a Parquet file or folder of files)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The same table as a file stream, each Parquet file one more input.

    The table may be one file or a folder of them; a file source takes either if its path
    is a pattern, so the last letter is written as one. A micro-batch reads at most
    ``max_files_per_trigger`` files.
    """
    path = table_path(folder, name)
    return (spark.readStream.schema(read_table(spark, folder, name).schema)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(f"{path[:-1]}[{path[-1]}]"))
