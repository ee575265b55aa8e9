"""Database tables and queries over JDBC.

Filters and column choices made on these frames are pushed into the database scan.
The frames are never cached, so a stream-static join re-reads the table for each
micro-batch and sees edits made since the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_table(spark: SparkSession, url: str, table: str, *,
               properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Whole-table scan; credentials and driver come from ``properties``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return reader.load()


def jdbc_query(spark: SparkSession, url: str, query: str, custom_schema: str, *,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Scan of a SQL query with the column types fixed by ``custom_schema``."""
    reader = (spark.read.format("jdbc").option("url", url).option("query", query)
              .option("customSchema", custom_schema))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


# The watch-list lookup as a typed query: type and merchant of every row, with its id.
WATCH_LOOKUP_QUERY = "SELECT org_type, merchant_id, id FROM watch_merchants"
WATCH_LOOKUP_SCHEMA = "org_type STRING, merchant_id STRING, id BIGINT"


def watch_lookup(spark: SparkSession, url: str, *, query: str = WATCH_LOOKUP_QUERY,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """The whole watch list from the database, typed, for enriching events with each
    row's type and id (rename ``id`` before joining: order events have an ``id`` too)."""
    return jdbc_query(spark, url, query, WATCH_LOOKUP_SCHEMA, properties=properties)
