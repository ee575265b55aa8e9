"""Kafka topics as record frames.

The Kafka source needs the spark-sql-kafka package on the classpath; these builders
only set options. :func:`as_records` maps the source's columns onto the record layout
the operators use, so a Kafka frame and a Parquet dump of a topic are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_stream(spark: SparkSession, servers: str, topic: str, *,
                 starting_offsets: str = "latest", fail_on_data_loss: bool = False,
                 max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Stream of one topic's records. Offsets resume from the query's checkpoint.

    ``min_partitions`` splits large offset ranges of a few topic partitions over more
    tasks, so the per-record decoding is not bound to the topic's partition count.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return as_records(reader.load())


def kafka_batch(spark: SparkSession, servers: str, topic: str, *,
                starting_offsets: str = "earliest", ending_offsets: str = "latest",
                options: dict[str, str] | None = None) -> DataFrame:
    """A bounded read of one topic's records, for backfills."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("endingOffsets", ending_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return as_records(reader.load())


def as_records(kafka_frame: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the record layout."""
    return kafka_frame.select(
        F.col("offset").alias("kafka_offset"), "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("timestampType").alias("timestamp_type"), "key", "value")


def string_values(records: DataFrame) -> DataFrame:
    """Values as text, keys dropped: the shape of a string-schema consumer."""
    return records.select(F.col("value").cast("string").alias("value"))


def to_kafka_writer(frame: DataFrame, servers: str, topic: str, checkpoint: str,
                    output_mode: str = "append"):
    """A stream writer publishing ``key``/``value`` columns to ``topic``.

    The checkpoint makes a restart resume after the last committed batch; Kafka's
    sink is at-least-once, so consumers key on the window and group columns.
    """
    return (frame.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .outputMode(output_mode))
