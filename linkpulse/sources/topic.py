"""The position topic.

A topic is read as a DataFrame of messages with the columns of
``schemas.TOPIC_MESSAGE``: partition, offset, broker time, topic name and the
text payload. Two transports share that shape:

* files: a folder (or single file) of Parquet message records, such as a topic
  dump, read in batch or as a file stream; what this library publishes is a
  folder of Parquet files with ``value`` and ``timestamp`` columns.
* Kafka: Spark's Kafka source, mapped onto the same columns. It needs the
  ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse import schemas


def _stream_glob(path: str) -> str:
    """The file source watches folders; a single file is matched by a one-file glob."""
    if path.endswith("/") or os.path.splitext(path)[1] == "":
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """All messages of a topic stored as Parquet message records (batch).

    Files in sub-folders (such as published chunks) are found too.
    """
    return spark.read.schema(schemas.TOPIC_MESSAGE).option("recursiveFileLookup", "true").parquet(path)


def stream_messages(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The same records as a stream, picked up file by file as they appear.

    A folder is watched with its sub-folders, so a topic published as chunk
    folders streams as it grows.
    """
    reader = spark.readStream.schema(schemas.TOPIC_MESSAGE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(path))


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    group_id: str | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribed to one topic.

    Resume positions live in each query's checkpoint, not in the broker's
    consumer group, so a restart continues exactly where the query stopped.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if group_id:
        options["kafka.group.id"] = group_id
    return options


def kafka_to_messages(kafka: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns onto the topic message shape."""
    return kafka.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("topic"),
        F.col("value").cast("string").alias("value"),
    )


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish the ``value`` column as unkeyed messages to a Kafka topic (batch write)."""
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def read_messages_of(spark: SparkSession, *paths: str) -> DataFrame:
    """Messages from several topic dumps as one frame, in one scan; duplicates kept."""
    return spark.read.schema(schemas.TOPIC_MESSAGE).parquet(*paths)


def stream_kafka_messages(spark: SparkSession, **options: str) -> DataFrame:
    """Stream a Kafka topic as topic messages (see ``kafka_options``)."""
    return kafka_to_messages(spark.readStream.format("kafka").options(**options).load())


def published_to_messages(published: DataFrame, topic: str = "") -> DataFrame:
    """Messages this library published to a folder, in the topic message shape.

    A folder has no partitions or offsets, so those columns are null.
    """
    return published.select(
        F.lit(None).cast("int").alias("msg_partition"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.lit(topic).alias("topic"),
        F.col("value"),
    )
