"""Publishing the replay: the log's messages, tick by tick, in event-time order.

Publishing runs in two steps.

1. ``stage_replay`` computes every message once, in one distributed pass over
   the log, and writes it to a staging table with one folder per chunk of
   ``ticks_per_chunk`` ticks (by default a single tick). Messages are
   hash-partitioned on the chunk and a salt whose range gives every chunk its
   share of the tasks, so a busy chunk is split over many tasks without a
   sampling pass over the log. Every attempt writes a fresh snapshot; one that
   was interrupted is ignored, a finished one is reused by restarts, which
   therefore publish the same messages with the same start instant.
2. ``publish_replay`` dates the staged files in tick order, many at once, and then
   moves the chunk folders into the topic folder in that order, one rename each. A chunk is either still staged or published as a
   whole, so wherever a replay stops, a restart publishes every message exactly
   once. This needs a file system that renames folders in one step. ``speedup``
   limits the rate: a chunk covering 5 seconds of traffic takes at least
   ``5 / speedup`` seconds of wall time.

A file-stream reader of ``<topic>/chunk-*`` sees chunks in the order they were
published.
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.operators.replay import DEFAULT_HORIZON, DEFAULT_STEP, WAITING_MARKER, replay_messages
from linkpulse.sources.snapshots import date_files, latest_snapshot, list_folders, make_folder, publish_folder, write_snapshot

CHUNK_PREFIX = "chunk-"
PUBLISHED = T.StructType([T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.StringType())])


def stage_replay(
    log: DataFrame,
    staging: str,
    start: datetime,
    step: float = DEFAULT_STEP,
    horizon: float = DEFAULT_HORIZON,
    markers: Sequence[str] = (WAITING_MARKER,),
    ticks_per_chunk: int = 1,
    partitions: int | None = None,
) -> str:
    """Compute the replay's messages once and stage them by chunk of ticks.

    Returns the snapshot folder. If a finished one is already there it is
    reused unchanged, so restarts publish the same messages. ``partitions``
    (default ``spark.sql.shuffle.partitions``) sets how many tasks the chunks
    share; AQE merges them back down when the log is small.
    """
    spark = log.sparkSession
    finished = latest_snapshot(spark, staging)
    if finished:
        return finished
    messages = replay_messages(log, start, step, horizon, markers, keep_tick=True)
    tasks = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = max(1, math.ceil(horizon / step / ticks_per_chunk))
    salts = max(1, tasks // chunks)
    chunked = messages.select(
        F.floor(F.col("tick") / F.lit(ticks_per_chunk)).cast("int").alias("chunk"),
        F.col("event_time").alias("timestamp"),
        "value",
        F.pmod(F.xxhash64("value", "event_time"), F.lit(salts)).alias("_salt"),
    )
    spread = chunked.repartition(tasks, "chunk", "_salt") if partitions else chunked.repartition("chunk", "_salt")
    return write_snapshot(spread.drop("_salt"), staging, partition_by=["chunk"], cluster_by=["chunk", "timestamp"])


def staged_chunks(spark: SparkSession, staging: str) -> list[int]:
    """Chunks still to be published from a staging snapshot, ascending (a folder listing, no data read)."""
    return sorted(int(name.split("=", 1)[1]) for name in list_folders(spark, staging, "chunk="))


def chunk_folder(topic: str, chunk: int) -> str:
    return f"{topic.rstrip('/')}/{CHUNK_PREFIX}{chunk:08d}"


def publish_replay(
    spark: SparkSession,
    staging: str,
    topic: str,
    speedup: float | None = None,
    chunk_seconds: float = DEFAULT_STEP,
    max_chunks: int | None = None,
) -> int:
    """Publish staged chunks to the topic folder in tick order; return how many were published now.

    ``staging`` is the snapshot that ``stage_replay`` returned. ``max_chunks``
    bounds one call (a later call continues after it).
    """
    published = 0
    chunks = staged_chunks(spark, staging)[:max_chunks]
    date_files(spark, [f"{staging}/chunk={chunk}" for chunk in chunks])
    make_folder(spark, topic)
    for chunk in chunks:
        began = time.monotonic()
        publish_folder(spark, f"{staging}/chunk={chunk}", chunk_folder(topic, chunk))
        published += 1
        if speedup:
            time.sleep(max(0.0, chunk_seconds / speedup - (time.monotonic() - began)))
    return published


def published_messages(spark: SparkSession, topic: str) -> DataFrame:
    """Everything published to a topic folder so far (batch read)."""
    return spark.read.schema(PUBLISHED).parquet(f"{topic.rstrip('/')}/{CHUNK_PREFIX}*")


def stream_published(spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages published to a topic folder, as a stream that picks up new chunks."""
    reader = spark.readStream.schema(PUBLISHED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{topic.rstrip('/')}/{CHUNK_PREFIX}*")
