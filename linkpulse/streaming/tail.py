"""Tailing the topic under a named consumer group.

A consumer group is a folder: each group keeps the checkpoints of its
queries there, so the first start reads from the earliest message and a
restart continues after the last committed micro-batch. The tail shows every
message's decoded fields (time as sent, not parsed) and keeps them in a table
through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkpulse.functions.codec import decode_events
from linkpulse.streaming.ingest import AVAILABLE_NOW

TAIL_KEEP = ("msg_partition", "msg_offset")


def tailed(messages: DataFrame) -> DataFrame:
    """Every message with its partition, offset and decoded fields; bad messages give nulls."""
    return decode_events(messages, parse_time=False, keep=TAIL_KEEP)


def start_tail(messages: DataFrame, group_folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the tail for one consumer group; every message is shown in the group's table."""
    return (
        tailed(messages).writeStream.format("parquet")
        .option("checkpointLocation", f"{group_folder}/_checkpoints/table")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(f"{group_folder}/messages")
    )


def tailed_table(spark: SparkSession, group_folder: str) -> DataFrame:
    """What the group has read so far."""
    return spark.read.parquet(f"{group_folder}/messages")
