"""Streaming guards in front of the ingest: quarantine and consumer positions.

* ``start_quarantine`` sets aside, exactly once through the file sink, every
  message that can yield no statistics cell (unparseable, or without a valid
  wire time), with the reason; ``usable_messages`` is the rest, which the
  ingest consumes.
* ``start_position_tracking`` records, per micro-batch and topic partition,
  the next offset to read and the messages read. The query's checkpoint makes
  a restart continue after the last committed batch, and the recorded table
  says where each partition stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linkpulse.operators.topic_audit import bad_message_reason
from linkpulse.streaming.ingest import AVAILABLE_NOW

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("messages", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def usable_messages(messages: DataFrame) -> DataFrame:
    """Messages that can yield a statistics cell; the rest go to quarantine."""
    return bad_message_reason(messages).where(F.col("reason").isNull()).drop("reason")


def start_quarantine(
    messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write bad messages, with their reason and value as stored, to the quarantine table."""
    bad = (
        bad_message_reason(messages)
        .where(F.col("reason").isNotNull())
        .select("msg_partition", "msg_offset", "value", "reason")
    )
    return (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(table)
    )


def quarantined(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("msg_partition", "msg_offset", "value", "reason")


def _record_positions(table: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy("msg_partition")
            .agg((F.max("msg_offset") + F.lit(1)).alias("next_offset"), F.count(F.lit(1)).alias("messages"))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("append")
            .parquet(table)
        )

    return write_batch


def start_position_tracking(
    messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Record, per micro-batch and partition, the next offset and the messages read."""
    return (
        messages.select("msg_partition", "msg_offset")
        .writeStream.foreachBatch(_record_positions(table))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def consumer_positions(spark: SparkSession, table: str) -> DataFrame:
    """Where each partition stands: the offset to resume from, and the messages read so far.

    A micro-batch retried after a failure recorded identical rows again; they
    are collapsed before counting.
    """
    rows = spark.read.schema(POSITION_SCHEMA).parquet(table).distinct()
    return rows.groupBy("msg_partition").agg(
        F.max("next_offset").alias("next_offset"), F.sum("messages").alias("messages")
    )
