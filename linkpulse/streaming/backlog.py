"""Working off a backlog of topic messages in micro-batches of limited size.

A file stream takes whole files, and a stored topic can be one large file. So the
backlog is first cut into slices of consecutive messages, in order of partition and
offset, none with more messages than a micro-batch may have. The stream then
takes one slice at a time. Its checkpoint knows which slices are done, so a
restart goes on where the last finished micro-batch ended, also in the middle of
an original file.

Starting a micro-batch takes longer than reading its few messages. So several
readers can share the work, as in a consumer group: each has partitions of its
own, and a stream and checkpoint of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linkpulse.schemas import TOPIC_MESSAGE
from linkpulse.sources.snapshots import date_files, latest_snapshot, list_folders, path_exists, write_snapshot

_DRAINED = T.StructType([*TOPIC_MESSAGE.fields, T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class Backlog:
    """The messages of a topic at the time of the first start, worked off under ``root``.

    The first start fixes ``limit``, the most messages of a micro-batch, and ``readers``.
    """

    root: str
    limit: int = 10_000
    readers: int = 1

    def drain(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start or go on with reading the backlog by a single reader."""
        if self.readers != 1:
            raise ValueError("several readers are started by drain_shared")
        return self.drain_shared(messages, trigger)[0]

    def drain_shared(self, messages: DataFrame, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start or go on with reading the backlog, one query per reader; later messages belong to the next one.

        Partitions and offsets are never null.
        """
        spark = messages.sparkSession
        slices = latest_snapshot(spark, f"{self.root}/slices") or self._cut(messages)
        numbers = [int(name.split("=")[1]) for name in list_folders(spark, slices, "reader=")] or [0]
        return [self._start(spark, slices, reader, max(numbers) + 1, trigger) for reader in numbers]

    def drained(self, spark: SparkSession) -> DataFrame:
        """Every message read so far, with the micro-batch that read it."""
        if not path_exists(spark, f"{self.root}/messages"):
            return spark.createDataFrame([], _DRAINED)
        return spark.read.schema(_DRAINED).parquet(f"{self.root}/messages").select(*_DRAINED.fieldNames())

    def positions(self, spark: SparkSession) -> DataFrame:
        """``msg_partition, next_offset``: where reading goes on in each partition."""
        return self.drained(spark).groupBy("msg_partition").agg((F.max("msg_offset") + 1).alias("next_offset"))

    def _cut(self, messages: DataFrame) -> str:
        """Write the slices, one file each, dated in their order.

        Messages are counted in blocks of a few offsets. A slice takes whole blocks, so
        offsets that are missing from the topic make no slices of their own.
        """
        spark = messages.sparkSession
        width = max(1, self.limit // 100)
        placed = messages.select(
            *TOPIC_MESSAGE.fieldNames(), F.expr(f"pmod(msg_partition, {self.readers})").alias("reader"), F.floor(F.col("msg_offset") / width).alias("block")
        )
        before = Window.partitionBy("reader").orderBy("msg_partition", "block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = placed.groupBy("reader", "msg_partition", "block").agg(F.count("*").alias("messages"))
        # The last block of a slice starts within it and adds up to its width.
        number = F.floor(F.coalesce(F.sum("messages").over(before), F.lit(0)) / (self.limit - width + 1))
        sliced = placed.join(blocks.select("reader", "msg_partition", "block", number.alias("slice")), ["reader", "msg_partition", "block"]).drop("block")
        keys = ["reader", "slice"]
        folder = write_snapshot(sliced.repartition(*keys), f"{self.root}/slices", partition_by=keys, cluster_by=[*keys, "msg_partition", "msg_offset"])
        for reader in list_folders(spark, folder, "reader="):
            names = sorted(list_folders(spark, f"{folder}/{reader}", "slice="), key=lambda name: int(name.split("=")[1]))
            date_files(spark, [f"{folder}/{reader}/{name}" for name in names])
        return folder

    def _start(self, spark: SparkSession, slices: str, reader: int, readers: int, trigger: dict | None) -> StreamingQuery:
        def keep(batch: DataFrame, number: int) -> None:
            """Each micro-batch has a folder of its own; one that runs again replaces it."""
            rows = batch.withColumn("batch_id", F.lit(number * readers + reader).cast("long"))
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{self.root}/messages/reader={reader}")

        stream = spark.readStream.schema(TOPIC_MESSAGE).option("maxFilesPerTrigger", "1").parquet(f"{slices}/reader={reader}/slice=*")
        writer = stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{self.root}/_checkpoint/reader={reader}")
        return writer.trigger(**(trigger or {"availableNow": True})).start()
