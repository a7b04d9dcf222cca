"""A backlog read in small micro-batches, across stops."""

import random
import time

from linkpulse.schemas import TOPIC_MESSAGE
from linkpulse.sources import tables
from linkpulse.streaming.backlog import Backlog
from linkpulse.streaming.ingest import await_all, stop_between_batches
from tests.compare import spark_rows
from tests.conftest import data_root


def test_each_message_is_read_once_across_stops(spark, scratch):
    messages = tables.position_topic(spark, f"{data_root()}/sf0.01")
    backlog, pick = Backlog(scratch, limit=1000), random.Random(4)
    for _ in range(3):
        query = backlog.drain(messages, {"processingTime": "0 seconds"})
        time.sleep(pick.uniform(0.5, 3))
        stop_between_batches(query)
        assert query.exception() is None
    await_all([backlog.drain(messages)])
    drained = backlog.drained(spark)
    assert spark_rows(drained.drop("batch_id")) == spark_rows(messages)
    assert max(row["count"] for row in drained.groupBy("batch_id").count().collect()) <= 1000
    rows = drained.select("msg_partition", "msg_offset", "batch_id").orderBy("msg_partition", "msg_offset").collect()
    assert all(a.batch_id <= b.batch_id for a, b in zip(rows, rows[1:]) if a.msg_partition == b.msg_partition)
    ends = {r.msg_partition: r.msg_offset + 1 for r in rows}
    assert {r.msg_partition: r.next_offset for r in backlog.positions(spark).collect()} == ends


def test_an_empty_topic(spark, scratch):
    backlog = Backlog(scratch)
    await_all([backlog.drain(spark.createDataFrame([], TOPIC_MESSAGE))])
    assert backlog.drained(spark).count() == 0


def test_readers_share_partitions_and_gaps_make_no_batches(spark, scratch):
    # made-up messages of six partitions, with long stretches of missing offsets
    rows = [("t", p, o + 1_000_000 * (o // 40), None, f"{p}-{o}") for p in range(6) for o in range(100 * (p + 1))]
    messages = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, msg_time timestamp, value string")
    messages = messages.select(*TOPIC_MESSAGE.fieldNames())
    for limit, readers in ((50, 4), (1000, 1)):
        backlog = Backlog(f"{scratch}/{limit}", limit, readers)
        await_all(backlog.drain_shared(messages))
        await_all(backlog.drain_shared(messages))
        drained = backlog.drained(spark)
        assert spark_rows(drained.drop("batch_id")) == spark_rows(messages)
        sizes = [row["count"] for row in drained.groupBy("batch_id").count().collect()]
        assert max(sizes) <= limit and len(sizes) <= len(rows) / limit + readers
        found = drained.select("msg_partition", "msg_offset", "batch_id").orderBy("msg_partition", "msg_offset").collect()
        assert all(a.batch_id <= b.batch_id for a, b in zip(found, found[1:]) if a.msg_partition == b.msg_partition)
