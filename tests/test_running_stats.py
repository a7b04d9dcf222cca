"""Statistics from stored sums, and stops of a running ingest."""

import json
import random
import shutil
import time
from datetime import datetime, timedelta, timezone
from pathlib import Path

from linkpulse.functions.codec import decode_events
from linkpulse.operators.stats import link_stats
from linkpulse.plans.stream_jobs import live_stats_of
from linkpulse.schemas import TOPIC_MESSAGE
from linkpulse.sources import tables
from linkpulse.sources.topic import stream_messages
from linkpulse.streaming import ingest as I
from linkpulse.streaming.running_stats import StatsRollups
from tests.compare import spark_rows
from tests.conftest import data_root

START = datetime(2026, 3, 2, 7, tzinfo=timezone.utc)


def test_live_stats_are_whole_after_each_batch(spark, scratch):
    messages = tables.position_topic(spark, f"{data_root()}/odd")
    for part in range(3):
        messages.where(messages.msg_offset % 3 == part).write.parquet(f"{scratch}/topic/{part}")
        found = live_stats_of(spark, stream_messages(spark, f"{scratch}/topic/*"), f"{scratch}/stats")
        received = messages.where(messages.msg_offset % 3 <= part)
        assert spark_rows(found) == spark_rows(link_stats(decode_events(received)))


def test_resends_count_once_in_any_order(spark, scratch):
    """Invented messages: copies after 0, 100, 600 and 601 seconds, read last first, and one very late event."""
    value = lambda name, second: json.dumps({"name": name, "time": f"02/03/2026 07:00:{second:02d}", "link": "AB", "speed": 4.0})
    arrivals = [(value(1, 1), 0), (value(1, 1), 0), (value(1, 1), 100), (value(1, 1), 700), (value(1, 1), 1301), (value(2, 2), 9 * 86400)]
    rows = [(i % 2, i, START + timedelta(seconds=s), "positions", text) for i, (text, s) in enumerate(arrivals)]
    rollups = StatsRollups(scratch)
    for number, row in enumerate(reversed(rows)):
        spark.createDataFrame([row], TOPIC_MESSAGE).write.parquet(f"{scratch}/topic/{number}")
        I.await_all([rollups.follow(stream_messages(spark, f"{scratch}/topic/*"))])
    found = rollups.current(spark).collect()
    assert sorted((r.level, r.vcount, r.vspeed) for r in found) == [(60, 3, 4.0), (900, 3, 4.0), (3600, 3, 4.0)]


def test_stops_at_random_moments(spark, scratch):
    """The ingest is stopped again and again while messages arrive; no stop is an error, and nothing is lost."""
    messages = tables.position_topic(spark, f"{data_root()}/sf0.01").select(*TOPIC_MESSAGE.fieldNames())
    messages.repartition(12).write.parquet(f"{scratch}/all")
    spark.createDataFrame([], TOPIC_MESSAGE).write.parquet(f"{scratch}/topic")
    files = sorted(Path(f"{scratch}/all").glob("part-*"))
    layout, pick = I.IngestLayout(f"{scratch}/stores"), random.Random(3)
    for stop in range(4):
        queries = I.start_ingest(stream_messages(spark, f"{scratch}/topic", 1), layout, {"processingTime": "0 seconds"}, state_partitions=2)
        for file in files[3 * stop : 3 * stop + 3]:
            shutil.copy(file, f"{scratch}/topic/{file.name}")
        time.sleep(pick.uniform(0, 4))
        for query in queries:
            I.stop_between_batches(query)
            assert query.exception() is None
    I.ingest_available(stream_messages(spark, f"{scratch}/topic"), layout, state_partitions=2)
    assert spark_rows(I.current_stats(spark, layout.stats_changes)) == spark_rows(link_stats(decode_events(messages)))
    assert I.raw_table(spark, layout.raw_table).count() == messages.count()
