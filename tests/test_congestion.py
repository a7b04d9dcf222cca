"""Congestion alerts while events arrive late, in any order and across stops."""

import json
import random
from datetime import datetime, timedelta, timezone

from linkpulse.schemas import ROAD_LINK, TOPIC_MESSAGE
from linkpulse.sources.topic import stream_messages
from linkpulse.streaming.congestion import CongestionAlerts
from linkpulse.streaming.ingest import await_all

START = datetime(2026, 3, 2, 7, 59, 40, tzinfo=timezone.utc)


def message(number, seconds, speed, link="AB"):
    """An invented position message."""
    time = (START + timedelta(seconds=seconds)).strftime("%d/%m/%Y %H:%M:%S")
    value = json.dumps({"name": 1, "time": time, "link": link, "speed": speed})
    return (0, number, START, "positions", value)


def deliver(spark, folder, name, messages):
    spark.createDataFrame(messages, TOPIC_MESSAGE).coalesce(1).write.parquet(f"{folder}/topic/{name}")


def watch(spark, folder):
    """One run of the alerts, started again after a stop, over what has arrived since."""
    network = spark.createDataFrame([("AB", "A", "B", 100.0, 10.0, 0.1, 1, 0)], ROAD_LINK)
    alerts = CongestionAlerts(f"{folder}/alerts", network)
    await_all([alerts.follow(stream_messages(spark, f"{folder}/topic/*"))])
    rows = alerts.current(spark).orderBy("start_time").collect()
    seconds = lambda time: round(time.timestamp() - START.timestamp())
    return [(seconds(r.start_time), seconds(r.end_time), r.cells, r.min_vspeed) for r in rows]


def test_late_events_join_split_and_end_episodes(spark, scratch):
    deliver(spark, scratch, "1", [message(1, 0, 2.0), message(2, 10, 3.0), message(3, 10, 3.0, "unknown"), message(4, 20, 9.0)])
    assert watch(spark, scratch) == [(0, 0, 1, 2.0), (10, 10, 1, 3.0)]
    deliver(spark, scratch, "2", [message(5, 5, 1.0), message(6, 15, 4.0), message(7, 20, 0.0), message(8, 25, 4.0)])
    assert watch(spark, scratch) == [(0, 25, 6, 1.0)], "a late event fills the gap; the episode goes on over the full hour"
    deliver(spark, scratch, "3", [message(9, 10, 30.0)])
    assert watch(spark, scratch) == [(0, 5, 2, 1.0), (15, 25, 3, 4.0)], "a late event lifts a mean above the limit"
    deliver(spark, scratch, "4", [message(i, s, 90.0) for i, s in enumerate((0, 5, 15, 20, 25), start=10)])
    assert watch(spark, scratch) == []


def test_any_order_gives_the_same_episodes(spark, scratch):
    pick = random.Random(6)
    messages = [message(i, 5 * pick.randint(0, 80), pick.choice([1.0, 4.0, 9.0, 12.0])) for i in range(150)]
    found = []
    for order in range(2):
        pick.shuffle(messages)
        for part in range(3):
            deliver(spark, f"{scratch}/{order}", str(part), messages[part::3])
            latest = watch(spark, f"{scratch}/{order}")
        found.append(latest)
    assert found[0] == found[1]
    assert len(found[0]) > 3


def test_a_repeated_batch_counts_once(spark, scratch):
    network = spark.createDataFrame([("AB", "A", "B", 100.0, 10.0, 0.1, 1, 0)], ROAD_LINK)
    alerts = CongestionAlerts(scratch, network)
    events = spark.createDataFrame([(START, "AB", 8.0), (START, "AB", 1.0)], "time timestamp, link string, speed float")
    late = spark.createDataFrame([(START, "AB", 2.0)], "time timestamp, link string, speed float")
    for batch_id, batch in ((0, events), (1, late), (1, late)):
        alerts.table.add(batch, batch_id)
    assert [r.min_vspeed for r in alerts.current(spark).collect()] == [11 / 3]
