"""Streaming jobs: stream equals batch, restarts, late events and the replay publisher."""

import os
import random
import time

import pytest
from datetime import datetime, timezone

from pyspark.sql import functions as F

from linkpulse.functions.codec import decode_events
from linkpulse.operators.replay import replay_messages
from linkpulse.operators.stats import link_stats
from linkpulse.plans import stream_jobs
from linkpulse.plans import reference_sql as R
from linkpulse.sources import tables
from linkpulse.sources.topic import stream_messages
from linkpulse.streaming import ingest as I
from linkpulse.streaming import replay as RP
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root

START = datetime(2026, 3, 2, 7, 0, 0, tzinfo=timezone.utc)


def write_topic_files(spark, messages, folder, files, seed=None):
    """Lay messages out as ``files`` Parquet files, in shuffled order when ``seed`` is set."""
    order = list(range(files))
    if seed is not None:
        random.Random(seed).shuffle(order)
    tagged = messages.withColumn("_f", F.pmod(F.xxhash64("msg_partition", "msg_offset"), F.lit(files)))
    for i in order:
        tagged.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(f"{folder}/part-{i:04d}")
        time.sleep(0.01)


def test_stream_equals_batch_for_any_split(spark, scratch):
    data_dir = f"{data_root()}/odd"
    messages = tables.position_topic(spark, data_dir)
    write_topic_files(spark, messages, f"{scratch}/topic", 7, seed=3)
    layout = I.IngestLayout(f"{scratch}/stores")
    I.ingest_available(stream_messages(spark, f"{scratch}/topic/part-*", 2), layout)
    assert spark_rows(I.current_stats(spark, layout.stats_changes)) == spark_rows(
        link_stats(decode_events(messages))
    )
    raw = I.raw_table(spark, layout.raw_table, with_date=False)
    assert spark_rows(raw) == spark_rows(decode_events(messages))


def test_restart_neither_loses_nor_repeats(spark, scratch):
    data_dir = f"{data_root()}/sf0.001"
    messages = tables.position_topic(spark, data_dir)
    topic = f"{scratch}/topic"
    messages.repartitionByRange(6, "msg_partition", "msg_offset").write.parquet(topic)
    layout = I.IngestLayout(f"{scratch}/stores")
    queries = I.start_ingest(stream_messages(spark, topic, 1), layout, trigger={"processingTime": "0 seconds"})
    deadline = time.monotonic() + 60
    while time.monotonic() < deadline and not (queries[0].lastProgress and queries[0].lastProgress["batchId"] >= 2):
        time.sleep(0.05)
    for q in queries:
        q.stop()
    I.ingest_available(stream_messages(spark, topic, 1), layout)
    I.ingest_available(stream_messages(spark, topic, 1), layout)
    assert spark_rows(I.raw_table(spark, layout.raw_table, with_date=False)) == spark_rows(decode_events(messages))
    assert spark_rows(I.current_stats(spark, layout.stats_changes)) == spark_rows(link_stats(decode_events(messages)))


def test_late_event_after_restart_revises_its_cell(spark, scratch):
    # made-up messages for the test: one link, one vehicle, one late event
    def event(t, speed):
        return (f'{{"name":1,"link":"L","speed":{speed},"time":"02/03/2026 {t}"}}',)

    batches = [[event("07:00:00", 10)], [event("07:30:00", 5)], [event("07:31:00", 5)], [event("07:00:00", 20)]]
    topic, layout = f"{scratch}/topic", I.IngestLayout(f"{scratch}/stores")
    schema = "msg_partition int, msg_offset long, msg_time timestamp, topic string, value string"
    feed = []
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(0, i, None, "t", v) for (v,) in rows], schema)
        df.coalesce(1).write.parquet(f"{topic}/b{i}")
        I.ingest_available(stream_messages(spark, f"{topic}/b*", 1), layout)
        feed.append({(r["vcount"], r["vspeed"]) for r in I.stats_changes(spark, layout.stats_changes).where(F.col("batch_id") == i).collect()})
    assert feed == [{(1, 10.0)}, {(1, 5.0)}, {(1, 5.0)}, {(2, 15.0)}]
    assert I.raw_table(spark, layout.raw_table).count() == 4
    assert I.current_stats(spark, layout.stats_changes).count() == 3


def test_replay_resumes_after_last_published_chunk(spark, scratch):
    data_dir = f"{data_root()}/sf0.001"
    log = tables.vehicle_log(spark, data_dir)
    staging = RP.stage_replay(log, f"{scratch}/staging", START, ticks_per_chunk=60)
    topic = f"{scratch}/topic"
    assert RP.publish_replay(spark, staging, topic, max_chunks=2) == 2
    RP.publish_replay(spark, staging, topic, max_chunks=1)
    RP.publish_replay(spark, staging, topic)
    assert RP.publish_replay(spark, staging, topic) == 0
    published = RP.published_messages(spark, topic).select(F.col("timestamp").alias("event_time"), "value")
    assert spark_rows(published) == spark_rows(replay_messages(log, START))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streaming_jobs_match_reference_sql(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(stream_jobs.ingest_topic_to_stores(spark, data_dir), data_dir, R.LINK_STATS_FROM_TOPIC)
    assert_same_rows(stream_jobs.archive_topic_raw(spark, data_dir), data_dir, R.ARCHIVED_TOPIC_ROWS)
    assert_same_rows(stream_jobs.tail_topic(spark, data_dir), data_dir, R.TAILED_TOPIC_ROWS)
    assert_same_rows(stream_jobs.replay_and_ingest(spark, data_dir), data_dir, R.LINK_STATS_FROM_LOG)
    assert_same_rows(stream_jobs.quarantine_bad_messages(spark, data_dir), data_dir, R.BAD_MESSAGES)
    assert_same_rows(stream_jobs.topic_consumer_positions(spark, data_dir), data_dir, R.CONSUMER_POSITIONS)


def test_positions_continue_after_restart(spark, scratch):
    from linkpulse.streaming import gatekeeping as G

    data_dir = f"{data_root()}/sf0.001"
    messages = tables.position_topic(spark, data_dir)
    topic = f"{scratch}/topic"
    write_topic_files(spark, messages, topic, 3)
    table, checkpoint = f"{scratch}/positions", f"{scratch}/ck"
    I.await_all([G.start_position_tracking(stream_messages(spark, f"{topic}/part-000[01]", 1), table, checkpoint)])
    I.await_all([G.start_position_tracking(stream_messages(spark, f"{topic}/part-*", 1), table, checkpoint)])
    assert_same_rows(G.consumer_positions(spark, table), data_dir, R.CONSUMER_POSITIONS)


def test_replay_to_topic_publishes_every_sent_row_once(spark):
    data_dir = f"{data_root()}/sf0.001"
    from linkpulse.plans import log_jobs

    published = log_jobs.replay_log_to_topic(spark, data_dir)
    decoded = decode_events(published.select("value")).select("name", "origin", "destination", "time", "link", "position", "spacing", "speed")
    expected = link_stats(decode_events(published.select("value")))
    assert published.count() == log_jobs.replay_messages_of_log(spark, data_dir).count()
    assert spark_rows(published.select(F.unix_seconds("event_time"))) == spark_rows(decoded.select(F.unix_seconds("time")))
    assert spark_rows(expected) == spark_rows(log_jobs.log_link_stats(spark, data_dir))


def test_compaction_keeps_the_current_statistics(spark, scratch):
    data_dir = f"{data_root()}/odd"
    messages = tables.position_topic(spark, data_dir)
    write_topic_files(spark, messages, f"{scratch}/topic", 6, seed=5)
    layout = I.IngestLayout(f"{scratch}/stores")
    compacted = f"{scratch}/compacted"
    part = stream_messages(spark, f"{scratch}/topic/part-000[0-2]", 1)
    I.ingest_available(part, layout)
    assert I.compact_changes(spark, layout.stats_changes, compacted) is not None
    assert I.compact_changes(spark, layout.stats_changes, compacted) is None
    I.ingest_available(stream_messages(spark, f"{scratch}/topic/part-*", 1), layout)
    expected = spark_rows(link_stats(decode_events(messages)))
    assert spark_rows(I.current_stats(spark, layout.stats_changes, compacted)) == expected
    I.compact_changes(spark, layout.stats_changes, compacted)
    assert spark_rows(I.current_stats(spark, layout.stats_changes, compacted)) == expected
    assert spark_rows(I.current_stats(spark, layout.stats_changes)) == expected


def test_a_retried_micro_batch_changes_nothing(spark, scratch):
    from linkpulse.streaming.ingest import _append_changes

    # made-up cells for the test, one with a null link
    cells = spark.createDataFrame(
        [(START.replace(tzinfo=None), "L1", 2, 4.5), (START.replace(tzinfo=None), None, 1, None)],
        "time timestamp, link string, vcount long, vspeed double",
    )
    write = _append_changes(f"{scratch}/changes", 0)
    write(cells, 3)
    once = spark_rows(I.current_stats(spark, f"{scratch}/changes"))
    write(cells, 3)
    assert spark_rows(I.current_stats(spark, f"{scratch}/changes")) == once
    assert I.stats_changes(spark, f"{scratch}/changes").count() == 2


def test_interrupt_stops_every_query_cleanly(spark, scratch):
    import os
    import signal
    import threading

    data_dir = f"{data_root()}/sf0.001"
    messages = tables.position_topic(spark, data_dir)
    write_topic_files(spark, messages, f"{scratch}/topic", 3)
    layout = I.IngestLayout(f"{scratch}/stores")
    queries = I.start_ingest(stream_messages(spark, f"{scratch}/topic", 1), layout, trigger={"processingTime": "1 second"})
    threading.Timer(8.0, lambda: os.kill(os.getpid(), signal.SIGINT)).start()
    I.run_until_interrupted(spark, queries, poll_seconds=0.2)
    assert not any(q.isActive for q in queries)
    I.ingest_available(stream_messages(spark, f"{scratch}/topic", 1), layout)
    assert spark_rows(I.raw_table(spark, layout.raw_table, with_date=False)) == spark_rows(decode_events(messages))


def test_tail_resumes_after_the_groups_position(spark, scratch):
    from linkpulse.streaming.tail import start_tail, tailed, tailed_table

    data_dir = f"{data_root()}/odd"
    messages = tables.position_topic(spark, data_dir)
    write_topic_files(spark, messages, f"{scratch}/topic", 4)
    group = f"{scratch}/groups/dashboard"
    I.await_all([start_tail(stream_messages(spark, f"{scratch}/topic/part-000[01]"), group)])
    first = tailed_table(spark, group).count()
    I.await_all([start_tail(stream_messages(spark, f"{scratch}/topic/part-*"), group)])
    assert 0 < first < messages.count()
    assert spark_rows(tailed_table(spark, group)) == spark_rows(tailed(messages))


def test_tables_read_empty_before_the_first_batch(spark, scratch):
    layout = I.IngestLayout(f"{scratch}/never-started")
    assert I.current_stats(spark, layout.stats_changes).count() == 0
    assert I.raw_table(spark, layout.raw_table).count() == 0


def test_period_report_on_ingested_tables_matches_the_topic_questions(spark, scratch):
    from linkpulse.plans import period_jobs, topic_jobs

    data_dir = f"{data_root()}/odd"
    period = ("02/03/2026 07:10:00", "02/03/2026 07:25:00")
    layout = I.IngestLayout(f"{scratch}/ingest")
    I.ingest_available(stream_messages(spark, tables.table_path(data_dir, "position_topic")), layout)
    report = period_jobs.period_report_on_ingest(spark, layout.root, period)
    expected = {
        "fewest_vehicles": topic_jobs.topic_fewest_vehicles(spark, data_dir, period),
        "highest_speed": topic_jobs.topic_highest_speed(spark, data_dir, period),
        "longest_routes": topic_jobs.topic_longest_routes(spark, data_dir, period),
    }
    for question, frame in expected.items():
        got = report.where(F.col("question") == question).select("link", "value")
        assert spark_rows(got) == spark_rows(frame.select("link", F.col(frame.columns[1]).cast("double")))


def test_compaction_across_batch_buckets(spark, scratch, monkeypatch):
    from linkpulse.streaming.ingest import _append_changes

    monkeypatch.setattr(I, "BATCHES_PER_BUCKET", 2)
    changes, compacted = f"{scratch}/changes", f"{scratch}/compacted"
    write = _append_changes(changes, 0)
    t0 = START.replace(tzinfo=None)
    schema = "time timestamp, link string, vcount long, vspeed double"
    latest = {}
    # made-up cells for the test: each batch revises a few links and the null link
    for batch in range(7):
        rows = [(t0, f"L{batch % 3}", batch + 1, float(batch)), (t0, None, batch + 10, None)]
        write(spark.createDataFrame(rows, schema), batch)
        latest.update({(link, t0): (n, v) for _, link, n, v in rows})
        if batch in (2, 4):
            assert I.compact_changes(spark, changes, compacted) is not None
    assert len(os.listdir(changes)) == 4
    want = {(r[0], r[1]) for r in [(link, n) for (link, _), (n, _) in latest.items()]}
    for view in (I.current_stats(spark, changes, compacted), I.current_stats(spark, changes)):
        assert {(r["link"], r["vcount"]) for r in view.collect()} == want
