"""Replaced tables, interrupted replays, odd CSV text, strict messages and traffic measures, with answers written out."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from linkpulse.functions.codec import decode_events, is_unparseable
from linkpulse.functions.timefmt import format_wire_time, utc_date
from linkpulse.operators import traffic
from linkpulse.operators.stats import link_stats
from linkpulse.plans import period_jobs, store_jobs, topic_jobs
from linkpulse.schemas import LOG, RAW_POSITION
from linkpulse.session import session_conf
from linkpulse.sources import tables
from linkpulse.sources.csvlog import read_log_csv, read_log_csv_latest, write_log_csv
from linkpulse.streaming import ingest as I
from linkpulse.streaming import replay as R
from tests.compare import spark_rows
from tests.conftest import data_root

START = datetime(2026, 3, 2, 7, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return datetime.fromtimestamp(START.timestamp() + seconds, timezone.utc)


@pytest.fixture
def stored(spark, scratch):
    """A writable copy of the stored tables."""
    for name in (tables.LINK_STATS_STORE, tables.RAW_POSITIONS, tables.POSITION_TOPIC, tables.ROAD_LINKS):
        tables.read_table(spark, f"{data_root()}/sf0.001", name).write.parquet(tables.table_path(scratch, name))
    return scratch


@pytest.mark.parametrize(
    "job", [topic_jobs.backfill_link_stats_from_topic, store_jobs.rebuild_stats_from_raw, store_jobs.upsert_link_stats, store_jobs.compact_stats_store]
)
def test_replaced_statistics_are_what_readers_see(spark, stored, job):
    written = job(spark, stored, tables.table_path(stored, tables.LINK_STATS_STORE))
    columns = ["time", "link", "vcount", "vspeed"]
    seen = period_jobs.stats_in_period(spark, stored, ("01/01/2000 00:00:00", "01/01/2100 00:00:00"))
    assert seen.count() > 0 and spark_rows(seen.select(columns)) == spark_rows(written.select(columns))
    compacted = store_jobs.compact_stats_store(spark, stored)
    assert compacted.where("vcount is null").count() == 0


def test_new_statistics_win_over_stored_ones(spark, stored):
    old_ids = tables.link_stats_store(spark, stored).agg(F.max("doc_id")).first()[0]
    target = tables.table_path(stored, tables.LINK_STATS_STORE)
    topic_jobs.backfill_link_stats_from_topic(spark, stored, target)
    assert tables.link_stats_store(spark, stored).agg(F.min("doc_id")).first()[0] > old_ids


def made_up_log(spark):
    return spark.createDataFrame([(i, 1, "O", "D", float(5 * (i % 12)), "L", 1.0, -1.0, 2.0) for i in range(240)], LOG)


def test_replay_survives_an_interrupted_staging(spark, scratch):
    # made-up leftovers of an attempt that was stopped while writing
    made_up_log(spark).write.parquet(f"{scratch}/staging/snapshot-0")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{scratch}/staging/snapshot-0/_SUCCESS")
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, False)
    staging = R.stage_replay(made_up_log(spark), f"{scratch}/staging", START)
    assert R.publish_replay(spark, staging, f"{scratch}/topic") == 12
    assert R.published_messages(spark, f"{scratch}/topic").count() == 240


def test_replay_stopped_between_ticks_publishes_once_and_in_order(spark, scratch):
    published = []
    for limit in (1, 4, None):
        staging = R.stage_replay(made_up_log(spark), f"{scratch}/staging", START)
        R.publish_replay(spark, staging, f"{scratch}/topic", max_chunks=limit)
        times = R.published_messages(spark, f"{scratch}/topic").agg(F.count("*"), F.max("timestamp").cast("double")).first()
        published.append((times[0], times[1] - START.timestamp()))
    assert published == [(20, 0.0), (100, 20.0), (240, 55.0)]


def test_display_has_everything_received_after_each_batch(spark, scratch):
    topic = tables.position_topic(spark, f"{data_root()}/sf0.001")
    shown = []
    for part in range(3):
        topic.where(F.col("msg_offset") % 3 == part).write.parquet(f"{scratch}/topic/part-{part}")
        messages = spark.readStream.schema(topic.schema).parquet(f"{scratch}/topic/part-*")
        query = I.start_stats_ingest(
            messages, f"{scratch}/changes", f"{scratch}/checkpoint", display=lambda stats, batch: shown.append(spark_rows(stats)), state_partitions=4
        )
        I.await_all([query])
        so_far = decode_events(topic.where(F.col("msg_offset") % 3 <= part)).where("time is not null")
        assert shown[-1] == spark_rows(link_stats(so_far))
    assert len(shown) == 3


def test_csv_keeps_line_breaks_and_empty_text(spark, scratch):
    rows = [(1, 1, "a\nb", "", 0.0, None, 1.0, 2.0, 3.0), (2, 1, 'say "x", y', " z ", 5.0, "L", None, 2.0, 3.0)]
    write_log_csv(spark.createDataFrame(rows, LOG), scratch)
    assert sorted(tuple(r) for r in read_log_csv_latest(spark, scratch).collect()) == rows


def test_csv_with_headers_in_different_orders_is_refused(spark, scratch):
    log = spark.createDataFrame([(1, 1, "O", "D", 0.0, "L", 1.0, 2.0, 3.0)], LOG)
    log.write.option("header", "true").csv(f"{scratch}/log")
    log.select(*reversed(log.columns)).write.mode("append").option("header", "true").csv(f"{scratch}/log")
    with pytest.raises(Exception, match="(?i)header"):
        read_log_csv(spark, f"{scratch}/log").collect()


def test_messages_must_be_json_with_finite_numbers(spark):
    messages = spark.createDataFrame([("{'name':1}",), ('{"name":2,"speed":"Infinity"}',), ('{"name":3,"speed":4}',)], "value string")
    assert [(r["name"], r["speed"]) for r in decode_events(messages).collect()] == [(None, None), (2, None), (3, 4.0)]
    assert [r[0] for r in messages.select(is_unparseable(F.col("value"))).collect()] == [True, False, False]


def test_times_are_written_the_same_in_every_zone(spark):
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        ts = F.timestamp_seconds(F.lit(datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc).timestamp()))
        row = spark.range(1).select(format_wire_time(ts), utc_date(ts).cast("string"), format_wire_time(F.lit(None).cast("timestamp"))).first()
    assert tuple(row) == ("08/03/2026 02:30:00", "2026-03-08", None)


# name, seconds, link, position, speed; made up. The second row is stored twice.
POSITIONS = [(1, 0, "A", 1.0, 10.0), (1, 5, "A", 2.0, 20.0), (1, 5, "A", 2.0, 20.0), (1, 10, "B", 1.0, float("nan")), (2, 5, None, 1.0, 5.0), (3, 300, "A", 9.0, 4.0)]


@pytest.fixture
def positions(spark):
    rows = [(f"{i:024x}", name, "O", "D", at(s), link, x, 1.0, v) for i, (name, s, link, x, v) in enumerate(POSITIONS)]
    return spark.createDataFrame(rows, RAW_POSITION)


def test_density_counts_every_tick_of_a_window(spark, positions):
    roads = spark.createDataFrame([("A", 100.0, 2, 0.1), ("B", 50.0, 1, 0.1)], "link string, length double, lanes int, jam_density double")
    cells = link_stats(positions.drop("doc_id").distinct())
    rows = traffic.link_density_each_window(cells, roads, START, 300, 5).collect()
    mean = {(r["link"], r["window_start"].timestamp() - START.timestamp()): r["mean_vehicles"] for r in rows}
    assert mean == pytest.approx({("A", 0.0): 2 / 60, ("A", 300.0): 1 / 60, ("B", 0.0): 1 / 60})
    assert all(r["density"] == pytest.approx(r["mean_vehicles"] / (200 if r["link"] == "A" else 50)) for r in rows)


def test_trips_and_dwell_times(positions):
    trips = {r["name"]: (r["seconds"], r["observations"], r["links"]) for r in traffic.vehicle_trips(positions).collect()}
    assert trips == {1: (10.0, 3, 2), 2: (0.0, 1, 0), 3: (0.0, 1, 1)}
    stays = {tuple(r) for r in traffic.link_dwell_times(positions).collect()}
    assert stays == {("A", 2, 2.5, 5.0), ("B", 1, 0.0, 0.0)}
