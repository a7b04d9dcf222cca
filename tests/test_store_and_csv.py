"""Store maintenance invariants and CSV round trips on small made-up tables."""

from datetime import datetime

from pyspark.sql import functions as F

from linkpulse.operators.store import compact_stats, merge_stats
from linkpulse.sources.csvlog import read_log_csv, read_log_csv_latest, write_log_csv
from linkpulse.sources.topic import kafka_options, kafka_to_messages
from linkpulse.schemas import LOG
from tests.compare import spark_rows

T0 = datetime(2026, 3, 2, 7, 0, 0)
T1 = datetime(2026, 3, 2, 7, 0, 5)
STORE_SCHEMA = "doc_id string, time timestamp, link string, vcount long, vspeed double"
CELLS_SCHEMA = "time timestamp, link string, vcount long, vspeed double"


def test_merge_replaces_every_row_of_a_key_and_is_idempotent(spark):
    # made-up store for the test: a repeated key, a null link with NaN, an untouched key
    store = spark.createDataFrame(
        [("a", T0, "L1", 1, 5.0), ("b", T0, "L1", 2, 6.0), ("c", T0, None, 3, float("nan")), ("d", T1, "L2", 4, None)],
        STORE_SCHEMA,
    )
    fresh = spark.createDataFrame([(T0, "L1", 9, 9.5), (T0, None, 7, 1.0), (T1, "L3", 1, 2.0)], CELLS_SCHEMA)
    once = merge_stats(store, fresh)
    rows = {(r["link"], r["vcount"]) for r in once.collect()}
    assert rows == {("L1", 9), (None, 7), ("L2", 4), ("L3", 1)}
    twice = merge_stats(once, fresh)
    assert spark_rows(twice) == spark_rows(once)


def test_compaction_keeps_latest_doc_id_and_nan(spark):
    store = spark.createDataFrame(
        [("a1", T0, None, 1, 1.0), ("a2", T0, None, 2, float("nan")), ("b", T1, "L", 3, 3.0)], STORE_SCHEMA
    )
    got = {(r["doc_id"], r["vcount"]) for r in compact_stats(store).collect()}
    assert got == {("a2", 2), ("b", 3)}


def test_csv_binds_by_header_name_and_ignores_extra_columns(spark, scratch):
    path = f"{scratch}/log.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('v,extra,t,name,link,x,s,dn,orig,dest\n')
        f.write('12.5,zzz,5.0,7,"A,B",1.25,-1,1,N1,S1\n')
        f.write('3,,10,8,waiting at origin node ,0,0,2,"q""uote",Zürich\n')
    rows = {r["name"]: r for r in read_log_csv(spark, path).collect()}
    assert rows[7]["link"] == "A,B" and rows[7]["v"] == 12.5 and rows[7]["t"] == 5.0
    assert rows[8]["link"] == "waiting at origin node " and rows[8]["orig"] == 'q"uote' and rows[8]["dest"] == "Zürich"


def test_csv_write_twice_leaves_only_second_output(spark, scratch):
    first = spark.createDataFrame([(1, 1, "a", "b", 0.0, " x ", 1.0, None, 2.0)], LOG)
    second = spark.createDataFrame([(2, 1, "c", "d", 5.0, None, 3.0, 4.0, 5.0)], LOG)
    write_log_csv(first, f"{scratch}/out")
    write_log_csv(second, f"{scratch}/out")
    assert spark_rows(read_log_csv_latest(spark, f"{scratch}/out")) == spark_rows(second)


def test_kafka_options_and_column_mapping(spark):
    options = kafka_options("broker:9092", "traffic.positions", max_offsets_per_trigger=1000)
    assert options["subscribe"] == "traffic.positions" and options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "1000"
    # a frame shaped like Spark's Kafka source output, made up for the test
    fake = spark.createDataFrame(
        [(b"k", b'{"name":1}', "traffic.positions", 3, 42, T0, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    row = kafka_to_messages(fake).first()
    assert (row["msg_partition"], row["msg_offset"], row["value"]) == (3, 42, '{"name":1}')


def test_republished_events_decode_back_to_the_stored_rows(spark):
    from linkpulse.functions.codec import decode_events, nan_to_null
    from linkpulse.plans.store_jobs import publish_stored_events
    from linkpulse.sources import tables
    from tests.conftest import data_root

    data_dir = f"{data_root()}/odd"
    published = publish_stored_events(spark, data_dir)
    stored = tables.raw_positions(spark, data_dir)
    back = decode_events(published, keep=("doc_id",))
    expected = stored.select(
        "doc_id", "name", "origin", "destination", "time", "link",
        *(nan_to_null(F.col(c)).alias(c) for c in ("position", "spacing", "speed")),
    )
    assert published.count() == stored.count()
    assert spark_rows(back) == spark_rows(expected)
