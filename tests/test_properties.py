"""Property tests: codec round trip, window boundaries and replay outcome bookkeeping."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkpulse.functions.codec import decode_events, encode_positions
from linkpulse.functions.timefmt import window_start
from linkpulse.operators.replay import drop_counts, log_events
from linkpulse.schemas import LOG, RAW_POSITION

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
START = datetime(2026, 3, 2, 7, 0, 0, tzinfo=timezone.utc)

text = st.one_of(st.none(), st.text(max_size=12))
floats = st.one_of(st.none(), st.floats(width=32, allow_nan=False, allow_infinity=False))
names = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
times = st.one_of(
    st.none(),
    st.datetimes(min_value=datetime(2000, 1, 1), max_value=datetime(2099, 12, 31)).map(
        lambda d: d.replace(microsecond=0, tzinfo=timezone.utc)
    ),
)
positions = st.tuples(st.text(min_size=1, max_size=6), names, text, text, times, text, floats, floats, floats)


@SETTINGS
@given(st.lists(positions, min_size=1, max_size=30))
def test_encode_then_decode_gives_back_every_field(spark, rows):
    df = spark.createDataFrame(rows, RAW_POSITION)
    encoded = encode_positions(df, keep=("doc_id",))
    back = decode_events(encoded, keep=("doc_id",))
    as_micros = [F.col(c) for c in ("doc_id", "name", "origin", "destination")] + [
        F.unix_micros("time").alias("time"), "link", "position", "spacing", "speed"
    ]
    assert sorted(map(tuple, back.select(*as_micros).collect()), key=repr) == sorted(
        map(tuple, df.select(*as_micros).collect()), key=repr
    )


@SETTINGS
@given(
    st.lists(st.integers(min_value=-10_000, max_value=200_000), min_size=1, max_size=40),
    st.sampled_from([1, 7, 60, 300, 3600]),
)
def test_window_start_bounds_each_time(spark, offsets, width):
    df = spark.createDataFrame([(START + timedelta(seconds=s),) for s in offsets], "time timestamp")
    rows = df.select(F.unix_seconds("time").alias("t"), F.unix_seconds(window_start(F.col("time"), START, width)).alias("w")).collect()
    origin = int(START.timestamp())
    for r in rows:
        assert r["w"] <= r["t"] < r["w"] + width
        assert (r["w"] - origin) % width == 0


log_rows = st.tuples(
    st.integers(min_value=1, max_value=50),
    st.just(1),
    st.just("O"),
    st.just("D"),
    st.one_of(st.integers(min_value=-10, max_value=3700).map(float), st.sampled_from([2.5, 3600.0, 3595.0, 0.0])),
    st.one_of(st.none(), st.sampled_from(["L1", "L2", "waiting at origin node", "Waiting at origin node", "waiting at origin node "])),
    st.floats(min_value=0, max_value=500, width=32),
    st.just(-1.0),
    st.floats(min_value=0, max_value=30, width=32),
)


@SETTINGS
@given(st.lists(log_rows, min_size=1, max_size=60))
def test_outcomes_add_up_and_sent_rows_are_the_events(spark, rows):
    log = spark.createDataFrame(rows, LOG)
    counts = {r["outcome"]: r["rows"] for r in drop_counts(log).collect()}
    assert sum(counts.values()) == len(rows)
    assert counts.get("sent", 0) == log_events(log, START).count()


messages_strategy = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=2),
        st.one_of(st.none(), st.integers(min_value=0, max_value=40)),
    ),
    min_size=1,
    max_size=80,
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(messages_strategy, st.sampled_from([1, 3, 7, 1000]))
def test_late_arrivals_match_a_brute_force_scan_for_any_block_size(spark, rows, block):
    from linkpulse.operators.topic_audit import late_arrivals

    # made-up topic for the test: partitions, offsets and event minutes from the strategy
    next_offset: dict[int, int] = {}
    located = []
    for partition, minute in rows:
        offset = next_offset.get(partition, 100)
        next_offset[partition] = offset + 1
        located.append((partition, offset, minute))
    records = [
        (p, o, None, "t", '{"name":1,"time":"%s"}' % ("garbage" if m is None else f"02/03/2026 07:{m:02d}:00"))
        for p, o, m in located
    ]
    df = spark.createDataFrame(records, "msg_partition int, msg_offset long, msg_time timestamp, topic string, value string")
    got = {(r["msg_partition"], r["msg_offset"]): r["lateness_seconds"] for r in late_arrivals(df, block=block).collect()}
    want = {}
    for partition, offset, minute in located:
        earlier = [m for p, o, m in located if p == partition and o < offset and m is not None]
        if minute is not None and earlier and max(earlier) > minute:
            want[(partition, offset)] = 60.0 * (max(earlier) - minute)
    assert got == want
