"""The message codec on made-up bad input (every payload here is invented for the test)."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from linkpulse.functions.codec import decode_events, encode_positions, is_unparseable
from linkpulse.functions.timefmt import format_wire_time, parse_wire_time
from linkpulse.operators.stats import link_stats
from linkpulse.operators.topic_audit import quarantine

GOOD_TIME = "01/06/2024 10:00:00"


def decode_one(spark, value):
    return decode_events(spark.createDataFrame([(value,)], "value string")).first()


@pytest.mark.parametrize("value", ["{oops", "", None, '{"name":4,"origin":"N0', "[1,2]", '"text"'])
def test_unusable_values_give_all_nulls(spark, value):
    row = decode_one(spark, value)
    assert all(v is None for v in row)


@pytest.mark.parametrize("name", ['"7"', "1.0", "3000000000", "-2147483649"])
def test_name_only_as_a_32_bit_integer(spark, name):
    row = decode_one(spark, f'{{"name":{name},"link":"L","speed":3,"time":"{GOOD_TIME}"}}')
    assert row["name"] is None and row["link"] == "L" and row["speed"] == 3.0


def test_nan_and_missing_speed_are_null_and_unknown_keys_ignored(spark):
    df = spark.createDataFrame([(f'{{"name":1,"speed":NaN,"lane":2,"time":"{GOOD_TIME}"}}',)], "value string")
    row = decode_events(df).select("name", "speed", F.unix_seconds("time").alias("s")).first()
    assert row["name"] == 1 and row["speed"] is None
    assert row["s"] == int(datetime(2024, 6, 1, 10, tzinfo=timezone.utc).timestamp())


@pytest.mark.parametrize("text", ["garbage", "31/02/2024 10:00:00", "1/6/2024 10:00:00", "2024-06-01 10:00:00", "01/06/2024 10:00:00 "])
def test_time_parse_is_strict(spark, text, ansi):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_wire_time(F.col("t"))).first()[0] is None


def test_time_round_trips_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(GOOD_TIME,)], "t string")
        row = df.select(
            F.unix_seconds(parse_wire_time(F.col("t"))).alias("s"),
            format_wire_time(parse_wire_time(F.col("t"))).alias("back"),
        ).first()
        assert row["s"] == int(datetime(2024, 6, 1, 10, tzinfo=timezone.utc).timestamp())
        assert row["back"] == GOOD_TIME
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", previous)


def test_bad_messages_count_rules(spark, ansi):
    rows = [
        (f'{{"name":"7","link":"L","speed":8,"time":"{GOOD_TIME}"}}',),
        (f'{{"name":1,"link":"L","time":"{GOOD_TIME}"}}',),
        (f'{{"name":2,"link":"L","speed":NaN,"time":"{GOOD_TIME}"}}',),
        ('{"name":3,"link":"L","speed":5,"time":"garbage"}',),
        ("{oops",),
    ]
    cells = link_stats(decode_events(spark.createDataFrame(rows, "value string"))).collect()
    assert len(cells) == 1
    assert cells[0]["link"] == "L" and cells[0]["vcount"] == 2 and cells[0]["vspeed"] == 8.0


def test_quarantine_reasons(spark, ansi):
    rows = [
        (0, 1, None), (0, 2, ""), (0, 3, "{trunc"), (0, 4, '{"name":1}'), (0, 5, '{"time":"2/3/2026 7:0:5"}'),
        (0, 6, '{"time":5}'), (0, 7, '{"time":"02/03/2026 07:00:05","speed":NaN,"link":null}'),
        (0, 8, '{"time":"31/02/2026 07:00:05"}'),
    ]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, value string")
    got = {r["msg_offset"]: r["reason"] for r in quarantine(df).collect()}
    assert got == {1: "unparseable", 2: "unparseable", 3: "unparseable", 4: "bad_time", 5: "bad_time", 6: "bad_time", 8: "bad_time"}
    assert df.where(is_unparseable(F.col("value"))).count() == 3


@pytest.mark.parametrize("rest", [" tail", '{"link":"M"}', " ]", " }", ',{"link":"M"}', ',"key":{}', "]]}"])
def test_an_object_followed_by_other_text_is_unusable(spark, rest, ansi):
    value = '{"name":1,"link":"L"}' + rest
    assert all(v is None for v in decode_one(spark, value))
    assert spark.createDataFrame([(value,)], "value string").select(is_unparseable(F.col("value"))).first()[0]


def test_braces_inside_an_object_and_space_after_it_are_fine(spark, ansi):
    for value in ('{"link":"L}","name":1}', '{"more":{"link":"M"},"name":1,"link":"L}"} \n\t', '{"name":1,"link":"L}","speed":NaN,"x":[{}]}'):
        row = decode_one(spark, value)
        assert (row["name"], row["link"]) == (1, "L}")
        assert not spark.createDataFrame([(value,)], "value string").select(is_unparseable(F.col("value"))).first()[0]


def test_text_fields_only_from_json_strings(spark, ansi):
    value = '{"name":1,"link":5,"origin":true,"destination":{"x":"A"},"time":7,"speed":"Infinity","position":2}'
    row = decode_events(spark.createDataFrame([(value,)], "value string"), parse_time=False).first()
    assert row.asDict() == dict(
        name=1, link=None, origin=None, destination=None, time=None, speed=None, position=2.0, spacing=None
    )


def test_encode_keeps_null_keys_and_float_values(spark):
    row = spark.createDataFrame(
        [("d1", None, "A", None, datetime(2024, 6, 1, 10, 0, 7, 500000), "L", 86.858, float("nan"), 0.1)],
        "doc_id string, name int, origin string, destination string, time timestamp, link string, "
        "position float, spacing float, speed float",
    )
    value = encode_positions(row, keep=("doc_id",)).first()["value"]
    back = decode_events(spark.createDataFrame([(value,)], "value string"), parse_time=False).first()
    assert '"name":null' in value and '"destination":null' in value and '"spacing":null' in value
    assert back["position"] == row.first()["position"] and back["speed"] == row.first()["speed"]
    assert back["time"].endswith("10:00:07")
