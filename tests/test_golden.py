"""The golden 15-row trajectory log: replay filter, link statistics and the period questions."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from linkpulse.functions.timefmt import Period
from linkpulse.operators import period as P
from linkpulse.operators.replay import drop_counts, log_events, replay_messages
from linkpulse.operators.stats import link_stats
from linkpulse.schemas import LOG

START = datetime(2024, 6, 1, 10, 0, 0, tzinfo=timezone.utc)

# A small made-up log for the test: name, dn, orig, dest, t, link, x, s, v
GOLDEN = [
    (1, 1, "E1", "W1", 0.0, "E1I6", 0.0, 100.0, 50.0),
    (2, 1, "E1", "W1", 0.0, "E1I6", 100.0, -1.0, 30.0),
    (3, 1, "N1", "S1", 0.0, "waiting at origin node", -1.0, -1.0, -1.0),
    (1, 1, "E1", "W1", 5.0, "E1I6", 250.0, 50.0, 50.0),
    (2, 1, "E1", "W1", 5.0, "E1I6", 300.0, -1.0, 40.0),
    (3, 1, "N1", "S1", 5.0, "N1I1", 0.0, -1.0, 30.0),
    (4, 1, "N2", "S2", 5.0, "N2I2", 50.0, -1.0, 20.0),
    (5, 1, "N2", "S2", 5.0, "N2I2", 0.0, 50.0, 10.0),
    (3, 1, "N1", "S1", 7.0, "N1I1", 60.0, -1.0, 30.0),
    (1, 1, "E1", "W1", 10.0, "I6I5", 0.0, -1.0, 45.0),
    (2, 1, "E1", "W1", 10.0, "E1I6", 400.0, -1.0, 20.0),
    (3, 1, "N1", "S1", 10.0, "N1I1", 150.0, -1.0, 30.0),
    (4, 1, "N2", "S2", 10.0, "N2I2", 150.0, -1.0, 20.0),
    (5, 1, "N2", "S2", 10.0, "N2I2", 50.0, 100.0, 10.0),
    (3, 1, "N1", "S1", 3600.0, "N1I1", 499.0, -1.0, 30.0),
]


def at(seconds: int) -> datetime:
    return datetime(2024, 6, 1, 10, 0, seconds, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(GOLDEN, LOG)


def period(a: str, b: str) -> Period:
    return Period.of(f"01/06/2024 {a}", f"01/06/2024 {b}")


def as_set(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_replay_keeps_twelve_events(log):
    assert log_events(log, START).count() == 12
    counts = {r["outcome"]: r["rows"] for r in drop_counts(log).collect()}
    assert counts == {"sent": 12, "waiting": 1, "off_grid": 1, "beyond_horizon": 1}


def test_first_wire_message(spark, log):
    first = replay_messages(log, START).orderBy("event_time", "value").first()
    decoded = spark.createDataFrame([(first["value"],)], "value string").select(
        F.from_json("value", "map<string,string>").alias("m")
    ).first()["m"]
    assert decoded == {
        "name": "1", "origin": "E1", "destination": "W1", "time": "01/06/2024 10:00:00",
        "link": "E1I6", "position": "0.0", "spacing": "100.0", "speed": "50.0",
    }


def test_link_stats_cells(log):
    cells = {(r["time"].replace(tzinfo=timezone.utc) if r["time"].tzinfo is None else r["time"], r["link"], r["vcount"], r["vspeed"])
             for r in link_stats(log_events(log, START)).collect()}
    got = {(t.second, link, n, s) for t, link, n, s in cells}
    assert got == {
        (0, "E1I6", 2, 40.0), (5, "E1I6", 2, 45.0), (5, "N1I1", 1, 30.0), (5, "N2I2", 2, 15.0),
        (10, "E1I6", 1, 20.0), (10, "I6I5", 1, 45.0), (10, "N1I1", 1, 30.0), (10, "N2I2", 2, 15.0),
    }


@pytest.mark.parametrize(
    "bounds,fewest,highest,longest",
    [
        (("10:00:00", "10:00:10"), {("E1I6", 1), ("I6I5", 1), ("N1I1", 1)}, {("E1I6", 45.0), ("I6I5", 45.0)}, {("E1I6", 400.0)}),
        (("10:00:05", "10:00:10"), {("E1I6", 1), ("I6I5", 1), ("N1I1", 1)}, {("E1I6", 45.0), ("I6I5", 45.0)},
         {("E1I6", 150.0), ("N1I1", 150.0), ("N2I2", 150.0)}),
        (("10:00:00", "10:00:00"), {("E1I6", 2)}, {("E1I6", 40.0)}, {("E1I6", 100.0)}),
        (("10:00:11", "10:59:59"), set(), set(), set()),
        (("10:00:10", "10:00:00"), set(), set(), set()),
    ],
)
def test_period_questions(log, bounds, fewest, highest, longest):
    p = period(*bounds)
    events = log_events(log, START)
    cells = P.in_period(link_stats(events), p)
    assert as_set(P.fewest_vehicles(cells), "link", "vcount") == fewest
    assert as_set(P.highest_speed(cells), "link", "vspeed") == highest
    assert as_set(P.longest_routes(P.in_period(events, p)), "link", "distance") == longest


def test_unpadded_period_bounds_are_accepted():
    p = Period.of("1/6/2024 9:5:0", "01/06/2024 10:00:00")
    assert p.start == datetime(2024, 6, 1, 9, 5, 0, tzinfo=timezone.utc)


def test_invalid_period_text_is_an_error():
    with pytest.raises(ValueError):
        Period.of("31/02/2024 10:00:00", "01/03/2024 10:00:00")


def test_ranked_distances_share_ranks(log):
    events = P.in_period(log_events(log, START), period("10:00:05", "10:00:10"))
    rows = [tuple(r) for r in P.ranked_by_distance(events).collect()]
    assert rows[0][2] == 1 and rows[1][2] == 1 and rows[2][2] == 1
    assert rows[3] == ("I6I5", 0.0, 4)


def test_distributed_rank_matches_brute_force(spark):
    import random

    from linkpulse.operators.ranking import rank_descending

    rng = random.Random(7)
    values = [float(rng.randint(0, 30)) for _ in range(400)] + [None] * 5
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, d double")
    got = {r["id"]: r["rank"] for r in rank_descending(df, "d", buckets=7).collect()}
    for i, v in enumerate(values):
        want = None if v is None else 1 + sum(1 for w in values if w is not None and w > v)
        assert got[i] == want


def test_rank_edge_cases(spark):
    from linkpulse.operators.ranking import rank_descending

    def ranks(values, buckets):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, d double")
        return [r["rank"] for r in rank_descending(df, "d", buckets=buckets).orderBy("id").collect()]

    assert ranks([], 4) == []
    assert ranks([None, None], 4) == [None, None]
    assert ranks([2.0, 2.0, 2.0], 8) == [1, 1, 1]
    assert ranks([1.0, 3.0, 2.0, 3.0], 50) == [4, 1, 3, 1]
