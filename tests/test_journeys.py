"""Travel demand and driven routes on small made-up tables, with the expected rows written out."""

from datetime import datetime, timezone

from linkpulse.operators.journeys import driven_routes, travel_demand


def test_each_vehicle_departs_once_at_its_earliest_row(spark):
    log = spark.createDataFrame(
        [
            (1, 2, "A", "B", 29.0), (1, 2, "A", "B", 5.0), (1, 2, "A", "B", 5.0), (1, 2, "A", "B", 40.0),
            (2, 3, "A", "B", 29.5), (3, 1, "A", "B", 30.0), (4, 1, "B", "A", 30.0), (None, 9, "A", "B", 0.0), (5, 9, "A", "B", None),
        ],
        "name long, dn long, orig string, dest string, t double",
    )
    assert {tuple(r) for r in travel_demand(log).collect()} == {
        ("A", "B", 0, 30, 5, 5 / 30), ("A", "B", 30, 60, 1, 1 / 30), ("B", "A", 30, 60, 1, 1 / 30),
    }
    assert travel_demand(log.limit(0)).count() == 0


def test_routes_list_a_link_again_when_it_is_driven_again(spark):
    at = lambda second: datetime(2026, 3, 2, 7, 0, second, tzinfo=timezone.utc)
    network = spark.createDataFrame([("a", 10.0), ("b", 5.5), ("c", 1.0)], "link string, length double")
    seen = [
        (1, 20, "a"), (1, 0, "a"), (1, 5, "a"), (1, 10, "b"), (1, 10, "b"), (1, 25, "a"),
        (2, 0, "a"), (2, 7, "off the network"), (2, 8, None), (2, 9, "b"), (2, 30, "a"),
        (3, 0, "c"), (3, 0, "b"), (3, 0, "c"), (4, 0, "A"), (None, 0, "a"),
    ]
    positions = spark.createDataFrame([(n, at(s), link) for n, s, link in seen] + [(5, None, "a")], "name int, time timestamp, link string")
    assert {(tuple(r.route), r.vehicles, r.route_length) for r in driven_routes(positions, network).collect()} == {
        (("a", "b", "a"), 2, 25.5), (("b", "c"), 1, 6.5),
    }
    assert driven_routes(positions.limit(0), network).count() == 0
