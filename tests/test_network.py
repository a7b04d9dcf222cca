"""Fastest ways and travel times against a plain Dijkstra search."""

import heapq
import random

import pyarrow.parquet as pq
import pytest

from linkpulse.operators.closures import closure_impact
from linkpulse.operators.network import fastest_times
from linkpulse.plans import log_jobs
from linkpulse.schemas import LOG, ROAD_LINK
from tests.conftest import data_root


def dijkstra(links, origin):
    """``links``: (from, to, seconds)."""
    ways = {}
    for start, end, seconds in links:
        ways.setdefault(start, []).append((end, seconds))
    found, queue = {}, [(0.0, origin)]
    while queue:
        seconds, node = heapq.heappop(queue)
        if node not in found:
            found[node] = seconds
            for end, more in ways.get(node, []):
                heapq.heappush(queue, (seconds + more, end))
    return found


@pytest.mark.parametrize("doublings", [0, 3])
def test_fastest_times_on_small_networks(spark, doublings):
    """Two random networks side by side: cycles, loops, parallel links, a long chain and nodes out of reach."""
    pick = random.Random(doublings)
    links = [(f"{side}{pick.randint(0, 11)}", f"{side}{pick.randint(0, 11)}", pick.randint(1, 9) * 10.0) for side in "AB" for _ in range(22)]
    links += [(f"C{i}", f"C{i + 1}", 5.0) for i in range(25)] + [("C0", "C25", 900.0)]
    rows = [(f"{a}{b}-{i}", a, b, length, 2.0, 0.1, 1, 0) for i, (a, b, length) in enumerate(links)]
    rows += [("closed", "A0", "B0", 5.0, 0.0, 0.1, 1, 0), ("nowhere", "A0", None, 5.0, 1.0, 0.1, 1, 0)]
    origins = ["A0", "B3", "C0", "C25", "elsewhere", None, "A0"]
    found = fastest_times(spark.createDataFrame(rows, ROAD_LINK), spark.createDataFrame([(o,) for o in origins], "orig string"), doublings)
    weights = [(a, b, length / 2.0) for a, b, length in links]
    want = {(o, node): seconds for o in set(origins) - {None} for node, seconds in dijkstra(weights, o).items()}
    assert {(r.orig, r.node): r.seconds for r in found.collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_travel_times_equal_plain_python(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    trips = {}
    for row in pq.read_table(f"{data_dir}/vehicle_log.parquet", columns=["name", "t", "orig", "dest"]).to_pylist():
        trips.setdefault(row["name"], []).append((row["t"], row["orig"], row["dest"]))
    pairs = {}
    for rows in trips.values():
        first, last = min(rows), max(rows)[0]
        pairs.setdefault(first[1:], []).append(last - first[0] if last < 3600 else None)
    links = pq.read_table(f"{data_dir}/road_links.parquet").to_pylist()
    links = [(r["from_node"], r["to_node"], r["length"] / r["free_flow_speed"]) for r in links]
    found = log_jobs.od_travel_times(spark, data_dir).collect()
    assert len(found) == len(pairs)
    for row in found:
        times = pairs[row.orig, row.dest]
        done = [time for time in times if time is not None]
        fastest = 0.0 if row.orig == row.dest else dijkstra(links, row.orig).get(row.dest)
        mean = sum(done) / len(done) if done else None
        assert (row.trips, row.completed_trips) == (len(times), len(done))
        assert row.mean_travel_seconds == (mean and pytest.approx(mean))
        assert row.free_flow_seconds == (fastest if fastest is None else pytest.approx(fastest))
        assert row.delay_seconds == (None if mean is None or fastest is None else pytest.approx(mean - fastest))


def closures_by_search(trips, links):
    """``trips``: (orig, dest); ``links``: name to (from, to, seconds)."""
    before = {orig: dijkstra(links.values(), orig) for orig, _ in trips}
    found = {}
    for closed in links:
        rest = [way for name, way in links.items() if name != closed]
        after = {orig: dijkstra(rest, orig) for orig in before}
        known = [(before[o][d], after[o].get(d)) for o, d in trips if d in before[o]]
        extra = [new - old for old, new in known if new is not None and new - old > 0.001]
        found[closed] = (len(extra), sum(new is None for _, new in known), pytest.approx(sum(extra)))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_closed_links_on_small_networks(spark, seed):
    """Cycles, parallel links, links of no length, a chain without a way around, and trips without any way."""
    pick = random.Random(seed)
    links = [(f"A{pick.randint(0, 13)}", f"A{pick.randint(0, 13)}", pick.choice([0, 1, 1, 2, 3, 7]) * 10.0) for _ in range(34)]
    links += [(f"C{i}", f"C{i + 1}", 5.0) for i in range(12)] + [("C3", "C9", 80.0), ("C9", "C3", 5.0), ("C5", "C6", 5.0), ("C7", "C8", 6.0)]
    rows = [(f"{a}{b}-{i}", a, b, length, 2.0, 0.1, 1, 0) for i, (a, b, length) in enumerate(links)]
    trips = [(f"A{pick.randint(0, 13)}", f"A{pick.randint(0, 13)}") for _ in range(25)] + [("C0", "C12"), ("C0", "C12"), ("C12", "C0"), ("C4", "C4"), ("gone", "gone")]
    seen = [(name, 1, orig, dest, t, "x", 0.0, 1.0, 1.0) for name, (orig, dest) in enumerate(trips) for t in (5.0, 5.0, 10.0)]
    found = closure_impact(spark.createDataFrame(seen, LOG), spark.createDataFrame(rows, ROAD_LINK))
    want = closures_by_search(trips, {r[0]: (r[1], r[2], r[3] / 2.0) for r in rows})
    assert {r.link: (r.delayed_trips, r.cut_off_trips, r.extra_seconds) for r in found.collect()} == want


def test_closed_links_of_the_stored_network(spark):
    data_dir = f"{data_root()}/sf0.001"
    first = {}
    for row in pq.read_table(f"{data_dir}/vehicle_log.parquet", columns=["name", "t", "orig", "dest"]).to_pylist():
        first[row["name"]] = min(first.get(row["name"], (float("inf"),)), (row["t"], row["orig"], row["dest"]))
    links = {r["link"]: (r["from_node"], r["to_node"], r["length"] / r["free_flow_speed"]) for r in pq.read_table(f"{data_dir}/road_links.parquet").to_pylist()}
    want = closures_by_search([trip[1:] for trip in first.values()], links)
    found = log_jobs.closure_impact(spark, data_dir).collect()
    assert {r.link: (r.delayed_trips, r.cut_off_trips, r.extra_seconds) for r in found} == want
