"""Traffic jams and repaired trajectories against plain Python."""

import math
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from linkpulse import session
from linkpulse.plans import log_jobs, store_jobs
from tests.conftest import data_root


def rows_of(data_dir, table, *columns):
    return [tuple(row.values()) for row in pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns)).to_pylist()]


def seconds(time):
    return int((time if time.tzinfo else time.replace(tzinfo=timezone.utc)).timestamp())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jams_equal_a_search_over_cells(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    roads = {link: rest for link, *rest in rows_of(data_dir, "road_links", "link", "from_node", "to_node", "free_flow_speed")}
    speeds, names = {}, {}
    for time, link, name, speed in rows_of(data_dir, "raw_positions", "time", "link", "name", "speed"):
        if time and link in roads and speed is not None and speed == speed:
            cell = seconds(time) // 60, link
            speeds.setdefault(cell, []).append(speed)
            names.setdefault(cell, set()).add(name)
    open_ = {cell for cell, found in speeds.items() if sum(found) / len(found) < 0.5 * roads[cell[1]][2]}
    meet = lambda a, b: a == b or roads[a][1] == roads[b][0] or roads[b][1] == roads[a][0]
    by_minute = {}
    for cell in open_:
        by_minute.setdefault(cell[0], set()).add(cell)
    want = []
    while open_:
        queue = [open_.pop()]
        by_minute[queue[0][0]].discard(queue[0])
        jam = set(queue)
        while queue:
            minute, link = queue.pop()
            near = {c for m in (minute - 1, minute, minute + 1) for c in by_minute.get(m, ()) if meet(link, c[1])}
            for cell in near:
                by_minute[cell[0]].discard(cell)
            open_ -= near
            jam |= near
            queue += near
        start = min(jam)
        vehicles = set().union(*(names[c] for c in jam)) - {None}
        want.append((60 * start[0], start[1], 60 * max(jam)[0] + 60, len({link for _, link in jam}), len(jam), len(vehicles)))
    found = [(seconds(r[0].astimezone(timezone.utc)), r[1], seconds(r[2].astimezone(timezone.utc)), *r[3:]) for r in store_jobs.traffic_jams(spark, data_dir).collect()]
    assert sorted(found) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairs_equal_plain_interpolation(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    roads = {link: rest for link, *rest in rows_of(data_dir, "road_links", "link", "from_node", "to_node", "length")}
    vehicles = {}
    for name, t, *sample in rows_of(data_dir, "vehicle_log", "name", "t", "link", "x", "v"):
        vehicles.setdefault(name, {})[t] = sample
    found = {(r.name, r.t): tuple(r)[2:] for r in log_jobs.repair_trajectories(spark, data_dir).collect()}
    count = 0
    for name, samples in vehicles.items():
        whole = sorted((t, *s) for t, s in samples.items() if all(x is not None and x == x for x in s))
        for t in range(5 * math.ceil(min(samples) / 5), int(max(samples)) + 1, 5):
            count += 1
            here = [s for s in whole if s[0] == t]
            before, after = [s for s in whole if s[0] < t], [s for s in whole if s[0] > t]
            want = None, None, None, False
            if here:
                want = *here[0][1:], True
            elif before and after:
                (t0, link, x0, v0), (t1, onto, x1, v1) = before[-1], after[0]
                part = (t - t0) / (t1 - t0)
                v = v0 + part * (v1 - v0)
                if link == onto:
                    want = link, x0 + part * (x1 - x0), v, False
                elif link in roads and onto in roads and roads[link][1] == roads[onto][0]:
                    p = x0 + part * (roads[link][2] + x1 - x0)
                    want = (link, p, v, False) if p < roads[link][2] else (onto, p - roads[link][2], v, False)
            got = found[name, float(t)]
            assert got[0] == want[0] and got[3] == want[3]
            assert got[1:3] == (None, None) if want[1] is None else got[1:3] == pytest.approx(want[1:3])
    assert count == len(found)


def test_repairing_a_longer_log_takes_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    repaired = log_jobs.repair_trajectories(spark, f"{data_root()}/sf0.01", scratch)
    assert len(repaired.inputFiles()) > 40
