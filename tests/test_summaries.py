"""Answers from stored summaries against answers from all rows."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from linkpulse.functions.timefmt import Period
from linkpulse.operators import summaries as S
from linkpulse.operators.period import fewest_vehicles, highest_speed, in_period, longest_routes
from linkpulse.plans import period_jobs
from linkpulse.sources import tables
from tests.compare import spark_rows
from tests.conftest import data_root

START = datetime(2026, 3, 2, 7, tzinfo=timezone.utc)


def test_any_period_equals_a_full_scan(spark):
    """Periods on the marks, off them, within one block, of one instant, and empty ones."""
    data_dir = f"{data_root()}/odd"
    cells, positions = tables.link_stats_store(spark, data_dir), tables.raw_positions(spark, data_dir)
    extremes = S.extremes_by_time(cells, positions)
    stored = extremes.build().cache()
    seconds = [(300, 2700), (5, 3333.5), (310, 320), (600, 600), (15, 15), (900, 899), (7200, 9000)]
    periods = [Period(START + timedelta(seconds=a), START + timedelta(seconds=b)) for a, b in seconds]
    found = S.period_answers(extremes.over(stored, periods)).cache()
    for period in periods:
        own = found.where((found.period_start == period.start) & (found.period_end == period.end))
        scans = [fewest_vehicles(in_period(cells, period)), highest_speed(in_period(cells, period)), longest_routes(in_period(positions, period))]
        for question, scan in zip((S.FEWEST_VEHICLES, S.HIGHEST_SPEED, S.LONGEST_ROUTES), scans):
            want = scan.select("link", scan[scan.columns[1]].cast("double"))
            assert spark_rows(own.where(own.question == question).select("link", "value")) == spark_rows(want)


def test_a_long_period_needs_few_blocks(spark):
    nothing = spark.createDataFrame([], "time timestamp, link string")
    summaries = S.TimeSummaries(nothing, {}, {})
    pick = random.Random(1)
    for _ in range(200):
        start = START + timedelta(seconds=pick.uniform(0, 1e5))
        period = Period(start, start + timedelta(seconds=pick.choice([0, 300, 4e3, 1e6])))
        blocks, ends = summaries.cover(period)
        assert len(blocks) <= 24 and len(ends) <= 2
        parts = [(at * S.MICROS, (at + width) * S.MICROS - (width > 0)) for width, at in blocks] + ends
        parts.sort()
        assert parts[0][0] == round(period.start.timestamp() * S.MICROS) and parts[-1][1] == round(period.end.timestamp() * S.MICROS)
        assert all(a[1] + 1 == b[0] for a, b in zip(parts, parts[1:]))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
@pytest.mark.parametrize("period", [("02/03/2026 07:10:00", "02/03/2026 07:50:00"), ("02/03/2026 07:01:02", "02/03/2026 07:58:33")])
def test_percentiles_are_within_one_percent(spark, folder, period):
    data_dir = f"{data_root()}/{folder}"
    found = {r.link: r for r in period_jobs.link_speed_percentiles(spark, data_dir, period).collect()}
    low, high = (datetime.strptime(text, "%d/%m/%Y %H:%M:%S").replace(tzinfo=timezone.utc) for text in period)
    speeds = {}
    for row in pq.read_table(f"{data_dir}/raw_positions.parquet", columns=["time", "link", "speed"]).to_pylist():
        time, speed = row["time"], row["speed"]
        time = time and (time if time.tzinfo else time.replace(tzinfo=timezone.utc))
        if time and low <= time <= high and speed is not None and speed == speed:
            speeds.setdefault(row["link"], []).append(speed)
    assert set(found) == set(speeds)
    for link, values in speeds.items():
        row, n = found[link], len(values)
        assert row.speeds == n
        assert min(values) <= row.p15 <= row.p50 <= row.p85 <= max(values)
        for q, value in ((0.15, row.p15), (0.5, row.p50), (0.85, row.p85)):
            assert sum(v < value for v in values) <= (q + 0.01) * n and sum(v <= value for v in values) >= (q - 0.01) * n


def test_periods_without_rows(spark):
    assert period_jobs.link_speed_percentiles(spark, f"{data_root()}/odd", ("02/03/2026 08:00:00", "02/03/2026 07:00:00")).count() == 0
