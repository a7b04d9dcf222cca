"""Jobs that rewrite only the hours they change."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

from linkpulse.operators.stats import link_stats
from linkpulse.plans.store_jobs import forget_vehicles, upsert_changed_hours
from linkpulse.schemas import LINK_STATS, RAW_POSITION
from linkpulse.sources.hourly import HOUR, read_hourly, write_hourly
from tests.compare import spark_rows

START = datetime(2026, 3, 2, 5, tzinfo=timezone.utc)


def files(table):
    return {hour.name: sorted(f.name for f in hour.glob("part-*")) for hour in Path(table).glob("hour=*")}


def test_upsert_writes_changed_hours_only(spark, scratch):
    cell = lambda hour, link, count, speed: (START + timedelta(hours=hour), link, count, speed)
    table = f"{scratch}/stats"
    stored = [cell(0, "A", 1, 2.0), cell(1, "A", 1, 2.0), cell(1, "A", 5, 6.0), cell(1, None, 1, None), cell(2, "B", 3, 4.0)]
    write_hourly(spark.createDataFrame(stored, LINK_STATS), table)
    before = files(table)
    fresh = spark.createDataFrame([cell(1, "A", 1, 2.0), cell(1, None, 9, 1.0), cell(2, "B", 3, 4.0), cell(3, "C", 1, 1.0)], LINK_STATS)
    merged = spark_rows(upsert_changed_hours(spark, fresh, table))
    want = [cell(0, "A", 1, 2.0), cell(1, "A", 1, 2.0), cell(1, None, 9, 1.0), cell(2, "B", 3, 4.0), cell(3, "C", 1, 1.0)]
    assert merged == spark_rows(spark.createDataFrame(want, LINK_STATS))
    after = files(table)
    same = {hour for hour in before if after[hour] == before[hour]}
    assert len(same) == 2 and len(after) == 4
    assert spark_rows(upsert_changed_hours(spark, fresh, table)) == merged
    assert files(table) == after


def test_forgetting_leaves_other_hours_alone(spark, scratch):
    """Made-up positions: vehicle 2 is alone in one hour, with others in the next, and once without a time."""
    row = lambda i, name, hour, link: (str(i), name, "O", "D", None if hour is None else START + timedelta(hours=hour), link, 1.0, 1.0, float(i))
    rows = [row(1, 2, 0, "A"), row(2, 2, 1, "A"), row(3, 4, 1, "A"), row(4, None, 1, "B"), row(5, 4, 2, "A"), row(6, 2, None, "A"), row(7, None, None, None)]
    positions, stats = f"{scratch}/positions", f"{scratch}/stats"
    table = spark.createDataFrame(rows, RAW_POSITION)
    write_hourly(table, positions)
    write_hourly(link_stats(table), stats)
    before = files(positions), files(stats)
    kept = table.where("name IS NULL OR name <> 2")
    assert spark_rows(forget_vehicles(spark, [2, 99], positions, stats)) == spark_rows(link_stats(kept))
    assert spark_rows(read_hourly(spark, positions, RAW_POSITION).drop(HOUR)) == spark_rows(kept)
    after = files(positions), files(stats)
    assert [sum(b[hour] == a[hour] for hour in b) for b, a in zip(before, after)] == [1, 1]
    assert spark_rows(forget_vehicles(spark, [2, 99], positions, stats)) == spark_rows(link_stats(kept))
    assert (files(positions), files(stats)) == after
