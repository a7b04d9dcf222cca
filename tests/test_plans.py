"""Plan shape: period filters reach the scan, ties use a broadcast semi-join, no Python runs per row."""

import contextlib
import io

import pytest

from linkpulse.plans import log_jobs, period_jobs, store_jobs, topic_jobs
from tests.conftest import data_root


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


BATCH_JOBS = [
    log_jobs.log_link_stats, log_jobs.log_fewest_vehicles, log_jobs.replay_drop_counts,
    topic_jobs.topic_highest_speed, topic_jobs.late_arrivals, topic_jobs.repeated_messages,
    topic_jobs.events_on_unknown_links, period_jobs.period_report, period_jobs.period_link_summary,
    period_jobs.longest_routes_each_window, store_jobs.stats_store_drift,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, f"{data_root()}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("job", [period_jobs.period_fewest_vehicles, period_jobs.period_longest_routes, period_jobs.stats_in_period])
def test_period_filter_is_pushed_to_the_scan(spark, job):
    text = plan_text(job(spark, f"{data_root()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in text
    assert "LessThanOrEqual(time," in text


def test_ties_use_a_broadcast_semi_join(spark):
    text = plan_text(period_jobs.period_highest_speed(spark, f"{data_root()}/sf0.001"))
    assert "BroadcastHashJoin LeftSemi BuildRight" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(period_jobs.period_fewest_vehicles(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<time:timestamp,link:string,vcount:bigint>" in text


def test_period_filter_prunes_date_folders(spark, scratch):
    from datetime import date

    from linkpulse.functions.timefmt import Period
    from linkpulse.operators.period import in_period

    # made-up rows for the test on two event dates
    rows = spark.createDataFrame(
        [(1, "2026-03-02 07:00:05", date(2026, 3, 2)), (2, "2026-03-03 07:00:05", date(2026, 3, 3))],
        "name int, time string, event_date date",
    ).selectExpr("name", "cast(time as timestamp) as time", "event_date")
    rows.write.partitionBy("event_date").parquet(f"{scratch}/raw")
    table = spark.read.parquet(f"{scratch}/raw")
    picked = in_period(table, Period.of("02/03/2026 07:00:00", "02/03/2026 08:00:00"))
    text = plan_text(picked)
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert [r["name"] for r in picked.collect()] == [1]


def test_a_busy_replay_chunk_is_split_over_files(spark, scratch):
    import os
    from datetime import datetime, timezone

    from linkpulse.schemas import LOG
    from linkpulse.streaming.replay import stage_replay

    # made-up log for the test: every row in the same five-minute chunk, as on a jammed network
    rows = [(i, 1, "O", "D", float(5 * (i % 60)), "L", 1.0, -1.0, 2.0) for i in range(4000)]
    log = spark.createDataFrame(rows, LOG)
    staging = stage_replay(log, f"{scratch}/staging", datetime(2026, 3, 2, 7, tzinfo=timezone.utc), ticks_per_chunk=60, partitions=96)
    files = [f for f in os.listdir(f"{staging}/chunk=0") if f.endswith(".parquet")]
    assert len(files) >= 4
