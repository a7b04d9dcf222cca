"""Every ready-made job against its DuckDB statement, on regular and on odd data."""

import pytest

from linkpulse.plans import log_jobs, period_jobs, store_jobs, stream_jobs, topic_jobs
from linkpulse.plans import reference_sql as R
from tests.compare import assert_same_rows
from tests.conftest import data_root

CASES = [
    (log_jobs.log_link_stats, R.LINK_STATS_FROM_LOG),
    (log_jobs.log_fewest_vehicles, R.FEWEST_VEHICLES_FROM_LOG),
    (log_jobs.log_highest_speed, R.HIGHEST_SPEED_FROM_LOG),
    (log_jobs.log_longest_routes, R.LONGEST_ROUTES_FROM_LOG),
    (log_jobs.replay_drop_counts, R.REPLAY_OUTCOME_COUNTS),
    (log_jobs.demand_from_log, R.DEMAND_PER_INTERVAL),
    (log_jobs.export_log_csv, R.LOG_AS_CSV_ROWS),
    (topic_jobs.backfill_link_stats_from_topic, R.LINK_STATS_FROM_TOPIC),
    (topic_jobs.topic_fewest_vehicles, R.FEWEST_VEHICLES_FROM_TOPIC),
    (topic_jobs.topic_highest_speed, R.HIGHEST_SPEED_FROM_TOPIC),
    (topic_jobs.topic_longest_routes, R.LONGEST_ROUTES_FROM_TOPIC),
    (topic_jobs.quarantine_bad_messages_batch, R.BAD_MESSAGES),
    (topic_jobs.late_arrivals, R.LATE_MESSAGES),
    (topic_jobs.repeated_messages, R.REPEATED_PAYLOADS),
    (topic_jobs.events_on_unknown_links, R.UNKNOWN_LINK_COUNTS),
    (topic_jobs.topic_positions_from_messages, R.CONSUMER_POSITIONS),
    (period_jobs.stats_in_period, R.STATS_IN_HOUR),
    (period_jobs.positions_in_period, R.POSITIONS_IN_HOUR),
    (period_jobs.period_fewest_vehicles, R.FEWEST_VEHICLES_IN_HOUR),
    (period_jobs.period_highest_speed, R.HIGHEST_SPEED_IN_HOUR),
    (period_jobs.period_longest_routes, R.LONGEST_ROUTES_IN_HOUR),
    (period_jobs.links_ranked_by_distance, R.LINKS_RANKED_BY_DISTANCE),
    (period_jobs.period_report, R.PERIOD_REPORT),
    (period_jobs.period_link_summary, R.LINK_SUMMARY_IN_HOUR),
    (period_jobs.stale_links_in_store, R.STALE_LINKS),
    (period_jobs.links_without_vehicles, R.LINKS_WITHOUT_VEHICLES_IN_HOUR),
    (period_jobs.fewest_vehicles_each_window, R.FEWEST_VEHICLES_PER_WINDOW),
    (period_jobs.highest_speed_each_window, R.HIGHEST_SPEED_PER_WINDOW),
    (period_jobs.longest_routes_each_window, R.LONGEST_ROUTES_PER_WINDOW),
    (store_jobs.compact_stats_store, R.LATEST_STORED_CELLS),
    (store_jobs.dedupe_raw_positions, R.DISTINCT_RAW_EVENTS),
    (store_jobs.rebuild_stats_from_raw, R.LINK_STATS_FROM_RAW),
    (store_jobs.stats_store_drift, R.STORE_DRIFT),
    (store_jobs.upsert_link_stats, R.MERGED_LINK_STATS),
    (store_jobs.link_dwell_times, R.DWELL_TIMES_PER_LINK),
    (store_jobs.link_density_each_window, R.DENSITY_PER_WINDOW),
    (store_jobs.vehicle_trips, R.TRIPS_PER_VEHICLE),
    (store_jobs.link_speed_index_each_window, R.SPEED_INDEX_PER_WINDOW),
    (store_jobs.driven_routes, R.DRIVEN_ROUTES),
    (stream_jobs.congestion_alerts, R.CONGESTION_EPISODES),
    (stream_jobs.live_link_stats_display, R.LINK_STATS_FROM_TOPIC),
    (stream_jobs.link_stats_rollups, R.ROLLED_UP_STATS),
    (topic_jobs.allowed_delay_costs, R.DELAY_COSTS),
    (period_jobs.answers_for_every_period, R.ANSWERS_PER_PERIOD),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)
