"""Jobs that read the trajectory log directly.

They answer the statistics and period questions as the replay followed by the
ingest would, without a topic or a store in between: useful to check a
pipeline run, or to get answers before anything was ingested.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.timefmt import Period, as_period
from linkpulse.operators import period as P
from linkpulse.operators import network as N
from linkpulse.operators import closures as C
from linkpulse.operators.journeys import travel_demand
from linkpulse.operators.replay import drop_counts, log_events, replay_messages
from linkpulse.operators.stats import link_stats
from linkpulse.operators.trajectories import repair_trajectories as repaired
from linkpulse.plans import defaults as D
from linkpulse.session import run_folder, session_conf, tasks_for
from linkpulse.sources import tables
from linkpulse.sources.csvlog import read_log_csv_latest, write_log_csv
from linkpulse.sources.snapshots import read_latest, write_snapshot
from linkpulse.streaming.replay import publish_replay, published_messages, stage_replay


def _events(spark: SparkSession, data_dir: str, start: datetime) -> DataFrame:
    return log_events(tables.vehicle_log(spark, data_dir), start, D.STEP, D.HORIZON, D.MARKERS)


def log_link_stats(spark: SparkSession, data_dir: str, start: datetime = D.REPLAY_START) -> DataFrame:
    """Vehicle count and mean speed per (time, link), as the replay and ingest would store them."""
    return link_stats(_events(spark, data_dir, start))


def log_fewest_vehicles(
    spark: SparkSession,
    data_dir: str,
    period: Period | tuple = D.WHOLE_HOUR,
    start: datetime = D.REPLAY_START,
) -> DataFrame:
    """Links with a cell holding the fewest vehicles in the period, straight from the log."""
    cells = P.in_period(link_stats(_events(spark, data_dir, start)), as_period(period))
    return P.fewest_vehicles(cells)


def log_highest_speed(
    spark: SparkSession,
    data_dir: str,
    period: Period | tuple = D.WHOLE_HOUR,
    start: datetime = D.REPLAY_START,
) -> DataFrame:
    """Links with the highest single-instant mean speed in the period, straight from the log."""
    cells = P.in_period(link_stats(_events(spark, data_dir, start)), as_period(period))
    return P.highest_speed(cells)


def log_longest_routes(
    spark: SparkSession,
    data_dir: str,
    period: Period | tuple = D.WHOLE_HOUR,
    start: datetime = D.REPLAY_START,
) -> DataFrame:
    """Links with the widest spread of observed positions in the period, straight from the log."""
    positions = P.in_period(_events(spark, data_dir, start), as_period(period))
    return P.longest_routes(positions)


def replay_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per replay outcome: sent, off the tick grid, past the horizon, or waiting."""
    return drop_counts(tables.vehicle_log(spark, data_dir), D.STEP, D.HORIZON, D.MARKERS)


def demand_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel demand per origin, destination and 30-second interval, recovered from the log."""
    return travel_demand(tables.vehicle_log(spark, data_dir))


def replay_messages_of_log(spark: SparkSession, data_dir: str, start: datetime = D.REPLAY_START) -> DataFrame:
    """The replay's messages, ``(event_time, value)``, one per sent log row, without publishing."""
    return replay_messages(tables.vehicle_log(spark, data_dir), start, D.STEP, D.HORIZON, D.MARKERS)


def replay_log_to_topic(
    spark: SparkSession,
    data_dir: str,
    start: datetime = D.REPLAY_START,
    speedup: float | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Replay the log as JSON position messages to a topic folder, tick by tick in event-time order.

    ``speedup`` limits the rate (seconds of traffic per second of wall time;
    None publishes as fast as the cluster writes). Returns the published
    messages, ``(event_time, value)``.
    """
    root = run_folder(spark, "replay")
    topic = topic or f"{root}/topic"
    staging = stage_replay(tables.vehicle_log(spark, data_dir), f"{root}/staging", start, D.STEP, D.HORIZON, D.MARKERS)
    publish_replay(spark, staging, topic, speedup=speedup)
    return published_messages(spark, topic).select(F.col("timestamp").alias("event_time"), "value")


def export_log_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the trajectory log as CSV with a header, replacing earlier output; read it back.

    ``target`` defaults to a fresh folder in the shared workspace.
    """
    target = target or run_folder(spark, "log-csv")
    write_log_csv(tables.vehicle_log(spark, data_dir), target)
    return read_log_csv_latest(spark, target)


def od_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin and destination, how long vehicles really travelled and the fastest free-flow journey."""
    return N.od_travel_times(tables.vehicle_log(spark, data_dir), tables.road_links(spark, data_dir), D.HORIZON)


def closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every link of the network, the trips that closing it would delay or cut off."""
    return C.closure_impact(tables.vehicle_log(spark, data_dir), tables.road_links(spark, data_dir))


def repair_trajectories(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The log as gapless trajectories, one row per vehicle and tick, written to ``target``."""
    target = target or run_folder(spark, "repaired-log")
    log = tables.vehicle_log(spark, data_dir)
    with session_conf(spark, tasks_for(spark, log.count())):
        write_snapshot(repaired(log, tables.road_links(spark, data_dir), D.STEP), target, cluster_by=["name", "t"])
    return read_latest(spark, target)
