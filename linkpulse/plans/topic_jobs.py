"""Batch jobs over every message on the position topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkpulse.functions.codec import decode_events
from linkpulse.functions.timefmt import Period, as_period
from linkpulse.operators import period as P
from linkpulse.operators import topic_audit as A
from linkpulse.operators.stats import link_stats
from linkpulse.plans import defaults as D
from linkpulse.session import run_folder
from linkpulse.sources import tables
from linkpulse.plans.store_jobs import replace_stats
from linkpulse.sources.snapshots import read_latest, write_snapshot


def topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message decoded, time parsed (null when it is not valid wire time)."""
    return decode_events(_messages(spark, data_dir))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's messages, spread over the cluster before JSON decoding."""
    return tables.position_topic(spark, data_dir)


def topic_fewest_vehicles(spark: SparkSession, data_dir: str, period: Period | tuple = D.WHOLE_HOUR) -> DataFrame:
    """Links with a cell holding the fewest vehicles in the period, straight from the topic."""
    events = P.in_period(topic_events(spark, data_dir), as_period(period))
    return P.fewest_vehicles(link_stats(events))


def topic_highest_speed(spark: SparkSession, data_dir: str, period: Period | tuple = D.WHOLE_HOUR) -> DataFrame:
    """Links with the highest single-instant mean speed in the period, straight from the topic."""
    events = P.in_period(topic_events(spark, data_dir), as_period(period))
    return P.highest_speed(link_stats(events))


def topic_longest_routes(spark: SparkSession, data_dir: str, period: Period | tuple = D.WHOLE_HOUR) -> DataFrame:
    """Links with the widest spread of observed positions in the period, straight from the topic."""
    events = P.in_period(topic_events(spark, data_dir), as_period(period))
    return P.longest_routes(events)


def backfill_link_stats_from_topic(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Recompute the whole statistics table from every message and make it the current table.

    Order and lateness of messages do not matter: it is one aggregate over all
    of them. The result replaces the table at ``target`` as a new snapshot.
    """
    target = target or run_folder(spark, "link-stats")
    return replace_stats(spark, link_stats(topic_events(spark, data_dir)), target)


def quarantine_bad_messages_batch(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Set aside messages that can yield no statistics cell, with the reason, in one batch.

    The bad messages are written to a quarantine table at ``target`` (a new
    snapshot); ``linkpulse.operators.topic_audit.split_bad_messages`` gives
    the usable rest. The streaming form, which also ingests the rest, is
    ``linkpulse.plans.stream_jobs.quarantine_bad_messages``.
    """
    target = target or run_folder(spark, "quarantine")
    write_snapshot(A.quarantine(_messages(spark, data_dir)), target)
    return read_latest(spark, target)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose event time is earlier than a message received before them in their partition."""
    return A.late_arrivals(_messages(spark, data_dir))


def repeated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads that occur more than once on the topic, such as producer resends."""
    return A.repeated_payloads(tables.position_topic(spark, data_dir))


def events_on_unknown_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per link name that is not a link of the road network."""
    return A.unknown_link_counts(_messages(spark, data_dir), tables.road_links(spark, data_dir))


def topic_positions_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, the position a consumer resumes from after the whole topic, and the messages in it.

    Computed from the topic itself; the consumer that records its positions
    as it reads is ``linkpulse.plans.stream_jobs.topic_consumer_positions``.
    """
    return A.consumer_positions(tables.position_topic(spark, data_dir))


def allowed_delay_costs(spark: SparkSession, data_dir: str, delays: Sequence[int] = D.ALLOWED_DELAYS) -> DataFrame:
    """What running statistics would lose under each allowed delay, in seconds, so that one can be chosen."""
    return A.allowed_delay_costs(_messages(spark, data_dir), delays)
