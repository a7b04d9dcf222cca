"""Streaming jobs run to the end of their input, returning the tables they keep.

Each job streams the position topic (or the replayed log) with an
``availableNow`` trigger, so it processes everything present and stops; in
production the same functions run with a ``processingTime`` trigger until
interrupted (``linkpulse.streaming.ingest.run_until_interrupted``). Tables and
checkpoints go to ``root``, by default a fresh folder in the shared workspace.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.plans import defaults as D
from linkpulse.session import run_folder
from linkpulse.sources import tables
from linkpulse.sources.topic import published_to_messages, stream_messages
from linkpulse.streaming import gatekeeping as G
from linkpulse.streaming import ingest as I
from linkpulse.streaming import replay as R
from linkpulse.streaming.backlog import Backlog
from linkpulse.streaming.congestion import CongestionAlerts
from linkpulse.streaming.running_stats import LiveStats, StatsRollups
from linkpulse.streaming.tail import start_tail, tailed_table


def _state_partitions(spark: SparkSession) -> int:
    """One state-store partition per core the cluster runs tasks on."""
    return max(1, spark.sparkContext.defaultParallelism)


def _topic_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = tables.table_path(data_dir, tables.POSITION_TOPIC)
    return stream_messages(spark, path, max_files_per_trigger)


def ingest_topic_to_stores(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic into the raw positions and link statistics tables; return the statistics."""
    layout = I.IngestLayout(root or run_folder(spark, "ingest"))
    I.ingest_available(_topic_stream(spark, data_dir), layout, state_partitions=_state_partitions(spark))
    return I.current_stats(spark, layout.stats_changes)


def archive_topic_raw(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive every message, decoded with parsed time, into a raw table split by event date."""
    layout = I.IngestLayout(root or run_folder(spark, "archive"))
    query = I.start_raw_ingest(_topic_stream(spark, data_dir), layout.raw_table, layout.checkpoint("raw"))
    I.await_all([query])
    return I.raw_table(spark, layout.raw_table)


def live_link_stats_display(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the statistics over everything received readable after each micro-batch, and return them."""
    return live_stats_of(spark, _topic_stream(spark, data_dir), root)


def live_stats_of(spark: SparkSession, messages: DataFrame, root: str | None = None) -> DataFrame:
    """The live display over any message stream; while it runs, ``LiveStats(root).current(spark)`` reads the latest table."""
    stats = LiveStats(root or run_folder(spark, "live-stats"))
    I.await_all([stats.follow(messages)])
    return stats.current(spark)


def stats_change_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The cells each micro-batch of the statistics ingest changed, as a feed for downstream stores."""
    return change_feed_of(spark, _topic_stream(spark, data_dir), root)


def change_feed_of(spark: SparkSession, messages: DataFrame, root: str | None = None) -> DataFrame:
    """The change feed over any message stream: ``(time, link, vcount, vspeed, batch_id)``."""
    layout = I.IngestLayout(root or run_folder(spark, "change-feed"))
    query = I.start_stats_ingest(
        messages, layout.stats_changes, layout.checkpoint("stats"), state_partitions=_state_partitions(spark)
    )
    I.await_all([query])
    return I.stats_changes(spark, layout.stats_changes)


def watermarked_link_stats(
    spark: SparkSession, data_dir: str, delay: str = "10 minutes", root: str | None = None
) -> DataFrame:
    """Running statistics with bounded state: events later than ``delay`` behind the newest are dropped."""
    return watermarked_stats_of(spark, _topic_stream(spark, data_dir), delay, root)


def watermarked_stats_of(
    spark: SparkSession, messages: DataFrame, delay: str = "10 minutes", root: str | None = None
) -> DataFrame:
    """Watermarked statistics over any message stream (see ``watermarked_link_stats``).

    The watermark trails the newest event time seen by ``delay``; cells older
    than it leave the state store, and an event arriving for such a cell in a
    later micro-batch is dropped instead of revising it.
    """
    layout = I.IngestLayout(root or run_folder(spark, "watermarked-stats"))
    query = I.start_stats_ingest(
        messages, layout.stats_changes, layout.checkpoint("stats"), watermark=delay, state_partitions=_state_partitions(spark)
    )
    I.await_all([query])
    return I.current_stats(spark, layout.stats_changes)


def tail_topic(spark: SparkSession, data_dir: str, group: str = "tail", groups_root: str | None = None) -> DataFrame:
    """Read every message from the earliest offset under a consumer group and show its decoded fields."""
    group_folder = f"{groups_root or run_folder(spark, 'groups')}/{group}"
    I.await_all([start_tail(_topic_stream(spark, data_dir), group_folder)])
    return tailed_table(spark, group_folder)


def _stage(spark: SparkSession, data_dir: str, root: str, start: datetime) -> str:
    return R.stage_replay(
        tables.vehicle_log(spark, data_dir), f"{root}/staging", start, D.STEP, D.HORIZON, D.MARKERS
    )


def replay_and_ingest(
    spark: SparkSession, data_dir: str, start: datetime = D.REPLAY_START, root: str | None = None
) -> DataFrame:
    """Replay the log to a topic folder while the ingest streams it in; return the statistics.

    The ingest runs continuously while chunks are published, then drains
    what is left and stops.
    """
    root = root or run_folder(spark, "replay-and-ingest")
    topic = f"{root}/topic"
    staging = _stage(spark, data_dir, root, start)
    first = R.publish_replay(spark, staging, topic, max_chunks=1)
    layout = I.IngestLayout(f"{root}/stores")
    messages = published_to_messages(R.stream_published(spark, topic))
    queries = I.start_ingest(
        messages, layout, trigger={"processingTime": "0 seconds"}, state_partitions=_state_partitions(spark)
    )
    try:
        if first:
            R.publish_replay(spark, staging, topic)
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    return I.current_stats(spark, layout.stats_changes)


def resume_replay_after_stop(
    spark: SparkSession, data_dir: str, start: datetime = D.REPLAY_START, root: str | None = None
) -> DataFrame:
    """Publish part of the replay, stop, and resume; return every message published, once each."""
    root = root or run_folder(spark, "replay-resume")
    topic = f"{root}/topic"
    staging = _stage(spark, data_dir, root, start)
    total = len(R.staged_chunks(spark, staging))
    R.publish_replay(spark, staging, topic, max_chunks=max(1, total // 3))
    R.publish_replay(spark, staging, topic, max_chunks=max(1, total // 3))
    R.publish_replay(spark, staging, topic)
    return R.published_messages(spark, topic).select(F.col("timestamp").alias("event_time"), "value")


def quarantine_bad_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Set aside messages that can yield no statistics cell, with the reason, and ingest the rest.

    One stream writes the bad messages to a quarantine table while another
    appends the usable messages to the raw positions table; the statistics
    then follow from the raw table. Returns the quarantine table.
    """
    root = root or run_folder(spark, "quarantine-ingest")
    quarantine = f"{root}/quarantine"
    layout = I.IngestLayout(f"{root}/stores")
    aside = G.start_quarantine(_topic_stream(spark, data_dir), quarantine, f"{root}/_checkpoints/quarantine")
    raw = I.start_raw_ingest(G.usable_messages(_topic_stream(spark, data_dir)), layout.raw_table, layout.checkpoint("raw"))
    I.await_all([aside, raw])
    stats = I.start_stats_from_raw(
        spark, layout.raw_table, layout.stats_changes, layout.checkpoint("stats"), state_partitions=_state_partitions(spark)
    )
    I.await_all([stats])
    return G.quarantined(spark, quarantine)


def topic_consumer_positions(spark: SparkSession, data_dir: str, group: str = "positions", groups_root: str | None = None) -> DataFrame:
    """Consume the whole topic under a consumer group, recording positions; report where each partition stands.

    The group's checkpoint lets a restart continue after the recorded
    positions; the result is, per partition, the next offset to read and the
    messages read.
    """
    group_folder = f"{groups_root or run_folder(spark, 'groups')}/{group}"
    table = f"{group_folder}/positions"
    I.await_all([G.start_position_tracking(_topic_stream(spark, data_dir), table, f"{group_folder}/_checkpoints/positions")])
    return G.consumer_positions(spark, table)


def congestion_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per network link, each stretch of time in which traffic is slower than half the free-flow speed."""
    return congestion_alerts_of(spark, _topic_stream(spark, data_dir), tables.road_links(spark, data_dir), root)


def congestion_alerts_of(spark: SparkSession, messages: DataFrame, network: DataFrame, root: str | None = None) -> DataFrame:
    """Congestion alerts over any message stream and road network."""
    alerts = CongestionAlerts(root or run_folder(spark, "congestion"), network)
    I.await_all([alerts.follow(messages)])
    return alerts.current(spark)


def link_stats_rollups(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Link statistics per minute, quarter hour and hour; messages sent again within ten minutes count once."""
    return link_stats_rollups_of(spark, _topic_stream(spark, data_dir), root)


def link_stats_rollups_of(spark: SparkSession, messages: DataFrame, root: str | None = None) -> DataFrame:
    """The same over any message stream."""
    rollups = StatsRollups(root or run_folder(spark, "stats-rollups"))
    I.await_all([rollups.follow(messages)])
    return rollups.current(spark)


def drain_topic_backlog(spark: SparkSession, data_dir: str, limit: int = 10_000, root: str | None = None) -> DataFrame:
    """Every message of the topic, read exactly once in micro-batches of at most ``limit`` messages."""
    backlog = Backlog(root or run_folder(spark, "backlog"), limit, readers=spark.sparkContext.defaultParallelism)
    I.await_all(backlog.drain_shared(tables.position_topic(spark, data_dir)))
    return backlog.drained(spark).select("msg_partition", "msg_offset", "msg_time", "value", "batch_id")
