"""Period and window questions over the stored tables.

Statistics questions read the link statistics store; the longest-routes
question reads the raw positions store, as the stored statistics carry no
positions. Every stored row counts, repeated keys included.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linkpulse.functions.timefmt import Period, as_period
from linkpulse.operators import period as P
from linkpulse.operators import summaries as S
from linkpulse.plans import defaults as D
from linkpulse.session import run_folder
from linkpulse.sources import tables
from linkpulse.sources.snapshots import read_latest, write_snapshot
from linkpulse.streaming.ingest import IngestLayout, current_stats, raw_table


def _cells(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return P.in_period(tables.link_stats_store(spark, data_dir), period)


def _positions(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return P.in_period(tables.raw_positions(spark, data_dir), period)


def stats_in_period(spark: SparkSession, data_dir: str, period: Period | tuple = D.WHOLE_HOUR) -> DataFrame:
    """Stored link statistics whose time lies in the period, as stored."""
    return _cells(spark, data_dir, as_period(period))


def positions_in_period(spark: SparkSession, data_dir: str, period: Period | tuple = D.WHOLE_HOUR) -> DataFrame:
    """Stored raw positions whose event time lies in the period, as stored."""
    return _positions(spark, data_dir, as_period(period))


def period_fewest_vehicles(spark: SparkSession, data_dir: str, period: Period | tuple = D.WHOLE_HOUR) -> DataFrame:
    """Links having a stored cell whose vehicle count is the period's smallest."""
    return P.fewest_vehicles(_cells(spark, data_dir, as_period(period)))


def period_highest_speed(spark: SparkSession, data_dir: str, period: Period | tuple = D.WHOLE_HOUR) -> DataFrame:
    """Links having a stored cell whose mean speed is the period's largest."""
    return P.highest_speed(_cells(spark, data_dir, as_period(period)))


def period_longest_routes(spark: SparkSession, data_dir: str, period: Period | tuple = D.WHOLE_HOUR) -> DataFrame:
    """Links whose spread of stored positions in the period is the greatest."""
    return P.longest_routes(_positions(spark, data_dir, as_period(period)))


def links_ranked_by_distance(
    spark: SparkSession, data_dir: str, period: Period | tuple = D.WHOLE_HOUR
) -> DataFrame:
    """Every link in the period ranked by its spread of positions, largest first."""
    return P.ranked_by_distance(_positions(spark, data_dir, as_period(period)))


def period_report(spark: SparkSession, data_dir: str, period: Period | tuple = D.WHOLE_HOUR) -> DataFrame:
    """All three period answers in one result: ``(question, link, value)``."""
    p = as_period(period)
    return P.period_report(_cells(spark, data_dir, p), _positions(spark, data_dir, p))


def period_link_summary(spark: SparkSession, data_dir: str, period: Period | tuple = D.WHOLE_HOUR) -> DataFrame:
    """Per link over the period: stored cells, least count, best mean speed, position spread."""
    p = as_period(period)
    return P.link_summary(_cells(spark, data_dir, p), _positions(spark, data_dir, p))


def links_without_vehicles(spark: SparkSession, data_dir: str, period: Period | tuple = D.WHOLE_HOUR) -> DataFrame:
    """Network links with no counted vehicle in the period; the fewest-vehicles answer never lists them."""
    return P.links_without_vehicles(tables.road_links(spark, data_dir), _cells(spark, data_dir, as_period(period)))


def stale_links_in_store(spark: SparkSession, data_dir: str, instant: datetime = D.STALE_BEFORE) -> DataFrame:
    """Network links whose newest stored statistics are older than an instant."""
    return P.stale_links(tables.road_links(spark, data_dir), tables.link_stats_store(spark, data_dir), instant)


def fewest_vehicles_each_window(
    spark: SparkSession,
    data_dir: str,
    seconds: int = D.WINDOW_SECONDS,
    origin: datetime = D.WINDOW_ORIGIN,
) -> DataFrame:
    """The fewest-vehicles answer for every consecutive window of the stored statistics."""
    cells = P.with_window(tables.link_stats_store(spark, data_dir), origin, seconds)
    return P.fewest_vehicles(cells, group_cols=["window_start"])


def highest_speed_each_window(
    spark: SparkSession,
    data_dir: str,
    seconds: int = D.WINDOW_SECONDS,
    origin: datetime = D.WINDOW_ORIGIN,
) -> DataFrame:
    """The highest-speed answer for every consecutive window of the stored statistics."""
    cells = P.with_window(tables.link_stats_store(spark, data_dir), origin, seconds)
    return P.highest_speed(cells, group_cols=["window_start"])


def longest_routes_each_window(
    spark: SparkSession,
    data_dir: str,
    seconds: int = D.WINDOW_SECONDS,
    origin: datetime = D.WINDOW_ORIGIN,
) -> DataFrame:
    """The longest-routes answer for every consecutive window of the stored raw positions."""
    positions = P.with_window(tables.raw_positions(spark, data_dir), origin, seconds)
    return P.longest_routes(positions, group_cols=["window_start"])



def period_report_on_ingest(
    spark: SparkSession, ingest_root: str, period: Period | tuple = D.WHOLE_HOUR, compacted: str | None = None
) -> DataFrame:
    """The three period answers over the tables a streaming ingest keeps under ``ingest_root``.

    Statistics are the ingest's current cells (one per key), read from the
    newest compaction in ``compacted`` (by default the folder of that name
    under the ingest's) and the batches after it; positions come
    from its raw table, whose date folders the period prunes.
    """
    p = as_period(period)
    layout = IngestLayout(ingest_root)
    cells = P.in_period(current_stats(spark, layout.stats_changes, compacted or f"{ingest_root}/compacted"), p)
    positions = P.in_period(raw_table(spark, layout.raw_table), p)
    return P.period_report(cells, positions)


def _stored(summaries: S.TimeSummaries, target: str) -> DataFrame:
    """The summaries written to ``target`` and read back; sorted, so that a period reads few of their row groups."""
    write_snapshot(summaries.build(), target, cluster_by=["width", "start"])
    return read_latest(summaries.rows.sparkSession, target)


def answers_for_every_period(spark: SparkSession, data_dir: str, seconds: int = D.WINDOW_SECONDS, target: str | None = None) -> DataFrame:
    """The three questions for every period from one mark of the recorded hour to a later one, a mark every ``seconds``.

    The summaries kept at ``target`` answer other periods too, on the marks or not.
    """
    extremes = S.extremes_by_time(tables.link_stats_store(spark, data_dir), tables.raw_positions(spark, data_dir), seconds)
    stored = _stored(extremes, target or run_folder(spark, "period-extremes"))
    hour = as_period(D.WHOLE_HOUR)
    return S.period_answers(extremes.over(stored, S.every_period(hour.start, hour.end, seconds)))


def link_speed_percentiles(
    spark: SparkSession, data_dir: str, period: Period | tuple = D.MIDDLE_OF_HOUR, target: str | None = None
) -> DataFrame:
    """The speeds that 15, 50 and 85 percent of a link's observations in the period stay within, from stored sketches."""
    speeds = S.speeds_by_time(tables.raw_positions(spark, data_dir))
    stored = _stored(speeds, target or run_folder(spark, "speed-sketches"))
    return S.speed_percentiles(speeds.over(stored, [as_period(period)]))
