"""Maintenance jobs for the raw positions and link statistics stores.

Jobs that replace a table write a new snapshot under ``target`` (by default a
fresh folder in the shared workspace) and return what was written, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.codec import decode_events, encode_positions
from linkpulse.operators import forecast, journeys
from linkpulse.operators import store as S
from linkpulse.operators.jams import traffic_jams as jams
from linkpulse.operators.stats import link_stats
from linkpulse.operators.traffic import link_density_each_window as density_each_window
from linkpulse.operators.traffic import link_dwell_times as dwell_times
from linkpulse.operators.traffic import link_speed_index_each_window as speed_index_each_window
from linkpulse.operators.traffic import vehicle_trips as trips
from linkpulse.plans import defaults as D
from linkpulse.schemas import EVENT_FIELDS, LINK_STATS, RAW_POSITION
from linkpulse.session import PARQUET_TIMESTAMPS, new_run_id, run_folder, session_conf
from linkpulse.sources import tables
from linkpulse.sources.hourly import HOUR, read_hourly, replace_hours, with_hour
from linkpulse.sources.snapshots import read_latest, stage, write_snapshot


def _replace(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Write a time-keyed table as a new snapshot, each file sorted by time so period reads skip row groups."""
    write_snapshot(df, target, cluster_by=["time", "link"])
    return read_latest(spark, target)


def replace_stats(spark: SparkSession, cells: DataFrame, target: str) -> DataFrame:
    """Replace a statistics table; cells without a document id get one that marks them as the latest."""
    stored = cells if "doc_id" in cells.columns else S.with_stats_ids(cells)
    return _replace(spark, stored.select("doc_id", "time", "link", "vcount", "vspeed"), target).drop("doc_id")


def compact_stats_store(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the statistics store with one row per (time, link), the latest stored row winning."""
    compacted = S.compact_stats(tables.link_stats_store(spark, data_dir))
    return _replace(spark, compacted, target or run_folder(spark, "link-stats-compacted"))


def dedupe_raw_positions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Collapse raw positions stored more than once into one row per distinct event, with the copy count."""
    deduped = S.dedupe_positions(tables.raw_positions(spark, data_dir))
    return _replace(spark, deduped, target or run_folder(spark, "raw-positions-deduped"))


def rebuild_stats_from_raw(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Recompute the link statistics table from the stored raw positions and replace the old one."""
    rebuilt = link_stats(tables.raw_positions(spark, data_dir))
    return replace_stats(spark, rebuilt, target or run_folder(spark, "link-stats-rebuilt"))


def stats_store_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells where the statistics store disagrees with statistics rebuilt from raw positions."""
    return S.stats_drift(tables.link_stats_store(spark, data_dir), tables.raw_positions(spark, data_dir))


def upsert_link_stats(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge statistics computed from the topic into the store, replacing matching cells.

    Fresh cells replace every stored row with their key; all other stored rows
    stay as they are. Running the same merge again changes nothing.
    """
    fresh = link_stats(decode_events(tables.position_topic(spark, data_dir)))
    merged = S.merge_stats(tables.link_stats_store(spark, data_dir), S.with_stats_ids(fresh))
    return replace_stats(spark, merged, target or run_folder(spark, "link-stats-merged"))


def append_raw_positions(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    run_id: str | None = None,
) -> DataFrame:
    """Append every message, decoded with parsed time, to the raw positions table at ``table``.

    Stored files are never rewritten: the new rows go in as new files (Spark's
    append save mode). Each new row gets a fresh ``doc_id`` made of this run's
    id and the message's partition and offset. Returns the whole table.
    """
    run_id = run_id or f"{S.id_prefix()}-{new_run_id()}"
    decoded = decode_events(messages, keep=("msg_partition", "msg_offset"))
    rows = S.with_new_doc_ids(decoded, run_id, "msg_partition", "msg_offset").select(*RAW_POSITION.fieldNames())
    with session_conf(spark, PARQUET_TIMESTAMPS):
        rows.write.mode("append").parquet(table)
    return spark.read.schema(RAW_POSITION).parquet(table)


def publish_stored_events(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Re-publish stored raw positions as wire-format JSON messages, one per stored row.

    Messages are written, unkeyed, as a new snapshot of the folder ``target``;
    the returned frame pairs each stored ``doc_id`` with its message.
    """
    messages = encode_positions(tables.raw_positions(spark, data_dir), keep=("doc_id",))
    target = target or run_folder(spark, "republished")
    write_snapshot(messages, target)
    return read_latest(spark, target)


def link_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link, how many vehicles were seen and how long they stayed, from the stored raw positions."""
    return dwell_times(tables.raw_positions(spark, data_dir))


def link_density_each_window(
    spark: SparkSession, data_dir: str, seconds: int = D.WINDOW_SECONDS, origin=D.WINDOW_ORIGIN
) -> DataFrame:
    """Per window and network link, vehicle density and its ratio to jam density.

    The cells are rebuilt from the stored raw positions, each event counted
    once, so every link and tick with traffic is measured.
    """
    cells = link_stats(tables.raw_positions(spark, data_dir).select(*EVENT_FIELDS).distinct())
    return density_each_window(cells, tables.road_links(spark, data_dir), origin, seconds, D.STEP)


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, its first and last observation, the time between, and how many links it used."""
    return trips(tables.raw_positions(spark, data_dir))


def link_speed_index_each_window(
    spark: SparkSession, data_dir: str, seconds: int = D.WINDOW_SECONDS, origin=D.WINDOW_ORIGIN
) -> DataFrame:
    """Per window and network link, mean speed and its ratio to free-flow speed.

    The cells are rebuilt from the stored raw positions, as for the density.
    """
    cells = link_stats(tables.raw_positions(spark, data_dir))
    return speed_index_each_window(cells, tables.road_links(spark, data_dir), origin, seconds)


def driven_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routes vehicles really drove, with their full length, from the stored raw positions."""
    return journeys.driven_routes(tables.raw_positions(spark, data_dir), tables.road_links(spark, data_dir))


def link_speed_forecast(
    spark: SparkSession, data_dir: str, cut_off: datetime = D.FORECAST_CUT_OFF, seconds: int = D.WINDOW_SECONDS,
    count: int = D.FORECAST_WINDOWS, model_folder: str | None = None,
) -> DataFrame:
    """Every network link's mean speed in the ``count`` windows from ``cut_off``, as forecast from the positions before it.

    The trained model is saved to ``model_folder``, which must not exist yet, and
    loaded from there; ``forecast.forecast_speeds`` uses it again for later windows.
    """
    network = tables.road_links(spark, data_dir)
    speeds = stage(forecast.window_speeds(tables.raw_positions(spark, data_dir), network, cut_off, seconds), "window-speeds")
    model = forecast.train_speed_model(speeds, network, cut_off, seconds, count)
    if model:
        folder = model_folder or run_folder(spark, "speed-model")
        model.save(folder)
        model = PipelineModel.load(folder)
    return forecast.forecast_speeds(speeds, network, cut_off, seconds, count, model)


def upsert_changed_hours(spark: SparkSession, cells: DataFrame, table: str) -> DataFrame:
    """Merge statistics cells into the hourly table at ``table`` and write only those hours again that this changes.

    Cells replace every stored row with their key; merging the same cells again
    writes nothing. Returns the whole table.
    """
    cells = stage(with_hour(cells.select(*LINK_STATS.fieldNames())), "fresh-cells")
    stored = read_hourly(spark, table, LINK_STATS)
    same_key = (stored["time"] == cells["time"]) & stored["link"].eqNullSafe(cells["link"]) & (stored[HOUR] == cells[HOUR])
    replaced = stage(stored.join(cells, same_key, "left_semi"), "replaced-cells")
    changed = cells.exceptAll(replaced).union(replaced.exceptAll(cells))
    hours = [row[0] for row in changed.select(HOUR).distinct().collect()]
    if hours:
        here = F.col(HOUR).isin(hours)
        replace_hours(with_hour(S.merge_stats(stored.where(here), cells.where(here))), table, hours)
        spark.catalog.refreshByPath(table)
    return read_hourly(spark, table, LINK_STATS).drop(HOUR)


def forget_vehicles(spark: SparkSession, names: Sequence[int], positions: str, stats: str) -> DataFrame:
    """Erase vehicles from the hourly table of raw positions and correct the statistics made from it.

    Only hours in which the vehicles were seen are written again. Positions
    come last: a job that was stopped finds the vehicles again and does the
    rest when it is repeated. Returns the statistics.
    """
    stored = read_hourly(spark, positions, RAW_POSITION)
    forgotten = F.coalesce(F.col("name").isin(list(names)), F.lit(False))
    hours = [row[0] for row in stored.where(forgotten).select(HOUR).distinct().collect()]
    if hours:
        kept = stage(stored.where(F.col(HOUR).isin(hours) & ~forgotten), "kept-positions")
        replace_hours(with_hour(link_stats(kept)), stats, hours)
        replace_hours(kept, positions, hours)
        spark.catalog.refreshByPath(stats)
        spark.catalog.refreshByPath(positions)
    return read_hourly(spark, stats, LINK_STATS).drop(HOUR)


def traffic_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic jams over neighbouring links and minutes: where each began, how long it lasted, how many vehicles it held up."""
    return jams(tables.raw_positions(spark, data_dir), tables.road_links(spark, data_dir))
