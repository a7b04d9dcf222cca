"""Maintenance of the two stores: compaction, merges, de-duplication and drift.

Keys are compared exactly and two null links are the same key. Joins on keys
use null-safe equality, which Spark still plans as an equi-join (hash or sort
merge) rather than a nested loop; where both sides are aggregates, the key is
spelled as plain columns instead so the join reuses their partitioning.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.codec import nan_to_null
from linkpulse.operators.stats import CELL_KEY, LINK_KEY, NO_LINK, latest_per_key, link_from_key, with_link_key
from linkpulse.schemas import EVENT_FIELDS

RELATIVE_TOLERANCE = 1e-9


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    return (left["time"] == right["time"]) & left["link"].eqNullSafe(right["link"])


def compact_stats(store: DataFrame) -> DataFrame:
    """One row per ``(time, link)``: the stored row with the greatest ``doc_id``.

    Document ids rise with insertion time, so the latest insert wins; its
    columns are returned unchanged, NaN included.
    """
    latest = latest_per_key(store, CELL_KEY, "doc_id", ["doc_id", "vcount", "vspeed"])
    return latest.select("doc_id", "time", "link", "vcount", "vspeed")


def merge_stats(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert: fresh cells replace every stored row with their key; other rows stay as stored.

    Applying the same fresh cells twice gives the same table. Document ids are
    kept when both sides have them.
    """
    columns = [c for c in ("doc_id", "time", "link", "vcount", "vspeed") if c in store.columns and c in fresh.columns]
    fresh = fresh.select(*columns)
    untouched = store.alias("s").join(fresh.alias("f"), _same_key(store.alias("s"), fresh.alias("f")), "left_anti")
    return untouched.select(*columns).unionByName(fresh)


def with_stats_ids(cells: DataFrame) -> DataFrame:
    """Give statistics cells document ids that sort after all earlier ones: the time in hex, then a hash of the key."""
    key = F.lpad(F.lower(F.hex(F.xxhash64("time", "link"))), 16, "0")
    return cells.withColumn("doc_id", F.concat(F.lit(id_prefix()), key))


def id_prefix() -> str:
    """The current second as eight hex digits, as document ids start."""
    return f"{int(time.time()):08x}"


def dedupe_positions(raw: DataFrame) -> DataFrame:
    """One row per distinct event over the eight fields, with its copy count.

    Grouping treats null as equal to null and NaN as equal to NaN; ``doc_id`` is
    ignored except that the smallest one names the event. The count and the
    minimum combine map-side, so an event stored a million times costs the same
    shuffle as one stored twice.
    """
    return raw.groupBy(*EVENT_FIELDS).agg(
        F.min("doc_id").alias("first_doc_id"),
        F.count(F.lit(1)).alias("copies"),
    ).select("first_doc_id", *EVENT_FIELDS, "copies")


_DRIFT_KEY = ["time", NO_LINK, LINK_KEY]


def stats_drift(store: DataFrame, raw: DataFrame) -> DataFrame:
    """Cells where the store disagrees with statistics rebuilt from raw positions.

    The store side is its latest row per key (NaN as null); the raw side is the
    link statistics over raw rows with a time. A key missing on one side, a
    different count, or speeds that differ (one null, or relative difference
    above 1e-9) make a row. Both sides are aggregated by the same key columns
    the full outer join uses, so the join adds no shuffle of its own.
    """
    latest = latest_per_key(with_link_key(store), _DRIFT_KEY, "doc_id", ["vcount", "vspeed"])
    s = latest.select(
        *_DRIFT_KEY, F.col("vcount").alias("store_vcount"), nan_to_null(F.col("vspeed")).alias("store_vspeed")
    )
    r = (
        with_link_key(raw.where(F.col("time").isNotNull()))
        .groupBy(*_DRIFT_KEY)
        .agg(
            F.count("name").alias("raw_vcount"),
            F.avg(nan_to_null(F.col("speed"))).alias("raw_vspeed"),
        )
        .withColumn("_on_raw", F.lit(True))
    )
    joined = s.withColumn("_on_store", F.lit(True)).join(r, on=_DRIFT_KEY, how="full_outer")
    on_store = F.col("_on_store").isNotNull()
    on_raw = F.col("_on_raw").isNotNull()
    a, b = F.col("store_vspeed"), F.col("raw_vspeed")
    speed_differs = (a.isNull() != b.isNull()) | (
        a.isNotNull()
        & b.isNotNull()
        & (F.abs(a - b) > F.lit(RELATIVE_TOLERANCE) * F.greatest(F.abs(a), F.abs(b)))
    )
    differs = (~on_store) | (~on_raw) | (F.col("store_vcount") != F.col("raw_vcount")) | speed_differs
    return joined.where(differs).select(
        "time",
        link_from_key().alias("link"),
        "store_vcount",
        "store_vspeed",
        "raw_vcount",
        "raw_vspeed",
    )


def with_new_doc_ids(positions: DataFrame, run_id: str, *parts: str) -> DataFrame:
    """Give appended rows fresh document ids.

    An id is the run id followed by the row's source coordinates (such as topic
    partition and offset), so it is the same if a task is retried, unique
    within the run, and never equal to a 24-hex document id.
    """
    pieces = [F.lit(run_id)] + [F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts]
    return positions.withColumn("doc_id", F.concat_ws(":", *pieces))
