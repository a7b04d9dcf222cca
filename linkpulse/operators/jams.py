"""Traffic jams as they spread over neighbouring links and minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.codec import nan_to_null
from linkpulse.operators.components import connected_components
from linkpulse.sources.snapshots import stage

CELL = ["minute", "link"]


def neighbouring_links(network: DataFrame) -> DataFrame:
    """``link, other``: each link with itself, those it leads to and those that lead to it."""
    onward = network.select("link", F.col("to_node").alias("node")).join(network.select(F.col("link").alias("other"), F.col("from_node").alias("node")), "node")
    onward = onward.select("link", "other")
    return onward.union(onward.select("other", "link")).union(network.select("link", "link")).distinct()


def traffic_jams(positions: DataFrame, network: DataFrame, share: float = 0.5) -> DataFrame:
    """One row per jam: ``start_time, origin_link, end_time, links, cells, vehicles``.

    A link is congested in a minute when the mean of its speeds is below
    ``share`` of its free-flow speed. Congested minutes belong to one jam when they
    are equal or follow each other and their links are the same or meet end to
    start. ``origin_link`` is the first by name of those jammed in the first minute.
    """
    minute = (F.unix_seconds("time") - F.pmod(F.unix_seconds("time"), F.lit(60))).alias("minute")
    usable = positions.select(minute, "link", "name", nan_to_null(F.col("speed")).cast("double").alias("speed")).where("minute IS NOT NULL AND speed IS NOT NULL")
    means = usable.groupBy(CELL).agg(F.avg("speed").alias("speed")).join(network.select("link", "free_flow_speed"), "link")
    slow = means.where(F.col("speed") < share * F.col("free_flow_speed"))
    cells = stage(slow.select(*CELL, F.concat_ws(" ", "minute", "link").alias("id")), "jams")

    reach = cells.join(neighbouring_links(network), "link").select("id", F.col("other").alias("link"), F.explode(F.array(F.col("minute"), F.col("minute") + 60)).alias("minute"))
    touching = reach.join(cells.withColumnRenamed("id", "other_id"), CELL).select(F.col("id").alias("a"), F.col("other_id").alias("b"))
    jams = cells.join(connected_components(touching), "id", "left").select(*CELL, F.coalesce("component", "id").alias("jam"))
    jams = stage(jams, "jams")

    held_up = usable.join(jams, CELL).groupBy("jam").agg(F.count_distinct("name").alias("vehicles"))
    spread = jams.groupBy("jam").agg(
        F.min(F.struct("minute", "link")).alias("first"), F.max("minute").alias("last"), F.count_distinct("link").alias("links"), F.count("*").alias("cells")
    )
    return spread.join(held_up, "jam").select(
        F.timestamp_seconds("first.minute").alias("start_time"), F.col("first.link").alias("origin_link"),
        F.timestamp_seconds(F.col("last") + 60).alias("end_time"), "links", "cells", "vehicles",
    )
