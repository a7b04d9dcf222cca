"""Whole journeys of vehicles: the demand they make up and the routes they drive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def travel_demand(log: DataFrame, seconds: int = 30) -> DataFrame:
    """Vehicles departing per origin, destination and interval, as a simulator takes its demand.

    A log vehicle departs once, at its earliest row, waiting or not, and stands
    for that row's ``dn`` vehicles. ``demand`` is in vehicles per second.
    Intervals are ``[t_start, t_end)``; those without departures have no row.
    Rows without a vehicle or a time are left out.
    """
    known = log.where(F.col("name").isNotNull() & F.col("t").isNotNull())
    departures = known.groupBy("name").agg(F.min(F.struct("t", "orig", "dest", "dn")).alias("first"))
    t_start = F.floor(F.col("first.t") / F.lit(seconds)) * F.lit(seconds)
    per_interval = departures.groupBy("first.orig", "first.dest", t_start.alias("t_start")).agg(F.sum("first.dn").alias("vehicles"))
    return per_interval.select(
        "orig",
        "dest",
        F.col("t_start").cast("long").alias("t_start"),
        (F.col("t_start") + F.lit(seconds)).cast("long").alias("t_end"),
        "vehicles",
        (F.col("vehicles") / F.lit(float(seconds))).alias("demand"),
    )


def driven_routes(positions: DataFrame, network: DataFrame) -> DataFrame:
    """Every distinct route, link by link, with the vehicles that drove it and its length in metres.

    A route lists a vehicle's links in time order (equal times by link name),
    each stay once; a link driven again later is listed, and measured, again.
    Rows without a vehicle or a time, or off the network, are left out. Only
    the rows where a vehicle changes its link are gathered into its list, so a
    list is as long as the route and not as the observations.
    """
    seen = positions.where(F.col("name").isNotNull() & F.col("time").isNotNull()).select("name", "time", "link")
    seen = seen.join(network.select("link", "length"), "link")
    before = F.lag("link").over(Window.partitionBy("name").orderBy("time", "link"))
    entered = seen.withColumn("before", before).where(~F.col("link").eqNullSafe(F.col("before")))
    stays = entered.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("time", "link", "length"))).alias("stays"))
    routes = stays.select(
        F.col("stays.link").alias("route"),
        F.aggregate("stays.length", F.lit(0.0), lambda total, length: total + length).alias("route_length"),
    )
    return routes.groupBy("route").agg(F.count(F.lit(1)).alias("vehicles"), F.min("route_length").alias("route_length"))
