"""Traffic measures built on the stored tables and the road network.

* dwell time: how long a vehicle stays on a link, from its first to its last
  observed position there, summarised per link;
* density: mean vehicles on a link over all ticks of a window, per metre of road
  and per lane, and its ratio to the link's jam density (1 means jammed);
* trips: per vehicle, when it was first and last observed and over how many
  observations and distinct links;
* speed index: mean cell speed on a link over a window divided by its
  free-flow speed (1 means free flow, near 0 means standstill).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.codec import nan_to_null
from linkpulse.operators.period import with_window
from linkpulse.schemas import EVENT_FIELDS


def link_dwell_times(positions: DataFrame) -> DataFrame:
    """Per link: vehicles seen, and the mean and longest time one stayed, in seconds.

    A vehicle's stay on a link runs from its first to its last observation
    there (0 when seen once). Rows without a time, a vehicle or a link are
    left out. Grouping by vehicle and link first spreads a congested link
    over all its vehicles before the per-link aggregate combines map-side.
    """
    usable = positions.where(F.col("time").isNotNull() & F.col("name").isNotNull() & F.col("link").isNotNull())
    stays = usable.groupBy("name", "link").agg(
        ((F.unix_micros(F.max("time")) - F.unix_micros(F.min("time"))) / F.lit(1e6)).alias("seconds")
    )
    return stays.groupBy("link").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def link_density_each_window(
    cells: DataFrame, network: DataFrame, origin: datetime, seconds: int, step: float
) -> DataFrame:
    """Per window and network link: mean vehicles, density per metre and lane, and jam ratio.

    Vehicles are counted every ``step`` seconds; a tick without a cell counts
    as one without vehicles.

    Only links of the network are measured (their length, lanes and jam
    density are needed); the per-window aggregate runs first, so the join
    with the network sees one row per window and link.
    """
    per_window = (
        with_window(cells, origin, seconds)
        .where(F.col("link").isNotNull())
        .groupBy("window_start", "link")
        .agg((F.sum("vcount") / F.lit(seconds / step)).alias("mean_vehicles"))
    )
    road = network.select("link", "length", "lanes", "jam_density")
    density = F.col("mean_vehicles") / (F.col("length") * F.col("lanes"))
    return per_window.join(road, on="link").select(
        "window_start",
        "link",
        "mean_vehicles",
        density.alias("density"),
        (density / F.col("jam_density")).alias("jam_ratio"),
    )


def vehicle_trips(positions: DataFrame) -> DataFrame:
    """Per vehicle: first and last observed time, seconds between, observations and distinct links.

    Rows without a time or a vehicle are left out; a null link counts as no
    link; an event stored several times is one observation. The distinct count is planned as a two-stage aggregate (first per
    vehicle and link, then per vehicle), so a vehicle with very many
    observations is still combined map-side.
    """
    usable = positions.select(*EVENT_FIELDS).distinct().where(F.col("time").isNotNull() & F.col("name").isNotNull())
    return usable.groupBy("name").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        ((F.unix_micros(F.max("time")) - F.unix_micros(F.min("time"))) / F.lit(1e6)).alias("seconds"),
        F.count(F.lit(1)).alias("observations"),
        F.countDistinct("link").alias("links"),
    )


def link_speed_index_each_window(cells: DataFrame, network: DataFrame, origin: datetime, seconds: int) -> DataFrame:
    """Per window and network link: mean of the cells' mean speeds, and its ratio to free-flow speed.

    Cells without a mean speed (no usable speed) are left out; the per-window
    aggregate runs before the join with the network.
    """
    per_window = (
        with_window(cells, origin, seconds)
        .where(F.col("link").isNotNull())
        .groupBy("window_start", "link")
        .agg(F.avg(nan_to_null(F.col("vspeed"))).alias("mean_speed"))
        .where(F.col("mean_speed").isNotNull())
    )
    road = network.select("link", "free_flow_speed")
    return per_window.join(road, on="link").select(
        "window_start",
        "link",
        "mean_speed",
        (F.col("mean_speed") / F.col("free_flow_speed")).alias("speed_index"),
    )
