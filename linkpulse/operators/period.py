"""The period questions, and the same questions per fixed window.

* fewest vehicles: links having a *single cell* whose ``vcount`` equals the
  smallest cell count (not per-link totals; an empty link has no cell and can
  never win with zero);
* highest speed: links having a cell whose ``vspeed`` equals the largest cell
  mean (the best single-instant mean, not a mean over the period; NaN counts
  as null and null never wins);
* longest routes: per link, the largest minus the smallest observed position,
  pooled over all vehicles and times (each widened to double first; a link
  seen once has 0), and the links at the greatest such spread.

A null link is one link throughout. Inputs are DataFrames of cells (``time``,
``link``, ``vcount``, ``vspeed``) or positions (``time``, ``link``,
``position``); period filters are plain comparisons on ``time``, so they reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.codec import nan_to_null
from linkpulse.functions.timefmt import Period, window_start
from linkpulse.operators.extremes import at_extreme
from linkpulse.operators.stats import LINK_KEY, NO_LINK, link_from_key, with_link_key
from linkpulse.operators.ranking import rank_descending

FEWEST_VEHICLES = "fewest_vehicles"
HIGHEST_SPEED = "highest_speed"
LONGEST_ROUTES = "longest_routes"


def in_period(rows: DataFrame, period: Period, time_col: str = "time") -> DataFrame:
    """Rows with ``start <= time <= end``; null time matches nothing.

    A table split into folders by ``event_date`` (the UTC date of the event
    time) also gets the matching date range, so whole folders are pruned
    before any file is opened.
    """
    condition = period.contains(F.col(time_col))
    if "event_date" in rows.columns:
        condition = condition & F.col("event_date").between(
            F.lit(period.start.date()), F.lit(period.end.date())
        )
    return rows.where(condition)


def fewest_vehicles(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., link, vcount)`` for the links holding a cell with the least count."""
    return at_extreme(cells.select(*group_cols, "link", "vcount"), "vcount", "min", group_cols=group_cols)


def highest_speed(cells: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., link, vspeed)`` for the links holding a cell with the largest mean speed."""
    usable = cells.select(*group_cols, "link", nan_to_null(F.col("vspeed")).alias("vspeed"))
    return at_extreme(usable, "vspeed", "max", group_cols=group_cols)


def position_spread(positions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., link, distance)``: largest minus smallest usable position, in double.

    Null and NaN positions are ignored; a link with none has a null distance.
    """
    pos = nan_to_null(F.col("position").cast("double"))
    return (
        positions.select(*group_cols, "link", pos.alias("_pos"))
        .groupBy(*group_cols, "link")
        .agg((F.max("_pos") - F.min("_pos")).alias("distance"))
    )


def longest_routes(positions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., link, distance)`` for the links at the greatest non-null spread."""
    spread = position_spread(positions, group_cols)
    return at_extreme(spread, "distance", "max", group_cols=group_cols, per_entity=True)


def ranked_by_distance(positions: DataFrame) -> DataFrame:
    """Every link with its spread and rank, largest first.

    ``rank`` is 1 plus the number of links with a strictly greater distance
    (ties share a rank); a null distance has a null rank and sorts last. The
    rank is a distributed prefix count (``rank_descending``), so no task has
    to hold every link.
    """
    ranked = rank_descending(position_spread(positions), "distance")
    return ranked.select("link", "distance", "rank").orderBy(
        F.col("distance").desc_nulls_last(), F.col("link").asc_nulls_last()
    )


def period_report(cells: DataFrame, positions: DataFrame) -> DataFrame:
    """All three answers in one frame: ``(question, link, value)``.

    Both statistics questions come from one per-link aggregate (least count,
    best mean speed), so the cells are scanned and shuffled once: the
    aggregate is unpivoted into ``(question, score)`` rows, the count negated
    so that both questions look for the largest score, and the best score per
    question (two rows) is broadcast into a left-semi join.
    """
    per_link = cells.groupBy("link").agg(
        F.min("vcount").alias("vcount"), F.max(nan_to_null(F.col("vspeed"))).alias("vspeed")
    )
    scored = per_link.select(
        "link",
        F.expr(
            f"stack(2, '{FEWEST_VEHICLES}', -cast(vcount AS double), '{HIGHEST_SPEED}', vspeed) AS (question, score)"
        ),
    ).where(F.col("score").isNotNull())
    best = scored.groupBy("question").agg(F.max("score").alias("score"))
    winners = scored.join(F.broadcast(best), on=["question", "score"], how="left_semi")
    statistics = winners.select(
        "question",
        "link",
        F.when(F.col("question") == FEWEST_VEHICLES, -F.col("score")).otherwise(F.col("score")).alias("value"),
    )
    return statistics.unionByName(
        longest_routes(positions).select(F.lit(LONGEST_ROUTES).alias("question"), "link", F.col("distance").alias("value"))
    )


def link_summary(cells: DataFrame, positions: DataFrame) -> DataFrame:
    """Per link: stored cells, least count, best mean speed and position spread.

    Links come from either side. Both per-link aggregates are keyed by the same
    plain, null-safe link columns the full outer join uses, so a null link
    summarises as one link and the join adds no shuffle of its own.
    """
    key = [NO_LINK, LINK_KEY]
    stats = with_link_key(cells).groupBy(*key).agg(
        F.count(F.lit(1)).alias("cells"),
        F.min("vcount").alias("min_vcount"),
        F.max(nan_to_null(F.col("vspeed"))).alias("max_vspeed"),
    )
    pos = nan_to_null(F.col("position").cast("double"))
    spread = with_link_key(positions).groupBy(*key).agg((F.max(pos) - F.min(pos)).alias("distance"))
    joined = stats.join(spread, on=key, how="full_outer")
    return joined.select(
        link_from_key().alias("link"),
        F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells"),
        "min_vcount",
        "max_vspeed",
        "distance",
    )


def links_without_vehicles(network: DataFrame, cells: DataFrame) -> DataFrame:
    """Network links with no cell counting a vehicle, matched by exact text."""
    busy = cells.where((F.col("vcount") > 0) & F.col("link").isNotNull()).select("link").distinct()
    return network.select("link").join(busy, on="link", how="left_anti")


def stale_links(network: DataFrame, cells: DataFrame, instant: datetime) -> DataFrame:
    """Network links whose newest cell is older than ``instant``; links without cells are not listed."""
    newest = cells.where(F.col("link").isNotNull()).groupBy("link").agg(F.max("time").alias("newest_time"))
    return newest.where(F.col("newest_time") < F.lit(instant)).join(network.select("link"), "link", "left_semi")


def with_window(rows: DataFrame, origin: datetime, seconds: int, time_col: str = "time") -> DataFrame:
    """Add ``window_start`` for consecutive windows of ``seconds`` from ``origin``; drop null times."""
    return rows.where(F.col(time_col).isNotNull()).withColumn(
        "window_start", window_start(F.col(time_col), origin, seconds)
    )
