"""Stretches of time in which a link is congested."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def congested_cells(cells: DataFrame, network: DataFrame, share: float) -> DataFrame:
    """The cells of network links whose mean speed is below ``share`` of the free-flow speed, as episodes of one cell."""
    limits = network.select("link", (F.col("free_flow_speed") * share).alias("limit"))
    slow = cells.join(limits, "link").where(F.col("vspeed") < F.col("limit"))
    return slow.withColumns({"start_time": F.col("time"), "end_time": F.col("time"), "cells": F.lit(1).cast("long"), "min_vspeed": F.col("vspeed")}).drop(
        "time", "vspeed", "limit"
    )


def joined_episodes(episodes: DataFrame, gap_seconds: float, by: Sequence[str] = ("link",)) -> DataFrame:
    """Episodes of one link at most ``gap_seconds`` apart become one."""
    in_order = Window.partitionBy(*by).orderBy("start_time", "end_time")
    reached = F.max("end_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("start_time") - F.unix_micros(reached)
    opens = F.when(gap <= int(gap_seconds * 1_000_000), 0).otherwise(1)
    numbered = episodes.withColumn("opens", opens).withColumn("number", F.sum("opens").over(in_order))
    return numbered.groupBy(*by, "number").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("cells").alias("cells"),
        F.min("min_vspeed").alias("min_vspeed"),
    ).drop("number")
