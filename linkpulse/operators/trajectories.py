"""Trajectories without gaps, from a log with missing and cut samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = ["link", "x", "v"]


def _between(a: Column, b: Column, part: Column) -> Column:
    return a + part * (b - a)


def repair_trajectories(log: DataFrame, network: DataFrame, step: int = 5) -> DataFrame:
    """``name, t, link, x, v, observed``: one row per vehicle and multiple of ``step`` from its first to its last ``t``.

    A sample that the log lacks, or holds only in part, lies between the nearest
    whole ones around it. On one link, position and speed change evenly. From a
    link to the one it leads to, the vehicle drives on evenly over the border.
    In any other case, also before the first whole sample and after the last,
    link, position and speed are null. Rows with equal ``name`` and ``t`` count once.
    """
    log = log.where("name IS NOT NULL AND t IS NOT NULL")
    whole = F.col("link").isNotNull() & F.coalesce(~F.isnan("x") & F.col("x").isNotNull() & ~F.isnan("v") & F.col("v").isNotNull(), F.lit(False))
    samples = log.select("name", "t", F.when(whole, F.struct("t", *SAMPLE)).alias("sample"), F.lit(False).alias("tick"))
    extent = log.groupBy("name").agg(F.ceil(F.min("t") / step).alias("first"), F.floor(F.max("t") / step).alias("last")).where("first <= last")
    ticks = extent.select("name", F.explode(F.sequence("first", "last")).alias("number"))
    ticks = ticks.select("name", F.col("number") * F.lit(float(step)), F.lit(None).cast(samples.schema["sample"].dataType), F.lit(True))
    merged = samples.union(ticks).groupBy("name", "t").agg(F.max("sample").alias("sample"), F.max("tick").alias("tick"))

    # Both look along the one order by time, so a vehicle's samples are sorted once.
    before = F.expr("lag(sample) IGNORE NULLS OVER (PARTITION BY name ORDER BY t)")
    after = F.expr("lead(sample) IGNORE NULLS OVER (PARTITION BY name ORDER BY t)")
    around = merged.select("*", before.alias("a"), after.alias("b")).where("tick")
    left = network.select(F.col("link").alias("left_link"), F.col("to_node").alias("node"), "length")
    entered = network.select(F.col("link").alias("entered_link"), F.col("from_node").alias("entered_node"))
    placed = around.join(left, F.col("a.link") == F.col("left_link"), "left").join(entered, F.col("b.link") == F.col("entered_link"), "left")

    part = (F.col("t") - F.col("a.t")) / (F.col("b.t") - F.col("a.t"))
    v = _between(F.col("a.v"), F.col("b.v"), part)
    stayed = F.struct(F.col("a.link").alias("link"), _between(F.col("a.x"), F.col("b.x"), part).alias("x"), v.alias("v"))
    driven = _between(F.col("a.x"), F.col("length") + F.col("b.x"), part)
    on_first = driven < F.col("length")
    crossed = F.struct(
        F.when(on_first, F.col("a.link")).otherwise(F.col("b.link")).alias("link"), F.when(on_first, driven).otherwise(driven - F.col("length")).alias("x"), v.alias("v")
    )
    seen = F.struct(*[F.col(f"sample.{name}").alias(name) for name in SAMPLE])
    found = (
        F.when(F.col("sample").isNotNull(), seen)
        .when(F.col("a.link") == F.col("b.link"), stayed)
        .when(F.col("node") == F.col("entered_node"), crossed)
    )
    return placed.select("name", "t", found.alias("found"), F.col("sample").isNotNull().alias("observed")).select("name", "t", "found.*", "observed")
