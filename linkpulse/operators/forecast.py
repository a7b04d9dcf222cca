"""Forecasting the mean speed on every network link for the windows after a cut-off.

A linear model corrects the speed that a link has lately shown. It learns from the
windows before the cut-off: each is forecast from what came before it, at the
distance in time that later forecasts have.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.codec import nan_to_null
from linkpulse.functions.timefmt import window_start

FEATURES = ["free_flow_speed", "recent_speed", "earlier_speed", "steps_ahead"]


def window_speeds(positions: DataFrame, network: DataFrame, origin: datetime, seconds: int) -> DataFrame:
    """``window_start, link, total, speeds``: sum and number of the usable speeds on network links."""
    speed = nan_to_null(F.col("speed")).cast("double")
    usable = positions.select("time", "link", speed.alias("speed")).where("time IS NOT NULL AND speed IS NOT NULL")
    per_window = usable.groupBy(window_start(F.col("time"), origin, seconds).alias("window_start"), "link")
    return per_window.agg(F.sum("speed").alias("total"), F.count("*").alias("speeds")).join(network.select("link"), "link", "left_semi")


def _known_before(speeds: DataFrame, network: DataFrame, cut_off: datetime, recent: timedelta) -> DataFrame:
    """Per network link, its mean speed shortly before ``cut_off`` and before that.

    A link without traffic takes the mean ratio of speed to free-flow speed of all
    links that had some, or free flow when none had.
    """
    seen = speeds.where(F.col("window_start") < F.lit(cut_off))
    late = F.col("window_start") >= F.lit(cut_off - recent)
    mean = lambda part: F.try_divide(F.sum(F.when(part, F.col("total"))), F.sum(F.when(part, F.col("speeds"))))
    per_link = seen.groupBy("link").agg(mean(late).alias("late"), mean(~late).alias("early"), mean(F.lit(True)).alias("any"))
    roads = network.select("link", "free_flow_speed").join(per_link, "link", "left")
    usual = roads.agg(F.coalesce(F.avg(F.try_divide("any", "free_flow_speed")), F.lit(1.0))).first()[0]
    fallback = F.coalesce("any", F.col("free_flow_speed") * usual)
    return roads.select("link", "free_flow_speed", F.coalesce("late", fallback).alias("recent_speed"), F.coalesce("early", fallback).alias("earlier_speed"))


def _windows_after(known: DataFrame, cut_off: datetime, seconds: int, count: int) -> DataFrame:
    """One row per network link and each of ``count`` windows after ``cut_off``."""
    ahead = known.withColumn("steps_ahead", F.explode(F.sequence(F.lit(1), F.lit(count))))
    start = F.lit(cut_off) + F.make_dt_interval(secs=(F.col("steps_ahead") - 1) * F.lit(seconds))
    return ahead.withColumn("window_start", start)


def train_speed_model(speeds: DataFrame, network: DataFrame, cut_off: datetime, seconds: int, count: int) -> PipelineModel | None:
    """A model fitted to the windows before ``cut_off``; None when they hold too little to learn from.

    ``speeds`` may go beyond the cut-off; later windows are not used.
    """
    span = timedelta(seconds=seconds * count)
    examples = None
    for back in (1, 2):
        moment = cut_off - back * span
        asked = _windows_after(_known_before(speeds, network, moment, span), moment, seconds, count)
        examples = asked if examples is None else examples.union(asked)
    past = speeds.where(F.col("window_start") < F.lit(cut_off))
    examples = examples.join(past, ["window_start", "link"]).withColumn("speed", F.col("total") / F.col("speeds"))
    examples = examples.withColumn("weight", F.col("speeds").cast("double"))
    if len(examples.take(len(FEATURES) + 1)) <= len(FEATURES):
        return None
    regression = LinearRegression(featuresCol="features", labelCol="speed", weightCol="weight", predictionCol="forecast", regParam=0.1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(examples)


def forecast_speeds(
    speeds: DataFrame, network: DataFrame, cut_off: datetime, seconds: int, count: int, model: PipelineModel | None
) -> DataFrame:
    """``window_start, link, vspeed, predicted_vspeed`` for every network link and each of ``count`` windows from ``cut_off``.

    ``vspeed`` is what ``speeds`` already knows of the window, null if nothing.
    Forecasts are never negative. Without a model they are the link's recent speed.
    """
    known = _known_before(speeds, network, cut_off, timedelta(seconds=seconds * count))
    asked = _windows_after(known, cut_off, seconds, count)
    told = model.transform(asked) if model else asked.withColumn("forecast", F.col("recent_speed"))
    real = speeds.select("window_start", "link", (F.col("total") / F.col("speeds")).alias("vspeed"))
    forecast = F.greatest(F.col("forecast"), F.lit(0.0)).alias("predicted_vspeed")
    return told.join(real, ["window_start", "link"], "left").select("window_start", "link", "vspeed", forecast)
