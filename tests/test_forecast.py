"""The speed forecast: better than the mean, and blind to what comes after the cut-off."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from linkpulse.plans import defaults as D
from linkpulse.plans import store_jobs
from linkpulse.schemas import RAW_POSITION
from linkpulse.sources import tables
from tests.conftest import data_root


def forecast(spark, data_dir, **options):
    return {(r.window_start, r.link): r for r in store_jobs.link_speed_forecast(spark, data_dir, **options).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_beats_the_mean_speed(spark, folder, scratch):
    data_dir = f"{data_root()}/{folder}"
    found = forecast(spark, data_dir, model_folder=f"{scratch}/model")
    network = tables.road_links(spark, data_dir)
    assert len(found) == 3 * network.count()
    assert all(r.predicted_vspeed >= 0 for r in found.values())
    known = tables.raw_positions(spark, data_dir).join(network.select("link"), "link").where("speed IS NOT NULL AND NOT isnan(speed)")
    mean = known.where(F.col("time") < F.lit(D.FORECAST_CUT_OFF)).agg(F.avg("speed")).first()[0]
    real = [r for r in found.values() if r.vspeed is not None]
    error = sum(abs(r.vspeed - r.predicted_vspeed) for r in real) / len(real)
    assert error < sum(abs(r.vspeed - mean) for r in real) / len(real)


def test_later_rows_change_no_forecast(spark, scratch):
    data_dir = f"{data_root()}/sf0.01"
    positions = tables.raw_positions(spark, data_dir)
    late = F.col("time") >= F.lit(D.FORECAST_CUT_OFF)
    positions.withColumn("speed", F.when(late, F.lit(1.0)).otherwise(F.col("speed")).cast("float")).write.parquet(f"{scratch}/raw_positions.parquet")
    tables.road_links(spark, data_dir).write.parquet(f"{scratch}/road_links.parquet")
    before, after = forecast(spark, data_dir), forecast(spark, scratch)
    assert {k: r.predicted_vspeed for k, r in after.items()} == pytest.approx({k: r.predicted_vspeed for k, r in before.items()})
    assert {r.vspeed for r in after.values()} == {None, 1.0}


def test_without_positions(spark, scratch):
    spark.createDataFrame([], RAW_POSITION).write.parquet(f"{scratch}/raw_positions.parquet")
    network = tables.road_links(spark, f"{data_root()}/sf0.01")
    network.write.parquet(f"{scratch}/road_links.parquet")
    found = forecast(spark, scratch)
    limits = {r.link: r.free_flow_speed for r in network.collect()}
    assert all(r.vspeed is None and r.predicted_vspeed == limits[link] for (_, link), r in found.items())
    assert {start.astimezone(timezone.utc).replace(tzinfo=None) for start, _ in found} == {datetime(2026, 3, 2, 7, m) for m in (45, 50, 55)}
