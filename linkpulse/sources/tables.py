"""Reading the stored tables by name.

Each table is Parquet, at ``<data_dir>/<name>.parquet`` (a file or a folder of
files). A table that a job replaced is read from its newest finished snapshot.
Reads pin the declared schema, so no schema inference or merging runs
over thousands of files, and Catalyst prunes unused columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkpulse import schemas
from linkpulse.sources.snapshots import latest_snapshot

ROAD_LINKS = "road_links"
VEHICLE_LOG = "vehicle_log"
POSITION_TOPIC = "position_topic"
RAW_POSITIONS = "raw_positions"
LINK_STATS_STORE = "link_stats_store"

SCHEMAS = {
    ROAD_LINKS: schemas.ROAD_LINK,
    VEHICLE_LOG: schemas.LOG,
    POSITION_TOPIC: schemas.TOPIC_MESSAGE,
    RAW_POSITIONS: schemas.RAW_POSITION,
    LINK_STATS_STORE: schemas.STORED_LINK_STATS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    path = table_path(data_dir, name)
    return reader.parquet(latest_snapshot(spark, path) or path)


def vehicle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VEHICLE_LOG)


def position_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POSITION_TOPIC)


def raw_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_POSITIONS)


def link_stats_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINK_STATS_STORE)


def road_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ROAD_LINKS)

