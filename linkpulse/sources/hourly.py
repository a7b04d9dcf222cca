"""Tables kept in one folder per hour of their ``time``, of which only the changed ones are written again.

A folder is replaced through Spark's dynamic partition overwrite: its new files
are complete before the old ones go, and no other file of the table is touched.
Rows without a time share a folder of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.session import PARQUET_TIMESTAMPS, session_conf
from linkpulse.sources.snapshots import path_exists, stage

HOUR = "hour"
NO_TIME = -1


def with_hour(rows: DataFrame) -> DataFrame:
    """Adds the start of the hour, in seconds since 1970."""
    start = F.unix_seconds("time") - F.pmod(F.unix_seconds("time"), F.lit(3600))
    return rows.withColumn(HOUR, F.coalesce(start, F.lit(NO_TIME)).cast("long"))


def read_hourly(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table with the given columns and ``hour``."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(HOUR, T.LongType())])).parquet(table)


def write_hourly(rows: DataFrame, table: str) -> None:
    """A new table from rows with a ``time``."""
    with session_conf(rows.sparkSession, PARQUET_TIMESTAMPS):
        with_hour(rows).repartition(HOUR, F.xxhash64(*rows.columns) % 8).write.partitionBy(HOUR).parquet(table)


def replace_hours(rows: DataFrame, table: str, hours: list[int]) -> None:
    """Make ``rows``, which have an ``hour``, the whole content of the folders of ``hours``.

    ``rows`` may be read from the table itself.
    """
    rows = stage(rows, "replaced-hours")
    filled = {row[0] for row in rows.select(HOUR).distinct().collect()}
    with session_conf(rows.sparkSession, PARQUET_TIMESTAMPS):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(HOUR).parquet(table)
        for hour in set(hours) - filled:
            folder = f"{table}/{HOUR}={hour}"
            if path_exists(rows.sparkSession, folder):
                rows.drop(HOUR).limit(0).write.mode("overwrite").parquet(folder)
