"""Trajectory logs as CSV with a header.

Columns are bound by header name, never by position: a log may carry extra
columns in any order, and the known ones are selected by name and cast. Text is
kept byte for byte (no whitespace trimming), quotes are escaped by doubling as
most CSV tools expect, an empty unquoted field reads as null and a quoted one as
empty text. A large file is read by many tasks, unless its text may hold line
breaks: such a file cannot be split, so written files are limited in rows. Files of one folder whose headers
differ in order raise an error instead of mixing up columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkpulse import schemas
from linkpulse.sources.snapshots import read_latest, write_snapshot

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
MAX_ROWS_PER_FILE = 1_000_000
# Stands for quoted empty text while reading, which Spark would otherwise turn into null.
_EMPTY = "\u0001"
READ_OPTIONS = {**CSV_OPTIONS, "inferSchema": "false", "multiLine": "true", "enforceSchema": "false", "emptyValue": _EMPTY}


def bind_by_header(raw: DataFrame, schema: StructType = schemas.LOG) -> DataFrame:
    """Select the schema's columns by header name and cast them; absent ones are null.

    Values that do not convert become null instead of failing the job.
    """
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            text = F.col(f"`{field.name}`")
            cols.append(F.when(text == _EMPTY, "").otherwise(text).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_log_csv(spark: SparkSession, path: str, schema: StructType = schemas.LOG, line_breaks: bool = False) -> DataFrame:
    """Read a trajectory log CSV (file, folder or glob) by header name; ``line_breaks`` allows them within quoted text."""
    raw = spark.read.options(**{**READ_OPTIONS, "multiLine": str(line_breaks).lower()}).csv(path)
    return bind_by_header(raw, schema)


def write_log_csv(log: DataFrame, root: str) -> str:
    """Write the log as CSV with a header and no index column, as a new snapshot.

    The snapshot replaces earlier output for every reader of ``root``; returns
    the folder written.
    """
    return write_snapshot(log, root, fmt="csv", options={**CSV_OPTIONS, "maxRecordsPerFile": str(MAX_ROWS_PER_FILE)})


def read_log_csv_latest(spark: SparkSession, root: str, schema: StructType = schemas.LOG) -> DataFrame:
    """Read back the newest log written under ``root``."""
    raw = read_latest(spark, root, fmt="csv", options=READ_OPTIONS)
    return bind_by_header(raw, schema)
