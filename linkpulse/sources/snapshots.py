"""Tables that are replaced as a whole, as a series of snapshots.

Replacing a table writes a complete new snapshot folder next to the old ones;
readers take the newest snapshot whose write committed (it has ``_SUCCESS``).
Readers therefore never see a half-written table, a failed write leaves the
previous snapshot current, and nothing the caller pointed at is deleted. Old
snapshots stay for rollback until an operator prunes them.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkpulse.session import PARQUET_TIMESTAMPS, new_run_id, run_folder, session_conf

SNAPSHOT_PREFIX = "snapshot-"
# Folders that `stage` made for the result being worked out by `stage_result`.
_PASSING: ContextVar[list[str] | None] = ContextVar("_PASSING", default=None)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def list_folders(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``root`` starting with ``prefix``, sorted."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    ]
    return sorted(names)


def date_files(spark: SparkSession, folders: list[str]) -> None:
    """Date the files of each folder a millisecond after those of the one before, so stream readers take them in this order."""
    now = int(time.time() * 1000)

    def date(number: int) -> None:
        path, fs = _fs(spark, folders[number])
        for file in fs.listStatus(path):
            fs.setTimes(file.getPath(), now + number, -1)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(date, range(len(folders))))


def publish_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a finished folder to ``target``, whose parent exists, in one rename."""
    source_path, fs = _fs(spark, source)
    target_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"cannot publish {source} as {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    hpath, fs = _fs(spark, path)
    fs.mkdirs(hpath)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed snapshot under ``root``, or None."""
    root = root.rstrip("/")
    for name in reversed(list_folders(spark, root, SNAPSHOT_PREFIX)):
        if committed(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def write_snapshot(
    df: DataFrame,
    root: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new snapshot of the table at ``root``; return its folder.

    ``cluster_by`` sorts each output file by those columns (no extra shuffle),
    so Parquet row groups cover narrow ranges and filters on them skip most
    row groups.
    """
    folder = f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{new_run_id()}"
    if cluster_by:
        df = df.sortWithinPartitions(*cluster_by)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_conf(df.sparkSession, PARQUET_TIMESTAMPS):
        writer.save(folder)
    return folder


def read_latest(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The current contents of a snapshot table."""
    folder = latest_snapshot(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)


def stage(df: DataFrame, job: str) -> DataFrame:
    """An intermediate result, written to a fresh folder of the shared workspace and read back.

    What reads it more than once, or builds on it step by step, neither repeats
    the work before it nor loses it with an executor.
    """
    folder = run_folder(df.sparkSession, job)
    with session_conf(df.sparkSession, PARQUET_TIMESTAMPS):
        df.write.parquet(folder)
    passing = _PASSING.get()
    if passing is not None:
        passing.append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stage_result(work_out: Callable[[], DataFrame], job: str) -> DataFrame:
    """What ``work_out`` returns, staged; the intermediate results staged on the way to it are removed.

    For results much smaller than what they are worked out from, which would
    otherwise fill the shared workspace while later steps run.
    """
    passing: list[str] = []
    outer = _PASSING.set(passing)
    try:
        result = work_out()
    finally:
        _PASSING.reset(outer)
    result = stage(result, job)
    for folder in passing:
        path, fs = _fs(result.sparkSession, folder)
        fs.delete(path, True)
    return result
