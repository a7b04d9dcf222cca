"""Session set-up and the shared working folder.

Jobs that write (snapshots, checkpoints, staged replays) put their files under
the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``. On
a cluster the library never invents a machine-local folder: when the setting is
absent it raises, and the caller decides where work files belong.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def build_session(
    app: str = "linkpulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time;
    timestamps are written as INT64 microseconds so Parquet min/max statistics
    let period filters skip row groups; streaming state lives in RocksDB (off
    the JVM heap, with changelog checkpoints), since link statistics keep a
    cell per (time, link) for as long as the ingest runs; the UI stays off.
    A checkpoint keeps the state store it was started with.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster session must name it. A local-mode session runs on one machine,
    so when the setting is absent a fresh folder on that machine is created
    and registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkpulse-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_run_id() -> str:
    """A sortable id that is unique per run: UTC time then random bits."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared workspace."""
    return f"{workspace(spark)}/linkpulse/{job}/{run_id or new_run_id()}"


# Parquet timestamps as INT64 microseconds carry min/max statistics, so time
# filters skip row groups; the INT96 default carries none.
PARQUET_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


#: Rows that one task sorts, where a job sets its number of tasks by its input.
ROWS_PER_TASK = 200_000


def tasks_for(spark: SparkSession, rows: int) -> dict[str, str]:
    """SQL settings that shuffle ``rows`` into so many tasks that the share of each does not grow with the input."""
    tasks = max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the writes or query starts inside the block, then restore them."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
