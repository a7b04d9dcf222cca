"""Streaming ingest: the topic into a raw positions table and a link statistics table.

Two streaming queries, chained, each with its own checkpoint holding its
source positions (and, for statistics, its aggregation state), so a restart
resumes each exactly where it stopped:

* raw positions: every message, decoded with parsed time, appended through
  Spark's file sink, which commits each micro-batch atomically in its metadata
  log. A restart neither loses nor repeats a message; duplicates that are
  really on the topic stay. The table is split into folders by event date.
  This is the only place the JSON payloads are parsed.
* link statistics: a second stream reads the raw table's committed
  micro-batches (columnar rows, no JSON) and keeps the count / mean aggregate
  over everything seen in the state store, with no watermark by default, so
  any late event revises its cell. In update mode each micro-batch emits only
  the cells that changed; they are appended with their batch id to a change
  table, and the current statistics are, per ``(time, link)``, the row of the
  latest batch. A retried batch rewrites identical rows, so the upsert is
  idempotent without deleting anything. ``compact_changes`` folds the change
  table into one row per cell; readers then combine the newest compaction with
  only the batch folders after it, so reads stay bounded while the ingest runs.

``start_stats_ingest`` runs the same aggregate straight off the topic; the live
display, the watermarked variant and the change feed use it.
"""

from __future__ import annotations

import signal
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linkpulse.functions.codec import decode_events
from linkpulse.functions.timefmt import utc_date
from linkpulse.operators.stats import CELL_KEY, latest_per_key, link_stats
from linkpulse.schemas import EVENT_FIELDS, LINK_STATS, POSITION
from linkpulse.session import PARQUET_TIMESTAMPS, new_run_id, session_conf
from linkpulse.sources.snapshots import committed, list_folders, path_exists

BATCH_ID = "batch_id"
BATCH_BUCKET = "batch_bucket"
# Micro-batches per folder of the change table; compaction and reads prune
# whole folders of older batches.
BATCHES_PER_BUCKET = 1000
EVENT_DATE = "event_date"
CHANGE_SCHEMA = T.StructType(LINK_STATS.fields + [T.StructField(BATCH_ID, T.LongType())])
CHANGE_FILE_SCHEMA = T.StructType(CHANGE_SCHEMA.fields + [T.StructField(BATCH_BUCKET, T.LongType())])
COMPACTION_PREFIX = "through-"
RAW_TABLE_SCHEMA = T.StructType(POSITION.fields + [T.StructField(EVENT_DATE, T.DateType())])
AVAILABLE_NOW = {"availableNow": True}
Display = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class IngestLayout:
    """Where one ingest keeps its tables and checkpoints (all under one root)."""

    root: str

    @property
    def raw_table(self) -> str:
        return f"{self.root}/raw_positions"

    @property
    def stats_changes(self) -> str:
        return f"{self.root}/link_stats_changes"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/_checkpoints/{query}"


def start_raw_ingest(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    by_event_date: bool = True,
) -> StreamingQuery:
    """Append every decoded message to the raw positions table, exactly once.

    With ``by_event_date`` the table gets an ``event_date`` column (UTC date of
    the event time, null when there is none) and one folder per date.
    """
    rows = decode_events(messages)
    if by_event_date:
        rows = rows.withColumn(EVENT_DATE, utc_date(F.col("time")))
    stream = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if by_event_date:
        stream = stream.partitionBy(EVENT_DATE)
    with session_conf(messages.sparkSession, PARQUET_TIMESTAMPS):
        return stream.trigger(**(trigger or AVAILABLE_NOW)).start(table)


def _append_changes(table: str, display: Display | None):
    def write_batch(cells: DataFrame, batch_id: int) -> None:
        folder = f"{table}/{BATCH_BUCKET}={batch_id // BATCHES_PER_BUCKET}"
        cells.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.mode("append").parquet(folder)
        if display:
            display(current_stats(cells.sparkSession, table), batch_id)

    return write_batch


def _start_cells(
    events: DataFrame,
    changes: str,
    checkpoint: str,
    trigger: dict | None,
    watermark: str | None,
    display: Display | None,
    state_partitions: int | None,
) -> StreamingQuery:
    events = events.where(F.col("time").isNotNull())
    if watermark:
        events = events.withWatermark("time", watermark)
    writer = (
        link_stats(events)
        .writeStream.outputMode("update")
        .foreachBatch(_append_changes(changes, display))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    settings = dict(PARQUET_TIMESTAMPS)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with session_conf(events.sparkSession, settings):
        return writer.start()


def start_stats_ingest(
    messages: DataFrame,
    changes: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: str | None = None,
    display: Display | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep link statistics current straight from the message stream.

    ``watermark`` (such as ``"10 minutes"``) bounds the state: cells older than
    the watermark are dropped from state and later events for them are
    ignored. Without it every late event still revises its cell. ``display`` is
    called after each micro-batch with the statistics over everything received
    so far and the batch id.

    ``state_partitions`` sets how many state-store partitions the aggregate
    uses (default: the session's shuffle partitions). It only matters at the
    first start: the checkpoint fixes it for every restart.
    """
    return _start_cells(
        decode_events(messages), changes, checkpoint, trigger, watermark, display, state_partitions
    )


def stream_raw_table(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw positions table as a stream of its committed micro-batches.

    The folder is created if it does not exist yet, so a reader can start
    before the first batch lands; it then follows the writer's commit log.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    reader = spark.readStream.schema(RAW_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table)


def start_stats_from_raw(
    spark: SparkSession,
    raw: str,
    changes: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep link statistics current from the raw positions table as it grows."""
    return _start_cells(stream_raw_table(spark, raw), changes, checkpoint, trigger, None, None, state_partitions)


def start_ingest(
    messages: DataFrame,
    layout: IngestLayout,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start both ingest queries: raw positions from the topic, statistics from the raw table.

    Meant for continuous triggers. To ingest what is available and stop, use
    ``ingest_available``, which runs the two in order.
    """
    spark = messages.sparkSession
    raw = start_raw_ingest(messages, layout.raw_table, layout.checkpoint("raw"), trigger)
    stats = start_stats_from_raw(
        spark, layout.raw_table, layout.stats_changes, layout.checkpoint("stats"), trigger, state_partitions
    )
    return [raw, stats]


def ingest_available(messages: DataFrame, layout: IngestLayout, state_partitions: int | None = None) -> None:
    """Ingest every message available now, then stop: raw positions first, statistics from them."""
    spark = messages.sparkSession
    await_all([start_raw_ingest(messages, layout.raw_table, layout.checkpoint("raw"), AVAILABLE_NOW)])
    stats = start_stats_from_raw(
        spark, layout.raw_table, layout.stats_changes, layout.checkpoint("stats"), AVAILABLE_NOW, state_partitions
    )
    await_all([stats])


def changes_after(spark: SparkSession, changes: str, after: int | None = None) -> DataFrame:
    """Rows of the change table from micro-batches after ``after`` (all when None).

    Older batch folders are pruned by the folder name before any file is read.
    """
    if not path_exists(spark, changes):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    rows = spark.read.schema(CHANGE_FILE_SCHEMA).parquet(changes)
    if after is not None:
        rows = rows.where((F.col(BATCH_BUCKET) >= after // BATCHES_PER_BUCKET) & (F.col(BATCH_ID) > after))
    return rows.select(*CHANGE_SCHEMA.fieldNames())


def stats_changes(spark: SparkSession, changes: str) -> DataFrame:
    """The change feed: every cell emitted by every micro-batch, with its batch id.

    A micro-batch that was retried after a failure wrote the same rows again;
    they are collapsed here.
    """
    return changes_after(spark, changes).distinct()


def latest_compaction(spark: SparkSession, compacted: str) -> tuple[str | None, int | None]:
    """The newest committed compaction under ``compacted`` and the last batch it covers."""
    for name in reversed(list_folders(spark, compacted, COMPACTION_PREFIX)):
        folder = f"{compacted.rstrip('/')}/{name}"
        if committed(spark, folder):
            return folder, int(name[len(COMPACTION_PREFIX) :].split("-", 1)[0])
    return None, None


def _resolved(spark: SparkSession, changes: str, compacted: str | None) -> tuple[DataFrame, int | None]:
    base, through = latest_compaction(spark, compacted) if compacted else (None, None)
    rows = changes_after(spark, changes, through)
    if base is not None:
        rows = spark.read.schema(CHANGE_SCHEMA).parquet(base).unionByName(rows)
    return rows, through


def compact_changes(spark: SparkSession, changes: str, compacted: str) -> str | None:
    """Fold the change table into one row per cell, as a new compaction snapshot.

    The snapshot holds, per ``(time, link)``, the latest cell and its batch id,
    through the newest batch present when the job started; readers combine it
    with the batches after that. The ingest may keep running meanwhile. Returns
    the folder written, or None when there was nothing new.
    """
    rows, through = _resolved(spark, changes, compacted)
    newest = changes_after(spark, changes, through).agg(F.max(BATCH_ID)).first()[0]
    if newest is None:
        return None
    latest = latest_per_key(rows.where(F.col(BATCH_ID) <= newest), CELL_KEY, BATCH_ID, ["vcount", "vspeed", BATCH_ID])
    folder = f"{compacted.rstrip('/')}/{COMPACTION_PREFIX}{newest:012d}-{new_run_id()}"
    latest.select(*CHANGE_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(folder)
    return folder


def current_stats(spark: SparkSession, changes: str, compacted: str | None = None) -> DataFrame:
    """The statistics table: per ``(time, link)``, the cell from the latest micro-batch.

    With ``compacted``, the newest compaction is read together with only the
    batches after it.
    """
    rows, _ = _resolved(spark, changes, compacted)
    return latest_per_key(rows, CELL_KEY, BATCH_ID, ["vcount", "vspeed"])


def raw_table(spark: SparkSession, table: str, with_date: bool = True) -> DataFrame:
    """The raw positions written by ``start_raw_ingest``; only committed micro-batches are visible.

    Before the first micro-batch lands the table is empty.
    """
    columns = [*EVENT_FIELDS, EVENT_DATE] if with_date else EVENT_FIELDS
    if not path_exists(spark, table):
        return spark.createDataFrame([], RAW_TABLE_SCHEMA).select(*columns)
    return spark.read.schema(RAW_TABLE_SCHEMA).parquet(table).select(*columns)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to drain their input."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stop_between_batches(query: StreamingQuery, patience_seconds: float = 60.0) -> None:
    """Stop a query once its running micro-batch has ended, or after ``patience_seconds`` all the same.

    A micro-batch that is cut off is repeated after a restart, so nothing is lost
    either way, but it ends in an error and its work was for nothing.
    """
    until = time.monotonic() + patience_seconds
    while query.isActive and query.status["isTriggerActive"] and time.monotonic() < until:
        time.sleep(0.02)
    query.stop()


def run_until_interrupted(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Run until interrupted (SIGINT or SIGTERM) or until a query stops, then stop every query between micro-batches.

    Queries are stopped in the given order: one that reads what another writes
    comes after it, and so finds an end.

    The signal only sets a flag; the queries are stopped from this loop, never
    from inside a call into the JVM. A query that failed has its error raised
    after all queries are stopped.
    """
    requested = threading.Event()
    handlers = {}
    if threading.current_thread() is threading.main_thread():
        for sig in (signal.SIGINT, signal.SIGTERM):
            handlers[sig] = signal.signal(sig, lambda signum, frame: requested.set())
    try:
        while not requested.is_set() and all(q.isActive for q in queries):
            requested.wait(poll_seconds)
    finally:
        for q in queries:
            stop_between_batches(q)
        for sig, handler in handlers.items():
            signal.signal(sig, handler)
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
