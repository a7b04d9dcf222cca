"""Link statistics that stay current without streaming state.

Each micro-batch is reduced to counts and sums, which are stored and can be added
up. ``LiveStats`` keeps one row per tick and link this way, for display after each
micro-batch. ``StatsRollups`` keeps minutes, quarter hours and hours, and counts a
message that was sent again only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse.functions.codec import decode_events
from linkpulse.schemas import LINK_STATS, LINK_SUMS
from linkpulse.streaming.periods import PERIOD, PeriodTable

HOUR = 3600
_SUMS = ("vcount", "speed_sum", "speeds")


def _sums() -> list[Column]:
    made = F.count("name"), F.sum(F.col("speed").cast("double")), F.count("speed")
    return [column.alias(name) for name, column in zip(_SUMS, made)]


def _added() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUMS]


def _mean_speed() -> Column:
    return F.try_divide("speed_sum", "speeds").alias("vspeed")


@dataclass(frozen=True)
class LiveStats:
    """Vehicle count and mean speed per tick and link over everything received so far."""

    root: str

    @property
    def table(self) -> PeriodTable:
        return PeriodTable(self.root, HOUR, lambda events: events.groupBy("time", "link").agg(*_sums()), self._cells)

    def follow(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start counting a stream of topic messages; those without a usable time are left out."""
        return self.table.follow(decode_events(messages), trigger)

    def current(self, spark: SparkSession) -> DataFrame:
        """``time, link, vcount, vspeed``: as many rows to read as there are cells, however many micro-batches made them."""
        return self.table.current(spark, LINK_STATS)

    @staticmethod
    def _cells(sums: DataFrame) -> DataFrame:
        return sums.groupBy(PERIOD, "time", "link").agg(*_added()).select(PERIOD, "time", "link", "vcount", _mean_speed())


@dataclass(frozen=True)
class StatsRollups:
    """Link statistics per minute and longer, without messages resent within ``resend_seconds``.

    A message is a resend when one with the same text arrived before it, on any
    partition, no longer ago than that. All copies tell the same event time,
    so they are stored in the same period and compared there, in the order of
    their arrival at the broker, whatever order they are read in.
    """

    root: str
    resend_seconds: int = 600
    levels: Sequence[int] = (60, 900, 3600)

    @property
    def table(self) -> PeriodTable:
        return PeriodTable(self.root, 300, self._copies, self._minutes)

    def follow(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start counting a stream of topic messages; those without a usable time are left out."""
        return self.table.follow(decode_events(messages, keep=("msg_time", "value")), trigger)

    def current(self, spark: SparkSession) -> DataFrame:
        """``level, window_start, link, vcount, vspeed`` for windows of each level, in seconds, that hold events."""
        minutes = self.table.current(spark, LINK_SUMS).withColumn("level", F.explode(F.lit(list(self.levels))))
        seconds = F.unix_seconds("time")
        start = F.timestamp_seconds(seconds - seconds % F.col("level")).alias("window_start")
        return minutes.groupBy("level", start, "link").agg(*_added()).select("level", "window_start", "link", "vcount", _mean_speed())

    @staticmethod
    def _copies(events: DataFrame) -> DataFrame:
        """Every arrival of every message, named by two hashes of its text."""
        text = [F.xxhash64("value").alias("text_a"), F.xxhash64(F.lit(1), "value").alias("text_b")]
        return events.select("time", "link", "name", "speed", "msg_time", *text).distinct()

    def _minutes(self, copies: DataFrame) -> DataFrame:
        arrivals = Window.partitionBy(PERIOD, "text_a", "text_b").orderBy("msg_time")
        since = F.unix_micros("msg_time") - F.unix_micros(F.lag("msg_time").over(arrivals))
        # Copies stored by different micro-batches can have the same arrival time: 0 apart, one counts.
        events = copies.withColumn("since", since).where(F.col("since").isNull() | (F.col("since") > self.resend_seconds * 1_000_000))
        return events.groupBy(PERIOD, F.date_trunc("minute", "time").alias("time"), "link").agg(*_sums())
