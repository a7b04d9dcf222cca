"""Congestion alerts: per link, the stretches of time in which traffic is slow, kept current from the position topic.

Episodes are found hour by hour from mean speeds per link and tick. A late event
that changes a tick's mean makes its hour be worked out anew, which lengthens,
splits or joins episodes. Those that go on over the hour are put together when read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse.functions.codec import decode_events
from linkpulse.operators.congestion import congested_cells, joined_episodes
from linkpulse.schemas import EPISODE
from linkpulse.streaming.periods import PERIOD, PeriodTable

HOUR = 3600


@dataclass(frozen=True)
class CongestionAlerts:
    """Episodes in which ticks with a mean speed below ``share`` of the link's free-flow speed follow each other within ``gap_seconds``."""

    root: str
    network: DataFrame
    share: float = 0.5
    gap_seconds: float = 5

    @property
    def table(self) -> PeriodTable:
        return PeriodTable(self.root, HOUR, _speed_sums, self._episodes)

    def follow(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start watching a stream of topic messages; those without a usable time, link or speed are ignored."""
        events = decode_events(messages).where(F.col("speed").isNotNull())
        return self.table.follow(events.join(self.network.select("link"), "link", "left_semi"), trigger)

    def current(self, spark: SparkSession) -> DataFrame:
        """``link, start_time, end_time, cells, min_vspeed`` of every episode so far."""
        return joined_episodes(self.table.current(spark, EPISODE), self.gap_seconds).select(*EPISODE.fieldNames())

    def _episodes(self, sums: DataFrame) -> DataFrame:
        mean = (F.sum("speed_sum") / F.sum("speeds")).alias("vspeed")
        cells = sums.groupBy(PERIOD, "time", "link").agg(mean)
        return joined_episodes(congested_cells(cells, self.network, self.share), self.gap_seconds, by=(PERIOD, "link"))


def _speed_sums(events: DataFrame) -> DataFrame:
    return events.groupBy("time", "link").agg(F.sum(F.col("speed").cast("double")).alias("speed_sum"), F.count("speed").alias("speeds"))
