"""Summaries of a table by time, from which any period can be answered.

Time is cut into blocks, blocks are paired into blocks twice as long, and so on.
For each block and link one row says what the questions need to know. A period
then is a few blocks of growing and shrinking length, however long it is, and
what sticks out at its two ends is read from the table itself. Rows at the very
start of a block have a summary of their own (with a width of 0), since a period
includes its end: one that starts and ends with blocks needs no other rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.codec import nan_to_null
from linkpulse.functions.timefmt import Period
from linkpulse.operators.extremes import at_extreme
from linkpulse.operators.period import FEWEST_VEHICLES, HIGHEST_SPEED, LONGEST_ROUTES

MICROS = 1_000_000
PERIOD_KEY = ["period_start", "period_end"]
SHARES = {"p15": 0.15, "p50": 0.5, "p85": 0.85}
#: Size of the quantile sketches; with it, ranks are off by well below 1 %.
SKETCH_SIZE = 1000


@dataclass(frozen=True)
class TimeSummaries:
    """Summaries of ``rows(time, link, ...)``: ``made`` from rows, ``merged`` from other summaries, under the same names."""

    rows: DataFrame
    made: dict[str, Column]
    merged: dict[str, Column]
    seconds: int = 300
    levels: int = 12

    def build(self) -> DataFrame:
        """``width, start, link`` and the summary, for every block with rows; times in seconds since 1970."""
        start = F.floor(F.unix_seconds("time") / self.seconds) * self.seconds
        on_start = F.unix_micros("time") == start * MICROS
        # The table is read once: rows at the start of a block are summarised apart, then added to their block.
        parts = self._summary(self.rows.where("time IS NOT NULL"), self.made, start.alias("start"), on_start.alias("on_start"))
        width = F.explode(F.when(F.col("on_start"), F.lit([0, *self._widths()])).otherwise(F.lit(self._widths())))
        spread = parts.withColumn("width", width).withColumn("start", F.col("start") - F.when(F.col("width") > 0, F.col("start") % F.col("width")).otherwise(0))
        return self._summary(spread, self.merged, F.col("width"), F.col("start"))

    def over(self, summaries: DataFrame, periods: Sequence[Period]) -> DataFrame:
        """``period_start, period_end, link`` and the summary of each period, from stored ``summaries`` and the rows at its ends."""
        spark = summaries.sparkSession
        covers = {period: self.cover(period) for period in periods}
        blocks = [(p.start, p.end, width, start) for p, (found, _) in covers.items() for width, start in found]
        blocks = spark.createDataFrame(blocks, "period_start timestamp, period_end timestamp, width long, start long")
        parts = [summaries.join(F.broadcast(blocks), ["width", "start"]).select(*PERIOD_KEY, "link", *self.made)]
        for period, (_, ends) in covers.items():
            if ends:
                inside = reduce(Column.__or__, [F.col("time").between(F.timestamp_micros(F.lit(a)), F.timestamp_micros(F.lit(b))) for a, b in ends])
                parts.append(self._summary(self.rows.where(inside), self.made, *self._key(period)))
        return self._summary(reduce(DataFrame.union, parts), self.merged, *map(F.col, PERIOD_KEY))

    def cover(self, period: Period) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
        """The blocks ``(width, start)`` that make up a period, and the stretches left over, in microseconds, ends included."""
        first, last = (round(time.timestamp() * MICROS) for time in (period.start, period.end))
        if first > last:
            return [], []
        at = -(-first // (self.seconds * MICROS)) * self.seconds
        if at * MICROS > last:
            return [], [(first, last)]
        blocks, ends = [], [(first, at * MICROS - 1)] if first < at * MICROS else []
        while (at + self.seconds) * MICROS <= last:
            width = max(w for w in self._widths() if at % w == 0 and (at + w) * MICROS <= last)
            blocks.append((width, at))
            at += width
        if at * MICROS == last:
            return [*blocks, (0, at)], ends
        return blocks, [*ends, (at * MICROS, last)]

    def _widths(self) -> list[int]:
        return [self.seconds << level for level in range(self.levels)]

    def _key(self, period: Period) -> list[Column]:
        return [F.lit(time).alias(name) for name, time in zip(PERIOD_KEY, (period.start, period.end))]

    @staticmethod
    def _summary(rows: DataFrame, how: dict[str, Column], *key: Column) -> DataFrame:
        return rows.groupBy(*key, "link").agg(*[value.alias(name) for name, value in how.items()])


def extremes_by_time(cells: DataFrame, positions: DataFrame, seconds: int = 300) -> TimeSummaries:
    """What the three period questions need: least count, best mean speed, smallest and largest position."""
    counted = cells.select("time", "link", "vcount", nan_to_null(F.col("vspeed")).alias("vspeed"), F.lit(None).cast("double").alias("position"))
    seen = positions.select("time", "link", F.lit(None).cast("long"), F.lit(None).cast("double"), nan_to_null(F.col("position").cast("double")))
    made = {"vcount": F.min("vcount"), "vspeed": F.max("vspeed"), "low": F.min("position"), "high": F.max("position")}
    merged = {"vcount": F.min("vcount"), "vspeed": F.max("vspeed"), "low": F.min("low"), "high": F.max("high")}
    return TimeSummaries(counted.union(seen), made, merged, seconds)


def period_answers(extremes: DataFrame) -> DataFrame:
    """``period_start, period_end, question, link, value``: all three questions, from the extremes per period and link."""
    distance = extremes.withColumn("distance", F.col("high") - F.col("low"))
    asked = [(FEWEST_VEHICLES, "vcount", "min"), (HIGHEST_SPEED, "vspeed", "max"), (LONGEST_ROUTES, "distance", "max")]
    answers = [
        at_extreme(distance.select(*PERIOD_KEY, "link", metric), metric, kind, group_cols=PERIOD_KEY, per_entity=True).select(
            *PERIOD_KEY, F.lit(question).alias("question"), "link", F.col(metric).cast("double").alias("value")
        )
        for question, metric, kind in asked
    ]
    return reduce(DataFrame.union, answers)


def every_period(start: datetime, end: datetime, seconds: int) -> list[Period]:
    """Every period from one mark to a later one, with a mark every ``seconds``."""
    first, last = int(start.timestamp()), int(end.timestamp())
    marks = [datetime.fromtimestamp(at, tz=start.tzinfo) for at in range(first, last + 1, seconds)]
    return [Period(a, b) for i, a in enumerate(marks) for b in marks[i + 1 :]]


def speeds_by_time(positions: DataFrame, seconds: int = 300) -> TimeSummaries:
    """The number of usable speeds and a quantile sketch of them."""
    speed = nan_to_null(F.col("speed")).cast("double")
    usable = positions.select("time", "link", speed.alias("speed")).where("speed IS NOT NULL")
    made = {"speeds": F.count("speed"), "sketch": F.kll_sketch_agg_double("speed", SKETCH_SIZE)}
    merged = {"speeds": F.sum("speeds"), "sketch": F.kll_merge_agg_double("sketch", SKETCH_SIZE)}
    return TimeSummaries(usable, made, merged, seconds)


def speed_percentiles(sketches: DataFrame) -> DataFrame:
    """``link, speeds, p15, p50, p85`` from the sketches per link."""
    return sketches.select("link", "speeds", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in SHARES.items()])
