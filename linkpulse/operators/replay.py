"""From trajectory log to position events and messages.

The replay samples the log on a fixed tick grid (every ``step`` seconds up to,
not including, the ``horizon``), drops vehicles still waiting at their origin,
stamps each kept row with ``start + t`` seconds of event time, and shapes it as
a position event. All of it is one filter and one projection, so it runs in a
single scan with the filter pushed into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.codec import encode_event, nan_to_null
from linkpulse.functions.timefmt import format_wire_time, seconds_after

# The simulator's exact marker for a vehicle not yet on the network.
WAITING_MARKER = "waiting at origin node"
DEFAULT_STEP = 5
DEFAULT_HORIZON = 3600

OFF_GRID = "off_grid"
BEYOND_HORIZON = "beyond_horizon"
WAITING = "waiting"
SENT = "sent"


def on_grid(t: Column, step: float, horizon: float) -> Column:
    """``t = k*step`` for an integer ``k`` and ``0 <= t < horizon``."""
    return (t >= 0) & (t < horizon) & ((t % step) == 0)


def not_waiting(link: Column, markers: Sequence[str] = (WAITING_MARKER,)) -> Column:
    """Exact, case-sensitive comparison; a missing link is not waiting."""
    return link.isNull() | ~link.isin(*markers)


def is_sent(log: DataFrame, step: float, horizon: float, markers: Sequence[str]) -> Column:
    return on_grid(log["t"], step, horizon) & not_waiting(log["link"], markers)


def replay_outcome(
    t: Column,
    link: Column,
    step: float = DEFAULT_STEP,
    horizon: float = DEFAULT_HORIZON,
    markers: Sequence[str] = (WAITING_MARKER,),
) -> Column:
    """What the replay does with a log row, checked in this order:
    off the tick grid, past the horizon, waiting, otherwise sent."""
    return (
        F.when(t.isNull() | (t < 0) | ((t % step) != 0), F.lit(OFF_GRID))
        .when(t >= horizon, F.lit(BEYOND_HORIZON))
        .when(link.isin(*markers), F.lit(WAITING))
        .otherwise(F.lit(SENT))
    )


def drop_counts(
    log: DataFrame,
    step: float = DEFAULT_STEP,
    horizon: float = DEFAULT_HORIZON,
    markers: Sequence[str] = (WAITING_MARKER,),
) -> DataFrame:
    """Log rows per replay outcome; the counts add up to the log's row count."""
    outcome = replay_outcome(F.col("t"), F.col("link"), step, horizon, markers)
    return log.select(outcome.alias("outcome")).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))


def log_events(
    log: DataFrame,
    start: datetime,
    step: float = DEFAULT_STEP,
    horizon: float = DEFAULT_HORIZON,
    markers: Sequence[str] = (WAITING_MARKER,),
) -> DataFrame:
    """The position events the replay would send, with parsed event time.

    Measures are narrowed to 32-bit floats as on the wire (NaN as null);
    ``name`` keeps only values in signed 32-bit range.
    """
    kept = log.where(is_sent(log, step, horizon, markers))
    return kept.select(
        F.col("name").try_cast("int").alias("name"),
        F.col("orig").alias("origin"),
        F.col("dest").alias("destination"),
        seconds_after(start, F.col("t")).alias("time"),
        F.col("link"),
        nan_to_null(F.col("x").cast("float")).alias("position"),
        nan_to_null(F.col("s").cast("float")).alias("spacing"),
        nan_to_null(F.col("v").cast("float")).alias("speed"),
    )


def replay_messages(
    log: DataFrame,
    start: datetime,
    step: float = DEFAULT_STEP,
    horizon: float = DEFAULT_HORIZON,
    markers: Sequence[str] = (WAITING_MARKER,),
    keep_tick: bool = False,
) -> DataFrame:
    """One JSON position message per sent log row: ``(event_time, value)``.

    The payload carries the log's own values (the decoder narrows them); the
    event time is written as zero-padded day-first UTC text. With
    ``keep_tick`` the tick index ``k = t / step`` is kept for publishing.
    """
    kept = log.where(is_sent(log, step, horizon, markers))
    event_time = seconds_after(start, F.col("t"))
    value = encode_event(
        F.col("name"),
        F.col("orig"),
        F.col("dest"),
        format_wire_time(event_time),
        F.col("link"),
        nan_to_null(F.col("x")),
        nan_to_null(F.col("s")),
        nan_to_null(F.col("v")),
    )
    cols = [event_time.alias("event_time"), value.alias("value")]
    if keep_tick:
        cols.append((F.col("t") / F.lit(step)).cast("bigint").alias("tick"))
    return kept.select(*cols)
