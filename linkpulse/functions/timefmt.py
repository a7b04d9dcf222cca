"""Event-time text on the wire, and period bounds.

Wire times are naive day-first text that denotes UTC wall-clock time. Every
expression here is independent of ``spark.sql.session.timeZone``: parsing
appends an explicit ``+0000`` offset, and formatting counts days and seconds
from the epoch, so clock changes in the session's zone never shift a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time on the wire: two-digit day, month, hour, minute and second.
WIRE_TIME_PATTERN = "dd/MM/yyyy HH:mm:ss"
# Period bounds as typed by a person; Python's strptime also takes unpadded fields.
PERIOD_BOUND_FORMAT = "%d/%m/%Y %H:%M:%S"
SECONDS_PER_DAY = 86_400


def parse_wire_time(text: Column) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss`` text as UTC; anything else becomes null.

    Unpadded fields, ISO order, trailing text and impossible dates such as
    31 February all give null, in ANSI mode or not.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(WIRE_TIME_PATTERN + " Z"))


def format_wire_time(ts: Column) -> Column:
    """Write a timestamp as zero-padded ``dd/MM/yyyy HH:mm:ss`` UTC text, fraction dropped."""
    second = F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY))
    parts = [F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    clock = F.concat_ws(":", *[F.lpad(part.cast("string"), 2, "0") for part in parts])
    return F.concat(F.date_format(utc_date(ts), "dd/MM/yyyy"), F.lit(" "), clock)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp; null for null."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def seconds_after(start: datetime, seconds: Column) -> Column:
    """``start`` plus a number of seconds, as a timestamp."""
    return F.timestamp_seconds(F.lit(to_utc(start).timestamp()) + seconds)


def to_utc(value: datetime) -> datetime:
    """Treat a naive datetime as UTC; convert an aware one to UTC."""
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def parse_period_bound(value: str | datetime) -> datetime:
    """Read one period bound.

    Text is ``dd/MM/yyyy HH:mm:ss``; unpadded ``d/M/yyyy H:m:s`` is accepted too.
    Invalid text raises ``ValueError``. A datetime passes through (naive means UTC).
    """
    if isinstance(value, datetime):
        return to_utc(value)
    return datetime.strptime(value.strip(), PERIOD_BOUND_FORMAT).replace(tzinfo=timezone.utc)


@dataclass(frozen=True)
class Period:
    """A closed interval ``[start, end]`` of event time. ``start > end`` is empty."""

    start: datetime
    end: datetime

    @classmethod
    def of(cls, start: str | datetime, end: str | datetime) -> "Period":
        return cls(parse_period_bound(start), parse_period_bound(end))

    def contains(self, ts: Column) -> Column:
        """Both ends inclusive; a null time matches no period."""
        return (ts >= F.lit(self.start)) & (ts <= F.lit(self.end))


def as_period(period: Period | tuple) -> Period:
    if isinstance(period, Period):
        return period
    start, end = period
    return Period.of(start, end)


def window_start(ts: Column, origin: datetime, seconds: int) -> Column:
    """Start of the fixed window ``[origin + k*w, origin + (k+1)*w)`` holding ``ts``.

    Exact integer arithmetic on microseconds; times before the origin fall in
    windows with negative ``k``.
    """
    width = int(seconds * 1_000_000)
    origin_us = int(to_utc(origin).timestamp() * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros - F.lit(origin_us), F.lit(width)))
