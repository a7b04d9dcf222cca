"""Link statistics: vehicle count and mean speed per ``(time, link)`` cell.

``vcount`` counts events with a non-null name (not distinct vehicles, so a
repeated event counts again); ``vspeed`` is the mean in double of the speeds
that are neither null nor NaN. A null link is a cell of its own and events with
no time are left out. Both aggregates combine map-side, so a congested link or
a hot tick only ever ships one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.codec import nan_to_null

CELL_KEY = ("time", "link")


def link_stats(positions: DataFrame) -> DataFrame:
    """Cells over decoded positions (``time`` timestamp, ``name``, ``link``, ``speed``)."""
    return (
        positions.where(F.col("time").isNotNull())
        .groupBy(*CELL_KEY)
        .agg(
            F.count("name").alias("vcount"),
            F.avg(nan_to_null(F.col("speed"))).alias("vspeed"),
        )
    )


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: str,
    values: Sequence[str],
) -> DataFrame:
    """Per key, the values of the row with the greatest ``order_by``.

    ``groupBy`` treats two null key values as the same key; ``max_by`` keeps
    the state per key to one row, so a key with many versions costs no more
    memory than one with a single version.
    """
    packed = F.struct(*[F.col(v) for v in values])
    return (
        rows.groupBy(*key)
        .agg(F.max_by(packed, F.col(order_by)).alias("_latest"))
        .select(*key, *[F.col("_latest." + v).alias(v) for v in values])
    )


NO_LINK = "_no_link"
LINK_KEY = "_link_key"


def with_link_key(rows: DataFrame) -> DataFrame:
    """Add an exact, null-safe link key made of plain columns: ``(_no_link, _link_key)``.

    Grouping and joining on these with ordinary equality keeps a null link as
    one key of its own, and lets a join of two aggregates reuse the
    partitioning the aggregates produced instead of shuffling both sides again
    (a null-safe join condition is planned on derived keys and re-shuffles).
    """
    return rows.withColumn(NO_LINK, F.col("link").isNull()).withColumn(LINK_KEY, F.coalesce(F.col("link"), F.lit("")))


def link_from_key() -> Column:
    """The link back from ``with_link_key`` columns."""
    return F.when(~F.col(NO_LINK), F.col(LINK_KEY))
