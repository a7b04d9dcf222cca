"""Rows at an extreme, ties kept.

The questions ask for *every* link whose value equals the smallest or largest
one, never an arbitrary single winner. The plan is: reduce to one row per
(group, link), reduce again to the extreme per group, and keep the links whose
value equals it with a left-semi join. Without groups the extreme is a single
row, so it is broadcast; with groups (one row per window) the size is left to
AQE's run-time check. Nulls never win.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REDUCE = {"min": F.min, "max": F.max}


def at_extreme(
    rows: DataFrame,
    metric: str,
    kind: str,
    entity: str = "link",
    group_cols: Sequence[str] = (),
    per_entity: bool = False,
) -> DataFrame:
    """``(group..., entity, metric)`` for every entity whose best value is the group's extreme.

    An entity qualifies when some row of it equals the extreme; reducing each
    entity to its own min (or max) first makes that a single comparison and
    reports each entity once. Pass ``per_entity=True`` when ``rows`` already
    hold one row per (group, entity) to skip that reduction.
    """
    reduce = _REDUCE[kind]
    usable = rows.where(F.col(metric).isNotNull())
    if not per_entity:
        usable = usable.groupBy(*group_cols, entity).agg(reduce(metric).alias(metric))
    best = usable.groupBy(*group_cols).agg(reduce(metric).alias(metric))
    if not group_cols:
        best = F.broadcast(best)
    return usable.join(best, on=[*group_cols, metric], how="left_semi").select(*group_cols, entity, metric)
