"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.sources.snapshots import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links(a, b)``; a component is named by its smallest id.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    passes grows with the logarithm of the longest path. Each pass works on
    links alone, spread by node, and is written to the shared folder; only a
    count and a checksum reach the driver. Nodes without links do not appear;
    links from a node to itself, repeated links and links with a null end are
    ignored.
    """
    links = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = state
        links = stage(_to_smaller(_to_larger(links)), "components")


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    passed = links.join(lowest, "u").where("v <> low").select("v", "low")
    return passed.union(lowest).distinct().toDF("u", "v")
