"""Journeys over the road network: the fastest ways through it, and how long vehicles really took.

A way is a chain of links, each starting at the node where the one before ends.
Its free-flow time is the sum of length over free-flow speed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.sources.snapshots import stage


def free_flow_links(network: DataFrame) -> DataFrame:
    """``link, from_node, to_node, seconds`` of every link that can be driven on."""
    usable = network.where("from_node IS NOT NULL AND to_node IS NOT NULL AND length >= 0 AND free_flow_speed > 0")
    return usable.select("link", "from_node", "to_node", (F.col("length") / F.col("free_flow_speed")).alias("seconds"))


def _fastest(ways: DataFrame) -> DataFrame:
    return ways.groupBy("from_node", "to_node").agg(F.min(F.struct("seconds", "links")).alias("way")).select("from_node", "to_node", "way.*")


def stretches_of(links: DataFrame, doublings: int) -> DataFrame:
    """The fastest ways of up to ``2 ** doublings`` links, with the links they take."""
    ways = _fastest(links.select("from_node", "to_node", "seconds", F.array("link").alias("links")))
    for _ in range(doublings):
        onward = ways.toDF("to_node", "end", "more", "more_links")
        longer = ways.join(onward, "to_node").select(
            "from_node", F.col("end").alias("to_node"), (F.col("seconds") + F.col("more")).alias("seconds"), F.concat("links", "more_links").alias("links")
        )
        ways = _fastest(ways.union(longer))
    return ways


def as_known(reached: DataFrame) -> DataFrame:
    """``reached`` with none of its ways marked as new."""
    return reached.withColumn("best", F.col("best").withField("is_new", F.lit(False)))


def fastest_routes(network: DataFrame, origins: DataFrame, doublings: int = 2) -> DataFrame:
    """``orig, node, seconds, links``: the fastest way from each of ``origins(orig)`` to every node it can reach.

    Each round goes on from the nodes that the last one reached faster than
    before, over stretches of up to ``2 ** doublings`` links at once, and keeps
    the faster way to each node. It ends when nothing improves, so a few rounds
    do for a network that takes many links to cross. An origin reaches itself in 0.
    """
    stretches = stage(stretches_of(free_flow_links(network), doublings), "network")
    start = F.struct(F.lit(0.0).alias("seconds"), F.lit(True).alias("is_new"), F.array().cast("array<string>").alias("links"))
    reached = stage(origins.where("orig IS NOT NULL").select("orig", F.col("orig").alias("node"), start.alias("best")).distinct(), "network")
    while not reached.where("best.is_new").isEmpty():
        onward = reached.where("best.is_new").join(stretches, F.col("node") == F.col("from_node"))
        seconds = (F.col("best.seconds") + F.col("seconds")).alias("seconds")
        way = F.struct(seconds, F.lit(True).alias("is_new"), F.concat("best.links", "links").alias("links"))
        offers = onward.select("orig", F.col("to_node").alias("node"), way.alias("best"))
        # Of equal times the known one is smaller, so only faster ways count as new.
        reached = stage(as_known(reached).union(offers).groupBy("orig", "node").agg(F.min("best").alias("best")), "network")
    return reached.select("orig", "node", "best.seconds", "best.links")


def fastest_times(network: DataFrame, origins: DataFrame, doublings: int = 2) -> DataFrame:
    """``orig, node, seconds``: the free-flow time from each of ``origins(orig)`` to every node it can reach."""
    return fastest_routes(network, origins, doublings).drop("links")


def trip_ends(log: DataFrame) -> DataFrame:
    """Per vehicle of the log, ``orig, dest`` of its earliest row and its first and last ``t``."""
    known = log.where(F.col("name").isNotNull() & F.col("t").isNotNull())
    trips = known.groupBy("name").agg(F.min(F.struct("t", "orig", "dest")).alias("first"), F.max("t").alias("last_t"))
    return trips.select("name", "first.orig", "first.dest", F.col("first.t").alias("first_t"), "last_t")


def od_travel_times(log: DataFrame, network: DataFrame, horizon: float) -> DataFrame:
    """Per origin and destination, real travel times against the fastest free-flow way.

    A trip that is still in the log at the ``horizon`` is not completed and has no
    travel time. Trips are reduced to one row per pair before the network is searched.
    """
    completed = F.col("last_t") < horizon
    pairs = trip_ends(log).groupBy("orig", "dest").agg(
        F.count("*").alias("trips"),
        F.count_if(completed).alias("completed_trips"),
        F.avg(F.when(completed, F.col("last_t") - F.col("first_t"))).alias("mean_travel_seconds"),
    )
    pairs = stage(pairs, "travel-times")
    fastest = fastest_times(network, pairs.select("orig")).toDF("orig", "dest", "free_flow_seconds")
    delay = F.col("mean_travel_seconds") - F.col("free_flow_seconds")
    return pairs.join(fastest, ["orig", "dest"], "left").withColumn("delay_seconds", delay)
