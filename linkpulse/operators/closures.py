"""What closing a single link of the road network would cost the trips that were driven."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.operators.network import as_known, fastest_routes, free_flow_links, stretches_of, trip_ends
from linkpulse.sources.snapshots import stage

CLOSURE = ["orig", "closed"]


def closure_impact(log: DataFrame, network: DataFrame, least_delay: float = 0.001) -> DataFrame:
    """``link, delayed_trips, cut_off_trips, extra_seconds`` for every link of ``network``, closed on its own.

    Compares each trip's fastest free-flow way with the fastest one that avoids
    the link. Trips without any way are left out, a delay up to ``least_delay``
    seconds is none. Only a link on the fastest way of a trip can cost it
    anything, so only those are closed, and only what lies behind them is
    searched again.
    """
    pairs = stage(trip_ends(log).groupBy("orig", "dest").agg(F.count("*").alias("trips")), "closures")
    routes = stage(fastest_routes(network, pairs.select("orig")), "closures")
    driven = pairs.join(routes.withColumnRenamed("node", "dest"), ["orig", "dest"])
    driven = stage(driven.select("orig", "dest", "trips", "seconds", F.explode("links").alias("closed")).distinct(), "closures")
    detours = times_around(network, routes, driven.select(CLOSURE).distinct()).toDF(*CLOSURE, "dest", "new_seconds")
    extra = F.col("new_seconds") - F.col("seconds")
    delayed = extra > least_delay
    costs = driven.join(detours, [*CLOSURE, "dest"], "left").groupBy(F.col("closed").alias("link")).agg(
        F.sum(F.when(delayed, F.col("trips"))).alias("delayed_trips"),
        F.sum(F.when(F.col("new_seconds").isNull(), F.col("trips"))).alias("cut_off_trips"),
        F.sum(F.when(delayed, F.col("trips") * extra)).alias("extra_seconds"),
    )
    return network.select("link").join(costs, "link", "left").fillna(0, ["delayed_trips", "cut_off_trips", "extra_seconds"])


def times_around(network: DataFrame, routes: DataFrame, closures: DataFrame, doublings: int = 2) -> DataFrame:
    """``orig, closed, node, seconds``: new times to the nodes whose way in ``routes`` takes a closed link.

    ``closures(orig, closed)`` each close one link for one origin. Nodes that
    can't be reached any more are missing. All other nodes keep their time, so
    the search starts on the links that lead from those into the part cut off.
    """
    links = free_flow_links(network)
    behind = stage(routes.select("orig", "node", F.explode("links").alias("closed")).distinct().join(closures, CLOSURE), "closures")
    entries = (
        behind.join(links.where("from_node <> to_node"), F.col("node") == F.col("to_node")).where("link <> closed")
        .join(behind.select(*CLOSURE, F.col("node").alias("from_node")), [*CLOSURE, "from_node"], "left_anti")
        .join(routes.select("orig", F.col("node").alias("from_node"), F.col("seconds").alias("before")), ["orig", "from_node"])
    )
    offer = lambda seconds: F.struct(seconds.alias("seconds"), F.lit(True).alias("is_new")).alias("best")
    found = stage(entries.groupBy(*CLOSURE, "node").agg(F.min(F.col("before") + F.col("seconds")).alias("s")).select(*CLOSURE, "node", offer(F.col("s"))), "closures")
    # Single links are all there, since the fastest of two parallel ones may be closed.
    single = links.select("from_node", "to_node", "seconds", F.array("link").alias("links"))
    stretches = stage(single.union(stretches_of(links, doublings).where("size(links) > 1")), "closures")
    while not found.where("best.is_new").isEmpty():
        onward = found.where("best.is_new").join(stretches, F.col("node") == F.col("from_node")).where("NOT array_contains(links, closed)")
        offers = onward.select(*CLOSURE, F.col("to_node").alias("node"), offer(F.col("best.seconds") + F.col("seconds")))
        offers = offers.groupBy(*CLOSURE, "node").agg(F.min("best").alias("best")).join(behind, [*CLOSURE, "node"], "left_semi")
        found = stage(as_known(found).union(offers).groupBy(*CLOSURE, "node").agg(F.min("best").alias("best")), "closures")
    return found.select(*CLOSURE, "node", "best.seconds")
