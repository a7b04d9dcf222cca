"""Checks over the raw topic: bad, late and repeated messages, unknown links, positions.

Each check works on the topic message shape (``msg_partition``,
``msg_offset``, ``msg_time``, ``value``) and is a plain aggregate or a
block-wise scan, so a hot partition or a payload repeated millions of times
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.codec import decode_events, probe_time_text, probe_unparseable, syntax_probe
from linkpulse.functions.timefmt import parse_wire_time

UNPARSEABLE = "unparseable"
BAD_TIME = "bad_time"

# Offsets per block in the late-arrival scan: each block's running maximum is
# one sorted task of at most this many messages.
LATE_SCAN_BLOCK = 1 << 20


def bad_message_reason(messages: DataFrame) -> DataFrame:
    """Every message with ``reason``: unparseable, bad_time, or null when it is usable.

    The payload is parsed once; the probe is dropped again before returning.
    """
    probed = messages.withColumn("_probe", syntax_probe(F.col("value")))
    probe = F.col("_probe")
    reason = F.when(probe_unparseable(F.col("value"), probe), F.lit(UNPARSEABLE)).when(
        parse_wire_time(probe_time_text(probe)).isNull(), F.lit(BAD_TIME)
    )
    return probed.withColumn("reason", reason).drop("_probe")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that can yield no statistics cell, with the reason, value as stored."""
    return (
        bad_message_reason(messages)
        .where(F.col("reason").isNotNull())
        .select("msg_partition", "msg_offset", "value", "reason")
    )


def split_bad_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: usable messages for ingest, and the quarantined rest."""
    tagged = bad_message_reason(messages)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def late_arrivals(messages: DataFrame, block: int = LATE_SCAN_BLOCK) -> DataFrame:
    """Messages whose event time is earlier than that of a message before them in their partition.

    The running maximum of earlier event times is a prefix scan over offsets.
    It runs in two levels so no task holds a whole partition: the offsets are
    cut into blocks, each block's maximum is carried forward across the
    (few) blocks of its partition, and inside a block a window orders at most
    ``block`` messages. Messages without a parsable time are never late and
    never count as earlier; messages without a partition or offset have no
    place in the order and are left out.
    """
    located = messages.where(F.col("msg_partition").isNotNull() & F.col("msg_offset").isNotNull())
    events = decode_events(located, keep=("msg_partition", "msg_offset")).select(
        "msg_partition",
        "msg_offset",
        F.col("time").alias("event_time"),
        F.floor(F.col("msg_offset") / F.lit(block)).alias("_block"),
    )
    earlier_in_block = Window.partitionBy("msg_partition", "_block").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = events.withColumn("_in_block", F.max("event_time").over(earlier_in_block))
    # A block's maximum is the largest "maximum up to and including this row";
    # reading it off the windowed rows lets both branches share one shuffle of
    # the decoded messages instead of decoding the topic twice.
    block_max = scanned.groupBy("msg_partition", "_block").agg(
        F.max(F.greatest(F.col("event_time"), F.col("_in_block"))).alias("_block_max")
    )
    earlier_blocks = Window.partitionBy("msg_partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = block_max.select(
        "msg_partition", "_block", F.max("_block_max").over(earlier_blocks).alias("_before_block")
    )
    joined = scanned.join(carried, on=["msg_partition", "_block"], how="left")
    max_earlier = F.greatest(F.col("_in_block"), F.col("_before_block"))
    lateness = (F.unix_micros(F.col("max_earlier_time")) - F.unix_micros(F.col("event_time"))) / F.lit(1e6)
    return (
        joined.withColumn("max_earlier_time", max_earlier)
        .where(F.col("event_time") < F.col("max_earlier_time"))
        .select(
            "msg_partition",
            "msg_offset",
            "event_time",
            "max_earlier_time",
            lateness.cast("double").alias("lateness_seconds"),
        )
    )


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Payloads (exact text) carried by two or more messages, with count and first arrival."""
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("msg_time").alias("first_msg_time"))
        .where(F.col("copies") >= 2)
    )


def unknown_link_counts(messages: DataFrame, network: DataFrame) -> DataFrame:
    """Messages per link name that is not a network link (exact text).

    Counting first and then anti-joining with the network keeps the join to one
    row per distinct name.
    """
    links = decode_events(messages, parse_time=False).select("link").where(F.col("link").isNotNull())
    counts = links.groupBy("link").agg(F.count(F.lit(1)).alias("messages"))
    return counts.join(network.select("link"), on="link", how="left_anti")


def consumer_positions(messages: DataFrame) -> DataFrame:
    """Per partition: the offset a consumer resumes from after reading it all, and the messages read."""
    return messages.groupBy("msg_partition").agg(
        (F.max("msg_offset") + F.lit(1)).alias("next_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def allowed_delay_costs(messages: DataFrame, delays: Sequence[int], block_seconds: int = 600) -> DataFrame:
    """Per allowed delay in seconds: events later than it, and the cells that would lose some or all of theirs.

    An event is as late as its time lies behind the newest event time that
    arrived before it on any partition. Arrivals are first reduced to the newest
    event time per instant. The running maximum is then taken in two levels:
    within blocks of ``block_seconds``, which hold a bounded number of the broker's
    milliseconds, and over the blocks, of which a year has some 50,000.
    """
    events = decode_events(messages, keep=("msg_time",)).where("time IS NOT NULL AND msg_time IS NOT NULL")
    events = events.groupBy("msg_time", "time", "link").agg(F.count("*").alias("events"))
    block = F.floor(F.unix_seconds("msg_time") / block_seconds).alias("block")
    newest = events.groupBy("msg_time", block).agg(F.max("time").alias("newest"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    in_block = newest.withColumn("in_block", F.max("newest").over(before(Window.partitionBy("block").orderBy("msg_time"))))
    blocks = newest.groupBy("block").agg(F.max("newest").alias("newest"))
    blocks = blocks.select("block", F.max("newest").over(before(Window.orderBy("block"))).alias("earlier"))
    reached = in_block.join(blocks, "block").select("msg_time", F.greatest("in_block", "earlier").alias("reached"))

    behind = F.coalesce((F.unix_micros("reached") - F.unix_micros("time")) / 1e6, F.lit(0.0))
    late = events.join(reached, "msg_time").withColumn("behind", behind)
    lost = [F.sum(F.when(F.col("behind") > delay, F.col("events")).otherwise(0)) for delay in delays]
    cells = late.groupBy("time", "link").agg(F.sum("events").alias("events"), F.array(*lost).alias("lost"))
    per_delay = cells.select("events", F.posexplode("lost").alias("at", "lost")).groupBy("at").agg(
        F.sum("lost").alias("lost_events"),
        F.count_if((F.col("lost") > 0) & (F.col("lost") < F.col("events"))).alias("changed_cells"),
        F.count_if(F.col("lost") == F.col("events")).alias("lost_cells"),
    )
    asked = messages.sparkSession.createDataFrame(list(enumerate(delays)), "at int, delay_seconds int")
    return asked.join(per_delay, "at", "left").drop("at").fillna(0)
