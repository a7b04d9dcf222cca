"""The tree of turns that conversations share from their start.

Every distinct opening of a conversation, from no turn at all to the whole of
it, is a node. Most openings belong to one conversation alone. A count-min
sketch finds them: each opening raises two counters, and one that still reads
one proves that no other conversation starts that way. Such nodes are written
where they stand. Only openings that may be shared are grouped, exactly, across
the cluster.

An opening is named by two 64-bit hashes: the exclusive or of the hashes of its
turns, each taken together with its place. Texts never travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.sources.snapshots import stage

#: Bounds of the number of counters. What is broadcast is one bit for each, in rows of 64.
FEWEST_COUNTERS, MOST_COUNTERS = 1 << 16, 1 << 26
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]
_OWN = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation with this opening and ``depth`` its
    number of turns; the root, shared by all, has none. ``parent_conv_id`` is the
    ``conv_id`` of the opening one turn shorter (null for the root). ``n_convs``
    counts the conversations with this opening, ``n_children`` the openings one turn
    longer, ``n_leaves`` the openings below (or this one) that nothing continues.
    ``saved_tokens`` is what a cache of openings saves here and below: the words of
    each last turn, times the conversations but one. ``ends_sha256`` digests the
    conversations that end here, in ascending order and joined by commas.

    Turns are ordered by ``turn``, null first, and equal ones by role and text.
    Repeated rows are turns of their own. A null role or text counts as empty. Rows
    without a ``conv_id`` are left out. ``conversations(conv_id)`` adds those
    that have no turn. Other columns are not used; with no conversation there
    is no row.
    """
    openings = stage(_openings(turns), "openings")
    counters = min(MOST_COUNTERS, max(FEWEST_COUNTERS, 1 << (4 * openings.count()).bit_length())) // 2
    lonely = stage(_lonely_counters(openings, counters), "openings")
    openings = _marked_alone(openings, lonely, counters, "alone", NODE)
    openings = _marked_alone(openings, lonely, counters, "parent_alone", PARENT)
    openings = stage(openings.withColumn("parent_alone", F.col("parent_alone") & (F.col("depth") > 1)), "openings")
    tails = openings.where("alone")
    shared = openings.where("not alone").select("conv_id", "n_turns", "depth", "words", *NODE, *PARENT)
    shared = stage(shared.union(_roots(openings, conversations)), "openings")

    nodes = shared.groupBy(NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min("depth").alias("depth"),
        *[F.min(name).alias(name) for name in PARENT],
        (F.max("n_turns") == F.min("depth")).cast("long").alias("leaf"),
        ((F.count("*") - 1) * F.min("words")).alias("saved"),
    )
    nodes = stage(nodes, "openings")
    grown = _with_subtree_sums(nodes, shared, tails).join(_digests_of_ends(shared), NODE, "left")
    grown = grown.withColumn("ends_sha256", F.coalesce("ends_sha256", F.expr("sha2('', 256)")))

    tails = tails.selectExpr(
        "parent_alone", *PARENT, "conv_id", "depth", "1L AS n_convs", "IF(depth = n_turns, 0L, 1L) AS n_children",
        "1L AS n_leaves", "0L AS saved_tokens", "sha2(IF(depth = n_turns, string(conv_id), ''), 256) AS ends_sha256",
    )
    attached = grown.select(*PARENT, *_OWN).union(tails.where("not parent_alone").select(*PARENT, *_OWN))
    inner = tails.where("parent_alone").withColumn("parent_conv_id", F.col("conv_id"))
    return _with_parents(attached, nodes).union(inner.select(*_OWN, "parent_conv_id"))


def _openings(turns: DataFrame) -> DataFrame:
    """Every opening of at least one turn of every conversation."""
    text = F.coalesce("text", F.lit(""))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("turn", "role", "text_a", "text_b")
    placed = said.withColumn("depth", F.row_number().over(in_order).cast("long"))
    placed = placed.select("*", F.xxhash64("depth", "role", "text_a", "text_b").alias("a"), F.xxhash64(F.lit(1), "depth", "role", "text_a", "text_b").alias("b"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = placed.select("*", F.count("*").over(conversation).alias("n_turns"), F.bit_xor("a").over(so_far).alias("node_a"), F.bit_xor("b").over(so_far).alias("node_b"))
    return opened.select(
        "conv_id", "n_turns", "depth", "words", *NODE,
        F.col("node_a").bitwiseXOR(F.col("a")).alias("parent_a"), F.col("node_b").bitwiseXOR(F.col("b")).alias("parent_b"),
    )


def _counter_of(key: list[str], row: int, counters: int) -> Column:
    """The counter that an opening raises in one of the two rows of ``counters``."""
    return F.pmod(key[row], F.lit(counters)) + row * counters


def _lonely_counters(openings: DataFrame, counters: int) -> DataFrame:
    """The counters that read one, as bits: ``at, bits`` for each 64 of them."""
    raised = openings.select(F.explode(F.array(*[_counter_of(NODE, row, counters) for row in (0, 1)])).alias("counter"))
    ones = raised.groupBy("counter").count().where("count = 1")
    bit = F.expr("shiftleft(1L, int(counter % 64))")
    return ones.groupBy(F.shiftright("counter", 6).alias("at")).agg(F.bit_or(bit).alias("bits"))


def _marked_alone(rows: DataFrame, lonely: DataFrame, counters: int, name: str, key: list[str]) -> DataFrame:
    """Adds whether one of the two counters of ``key`` reads one."""
    names = rows.columns
    for row in (0, 1):
        rows = rows.withColumn("counter", _counter_of(key, row, counters)).withColumn("at", F.shiftright("counter", 6))
        rows = rows.join(F.broadcast(lonely), "at", "left")
        rows = rows.withColumn(f"lonely_{row}", F.coalesce(F.expr("getbit(bits, int(counter % 64)) = 1"), F.lit(False))).drop("at", "bits", "counter")
    return rows.select(*names, (F.col("lonely_0") | F.col("lonely_1")).alias(name))


def _roots(openings: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The empty opening of every conversation."""
    starts = openings.where("depth = 1").select("conv_id", "n_turns")
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(starts, "conv_id", "left_anti")
        starts = starts.union(silent.withColumn("n_turns", F.lit(0).cast("long")))
    zero = F.lit(0).cast("long")
    return starts.select("*", zero, zero, zero, zero, F.lit(None).cast("long"), F.lit(None).cast("long"))


def _with_subtree_sums(nodes: DataFrame, shared: DataFrame, tails: DataFrame) -> DataFrame:
    """``nodes`` with ``n_children, n_leaves, saved_tokens``.

    The nodes named after one conversation lie on a path that ends with the
    conversation. So a node's subtree is made of the paths of its conversations,
    less what the path it lies on itself has above it.
    """
    paths = nodes.select("conv_id", "leaf", "saved").union(tails.where("depth = n_turns").select("conv_id", F.lit(1), F.lit(0)))
    paths = paths.groupBy("conv_id").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")).where("leaf > 0 or saved > 0")
    below = shared.select("conv_id", *NODE).join(paths, "conv_id").select(*NODE, "leaf", "saved", F.lit(0).alias("child"))
    children = nodes.select(PARENT).union(tails.where("not parent_alone").select(PARENT)).where("parent_a is not null")
    below = below.union(children.select(*PARENT, F.lit(0), F.lit(0), F.lit(1)))
    below = below.groupBy(NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_below"), F.sum("child").alias("n_children"))
    above = F.sum("saved").over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1))
    placed = nodes.withColumn("above", F.coalesce(above, F.lit(0)))
    return placed.join(below, NODE).withColumn("saved_tokens", F.col("saved_below") - F.col("above"))


def _digests_of_ends(shared: DataFrame) -> DataFrame:
    """``ends_sha256`` for every node where a conversation ends."""
    ended = shared.where("depth = n_turns").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ended.mapInArrow(_digests, "node_a long, node_b long, ends_sha256 string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests sorted rows as they pass, holding no more than one batch."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(b"%d" % conv_id)
            else:
                digest.update(b",%d" % conv_id)
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"node_a": pa.int64(), "node_b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def _with_parents(attached: DataFrame, nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id``. All first turns hang from the root, so that one is looked up once and not joined."""
    root = nodes.where("depth = 0").select("conv_id").first()
    parents = nodes.where("depth > 0").select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("found"))
    deeper = attached.where("depth > 1").join(parents, PARENT, "left").withColumn("parent_conv_id", F.coalesce("found", "conv_id"))
    first = attached.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(root and root[0])).cast("long"))
    return first.select(*_OWN, "parent_conv_id").union(deeper.select(*_OWN, "parent_conv_id"))
