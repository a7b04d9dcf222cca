"""The tree of shared conversation openings against a plain-Python tree."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from linkpulse.llm import conversation_tree as module
from linkpulse.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string, node_a string"


def made_up_turns(seed: int = 5) -> list[tuple]:
    """Invented chats: common first turns, exact copies, ends inside other chats, nulls, repeated rows and one long chat."""
    pick = random.Random(seed)
    rows = []
    for conv_id in range(-3, 120):
        openings = [("user", f"question {pick.randint(0, 2)}"), ("assistant", f"answer\tnumber {pick.randint(0, 1)}"), ("user", None)]
        turns = openings[: pick.randint(0, 3)] + [(pick.choice(["user", None]), f"own {conv_id} {i}") for i in range(pick.choice([0, 0, 1, 4]))]
        rows += [(conv_id, None if i == 0 else i, *turn, "x", "y") for i, turn in enumerate(turns)]
    rows += [(500, i, "user", f"{i} " * (i % 5), "x", "y") for i in range(300)]
    rows += [(501, 1, "user", "said twice", "x", "y")] * 2 + [(None, 1, "user", "nobody", "x", "y")]
    pick.shuffle(rows)
    return rows


def plain_tree(rows: list[tuple], conversations: set[int]) -> set[tuple]:
    talks = {c: [] for c in conversations}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((role, text) for *_, role, text in sorted(turns)) for c, turns in talks.items()}
    members = {}
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    children = {node: [other for other in members if other and other[:-1] == node] for node in members}

    def below(node):
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves = 0 if children[node] else 1
        for child in children[node]:
            more_leaves, more_saved = totals[child]
            leaves, saved = leaves + more_leaves, saved + more_saved
        return leaves, saved

    totals = {}
    for node in sorted(members, key=len, reverse=True):
        totals[node] = below(node)
    result = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        result.add((min(convs), len(node), len(convs), len(children[node]), *totals[node], digest, parent))
    return result


@pytest.mark.parametrize("counters", [1 << 16, 1 << 6])
def test_equals_a_plain_tree(spark, monkeypatch, counters):
    """Also with so few counters that most lone openings look shared."""
    monkeypatch.setattr(module, "FEWEST_COUNTERS", counters)
    monkeypatch.setattr(module, "MOST_COUNTERS", counters)
    rows = made_up_turns()
    silent = spark.createDataFrame([(900,), (901,), (3,), (None,), (901,)], "conv_id long")
    tree = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), silent)
    found = [tuple(row) for row in tree.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_tree(rows, {900, 901, 3})


def test_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_tree(nothing).count() == 0
    only_root = conversation_tree(nothing, spark.createDataFrame([(7,), (4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only_root] == [(4, 0, 2, 0, 1, 0, hashlib.sha256(b"4,7").hexdigest(), None)]


def test_many_copies_of_one_conversation(spark):
    turns = spark.range(5000).select(F.col("id").alias("conv_id"), F.explode(F.array(F.lit(1), F.lit(2))).alias("turn"))
    turns = turns.select("*", F.lit("user").alias("role"), F.concat(F.lit("two words "), F.col("turn")).alias("text"))
    deepest = conversation_tree(turns).where("depth = 2").collect()
    ends = ",".join(map(str, range(5000))).encode()
    assert [tuple(r) for r in deepest] == [(0, 2, 5000, 0, 1, 4999 * 3, hashlib.sha256(ends).hexdigest(), 0)]
