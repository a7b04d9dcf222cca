"""Fingerprints and their groups against plain Python over all pairs."""

import random

import numpy as np
import xxhash

from linkpulse.llm.simhash import VantageTree, _neighbours, fingerprint, simhash_groups

SCHEMA = "doc_id long, text string, fingerprint string, shard string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def made_up_texts():
    """Invented texts: long ones with a few words changed, copies, short, null and wordless ones."""
    pick = random.Random(8)
    texts = [None, "", " \n\t", "one", "ONE", "Élan Two", "élan two", "a b c", "a  b\nC", "x" * 3000]
    for _ in range(12):
        base = [f"w{pick.randint(0, 500)}" for _ in range(400)]
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for at in pick.sample(range(len(copy)), edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    return texts


def plain_components(prints, radius):
    smallest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            near = min(smallest[j] for j, b in prints.items() if (a ^ b).bit_count() <= radius)
            changed |= near < smallest[i]
            smallest[i] = min(near, smallest[i])
    return smallest


def test_groups_equal_all_pairs(spark):
    texts = dict(enumerate(made_up_texts(), start=-5))
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    rows += [rows[20], (None, texts[20], "x", "y")]
    found = [tuple(r) for r in simhash_groups(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()]
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert all(fingerprint((t or "").encode()) == prints[i] for i, t in texts.items())
    smallest = plain_components(prints, 3)
    assert len(set(smallest.values())) < len(set(prints.values()))
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    want = [(i, signed(prints[i]), smallest[i]) for i, *_ in rows[:-1]] + [(None, signed(prints[20]), None)]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_near_fingerprints_are_met_at_any_depth(spark):
    pick = np.random.default_rng(2)
    base = pick.integers(0, 1 << 63, 300)
    flips = np.array([np.bitwise_or.reduce(1 << pick.choice(62, 3, replace=False)) for _ in base])
    pairs = spark.createDataFrame([(int(a), int(a ^ b)) for a, b in zip(base, flips)], "fingerprint long, other long")
    for depth in (1, 2, 5):
        edges = [64 * i // depth for i in range(depth + 1)]
        bits = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
        tree = VantageTree([(b - (1 << 64) if b >> 63 else b, int(base[i])) for i, b in enumerate(bits)])
        moved = pairs.select((tree.shard(pairs.other) - tree.shard(pairs.fingerprint)).alias("move")).collect()
        assert {row[0] for row in moved} <= set(tree.moves(3))


def test_visits_are_never_gathered_in_one_place(spark):
    points = spark.createDataFrame([(i, i * i) for i in range(40)], "id long, fingerprint long")
    near = _neighbours(VantageTree.over(points), points, 3)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert near.count() == sum((i * i ^ j * j).bit_count() <= 3 for i in range(40) for j in range(40) if i != j)


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0
