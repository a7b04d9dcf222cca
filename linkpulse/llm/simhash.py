"""Near-duplicate documents by SimHash fingerprints, searched through a vantage-point tree.

Each level of the tree looks at its own group of fingerprint bits and splits the
fingerprints by their Hamming distance, over those bits, from a vantage point.
A shard is a leaf: the distances at all levels. By the triangle inequality, two
fingerprints never differ in fewer bits of a group than their distances from its
vantage point do, and the groups do not overlap. So the differences between the
distances of two shards add up to no more than what the fingerprints in them
differ by: a fingerprint visits the shards within the allowed sum, no other
branch can hold a link, and what it meets there is compared exactly.

Equal fingerprints count as one. Links are not listed in full: each fingerprint
is first linked with the smallest document near it, and a second visit only
looks for links between the groups this has made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.operators.components import connected_components
from linkpulse.sources.snapshots import stage

HASH_SEED = 42
#: Fingerprints from which vantage points are chosen.
SAMPLE = 1000
_CANDIDATES = 32
_BLOCK = 1 << 14


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text: each bit as in the majority of its shingles' hashes, 0 on a draw.

    ``bytes.lower`` and ``bytes.split`` know the letters A-Z and ASCII white space alone.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in zip(*(words[i:] for i in range(size)))]
    counts = np.zeros(64, np.uint64)
    for at in range(0, len(hashes), _BLOCK):
        block = np.array(hashes[at : at + _BLOCK], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


@dataclass(frozen=True)
class VantageTree:
    """Per level, the bits it looks at and its vantage point, both as signed 64-bit numbers."""

    levels: list[tuple[int, int]]

    @classmethod
    def over(cls, fingerprints: DataFrame) -> VantageTree:
        """A tree for a table with a ``fingerprint`` column, one level deeper for each 32 times as many rows.

        Vantage points come from a sample: for each level, the one from which
        the others lie at the most varied distances.
        """
        depth = min(8, max(1, ceil(log2(fingerprints.count() + 1) / 5)))
        sample = fingerprints.select("fingerprint").orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).collect()
        sample = np.array([row[0] for row in sample] or [0], np.int64).view(np.uint64)
        edges = [64 * level // depth for level in range(depth + 1)]
        levels = []
        for low, high in zip(edges, edges[1:]):
            bits = np.uint64((1 << high) - (1 << low))
            spread = [np.bitwise_count((sample ^ point) & bits).var() for point in sample[:_CANDIDATES]]
            levels.append((int(bits.view(np.int64)), int(sample[np.argmax(spread)].view(np.int64))))
        return cls(levels)

    def shard(self, value: Column) -> Column:
        """The leaf that holds a fingerprint; one byte per level, with room for moves below the distance."""
        distances = [F.bit_count(value.bitwiseXOR(F.lit(point)).bitwiseAND(F.lit(bits))) for bits, point in self.levels]
        bytes_ = [F.shiftleft((distance + 8).cast("long"), 8 * level) for level, distance in enumerate(distances)]
        return sum(bytes_[1:], bytes_[0])

    def moves(self, radius: int) -> list[int]:
        """What to add to a leaf for every leaf with fingerprints within ``radius`` (at most 8) bits of its own."""
        steps = product(range(-radius, radius + 1), repeat=len(self.levels))
        return [sum(step << 8 * level for level, step in enumerate(s)) for s in steps if sum(map(abs, s)) <= radius]


def simhash_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to. A text
    shorter than a shingle is one shingle. Null and wordless texts have the
    fingerprint zero and are linked like any other. Repeated rows of one
    ``doc_id`` are answered each; rows without a ``doc_id`` link nothing and have
    no component. Other columns are not used.
    """
    marked = docs.select("doc_id", "text").mapInArrow(lambda batches: _fingerprints(batches, shingle_words), "doc_id long, fingerprint long")
    marked = stage(marked, "simhash")
    points = marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    points = stage(points, "simhash")
    tree = VantageTree.over(points)

    met = _neighbours(tree, points, radius).groupBy("id").agg(F.min("other_id").alias("other_id"))
    links = stage(met.toDF("a", "b"), "simhash")
    grouped = stage(connected_components(links).join(points, "id"), "simhash")
    bridges = _neighbours(tree, grouped, radius, apart=True).select("component", "other_component").distinct()
    components = connected_components(links.union(stage(bridges, "simhash")))

    found = points.join(components, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(found, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def _neighbours(tree: VantageTree, points: DataFrame, radius: int, apart: bool = False) -> DataFrame:
    """Each point with every other one within ``radius`` bits; ``apart`` leaves out those of its own component.

    The join is always a merge of sorted shards. The planner takes the visits for as
    small as the points they come from, and would gather them all on Spark's driver.
    """
    homes = points.select(*[F.col(name).alias(f"other_{name}") for name in points.columns])
    homes = homes.withColumn("shard", tree.shard(F.col("other_fingerprint")))
    visits = points.withColumn("home", tree.shard(F.col("fingerprint"))).withColumn("move", F.explode(F.lit(tree.moves(radius))))
    visits = visits.withColumn("shard", F.col("home") + F.col("move")).drop("home", "move")
    near = (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint"))) <= radius) & (F.col("id") != F.col("other_id"))
    if apart:
        near &= F.col("component") < F.col("other_component")
    return visits.join(homes.hint("merge"), (visits["shard"] == homes["shard"]) & near)


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        found = np.array([fingerprint(text.as_py() or b"", shingle_words) for text in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])
