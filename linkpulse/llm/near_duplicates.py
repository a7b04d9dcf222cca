"""Near-duplicate documents by circulant MinHash.

Two permutations of the 64-bit numbers give every coordinate of a signature:
the first scatters the hashed shingles, the second ranks them after a circular
shift by the coordinate's number. Bands of coordinates bring likely pairs
together, and every link is confirmed on the full shingle sets.

No bucket is expanded into all its pairs. Texts with equal shingle sets count
as one. For every text in a shared bucket, the shingles that no other such text
has are counted: they limit how similar it can be to any text, and pairs beyond
the limit are never formed. Each bucket first compares its members with the one
that has the fewest shingles of its own. Only buckets that then still hold
several components compare the members outside the largest one with the rest,
so no pair of a bucket that could join two components goes unchecked. That join
compares short sketches of the sets first. A sketch holds, for each of 1,024
groups of shingles, whether the text has an odd number of them; two sketches
never differ in more places than the sets do, so no link is lost.

Two texts with a similarity of exactly the threshold 0.8 share no bucket with
a probability of 3 in a million; more similar texts with less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.membership import having_key
from linkpulse.llm.tokens import list_column, mix, shingle_set, signed, windows, words_of
from linkpulse.operators.components import connected_components
from linkpulse.sources.snapshots import stage, stage_result

BANDS = 24
ROWS_PER_BAND = 4
SKETCH_BITS = 1024
_BLOCK = 2048
_U = np.uint64
_SHIFTS = np.arange(BANDS * ROWS_PER_BAND, dtype=_U)[:, None]
_SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash coordinates of a non-empty set of shingle hashes."""
    scattered = mix(shingles)
    lowest = np.full(len(_SHIFTS), np.iinfo(_U).max)
    for at in range(0, len(scattered), _BLOCK):
        ranked = (scattered[at : at + _BLOCK] + _SHIFTS) * _U(0xFF51AFD7ED558CCD)
        ranked ^= ranked >> _U(32)
        ranked *= _U(0xC4CEB9FE1A85EC53)
        np.minimum(lowest, ranked.min(axis=1), out=lowest)
    return lowest


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band; equal keys of different bands never meet."""
    bands = signature(shingles).reshape(BANDS, ROWS_PER_BAND)
    return mix(windows(bands.ravel(), ROWS_PER_BAND)[::ROWS_PER_BAND] + np.arange(BANDS, dtype=_U))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles in each of ``SKETCH_BITS`` groups, as 64-bit numbers."""
    odd = np.bincount((shingles % _U(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Words are split at white space and compared without regard to the case of
    A-Z. Documents are linked when ``100 * common >= percent * all`` holds for
    their sets of shingles; ``component_id`` is the smallest ``doc_id`` that
    links lead to, and that document alone is ``kept``. A text shorter than one
    shingle counts as one. Null and wordless texts are linked with nothing.
    Repeated rows of one ``doc_id`` each get the same answer; a null ``doc_id``
    is ignored by links and kept. Other columns are not used.
    """
    return stage_result(lambda: _classes(docs, shingle_words, percent), "near-duplicates")


def _classes(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    signed_docs = stage(
        docs.select("doc_id", "text").mapInArrow(lambda batches: _signatures(batches, shingle_words), _SIGNATURES),
        "near-duplicates",
    )
    texts = stage(
        signed_docs.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "near-duplicates",
    )
    members = texts.select(F.col("first_id").alias("id"), F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    members = stage(members, "near-duplicates")
    shared = stage(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "near-duplicates")
    members = stage(members.join(shared, "bucket"), "near-duplicates")
    wordings = having_key(
        docs.select(F.col("doc_id").alias("id"), "text"), "id", members.select(F.col("id").alias("key")), signed_docs.select(F.col("doc_id").alias("key"))
    )
    wordings = stage(wordings.dropDuplicates(["id"]), "near-duplicates")
    members = members.join(_shingles_of_their_own(wordings, shingle_words), "id", "left").fillna(0, ["own"])
    members = stage(members.where(f"100 * (size - own) >= {percent} * size"), "near-duplicates")

    central = members.groupBy("bucket").agg(F.min(F.struct("own", "id", "size")).alias("a"))
    starred = members.select("bucket", F.struct("own", "id", "size").alias("b")).join(central, "bucket")
    links = stage(_confirmed(starred, wordings, shingle_words, percent), "near-duplicates")
    sketches = texts.select(F.col("first_id").alias("id"), "sketch")
    left_over = _confirmed(_left_over(members, links, sketches, percent), wordings, shingle_words, percent)
    links = links.union(stage(left_over, "near-duplicates"))
    found = connected_components(links)
    classes = texts.join(found, texts.first_id == found.id, "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        signed_docs.join(classes, ["set_a", "set_b", "n_shingles"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _signatures(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands, sketches = [], [], [], []
        for words in words_of(batch.column("text"), lower=True):
            for _, hashes in words.each_row():
                shingles = shingle_set(hashes, shingle_words)
                sizes.append(len(shingles))
                keys.append((shingles.sum(dtype=_U), mix(shingles ^ _U(0x5BD1E995)).sum(dtype=_U)))
                bands.append(signed(band_keys(shingles)) if len(shingles) else np.empty(0, np.int64))
                sketches.append(sketch(shingles))
        keys = signed(np.array(keys, _U).reshape(-1, 2))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1])]
            + [list_column(bands), list_column(sketches)],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
        )


def _shingles_of_their_own(wordings: DataFrame, shingle_words: int) -> DataFrame:
    """``id, own``: how many shingles of a text no other text of ``wordings`` has."""
    shingles = wordings.mapInArrow(lambda batches: _shingles(batches, shingle_words), "id long, shingle long")
    holders = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    return holders.where("n = 1").groupBy("id").agg(F.count("*").alias("own"))


def _shingles(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        for words in words_of(batch.column("text"), lower=True):
            sets = [shingle_set(hashes, shingle_words) for _, hashes in words.each_row()]
            owners = np.repeat(ids[words.first_row : words.first_row + len(sets)], [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(signed(np.concatenate(sets)))], names=["id", "shingle"])


def _left_over(members: DataFrame, links: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs in one bucket but not yet in one component, leaving out pairs inside the bucket's largest component.

    Sets of sizes m and n that are similar enough differ in at most
    ``(100 - percent) / (100 + percent) * (m + n)`` shingles; pairs whose
    sketches differ in more places are not formed.
    """
    found = connected_components(links)
    member = F.struct("own", "id", "size")
    placed = members.join(found, "id", "left").select("bucket", member.alias("b"), F.coalesce("component", "id").alias("component"))
    placed = stage(placed, "near-duplicates")
    largest = (
        placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.max_by("component", "n").alias("largest"), F.count("*").alias("components"))
        .where("components > 1").drop("components")
    )
    split = placed.join(largest, "bucket").join(sketches, F.col("b.id") == sketches.id).drop("id")
    split = stage(split, "near-duplicates")
    rest = split.where("component <> largest").select(
        "bucket", F.col("b").alias("a"), F.col("component").alias("component_a"), F.col("sketch").alias("sketch_a")
    )
    differing = " + ".join(f"bit_count(sketch[{i}] ^ sketch_a[{i}])" for i in range(SKETCH_BITS // 64))
    return rest.join(split, "bucket").where(
        "component <> component_a and (component = largest or b.id < a.id)"
        f" and {100 + percent} * ({differing}) <= {100 - percent} * (a.size + b.size)"
    )


def _confirmed(pairs: DataFrame, wordings: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full shingle sets are similar enough, as ids.

    A shingle that only one of all texts has is never common to a pair, but adds
    to the pair's union; pairs that this alone rules out are not compared.
    """
    pairs = pairs.where("a.id <> b.id").where(
        f"100 * (a.size - a.own) >= {percent} * (a.size + b.own) and 100 * (b.size - b.own) >= {percent} * (b.size + a.own)"
    )
    pairs = pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
    sides = pairs.join(wordings.toDF("a", "text_a"), "a").join(wordings.toDF("b", "text_b"), "b")
    return sides.mapInArrow(lambda batches: _similar(batches, shingle_words, percent), "a long, b long")


def _similar(batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int) -> Iterator[pa.RecordBatch]:
    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for words in words_of(texts, lower=True):
            for _, hashes in words.each_row():
                yield shingle_set(hashes, shingle_words)

    for batch in batches:
        linked = []
        for one, other in zip(sets(batch.column("text_a")), sets(batch.column("text_b")), strict=True):
            common = len(np.intersect1d(one, other, assume_unique=True))
            linked.append(100 * common >= percent * (len(one) + len(other) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
