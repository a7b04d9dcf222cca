"""Fingerprints of texts by prefix hashes.

A polynomial hash of every prefix of a text (modulo 2^64) answers whether two
spans are equal, wherever they stand: the hash of a span is the difference of
two prefixes, moved to the start. A fingerprint keeps such hashes for some
dozens of evenly spaced prefixes and, in the same way, tails. Two fingerprints
tell how far two texts agree from the start and from the end by binary search.

What agrees between two differences may have moved, so further prefixes end where
the text itself says so: after characters whose hash ends in enough zero bits.
Equal stretches are cut at the same places in both texts, and the spans between
the cuts are compared in order.

A fingerprint is text: length, hash of the whole, spacing, prefixes, tails, cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.tokens import mix, windows

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
MARKS = 32
_DIGITS = 8
#: At most so many cuts; each follows from so many characters.
CUTS = 64
CUT_CHARS = 8
_CUT = np.dtype([("bits", "u1"), ("place", ">u4"), ("prefix", ">u8")])
_powers = {_BASE: np.ones(1, _U), _INVERSE: np.ones(1, _U)}


def _power_table(length: int, base: int = _BASE) -> np.ndarray:
    if len(_powers[base]) < length:
        factors = np.full(max(length, 2 * len(_powers[base])), _U(base))
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:length]


def prefix_hashes(text: str) -> np.ndarray:
    """The hash of every prefix of ``text``, the empty one first."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(_U)
    return np.concatenate([np.zeros(1, _U), np.cumsum(mix(codes + _U(1)) * _power_table(len(codes)), dtype=_U)])


def span_hash(prefixes: np.ndarray, start: int, stop: int) -> int:
    """The hash of the text between two places; equal spans of any texts have equal hashes."""
    return (int(prefixes[stop]) - int(prefixes[start])) * pow(_INVERSE, start, 1 << 64) % (1 << 64)


def fingerprint(text: str) -> str:
    """The fingerprint of one text."""
    prefixes = prefix_hashes(text)
    length, spacing = len(text), 1
    while length > spacing * MARKS:
        spacing *= 2
    marks = np.arange(spacing, length + 1, spacing)
    tails = (prefixes[-1:] - prefixes[length - marks]) * _power_table(length + 1, _INVERSE)[length - marks]
    spans = np.concatenate([prefixes[marks], tails])
    hashes = mix(np.concatenate([spans, prefixes[-1:]])).byteswap().tobytes().hex()
    parts = [hashes[i : i + _DIGITS] for i in range(0, 16 * len(spans), 16)]
    return ".".join([f"{length:x}", hashes[-16:], f"{spacing:x}", "".join(parts[: len(marks)]), "".join(parts[len(marks) :]), _cuts(text, prefixes)])


def _cuts(text: str, prefixes: np.ndarray) -> str:
    """The zero bits asked for, then per cut its zero bits, its place and its prefix hash; the end is a cut always."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(_U)
    hashes = windows(mix(codes + _U(1)), CUT_CHARS) if len(text) >= CUT_CHARS else codes[:0]
    bits, at, found = 0, np.arange(len(hashes)), hashes
    while len(at) > CUTS and bits < 63:
        bits += 1
        fits = found & _U((1 << bits) - 1) == 0
        at, found = at[fits], found[fits]
    cuts = np.empty(len(at) + 1, _CUT)
    cuts["bits"][:-1] = np.bitwise_count((found & (~found + _U(1))) - _U(1))
    cuts["place"][:-1] = at + CUT_CHARS
    cuts[-1] = 255, len(text), 0
    cuts["prefix"] = prefixes[cuts["place"]]
    return f"{bits:02x}{cuts.tobytes().hex()}"


@lru_cache(maxsize=8)
def _spans(cuts: str, bits: int) -> list[tuple[int, int]]:
    """Length and hash of the spans between the cuts that have at least ``bits`` zero bits."""
    cuts = np.frombuffer(bytes.fromhex(cuts[2:]), _CUT)
    cuts = cuts[cuts["bits"] >= bits]
    places, prefixes = np.append(0, cuts["place"].astype(np.int64)), np.append(_U(0), cuts["prefix"].astype(_U))
    hashes = np.diff(prefixes) * _power_table(int(places[-1]) + 1, _INVERSE)[places[:-1]]
    return list(zip(np.diff(places).tolist(), hashes.tolist(), strict=True))


def _common_spans(one: list[tuple[int, int]], other: list[tuple[int, int]]) -> int:
    """The most characters in spans that both lists hold in the same order."""
    shared = set(one) & set(other)
    one, other = [s for s in one if s in shared], [s for s in other if s in shared]
    if one == other:
        return sum(length for length, _ in one)
    best = [0] * (len(other) + 1)
    for span in one:
        before = 0
        for i, candidate in enumerate(other, 1):
            above = best[i]
            best[i] = max(above, best[i - 1], before + span[0] if span == candidate else 0)
            before = above
    return best[-1]


def likeness(one: str, other: str) -> float:
    """The share of the longer text that both texts have in common, in the same order, from 0 to 1; 1 for equal texts.

    Stretches between differences count from cut to cut, or only the two ends where that is more.
    """
    if one == other:
        return 1.0
    a, b = one.split("."), other.split(".")
    spacing = max(int(a[2], 16), int(b[2], 16))
    common = sum(_agreement(a[side], int(a[2], 16), b[side], int(b[2], 16), spacing) for side in (3, 4))
    bits = max(int(a[5][:2], 16), int(b[5][:2], 16))
    common = max(common, _common_spans(_spans(a[5], bits), _spans(b[5], bits)))
    longer, shorter = sorted((int(a[0], 16), int(b[0], 16)), reverse=True)
    return min(common, shorter) / longer


def _agreement(one: str, one_spacing: int, other: str, other_spacing: int, spacing: int) -> int:
    """How many characters agree, to a multiple of ``spacing``: once hashes differ, all longer ones do."""

    def at(marks: str, step: int, n: int) -> str:
        place = (n * spacing // step - 1) * _DIGITS
        return marks[place : place + _DIGITS]

    low, high = 0, min(len(one) * one_spacing, len(other) * other_spacing) // _DIGITS // spacing
    while low < high:
        middle = (low + high + 1) // 2
        if at(one, one_spacing, middle) == at(other, other_spacing, middle):
            low = middle
        else:
            high = middle - 1
    return low * spacing


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version that ends like the next document.

    For each row of ``docs(doc_id, text)``: ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``. The edited text
    has its last third replaced by the start of the next document by descending
    ``doc_id``; after the last comes the first. Null text counts as empty. Rows
    that share a ``doc_id`` follow each other in the order of their texts.
    Rows without a ``doc_id`` come after all others. Other columns are not used.

    Rows are spread over ranges of ``doc_id`` and sorted there; the first row of
    each range also goes to the range before it, so every row meets its next one
    and each text is shuffled once. Ranges hold about equally many rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * partitions  # several to a partition, so that their sizes even out
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)])).first()[0] or []
    docs = docs.withColumn("range", F.size(F.filter(F.lit(sorted(set(cuts))).cast("array<long>"), lambda cut: cut <= F.col("doc_id"))))
    firsts = sorted(docs.groupBy("range").agg(F.max("doc_id")).collect())
    guests = spark.createDataFrame(
        [(first, firsts[(i + 1) % len(firsts)][0]) for i, (_, first) in enumerate(firsts)], "first_id long, guest_of int"
    )
    spread = (
        docs.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
        .select("doc_id", "text", F.explode(F.expr(
            "if(guest_of is null, array(struct(range as range, false as guest)), array(struct(range as range, false as guest), struct(guest_of as range, true as guest)))"
        )).alias("to"))
        .select("doc_id", "text", "to.range", "to.guest")
    )
    ordered = spread.repartition(partitions, "range").sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), "text")
    return ordered.mapInArrow(
        _compared,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    before = None
    for batch in batches:
        rows = []
        for doc_id, text, guest in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("guest").to_pylist(), strict=True):
            text = text.as_py()
            print_ = fingerprint(text)
            if before is not None:
                rows.append(_row(*before, text, print_))
            before = None if guest else (doc_id, text, print_)
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _row(doc_id: int, text: str, own: str, following: str, following_print: str) -> tuple:
    replaced = len(text) // 3
    edited = text[: len(text) - replaced] + following[:replaced]
    edited_print = fingerprint(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, own, edited_print, likeness(own, edited_print), likeness(own, following_print)
