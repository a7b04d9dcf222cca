"""Mixing sources to target weights, as a curriculum that changes over training.

Every source has a share of the words to train on. Its weight changes over time:
favoured sources are drawn more towards the end, the others more at the start,
while all sources together supply words at an even rate. Integrating a source's
weight gives the words it has supplied by any time; inverting that assigns each
of its documents a training position between 0 and 1. Sorting by position, in
ranges, gives the order to train in.

A source that must supply more words than it has repeats its documents, at most
``max_repeats`` times. Sources need not fit anywhere: their documents are summed
up in buckets of a hash of ``doc_id``, so one source may hold most of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.sources.snapshots import stage

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096
#: How much the rate of a source changes from the start to the end, for the most and the least favoured weight.
DRIFT = 0.5


def source_targets(sizes: Sequence[tuple[str | None, int]], weights: Sequence[int], max_repeats: int) -> list[tuple[str | None, int, float, int]]:
    """``source, size, target, weight`` by source name, null last.

    ``weights`` repeat over the sources in that order. The targets sum to all
    sizes. None exceeds ``max_repeats`` times its source's size; what a source
    cannot take is shared by weight among the others.
    """
    named = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    rows = [(source, size, weights[i % len(weights)]) for i, (source, size) in enumerate(named)]
    left, full, open_rows = float(sum(size for _, size, _ in rows)), {}, rows
    while True:
        total = sum(weight for _, _, weight in open_rows)
        over = [r for r in open_rows if left * r[2] / total > max_repeats * r[1]]
        if not over:
            break
        full |= {source: float(max_repeats * size) for source, size, _ in over}
        left -= sum(max_repeats * size for _, size, _ in over)
        open_rows = [r for r in open_rows if r[0] not in full]
    return [(source, size, full[source] if source in full else left * weight / total, weight) for source, size, weight in rows]


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``doc_id, size, source_size, target, taken, positions`` for every row of ``docs(doc_id, text, source)``.

    ``size`` counts the words of the text, 0 for null. ``positions`` holds one
    training position per time the document is used, ``taken`` the words that
    makes. The words taken from a source differ from its ``target`` by less
    than its longest document. Documents without words take none and are used
    once. Null is a source of its own. An empty table gives an empty result.
    Repeated rows and rows without a ``doc_id`` are placed each. The list of
    sources, one row each, must fit on the Spark driver.
    """
    return _mixed(docs, weights, max_repeats).drop("row")


def _row_key() -> Column:
    """Tells rows apart, also those without a ``doc_id``; only repeated rows share it."""
    return F.xxhash64("doc_id", "source", "text")


def _mixed(docs: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """What ``mix_sources`` returns, and the key of each row."""
    spark = docs.sparkSession
    place = F.when(F.col("doc_id").isNull(), _row_key()).otherwise(F.xxhash64("doc_id"))
    sized = stage(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            _row_key().alias("row"), place.alias("place"), F.shiftrightunsigned(place, 52).cast("int").alias("bucket"),
        ),
        "mixing",
    )
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("words_before"))
    targets = source_targets([tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).collect()], weights, max_repeats)
    targets = spark.createDataFrame(_with_drift(targets), "source string, source_size long, target double, drift double")

    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
    placed = placed.join(buckets.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.bucket") == F.col("b.bucket")))
    placed = placed.select("doc_id", "row", "size", F.col("d.source").alias("source"), (F.col("words_before") + F.col("within")).alias("start"))
    placed = placed.alias("d").join(F.broadcast(targets).alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    middles = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda i: F.col("start") + i * F.col("source_size") + F.col("size") / 2)
    used = F.when(F.col("size") == 0, F.slice(middles, 1, 1)).otherwise(F.filter(middles, lambda words: words <= F.col("target")))
    positions = F.transform(used, lambda words: _time_when_supplied(F.when(F.col("target") > 0, F.least(words / F.col("target"), F.lit(1.0))).otherwise(0.0)))
    return placed.select(
        "doc_id", "row", "size", "source_size", "target", (F.size(used) * F.col("size")).cast("long").alias("taken"), positions.alias("positions")
    )


def training_order(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``docs`` in training order: each row as often as the mix uses it, with its ``position``; range-sorted by it."""
    uses = _mixed(docs, weights, max_repeats).groupBy("row").agg(F.sort_array(F.collect_list("positions")).alias("of_copies")).alias("uses")
    copy = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    own = [c for c in docs.columns if c != "position"]
    rows = docs.select(F.struct(*own).alias("own"), _row_key().alias("row_key")).withColumn("copy", copy)
    rows = rows.join(uses, F.col("row_key") == F.col("uses.row")).select("own.*", F.explode(F.get("of_copies", F.col("copy") - 1)).alias("position"))
    return rows.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")


def _with_drift(targets: list[tuple[str | None, int, float, int]]) -> list[tuple[str | None, int, float, float]]:
    """Give each source the slope of its weight; the slopes cancel out over all words."""
    if not targets:
        return []
    least, most = min(t[3] for t in targets), max(t[3] for t in targets)
    drifts = [DRIFT * (2 * (t[3] - least) / (most - least) - 1) if most > least else 0.0 for t in targets]
    total = sum(t[2] for t in targets)
    mean = sum(d * t[2] for d, t in zip(drifts, targets, strict=True)) / total if total else 0.0
    return [(source, size, target, (d - mean) / 2) for d, (source, size, target, _) in zip(drifts, targets, strict=True)]


def _time_when_supplied(share):
    """The time at which a source has supplied ``share`` of its words.

    Its rate at time t is 1 + drift * (2t - 1), so by t it has supplied
    (1 - drift) * t + drift * t^2; the root is written so that drift may be 0.
    """
    start = 1 - F.col("drift")
    return F.least(2 * share / (start + F.sqrt(start * start + 4 * F.col("drift") * share)), F.lit(1.0))
