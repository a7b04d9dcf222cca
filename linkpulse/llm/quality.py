"""Choosing documents that read like known good ones, by importance resampling.

Two generative models count hashed words and word pairs: one over documents
labelled good, one over the whole table. A document's weight is the mean log
ratio of the two. The documents are then sampled without replacement in
proportion to their weights by the Gumbel top-k trick: noise is added to each
weight and the k highest sums are taken. The noise comes from a hash of
``doc_id``, so reruns agree.

How many to take follows from the labels: as many as lie above the weight that
best separates good from bad labelled documents. Half of the labelled documents
teach the model and the other half place that border, since a model rates its
own examples too high. With the default temperature
the noise decides only close to that border.

A few abusive words in normal prose hardly move a mean, so toxicity is judged
apart: words and word pairs that stand in many more toxic examples than expected
are rated, and a document is as toxic as the mean of its three strongest.
Documents above the toxicity that makes the fewest mistakes on held-back examples
are never taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.tokens import PUNCTUATED, Words, mix, signed, words_of
from linkpulse.sources.snapshots import stage

_U = np.uint64
BUCKETS = 1 << 16
HISTOGRAM_BINS = 4096
#: Added to seen and expected counts, so words too rare to judge stay neutral.
PRIOR = 2.0
#: Words and word pairs rated for toxicity: the most frequent ones that so many toxic examples share.
TOXIC_TERMS = 1 << 16
TOXIC_EXAMPLES = 3
#: So many of a document's terms decide; one alone may be chance.
STRONGEST = 3


def quality_sample(
    docs: DataFrame, labels: DataFrame, temperature: float = 0.005, labelled_rows: int = 20_000
) -> DataFrame:
    """``doc_id, weight, kept`` for every row of ``docs(doc_id, text)``.

    ``labels(doc_id, quality, toxic)``: good means ``quality`` 1 and not toxic,
    bad means ``quality`` 0 or toxic. At most ``labelled_rows`` labelled documents are
    used, chosen by hash; the other model counts every document. Null and
    wordless texts weigh 0, which is neutral. Without good examples nothing can
    be judged and everything is kept; without bad ones the border is the lowest
    weight of a good one. Documents that tie at the border are all kept, toxic
    ones never.
    """
    spark = docs.sparkSession
    examples = (
        labels.where("doc_id is not null and (quality is not null or toxic is not null)").groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("fine"), (F.coalesce(F.max("toxic"), F.lit(0)) > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    )
    examples = stage(
        examples.select("doc_id", "toxic", (F.col("fine") & ~F.col("toxic")).alias("good"), (F.xxhash64("doc_id", F.lit("part")) % 2 == 0).alias("taught")),
        "quality",
    )
    toxic = docs.select("doc_id", "text").join(F.broadcast(examples.where("taught and toxic").select("doc_id")), "doc_id")
    terms = (
        toxic.select("text").mapInArrow(_terms, "term long").groupBy("term").agg(F.count("*").alias("toxic")).where(F.col("toxic") >= TOXIC_EXAMPLES)
        .orderBy(F.desc("toxic"), "term").limit(TOXIC_TERMS).toPandas()
    )
    known_terms = terms["term"].to_numpy(np.int64).view(_U)
    order = np.argsort(known_terms)
    known_terms, in_toxic = known_terms[order], terms["toxic"].to_numpy(np.int64)[order]
    sent = spark.sparkContext.broadcast(known_terms)
    counted = (
        docs.select("doc_id", "text").join(F.broadcast(examples.where("taught").select("doc_id", "good")), "doc_id", "left")
        .select("text", F.coalesce("good", F.lit(False)).alias("good"))
        .mapInArrow(lambda batches: _counts(batches, sent.value), "bucket int, everywhere long, good long")
        .groupBy("bucket").agg(F.sum("everywhere").alias("everywhere"), F.sum("good").alias("good")).toPandas()
    )
    rated = _toxic_ratios(counted[counted["bucket"] >= BUCKETS], in_toxic, toxic.count(), docs.count())
    model = spark.sparkContext.broadcast((_log_ratios(counted[counted["bucket"] < BUCKETS]), known_terms[rated > 0], rated[rated > 0]))
    weighed = docs.select("doc_id", "text").mapInArrow(lambda batches: _weights(batches, *model.value), "doc_id long, weight double, toxicity double")
    uniform = (F.xxhash64(F.lit("gumbel"), "doc_id").bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    weighed = stage(weighed.withColumn("drawn", F.col("weight") - temperature * F.log(-F.log(uniform))), "quality")

    known = weighed.join(F.broadcast(examples.where("not taught")), "doc_id").select("weight", "toxicity", "toxic", "good").toPandas()
    good, bad = known["good"].eq(True), known["good"].eq(False)
    border = _border(known["weight"][good].to_numpy(), known["weight"][bad].to_numpy())
    civil = F.col("toxicity") <= _toxic_border(known["toxicity"].to_numpy(), known["toxic"].to_numpy(bool))
    wanted = weighed.where(civil & (F.col("weight") >= border)).count()
    lowest = nth_largest(weighed.where(civil), "drawn", wanted)
    return weighed.select("doc_id", "weight", (civil & F.coalesce(F.col("drawn") >= lowest, F.lit(True))).alias("kept"))


def nth_largest(df: DataFrame, column: str, n: int) -> float:
    """The ``n``-th largest value of a double column; minus infinity when there are fewer.

    Narrows the range with histograms of fixed size until few values are left
    in it, so neither a sort nor the values themselves reach one place.
    """
    low, high, total = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if n >= total:
        return float("-inf")
    if n <= 0:
        return float("inf")
    inside, above = total, 0
    while inside > HISTOGRAM_BINS and low < high:
        width = (high - low) / HISTOGRAM_BINS
        if low + width == low:
            break
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(HISTOGRAM_BINS - 1)).alias("bin")
        bins = df.where(F.col(column).between(low, high)).groupBy(place).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        ).collect()
        for found in sorted(bins, key=lambda b: -b["bin"]):
            if above + found["n"] >= n:
                low, high, inside = found["low"], found["high"], found["n"]
                break
            above += found["n"]
    if low == high or inside > HISTOGRAM_BINS:
        return low
    values = sorted((r[0] for r in df.where(F.col(column).between(low, high)).select(column).collect()), reverse=True)
    return values[n - above - 1]


def _features(hashes: np.ndarray) -> np.ndarray:
    """Buckets of the words and word pairs of one text; all pairs of a word with itself share a bucket."""
    return np.concatenate([hashes, mix(hashes[1:] - hashes[:-1])]).astype(_U) % _U(BUCKETS)


def _terms_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The full hashes of all words and word pairs of a slice, and the row of the slice that each is from."""
    rows = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    together = rows[1:] == rows[:-1]
    pairs = mix(words.hashes[1:] - words.hashes[:-1])[together]
    return np.concatenate([words.hashes, pairs]), np.concatenate([rows, rows[1:][together]])


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word and word pair once per text."""
    for batch in batches:
        for words in words_of(batch.column("text"), PUNCTUATED, lower=True):
            for _, hashes in words.each_row():
                terms = np.unique(np.concatenate([hashes, mix(hashes[1:] - hashes[:-1])]))
                yield pa.RecordBatch.from_arrays([pa.array(signed(terms))], names=["term"])


def _known_terms(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the texts of a slice hold a term of the sorted ``known``: rows of the slice and places in ``known``."""
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    terms, rows = _terms_of(words)
    places = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    found = known[places] == terms
    return rows[found], places[found]


def _counts(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Occurrences per bucket and, in the buckets after those, the number of texts that hold each of ``terms``."""
    everywhere, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    holders = np.zeros(len(terms), np.int64)
    for batch in batches:
        chosen = batch.column("good").to_numpy(zero_copy_only=False)
        for words in words_of(batch.column("text"), PUNCTUATED, lower=True):
            for row, hashes in words.each_row():
                found = np.bincount(_features(hashes).astype(np.int64), minlength=BUCKETS) if chosen[row] else None
                if found is not None:
                    good += found
            everywhere += _slice_counts(words)
            rows, places = _known_terms(words, terms)
            if len(rows):
                holders += np.bincount(np.unique(rows * len(terms) + places) % len(terms), minlength=len(terms))
    everywhere, good = np.concatenate([everywhere, holders]), np.concatenate([good, np.zeros_like(holders)])
    used = np.flatnonzero(everywhere)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array(everywhere[used]), pa.array(good[used])], names=["bucket", "everywhere", "good"]
    )


def _slice_counts(words) -> np.ndarray:
    """Bucket counts over all texts of a slice, without pairs across texts."""
    hashes = words.hashes
    pairs = np.delete(mix(hashes[1:] - hashes[:-1]), [r - 1 for r in np.unique(words.rows) if 0 < r < len(hashes)])
    return np.bincount((np.concatenate([hashes, pairs]) % _U(BUCKETS)).astype(np.int64), minlength=BUCKETS)


def _log_ratios(counted) -> np.ndarray:
    """Per bucket, the log of its probability in good documents over that in all; 0 where nothing is known."""
    everywhere, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    everywhere[counted["bucket"]], good[counted["bucket"]] = counted["everywhere"], counted["good"]
    if not good.sum():
        return np.zeros(BUCKETS)
    expected = everywhere * good.sum() / everywhere.sum()
    return np.log(good + PRIOR) - np.log(expected + PRIOR)


def _toxic_ratios(counted, in_toxic: np.ndarray, toxic_texts: int, texts: int) -> np.ndarray:
    """Per term, the log of the share of toxic examples that hold it over that of all texts."""
    holders = np.zeros(len(in_toxic))
    holders[counted["bucket"] - BUCKETS] = counted["everywhere"]
    return np.log(in_toxic + PRIOR) - np.log(holders * toxic_texts / max(texts, 1) + PRIOR)


def _weights(
    batches: Iterator[pa.RecordBatch], ratios: np.ndarray, terms: np.ndarray, toxic_ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights, toxicity = [], np.zeros(batch.num_rows)
        for words in words_of(batch.column("text"), PUNCTUATED, lower=True):
            weights += [float(ratios[_features(hashes)].mean()) if len(hashes) else 0.0 for _, hashes in words.each_row()]
            rows, places = _known_terms(words, terms)
            order = np.lexsort((-toxic_ratios[places], rows))
            rows, found = rows[order], toxic_ratios[places][order]
            strongest = np.arange(len(rows)) - np.searchsorted(rows, rows) < STRONGEST
            np.add.at(toxicity, words.first_row + rows[strongest], found[strongest] / STRONGEST)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(weights, pa.float64()), pa.array(toxicity)], names=["doc_id", "weight", "toxicity"]
        )


def _toxic_border(toxicity: np.ndarray, toxic: np.ndarray) -> float:
    """The highest toxicity to accept so that the fewest examples are judged wrongly; infinity where dropping never helps."""
    values = np.unique(toxicity)
    mistakes = np.searchsorted(np.sort(toxicity[toxic]), values, "right") + (~toxic).sum() - np.searchsorted(np.sort(toxicity[~toxic]), values, "right")
    if not len(values) or mistakes.min() == mistakes[-1]:
        return float("inf")
    best = int(np.flatnonzero(mistakes == mistakes.min())[-1])
    return float(values[best] + values[best + 1]) / 2


def _border(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that best tells good from bad examples, halfway between its neighbours."""
    if not len(good):
        return float("-inf")
    if not len(bad):
        return float(good.min())
    values = np.unique(np.concatenate([good, bad]))
    good, bad = np.sort(good), np.sort(bad)
    right = (len(good) - np.searchsorted(good, values)) / len(good) + np.searchsorted(bad, values) / len(bad)
    best = int(np.argmax(right))
    return float(values[best] if best == 0 else (values[best] + values[best - 1]) / 2)
