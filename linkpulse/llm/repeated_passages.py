"""Removing long passages that an earlier document already holds.

Repeats are found level by level. Windows of half the wanted length are
compared first, thinned to those that every full window must contain (the one
with the smallest hash among its halves), so equal passages always meet while
few windows are shuffled. Only halves that several documents hold are extended
to twice their length; a text without any is not looked at again.

Whole copies are settled first: a copy of an earlier text loses every word that
lies in a window, and only the first copy takes part in the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.tokens import Words, list_column, signed, windows, words_of
from linkpulse.sources.snapshots import stage

_U = np.uint64


def _sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    size = 1
    while size < length and len(values):
        step = min(size, length - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _anchors(halves: np.ndarray, window: int) -> np.ndarray:
    """For each full window, the smallest hash among the half windows inside it."""
    return _sliding_min(halves, window - window // 2 + 1)


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for every row of ``docs(doc_id, text)``.

    A word goes when it lies in ``window`` consecutive words that also stand, in
    the same order, in a document with a smaller ``doc_id``. Words are what
    white space separates, compared as they are. Passages are judged on the
    input, so removing one never hides another. The kept words come back joined
    by one space; null text and texts without words come back empty. Texts
    shorter than ``window`` lose nothing. Rows repeated with the same ``doc_id``
    and text are one document and are answered each; rows without a ``doc_id``
    stay whole. Other columns are not used.
    """
    docs = docs.select("doc_id", "text")
    anchored = stage(
        docs.mapInArrow(lambda batches: _half_windows(batches, window), "doc_id long, n_words long, digest binary, anchors array<long>"),
        "passages",
    )
    first = anchored.where(f"n_words >= {window}").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = anchored.select("doc_id", "n_words", "digest").join(stage(first, "passages"), "digest").where("doc_id <> first_id").select("doc_id").distinct()
    halves = stage(
        anchored.where(f"n_words >= {window}").select("doc_id", "anchors").join(copies, "doc_id", "left_anti")
        .select("doc_id", F.explode("anchors").alias("anchor")),
        "passages",
    )
    repeated = halves.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    extended = halves.join(stage(repeated, "passages"), "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    full = stage(
        docs.join(extended, "doc_id").mapInArrow(
            lambda batches: _full_windows(batches, window), "doc_id long, at int, passage long"
        ),
        "passages",
    )
    holders = full.groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    later = (
        full.join(stage(holders.where("first_id < last_id").drop("last_id"), "passages"), "passage")
        .where("doc_id > first_id").groupBy("doc_id").agg(F.collect_list("at").alias("repeats"))
    )
    marked = later.withColumn("copy", F.lit(False)).unionByName(
        copies.select("doc_id", F.array().cast("array<int>").alias("repeats"), F.lit(True).alias("copy"))
    )
    return docs.join(marked, "doc_id", "left").mapInArrow(
        lambda batches: _kept_words(batches, window), "doc_id long, text string, n_words long, n_removed long"
    )


def _half_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, digests, anchors = batch.column("text"), [], [], []
        for words in words_of(texts):
            for row, hashes in words.each_row():
                counts.append(len(hashes))
                text = texts[row].as_buffer() if texts[row].is_valid else b""
                digests.append(hashlib.blake2b(text, digest_size=16).digest())
                anchors.append(signed(np.unique(_anchors(windows(hashes, window // 2), window))) if len(hashes) >= window else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), list_column(anchors)],
            names=["doc_id", "n_words", "digest", "anchors"],
        )


def _full_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
        repeated = batch.column("anchors")
        for words in words_of(batch.column("text")):
            found_ids, places, passages = [], [], []
            for row, hashes in words.each_row():
                wanted = repeated[row].values.to_numpy(zero_copy_only=False).view(_U)
                at = np.flatnonzero(np.isin(_anchors(windows(hashes, window // 2), window), wanted))
                found_ids.append(np.full(len(at), ids[row]))
                places.append(at)
                passages.append(windows(hashes, window)[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found_ids)), pa.array(np.concatenate(places), pa.int32()), pa.array(signed(np.concatenate(passages)))],
                names=["doc_id", "at", "passage"],
            )


def _kept_words(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        repeats, copies = batch.column("repeats"), batch.column("copy")
        texts, counts, removed = [], [], []
        for words in words_of(batch.column("text")):
            for i, (row, hashes) in enumerate(words.each_row()):
                keep = np.full(len(hashes), copies[row].as_py() is not True)
                if repeats[row].is_valid:
                    at = repeats[row].values.to_numpy(zero_copy_only=False)
                    covered = np.bincount(at, minlength=len(hashes) + 1) - np.bincount(at + window, minlength=len(hashes) + 1)
                    keep &= np.cumsum(covered)[: len(hashes)] == 0
                texts.append(_joined(words, words.rows[i] + np.flatnonzero(keep)))
                counts.append(len(hashes))
                removed.append(len(hashes) - int(keep.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc_id", "text", "n_words", "n_removed"],
        )


def _joined(words: Words, chosen: np.ndarray) -> str:
    """The chosen words of a slice, with one space between them."""
    if not len(chosen):
        return ""
    starts, lengths = words.starts[chosen], words.ends[chosen] - words.starts[chosen] + 1
    places = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
    out = words.data[np.minimum(places, len(words.data) - 1)]
    out[np.cumsum(lengths) - 1] = 0x20
    return out[:-1].tobytes().decode("utf-8")
