"""Removing lines that many documents share, such as menus and notices.

Runs of line hashes, each sorted, are kept in levels. Documents come in batches,
newest first. Each batch is merged against the runs: lines that no run holds are
new and stay in the newest document of the batch that has them, of all others
only the number of documents is kept. The batch becomes a run of its own. When a
level is full its runs are merged into one run of the next level and their
numbers of documents added up, so a batch always meets few runs, however many
came before it. In the end the runs tell which lines are repeated, and where each stays.
These are few, so every task gets the list and drops them where it reads the texts.

All of it is DataFrame code; a line is a pair of 64-bit hashes while it travels.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linkpulse.sources.snapshots import stage, stage_result

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINE = ["line_a", "line_b"]
#: So many repeated lines travel to every executor at most; more are joined with the documents instead.
MAX_LISTED = 1 << 19
GONE = "places of dropped lines"


class SortedRuns:
    """In how many documents each line was seen so far, and which one keeps it: ``line_a, line_b, docs, holder``."""

    def __init__(self, fan_in: int = 4):
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of documents that no run has seen; of a new line the largest ``doc_id`` is the holder."""
        counted = lines.groupBy(LINE).agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("holder"))
        for run in self.runs():
            counted = counted.join(run.select(*LINE, F.col("docs").alias("before")), LINE, "left")
            counted = counted.select(*LINE, "docs", F.when(F.col("before").isNull(), F.col("holder")).alias("holder"))
        self._put(counted, 0)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def repeated(self, min_docs: int) -> DataFrame:
        """``line_a, line_b, holder`` of the lines that at least ``min_docs`` documents have."""
        return _merged(self.runs()).where(F.col("docs") >= min_docs).drop("docs")

    def _put(self, lines: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stage(lines.repartition(*LINE).sortWithinPartitions(*LINE), "line-runs"))
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._put(_merged(full), level + 1)


def _merged(runs: list[DataFrame]) -> DataFrame:
    """One row per line; only the run that saw it first names a holder."""
    return reduce(DataFrame.union, runs).groupBy(LINE).agg(F.sum("docs").alias("docs"), F.max("holder").alias("holder"))


def line_key(line: Column) -> Column:
    """What makes two lines the same: no white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def without_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4, fan_in: int = 2
) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``n_lines, n_dropped`` added.

    A line of at least ``min_chars`` characters that ``min_docs`` or more
    documents hold stays only in the one with the largest ``doc_id``, there as
    often as it occurs. Shorter lines always stay. Null text counts as one empty
    line and comes back empty. Rows repeated with the same ``doc_id`` and text are
    one document and are answered each; rows without a ``doc_id`` stay whole. All other
    columns are returned as they are; columns called ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    repeated = stage_result(lambda: _repeated_lines(docs, min_chars, min_docs, batches, fan_in), "lines")
    text = F.coalesce("docs.text", F.lit(""))
    split = F.split(text, "\n", -1)
    if repeated.count() <= MAX_LISTED:
        is_gone = _listed(repeated.collect(), min_chars)
        keys = F.transform(split, line_key)
        gone = F.filter(F.transform(keys, lambda key, at: F.when(is_gone(key, F.col("docs.doc_id")), at)), F.isnotnull)
        joined = docs.alias("docs").select("docs.*", gone.alias(GONE)).alias("docs")
        gone = F.col(GONE)
    else:
        dropped = stage_result(lambda: _dropped_lines(docs, repeated, min_chars), "lines")
        joined = docs.alias("docs").join(dropped.alias("lines"), F.col("docs.doc_id") == F.col("lines.doc_id"), "left")
        gone = F.coalesce("lines.dropped", F.array().cast("array<int>"))
    changed = {
        "text": F.when(F.size(gone) == 0, text).otherwise(F.array_join(_without(split, gone), "\n")),
        "n_lines": F.size(split).cast("long"),
        "n_dropped": F.size(gone).cast("long"),
    }
    names = list(dict.fromkeys([*docs.columns, *changed]))
    return joined.select(*[changed.get(name, F.col(f"docs.`{name}`")).alias(name) for name in names])


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, at, line_a, line_b`` of every line that is long enough to be dropped."""
    split = F.split("text", "\n", -1)
    lines = docs.select("doc_id", F.posexplode(split).alias("at", "line")).select("doc_id", "at", line_key(F.col("line")).alias("line"))
    lines = lines.where(F.col("doc_id").isNotNull() & (F.length("line") >= min_chars))
    return lines.select("doc_id", "at", *[half.alias(name) for name, half in zip(LINE, _hashes(F.col("line")), strict=True)])


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def _repeated_lines(docs: DataFrame, min_chars: int, min_docs: int, batches: int, fan_in: int) -> DataFrame:
    """``line_a, line_b, holder`` of the lines that ``min_docs`` documents share."""
    lines = stage(_long_lines(docs, min_chars).drop("at"), "lines")
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = F.size(F.filter(F.lit(sorted(set(cuts))).cast("array<long>"), lambda cut: cut < F.col("doc_id")))
    runs = SortedRuns(fan_in)
    for number in reversed(range(len(set(cuts)) + 1)):
        runs.add(lines.where(batch == number))
    return runs.repeated(min_docs)


def _listed(repeated: list[Row], min_chars: int) -> Callable[[Column, Column], Column]:
    """Whether the document ``doc_id`` loses the line with a key, looked up in a hash table that is part of the query.

    So the texts are read and changed in place; none is sent anywhere to meet its lines.
    """
    table: list[list[tuple[int, int, int]]] = [[] for _ in range(max(1, len(repeated)))]
    for line_a, line_b, holder in repeated:
        table[line_a % len(table)].append((line_a, line_b, holder))
    buckets = F.from_json(F.lit(json.dumps(table, separators=(",", ":"))), "array<array<array<bigint>>>")

    def is_gone(key: Column, doc_id: Column) -> Column:
        line_a, line_b = _hashes(key)
        bucket = F.get(buckets, F.pmod(line_a, F.lit(len(table))).cast("int"))
        return (F.length(key) >= min_chars) & F.exists(bucket, lambda line: (line[0] == line_a) & (line[1] == line_b) & (line[2] != doc_id))

    return is_gone


def _dropped_lines(docs: DataFrame, repeated: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, dropped``: the places of the lines that a document loses, sorted."""
    return (
        _long_lines(docs, min_chars).join(repeated, LINE).where("doc_id <> holder")
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    )


def _without(items: Column, places: Column) -> Column:
    """``items`` less those at the sorted ``places``: the stretches between them, put together."""
    ends = F.concat(F.array(F.lit(-1)), places, F.array(F.size(items)))
    return F.flatten(
        F.transform(F.sequence(F.lit(1), F.size(ends) - 1), lambda i: F.slice(items, F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1))
    )
