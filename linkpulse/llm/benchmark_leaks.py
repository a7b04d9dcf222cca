"""Finding benchmark items inside documents, also when their names and numbers were changed.

Texts are turned into templates: every number, name and unit becomes a typed
placeholder, all other words stay in lower case. A capitalised word counts as a
name. Windows of template words are hash-joined between documents and benchmark.
A stretch of matching windows counts only if its slots are consistent: each
value of the item always corresponds to the same value in the document and the
other way round. Windows with placeholders are joined once more by their plain
words, which finds copies in another case, and once more with each number such as
1,500.50 and each run of names as a single placeholder, which finds copies whose
new numbers and names have more or fewer parts. An item shorter than a window is
found by its plain words where they stand apart, as a sentence or line of their own.

Only windows that the benchmark may hold leave a task. They are recognised by a
bit table of fixed size, whatever the number of items; the join then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.tokens import PUNCTUATED, Words, list_column, mix, signed, windows, words_of
from linkpulse.sources.snapshots import stage

_U = np.uint64
FILTER_BITS = 1 << 24
NUMBER, NAME, UNIT = _U(1), _U(2), _U(3)
#: Words that name a unit when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg t lb lbs oz gram grams kilogram kilograms ounce ounces pound pounds ton tons "
    "ml cl l liter liters litre litres gallon gallons s sec min h hr second seconds minute minutes hour hours "
    "day days week weeks month months year years dollar dollars cent cents euro euros percent degree degrees "
    "mph kmh kw kwh w v hz j n pa k c f"
).split()

_LETTERS = np.where(PUNCTUATED == 2, 0, PUNCTUATED).astype(np.uint8)
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
#: What may stand between the digits of one number.
_IN_NUMBER = np.isin(np.arange(256), [ord(c) for c in ".,':/"])
#: What may stand between the words of one name.
_IN_NAME = np.isin(np.arange(256), [ord(c) for c in " -'"])
#: What sets a short text apart from its neighbours.
_APART = np.isin(np.arange(256), [ord(c) for c in ".!?:;|()[]\"\n\r"])
#: Keeps windows over whole runs from meeting windows over single words.
_RUNS = _U(0xC2B2AE3D27D4EB4F)
_WINDOW = "id long, runs boolean, at int, first int, last int, length int, template long, slots array<long>"


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 5, share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, found``: documents that hold at least ``share`` of an item's windows.

    ``docs(doc_id, text)``, ``benchmark(item_id, text)``. ``found`` is the share
    of the item's windows of ``window`` template words that stand in the
    document. A shorter item counts where its words stand apart from the text
    around them, in any case. Null texts, texts without words and items of numbers
    alone match nothing, nor do windows of placeholders alone. Repeated items are reported each; repeated
    rows of a ``doc_id`` count as one text. Other columns are not used.
    """
    items = stage(
        benchmark.select(F.col("item_id").alias("id"), "text").where("item_id is not null")
        .mapInArrow(lambda batches: _template_windows(batches, window, None), _WINDOW),
        "benchmark",
    )
    known = docs.sparkSession.sparkContext.broadcast(_bit_table(items))
    seen = docs.select(F.col("doc_id").alias("id"), "text").where("doc_id is not null").mapInArrow(
        lambda batches: _template_windows(batches, window, known.value), _WINDOW
    )
    matches = seen.select(F.col("id").alias("doc_id"), F.col("at").alias("doc_at"), "template", F.col("slots").alias("doc_slots")).join(
        items.select(F.col("id").alias("item_id"), "runs", "at", "first", "last", "length", "template", "slots"), "template"
    )
    pairs = F.arrays_zip(F.col("slots").alias("item"), F.col("doc_slots").alias("doc"))
    stretches = matches.groupBy("doc_id", "item_id", "length", "runs", (F.col("doc_at") - F.col("at")).alias("shift")).agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")
    )
    one_to_one = " and ".join(f"size(array_distinct(pairs.{side})) = size(pairs)" for side in ("item", "doc"))
    stretches = stretches.withColumn("pairs", F.filter("pairs", lambda pair: pair["item"] != 0))
    return (
        stretches.where(one_to_one)
        .groupBy("doc_id", "item_id", "length")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"))
        .select("doc_id", "item_id", (F.col("places") / F.col("length")).alias("found"))
        .where(F.col("found") >= share)
    )


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 5, share: float = 0.8) -> DataFrame:
    """``docs`` less the documents that hold an item of ``benchmark``; all columns stay."""
    leaks = stage(benchmark_leaks(docs, benchmark, window, share).select("doc_id").distinct(), "benchmark")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def _bit_table(items: DataFrame) -> np.ndarray:
    """One bit per possible value of a window hash's low bits; its size doesn't depend on the items."""
    bit = F.col("template").bitwiseAND(FILTER_BITS - 1)
    words = items.groupBy(F.shiftright(bit, 3).alias("place")).agg(F.bit_or(F.expr("shiftleft(1, cast(template & 7 as int))")).alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    table[words["place"].to_numpy(np.int64)] = words["bits"].to_numpy(np.uint8)
    return table


def _template(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The template word at every place, the value it stands for (0 where a word stands for itself), and whether it continues a run."""
    starts, ends, hashes = words.starts, words.ends, words.hashes
    digits = np.concatenate([[0], np.cumsum(_DIGIT[words.data])])
    number = digits[ends] > digits[starts]
    second = words.data[np.minimum(starts + 1, len(words.data) - 1)]
    name = _CAPITAL[words.data[starts]] & ~number & ~(_CAPITAL[second] & (ends - starts > 1))
    unit = np.isin(hashes, _unit_hashes())
    unit[1:] &= number[:-1]
    unit[:1] = False
    slot = number | name | unit
    template = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, hashes)))
    continues = np.zeros(len(hashes), bool)
    one_number = number[1:] & number[:-1] & (starts[1:] == ends[:-1] + 1) & _IN_NUMBER[words.data[ends[:-1]]]
    one_number &= _DIGIT[words.data[ends[:-1] - 1]] & _DIGIT[words.data[starts[1:]]]
    one_name = name[1:] & name[:-1] & (starts[1:] == ends[:-1] + 1) & _IN_NAME[words.data[ends[:-1]]]
    continues[1:] = one_number | one_name
    continues[words.rows[:-1][words.rows[:-1] < len(hashes)]] = False
    return template, np.where(slot, hashes | _U(1), _U(0)), continues


def _unit_hashes() -> np.ndarray:
    return np.concatenate([w.hashes for w in words_of(pa.array(UNITS), _LETTERS, lower=True)])


def _template_windows(batches: Iterator[pa.RecordBatch], window: int, known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").cast(pa.int64()).to_numpy(zero_copy_only=False)
        for words in words_of(batch.column("text"), _LETTERS, lower=True, accents=True):
            short = _short_texts(words, window, items=known is None)
            row, hashes = (column[_may_be_known(short[1], known)] for column in short)
            one, none = np.ones(len(row), np.int32), np.zeros(len(row), np.int32)
            yield _windows_batch(ids[words.first_row + row], False, none, none, none, one, hashes, np.zeros((len(row), 1), _U))
            if len(words.hashes) < window:
                continue
            template, values, continues = _template(words)
            every, begins = np.arange(len(values) + 1), np.append(np.flatnonzero(~continues), len(values))
            place = np.arange(len(values)) - np.repeat(begins[:-1], np.diff(begins))
            runs = np.add.reduceat(mix(values + place.astype(_U) * _RUNS), begins[:-1]) | _U(1)
            runs = np.where(values[begins[:-1]] == 0, _U(0), runs)
            free = runs.copy()
            if known is None:  # a capitalised word just before or after a copy joins the name at its edge, which may then be any
                edges = np.searchsorted(begins, words.rows)
                edges = np.concatenate([edges[:-1], edges[1:] - 1])[np.tile(np.diff(words.rows) > 0, 2)]
                free[edges[template[begins[edges]] == NAME]] = 0
            for in_runs, begin, hashed, slots, fewest, most in (
                (False, every, template, values, 1, window),
                (False, every, words.hashes, np.zeros_like(values), 0, window - 1),
                (True, begins, template[begins[:-1]] ^ _RUNS, free, 1, window),
            ):
                if len(hashed) < window:
                    continue
                rows = np.searchsorted(begin, words.rows)
                counts = np.maximum(np.diff(rows) - window + 1, 0)
                row = np.repeat(np.arange(len(counts)), counts)
                within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = rows[row] + within
                literal = np.concatenate([[0], np.cumsum((runs if in_runs else values) == 0)])
                literals = literal[at + window] - literal[at]
                hashes = windows(hashed, window)
                chosen = (literals >= fewest) & (literals <= most)
                chosen &= _may_be_known(hashes[at], known)
                places, row = at[chosen], row[chosen]
                starts = words.rows[row]
                yield _windows_batch(
                    ids[words.first_row + row], in_runs, within[chosen], begin[places] - starts, begin[places + window] - window - starts,
                    words.rows[row + 1] - starts - window + 1, hashes[places], slots[places[:, None] + np.arange(window)],
                )


def _windows_batch(ids, runs: bool, at, first, last, length, hashes: np.ndarray, slots: np.ndarray) -> pa.RecordBatch:
    places = [pa.array(column, pa.int32()) for column in (at, first, last, length)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(np.full(len(ids), runs)), *places, pa.array(signed(hashes)), list_column(list(signed(slots)))],
        names=["id", "runs", "at", "first", "last", "length", "template", "slots"],
    )


def _may_be_known(hashes: np.ndarray, known: np.ndarray | None) -> np.ndarray:
    """Which hashes the bit table ``known`` may hold; all without a table."""
    if known is None:
        return np.ones(len(hashes), bool)
    low = (hashes & _U(FILTER_BITS - 1)).astype(np.int64)
    return (known[low >> 3] >> (low & 7).astype(np.uint8)) & 1 == 1


def _short_texts(words: Words, window: int, items: bool) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of fewer than ``window`` words that stand apart, once per text: their row and hash.

    Of ``items`` only whole texts count, unless all their words are numbers.
    """
    starts, ends, rows = words.starts, words.ends, words.rows
    edge = np.zeros(len(starts) + 1, bool)
    if not items:
        marks = np.concatenate([[0], np.cumsum(_APART[words.data])])
        edge[1:-1] = marks[starts[1:]] > marks[ends[:-1]]
    edge[rows] = True
    digits = np.concatenate([[0], np.cumsum(_DIGIT[words.data])])
    plain = np.concatenate([[0], np.cumsum(digits[ends] == digits[starts])])
    found_rows, found = [np.empty(0, np.int64)], [np.empty(0, _U)]
    begins = np.flatnonzero(edge[:-1])
    row = np.searchsorted(rows, begins, "right") - 1
    for length in range(1, window):
        fits = begins + length <= rows[row + 1]
        at, its_row = begins[fits], row[fits]
        apart = edge[at + length] & (plain[at + length] > plain[at])
        if items:
            apart &= at + length == rows[its_row + 1]
        found_rows.append(its_row[apart])
        found.append(windows(words.hashes, length)[at[apart]])
    found_rows, found = np.concatenate(found_rows), np.concatenate(found)
    order = np.lexsort((found, found_rows))
    found_rows, found = found_rows[order], found[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (found_rows[1:] != found_rows[:-1])
    return found_rows[first], found[first]
