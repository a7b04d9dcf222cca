"""Hashing the words of whole Arrow columns at once.

Tasks receive documents in Arrow batches. These helpers find the words of a
batch in its UTF-8 bytes and hash all of them with a few numpy operations, so
no Python code runs per word. Words are maximal runs of bytes of one class;
every separator is ASCII, so a character is never cut in two.

Null text has no words. A text of any length works: a batch is walked in
slices of whole documents, and memory follows the longest single document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
SLICE_BYTES = 1 << 20
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)


def _classes(punctuation_apart: bool) -> np.ndarray:
    classes = np.ones(256, np.uint8)
    if punctuation_apart:
        for byte in range(0x21, 0x7F):
            if not chr(byte).isalnum():
                classes[byte] = 2
    classes[list(SPACES)] = 0
    return classes


#: Words are what lies between white space.
PLAIN = _classes(punctuation_apart=False)
#: Runs of ASCII punctuation are words of their own.
PUNCTUATED = _classes(punctuation_apart=True)


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers that spreads every input bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


@lru_cache(maxsize=4)
def _byte_values(lower: bool) -> np.ndarray:
    byte = np.arange(256)
    if lower:
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    return mix(byte.astype(_U) + _U(1))


_powers = np.ones(1, _U)


def _power_table(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        factors = np.full(max(length, 2 * len(_powers)), _BASE)
        factors[0] = 1
        _powers = np.multiply.accumulate(factors)
    return _powers


@dataclass
class Words:
    """The words of some consecutive rows; row ``i`` owns ``hashes[rows[i]:rows[i + 1]]``."""

    first_row: int
    rows: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def each_row(self) -> Iterator[tuple[int, np.ndarray]]:
        for i in range(len(self.rows) - 1):
            yield self.first_row + i, self.hashes[self.rows[i] : self.rows[i + 1]]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the row offsets into them."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)), offsets


def words_of(
    texts: pa.Array, classes: np.ndarray = PLAIN, lower: bool = False, accents: bool = False
) -> Iterator[Words]:
    """The hashed words of every row, a slice of rows at a time.

    ``lower`` hashes A-Z as lower case; with ``accents`` also the capitals of Western European languages.
    """
    data, offsets = text_buffers(texts)
    row, rows = 0, len(texts)
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield _hashed(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], classes, lower, accents)
        row = stop


def _hashed(first_row: int, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, lower: bool, accents: bool) -> Words:
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(first_row, np.zeros(len(offsets), np.int64), np.empty(0, _U), data, none, none)
    kinds = classes[data]
    edge = np.empty(len(data), bool)
    edge[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=edge[1:])
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(edge)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    letters = data
    if accents:  # in UTF-8, À to Þ are 0xC3 and a byte 32 below that of the small letter
        letters = data.copy()
        letters[1:][(data[:-1] == 0xC3) & (data[1:] <= 0x9E) & (data[1:] != 0x97)] += 0x20
    hashes = np.add.reduceat(_byte_values(lower)[letters] * _power_table(int(lengths.max()))[place], starts)
    is_word = kinds[starts] > 0
    starts, lengths = starts[is_word], lengths[is_word]
    return Words(first_row, np.searchsorted(starts, offsets), mix(hashes[is_word]), data, starts, starts + lengths)


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash per window of ``length`` consecutive words, built by joining windows of half the length."""
    size = 1
    while size < length and len(hashes):
        step = min(size, length - size)
        hashes = mix(hashes[:-step] * _U(0xD6E8FEB86659FD93) + (hashes[step:] ^ _U(size + step)))
        size += step
    return hashes


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct windows of one text; a shorter text is one window as a whole."""
    return np.unique(windows(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as the signed numbers that a bigint column holds."""
    return values.astype(_U, copy=False).view(np.int64)


def list_column(rows: list[np.ndarray], kind: pa.DataType = pa.int64()) -> pa.Array:
    """An Arrow list column with one numpy array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
