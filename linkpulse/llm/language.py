"""Telling the language of texts from hashed subwords.

A text is the average of the embeddings of its letter triples, hashed into a
fixed table; a linear softmax on top gives the languages. Both are trained by
stochastic gradient descent in numpy on a bounded sample of labelled texts. A
part of the sample is held back to calibrate: it sets the temperature of the
softmax, so scores are probabilities, and the score below which an answer
should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.tokens import text_buffers

BUCKETS = 4096
DIMENSIONS = 16
UNKNOWN = "und"
_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() or b >= 0x80 for b in range(256)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
#: Bytes as the subwords see them: letters in lower case, one separator for all else.
_BYTES = np.where(_LETTER, _LOWER, 0x20).astype(np.uint32)


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # one row per bucket, one column per language
    bias: np.ndarray
    accept: float


def subword_counts(data: np.ndarray) -> np.ndarray:
    """How often each bucket occurs among the letter triples of a text's bytes; word borders count as a letter."""
    letters = np.concatenate([[np.uint32(0x20)], _BYTES[data], [np.uint32(0x20)]]).astype(np.uint32)
    triples = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    triples = triples[letters[1:-1] != 0x20]
    return np.bincount((triples * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BUCKETS)


def identify_languages(docs: DataFrame, examples: DataFrame, labelled_rows: int = 2000, precision: float = 0.99) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs(doc_id, text)``.

    ``examples(doc_id, text, lang)`` teaches the languages; at most
    ``labelled_rows`` of its rows with a text and a language are used, chosen by
    hash. Every text is judged whole. ``score`` is the probability of the
    language; ``accepted`` tells whether answers with such scores were right at
    least ``precision`` of the time on held-back examples. Texts that are null
    or have no letter get ``und`` and 0, as does everything when there are no
    examples. Other columns are not used.
    """
    sample = (
        examples.where("lang is not null and text is not null").select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(labelled_rows)
    )
    chosen = F.broadcast(sample.select("doc_id").distinct())
    rows = examples.where("lang is not null and text is not null").select("doc_id", "text", "lang").join(chosen, "doc_id")
    rows = rows.mapInArrow(_counted, "doc_id long, lang string, buckets binary, counts binary").toPandas()
    model = docs.sparkSession.sparkContext.broadcast(train(rows.sort_values(["doc_id", "lang"]), precision))
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _judged(batches, model.value), "doc_id long, lang_pred string, score double, accepted boolean"
    )


def train(rows, precision: float, passes: int = 6, rate: float = 2.0, seed: int = 7) -> Model | None:
    """Fit a model to rows of ``lang``, ``buckets`` and ``counts``; every fifth row only calibrates it."""
    languages = sorted(set(rows["lang"]))
    texts = [(np.frombuffer(b, np.int32), np.frombuffer(c, np.float32)) for b, c in zip(rows["buckets"], rows["counts"], strict=True)]
    right = np.array([languages.index(lang) for lang in rows["lang"]], int)
    keep = np.array([len(b) > 0 for b, _ in texts], bool)
    if not keep.any():
        return None
    texts, right = [t for t, k in zip(texts, keep, strict=True) if k], right[keep]
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    held_back = np.arange(len(texts)) % 5 == 4
    for step in range(passes):
        for i in random.permutation(np.flatnonzero(~held_back)):
            buckets, shares = texts[i]
            average = shares @ embeddings[buckets]
            error = _softmax(average @ weights + bias)
            error[right[i]] -= 1
            error *= rate * (1 - step / passes)
            embeddings[buckets] -= np.outer(shares, weights @ error) * 10
            weights -= np.outer(average, error)
            bias -= error * 0.1
    scores = embeddings @ weights
    known = np.flatnonzero(held_back) if held_back.any() else np.arange(len(texts))
    raw = np.array([texts[i][1] @ scores[texts[i][0]] + bias for i in known])
    loss = lambda t: -np.log(_softmax(raw * t)[np.arange(len(known)), right[known]] + 1e-12).mean()
    sharpness = min(np.geomspace(0.1, 10, 41), key=loss)
    found = _softmax(raw * sharpness)
    order = np.argsort(-found.max(axis=1), kind="stable")
    correct = np.cumsum(found.argmax(axis=1)[order] == right[known][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(correct >= precision)
    accept = float(found.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return Model(languages, scores * sharpness, bias * sharpness, accept)


def _softmax(raw: np.ndarray) -> np.ndarray:
    raised = np.exp(raw - raw.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _each_text(texts: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_buffers(texts)
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        yield data[start:stop]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, shares = [], []
        for data in _each_text(batch.column("text")):
            counts = subword_counts(data)
            used = np.flatnonzero(counts)
            buckets.append(used.astype(np.int32).tobytes())
            shares.append((counts[used] / max(1, counts.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), batch.column("lang"), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
            names=["doc_id", "lang", "buckets", "counts"],
        )


def _judged(batches: Iterator[pa.RecordBatch], model: Model | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, scores, accepted = [], [], []
        for data in _each_text(batch.column("text")):
            counts = subword_counts(data) if model and _has_letter(data) else None
            if counts is None:
                language, score = UNKNOWN, 0.0
            else:
                found = _softmax(counts @ model.scores / max(1, counts.sum()) + model.bias)
                language, score = model.languages[int(found.argmax())], float(found.max())
            languages.append(language)
            scores.append(score)
            accepted.append(counts is not None and score >= model.accept)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            names=["doc_id", "lang_pred", "score", "accepted"],
        )


def _has_letter(data: np.ndarray) -> bool:
    """Whether a text has a letter of any script."""
    letters = _LETTER[data]
    if (letters & (data < 0x80)).any():
        return True
    return bool(letters.any()) and any(map(str.isalpha, data.tobytes().decode("utf-8")))
