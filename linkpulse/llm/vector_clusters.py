"""Clustering vectors around centroids with a vector-approximation file.

Next to each vector the index stores the cell that each of its components falls
into, a number of six bits. For a centroid, a table tells how near and how far
any value of a cell can be, so adding up table entries gives an interval for the
distance between the vector and the centroid. While centroids move, a round reads
the cells alone. It fetches a full vector only where intervals overlap or where
the vector has certainly changed its cluster, and corrects the sums of the two
clusters by it.

All numbers are integers, so results do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.sources.snapshots import stage

CELL_BITS = 6
#: Vectors that the borders of the cells are fitted to.
SAMPLE = 1000
#: Larger components are left out: squared distances would not fit into 64 bits.
LARGEST = 1 << 27
_SUMS = "cluster int, dimension int, total long"


@dataclass(frozen=True)
class Cells:
    """``borders[d]``: where the cells of dimension ``d`` start, and behind them the end of the last."""

    borders: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> Cells:
        """Cells of equal width over the sample, and two more for what lies below and above it."""
        start, end = sample.min(axis=0), sample.max(axis=0) + 1
        inner = start + (end - start) * np.arange(2**CELL_BITS - 1)[:, None] // (2**CELL_BITS - 2)
        return cls(np.vstack([np.minimum(lowest, start), inner, np.maximum(highest + 1, end)]).T)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the cell of every component."""
        found = [np.searchsorted(borders[1:-1], column, "right") for borders, column in zip(self.borders, vectors.T)]
        return np.array(found, np.int8).T.reshape(vectors.shape)


class DistanceTables:
    """Least and greatest squared distance between a centroid and the values of each cell."""

    def __init__(self, cells: Cells, centroids: np.ndarray):
        first, last = cells.borders[:, :-1], np.maximum(cells.borders[:, 1:] - 1, cells.borders[:, :-1])
        below, above = centroids[:, :, None] - last, first - centroids[:, :, None]
        self.least = np.square(np.maximum(np.maximum(below, above), 0)).reshape(len(centroids), -1)
        self.greatest = np.square(np.maximum(np.abs(centroids[:, :, None] - first), np.abs(below))).reshape(len(centroids), -1)
        self.offsets = np.arange(len(cells.borders)) * first.shape[1]

    def certain(self, cells: np.ndarray) -> np.ndarray:
        """The nearest centroid of each vector, or -1 where distance intervals overlap."""
        places = cells + self.offsets
        least = np.array([table[places].sum(axis=1) for table in self.least])
        greatest = np.array([table[places].sum(axis=1) for table in self.greatest])
        possible = least <= greatest.min(axis=0)
        return np.where(possible.sum(axis=0) == 1, possible.argmax(axis=0), -1)


def distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.square(vectors - centroid).sum(axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, the first of several."""
    return np.array([distances(vectors, centroid) for centroid in centroids]).argmin(axis=0)


def cluster_vectors(vectors: DataFrame, dimensions: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for the usable rows of ``vectors(vec_id, embedding)``.

    Components are multiplied by ``scale`` and rounded down. Centroids start as
    the ``clusters`` vectors whose ids have the smallest hashes, fewer if there are
    fewer vectors. In each round every vector joins the nearest centroid, the one
    with the smaller number in a tie, and centroids move to the mean of their
    vectors, rounded down; those without vectors stay. ``distance`` is squared;
    the inertias are its sums over the cluster and over all, null beyond 64 bits.

    Vectors that are null, of another length, or have a component that is null,
    not finite or beyond ``LARGEST`` after scaling are left out. Repeated rows
    count each. Other columns are not used; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = F.size("embedding") == dimensions
    usable &= F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    vectors = vectors.where(usable).select(F.monotonically_increasing_id().alias("row"), "vec_id", order.alias("order"), whole.alias("vector"))
    vectors = stage(vectors, "vectors")

    sample = np.array([row[0] for row in vectors.orderBy("order", "vector").limit(max(SAMPLE, clusters)).select("vector").collect()], np.int64)
    result = T.StructType([vectors.schema["vec_id"], *T.StructType.fromDDL("cluster int, distance long").fields])
    if not len(sample):
        return _with_inertia(spark.createDataFrame([], result), np.empty((0, dimensions), np.int64))
    reach = vectors.select("vector").mapInArrow(_reach, "dimension int, low int, high int").groupBy("dimension")
    reach = np.array(sorted(reach.agg(F.min("low"), F.max("high")).collect()), np.int64)
    cells = Cells.fitted(sample, reach[:, 1], reach[:, 2])
    columns = T.StructType([vectors.schema["row"], vectors.schema["vec_id"], vectors.schema["vector"], T.StructField("cells", T.ArrayType(T.ByteType()))])
    index = stage(vectors.select("row", "vec_id", "vector").mapInArrow(lambda batches: _indexed(batches, cells), columns), "vectors")

    centroids = sample[:clusters]
    sums = np.zeros((len(centroids), dimensions + 1), np.int64)
    before = None
    for _ in range(rounds):
        changed = index.select("row", "vector")
        if before is not None:
            tables = DistanceTables(cells, before), DistanceTables(cells, centroids)
            rows = index.select("row", "cells").mapInArrow(lambda batches, tables=tables: _to_fetch(batches, *tables), "row long")
            changed = changed.join(rows, "row", "left_semi")
        moves = changed.select("vector").mapInArrow(lambda batches, pair=(before, centroids): _moves(batches, *pair), _SUMS)
        for cluster, dimension, total in moves.groupBy("cluster", "dimension").agg(F.sum("total")).collect():
            sums[cluster, dimension] += total
        members = sums[:, -1:]
        before, centroids = centroids, np.where(members > 0, sums[:, :-1] // np.maximum(members, 1), centroids)

    tables = DistanceTables(cells, centroids)
    placed = index.select("vec_id", "vector", "cells").mapInArrow(lambda batches: _placed(batches, tables, centroids), result)
    return _with_inertia(stage(placed, "vectors"), centroids)


def _with_inertia(placed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds the centroids and the sums of distances, one row per cluster."""
    sums = dict(placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    fitting = lambda total: int(total) if total < 1 << 63 else None
    facts = [(i, fitting(total), fitting(sum(sums.values())), centroids[i].tolist()) for i, total in sums.items()]
    facts = placed.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    rows = batch.column(name)
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(rows), -1)


def _reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest and largest component of each dimension."""
    for batch in batches:
        if len(batch):
            found = _matrix(batch, "vector")
            columns = np.arange(found.shape[1]), found.min(axis=0), found.max(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in columns], names=["dimension", "low", "high"])


def _indexed(batches: Iterator[pa.RecordBatch], cells: Cells) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            found = cells.of(_matrix(batch, "vector"))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield batch.append_column("cells", pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel())))


def _to_fetch(batches: Iterator[pa.RecordBatch], before: DistanceTables, now: DistanceTables) -> Iterator[pa.RecordBatch]:
    """The rows that have not certainly stayed in their cluster."""
    for batch in batches:
        if len(batch):
            cells = _matrix(batch, "cells")
            old, new = before.certain(cells), now.certain(cells)
            yield batch.select(["row"]).filter(pa.array((old != new) | (new < 0)))


def _moves(batches: Iterator[pa.RecordBatch], before: np.ndarray | None, centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What vectors add to the sums of the cluster they join and take from those of the one they leave.

    The last dimension counts the vectors.
    """
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for batch in batches:
        if len(batch):
            vectors = np.pad(_matrix(batch, "vector"), ((0, 0), (0, 1)), constant_values=1)
            np.add.at(sums, nearest(vectors[:, :-1], centroids), vectors)
            if before is not None:
                np.subtract.at(sums, nearest(vectors[:, :-1], before), vectors)
    cluster, dimension = np.nonzero(sums)
    columns = pa.array(cluster, pa.int32()), pa.array(dimension, pa.int32()), pa.array(sums[cluster, dimension])
    yield pa.RecordBatch.from_arrays(list(columns), names=["cluster", "dimension", "total"])


def _placed(batches: Iterator[pa.RecordBatch], tables: DistanceTables, centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The cluster of each vector and its distance; only where intervals overlap is it compared with every centroid."""
    for batch in batches:
        if len(batch):
            vectors = _matrix(batch, "vector")
            cluster = tables.certain(_matrix(batch, "cells"))
            open_ = cluster < 0
            if open_.any():
                cluster[open_] = nearest(vectors[open_], centroids)
            columns = batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distances(vectors, centroids[cluster]))
            yield pa.RecordBatch.from_arrays(list(columns), names=["vec_id", "cluster", "distance"])
