"""Clustering through cells against plain numpy on full vectors."""

import hashlib
import math

import numpy as np
import pytest

from linkpulse.llm import vector_clusters as module
from linkpulse.llm.vector_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, row string"


def plain_clusters(rows, dimensions, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) and abs(x) < 2**21 for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest())
    centroids = np.array([v for _, v in order[:clusters]], np.int64)
    vectors = np.array([v for _, v in kept], np.int64)
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            for c in set(nearest.tolist()):
                centroids[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    least = distances.min(axis=1)
    return sorted(
        (str(i), int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), centroids[c].tolist())
        for (i, _), c, d in zip(kept, nearest, least)
    )


def made_up_vectors(dimensions=8, count=600):
    """Invented vectors around five centres, with copies, ties and unusable rows."""
    pick = np.random.default_rng(4)
    centres = pick.normal(0, 1, (5, dimensions))
    vectors = (centres[pick.integers(0, 5, count)] + pick.normal(0, 0.4, (count, dimensions))).astype(np.float32).tolist()
    vectors += [vectors[0]] * 50 + [[0.0] * dimensions, [1000.0] + [0.0] * (dimensions - 1)]
    odd = [None, [], [0.5] * (dimensions - 1), [None] + [0.5] * (dimensions - 1), [math.nan] * dimensions, [math.inf] + [0.0] * (dimensions - 1), [3e38] * dimensions]
    return [(i, v, "x", "y") for i, v in enumerate(vectors + odd)] + [(3, vectors[3], "x", "y"), (None, vectors[5], "x", "y")]


@pytest.mark.parametrize("cell_bits", [2, 6])
def test_equals_clustering_of_full_vectors(spark, monkeypatch, cell_bits):
    monkeypatch.setattr(module, "CELL_BITS", cell_bits)
    rows = made_up_vectors()
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), dimensions=8, clusters=7, rounds=4).collect()
    assert sorted((str("" if r[0] is None else r[0]), *r[1:]) for r in found) == sorted(
        (i.replace("None", ""), *rest) for i, *rest in plain_clusters(rows, 8, 7, 4)
    )


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.5, 0.25], "x", "y"), (2, [-0.5, 0.0], "x", "y")]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=2).collect()
    assert sorted(r["distance"] for r in found) == [0, 0]
    assert len({r["cluster"] for r in found}) == 2


def test_empty_table(spark):
    found = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]


def test_intervals_hold_every_distance():
    pick = np.random.default_rng(1)
    vectors = pick.integers(-50, 50, (500, 6))
    cells = module.Cells.fitted(vectors[:20], vectors.min(axis=0), vectors.max(axis=0))
    centroids = pick.integers(-60, 60, (4, 6))
    tables = module.DistanceTables(cells, centroids)
    places = cells.of(vectors) + tables.offsets
    for centroid, least, greatest in zip(centroids, tables.least, tables.greatest):
        exact = module.distances(vectors, centroid)
        assert (least[places].sum(axis=1) <= exact).all() and (exact <= greatest[places].sum(axis=1)).all()
