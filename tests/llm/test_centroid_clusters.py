"""K-means with retained bounds against a plain version of every step."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.centroid_clusters import cluster_vectors, reassign

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, scale=1024):
    points = {i: [int(np.floor(float(np.float32(x)) * scale)) for x in v] for i, v in rows}
    first = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in first]

    def nearest(p):
        squares = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centroids]
        return squares.index(min(squares)), min(squares)

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for p in points.values():
            members[nearest(p)[0]].append(p)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: nearest(p) for i, p in points.items()}, centroids


@pytest.mark.parametrize("clusters, rounds", [(8, 10), (3, 1), (5, 0)])
def test_equals_plain_version(spark, clusters, rounds):
    random = np.random.default_rng(clusters)
    middles = random.normal(size=(6, 4))
    rows = [(i, (middles[i % 6] + random.normal(size=4) * 0.4).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(150)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    found = cluster_vectors(df, clusters=clusters, rounds=rounds, dimensions=4).collect()
    expected, centroids = plain_clusters(rows, clusters, rounds)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    assert len(found) == len(rows)
    assert all(r.centroid == centroids[r.cluster] for r in found)
    assert {r.inertia for r in found} == {sum(d for _, d in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)


def test_bounds_spare_most_comparisons():
    random = np.random.default_rng(1)
    points = np.concatenate([random.integers(-50, 50, (500, 8)) + 10_000 * c for c in range(4)])
    history = np.array([[points[500 * c] for c in range(4)]])
    cluster, seen, squares = np.zeros(2000, np.int64), np.full(2000, -1), np.zeros((2000, 4), np.int64)
    assert reassign(points, history, cluster, seen, squares)[1] == 2000
    history = np.concatenate([history, [[points[cluster == c].mean(0).astype(int) for c in range(4)]]])
    assert reassign(points, history, cluster, seen, squares)[1] == 0


def test_total_displacement_spares_centroids_that_return():
    """Centroids that wander and come back loosen no bound, however long their way was."""
    history = np.array([[[0], [100]], [[40], [60]], [[0], [100]]])
    points = np.array([[30], [75]])
    squares = (points - history[0].T) ** 2
    assert reassign(points, history, np.array([0, 1]), np.array([0, 0]), squares)[1] == 0


def test_unusable_vectors_are_left_out(spark):
    good = [1.0, 2.0]
    rows = [(1, good), (1, good), (2, [0.0, 0.0]), (3, None), (4, []), (5, [1.0]), (6, [1.0, None]),
            (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1e30, 0.0]), (None, good)]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    found = cluster_vectors(df, dimensions=2)
    assert sorted([r.vec_id for r in found.collect()], key=str) == [1, 1, 2, None]
    assert found.agg(F.max("inertia")).first()[0] == 0


def test_no_vectors(spark):
    found = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and "centroid" in found.columns
