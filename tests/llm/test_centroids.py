"""Clusters against plain Python arithmetic over all distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from panelbrew.llm.centroids import cluster_vectors, clustered_embeddings, nearest, whole_vectors


def plain_clusters(rows: list[tuple[int, list[float]]], count: int = 16, rounds: int = 3):
    """``{key: (cluster, distance)}`` and the centroids, one distance at a time."""
    points = {k: [math.floor(64 * x) for x in v] for k, v in rows}
    first = sorted(points, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())[:count]
    centroids = [points[k] for k in first]

    def assign():
        return {k: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids)) for k, p in points.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            members = [points[k] for k, (_, own) in found.items() if own == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return {k: (n, d) for k, (d, n) in assign().items()}, centroids


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_clusters_equal_plain_arithmetic(spark, folder, request):
    base = request.getfixturevalue(folder)
    usable = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()
              if r.embedding is not None and len(r.embedding) == 64
              and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected, centroids = plain_clusters(usable)
    found = {r.vec_id: r for r in clustered_embeddings(spark, base).collect()}
    assert {k: (r.cluster, r.distance) for k, r in found.items()} == expected
    for r in found.values():
        assert r.cluster_inertia == sum(d for n, d in expected.values() if n == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_nearest_takes_the_smallest_of_equal_centroids():
    vectors, centroids = np.array([[0, 0], [5, 5], [-9, 4]]), np.array([[1, 0], [0, 1], [5, 4], [0, 1]])
    best, distance = nearest(vectors, centroids)
    assert best.tolist() == [0, 2, 1] and distance.tolist() == [1, 1, 90]


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.001], "a"), (1, [0.5, -0.001], "a"), (None, [8.0, 8.0], None), (2, None, "b"), (3, [1.0], "b"),
            (4, [], "b"), (5, [None, 1.0], "b"), (6, [float("nan"), 1.0], "b"), (7, [float("inf"), 1.0], "b"), (8, [1e30, 1.0], "b")]
    table = spark.createDataFrame(rows, "key long, embedding array<double>, vector string")
    vectors = whole_vectors(table, "key", "embedding", components=2)
    assert sorted(map(tuple, (r.vector for r in vectors.collect()))) == [(32, -1), (32, -1), (512, 512)]
    assigned, centroids = cluster_vectors(vectors, count=2)
    assert len(centroids) == 2 and assigned.count() == 3
    assert cluster_vectors(vectors, count=5)[0].where("distance > 0").count() == 0
    nothing, centroids = cluster_vectors(vectors.limit(0))
    assert nothing.count() == 0 and len(centroids) == 0
