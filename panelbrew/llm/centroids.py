"""Clusters of embedding vectors around centroids, in whole numbers.

Components become integers, of which few different ones occur. So each round tabulates the
squared difference between every occurring value and every centroid, for each position of the
vector, and a distance is a sum of table entries. Integer sums don't depend on the order in
which tasks finish: the same vectors give the same clusters on any cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbrew.llm.storage import stored

CENTROIDS = 16
ROUNDS = 3
# Components of a vector, and what they are multiplied by before the fraction is dropped.
COMPONENTS = 64
SCALE = 64


def whole_vectors(rows: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """``key`` and the integers ``floor(SCALE * x)`` of each usable vector, as ``vector``.

    Vectors that are null, of another length, or hold a null, NaN or infinite component are
    left out. So are those with components so large that a squared distance could exceed a long.
    """
    largest = math.isqrt(2 ** 61 // components) // SCALE
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return rows.where((F.size(vector) == components) & usable).select(F.col(key).alias("key"), whole.alias("vector"))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest of equals, and the squared distance."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, centres in zip(vectors.T, centroids.T):
        occurring, at = np.unique(values, return_inverse=True)
        distances += ((occurring[:, None] - centres) ** 2)[at]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def first_centroids(vectors: DataFrame, count: int) -> np.ndarray:
    """The ``count`` vectors whose keys have the smallest hashes, in the order of these."""
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("key").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(count).collect()
    return np.array([r.vector for r in rows], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors averaged, rounded down; a centroid without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            matrix = _matrix(batch)
            best, _ = nearest(matrix, centroids)
            sizes += np.bincount(best, minlength=len(sizes))
            for cluster in np.unique(best):
                sums[cluster] += matrix[best == cluster].sum(axis=0)
        cluster, position = np.indices(sums.shape).reshape(2, -1)
        yield pa.record_batch([cluster, position, sums.ravel(), sizes[cluster]], names=["cluster", "position", "total", "size"])

    totals = (vectors.select("vector").mapInArrow(add_up, "cluster long, position long, total long, size long")
              .groupBy("cluster", "position").agg(F.sum(F.col("total").cast("decimal(38)")).alias("total"), F.sum("size").alias("size")))
    moved = centroids.copy()
    for r in totals.where("size > 0").collect():  # one row per centroid and position
        moved[r.cluster, r.position] = int(r.total) // r.size
    return moved


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Cluster the rows of :func:`whole_vectors`; returns ``key, cluster, distance`` and the centroids.

    Clusters are numbered from 0. The first centroids are vectors drawn by their key's hash, fewer
    than ``count`` if there are fewer rows. Repeated rows and null keys each count as a vector. No
    rows give no centroids and an empty result. Only sums per centroid reach the driver.
    """
    vectors = stored(vectors, "whole_vectors")
    centroids = first_centroids(vectors, count)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["key"], *nearest(_matrix(batch), centroids)], names=["key", "cluster", "distance"])

    key = vectors.schema["key"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"key {key}, cluster long, distance long"), centroids


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding, with the squared distances added up per cluster and over all."""
    embeddings = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    assigned, centroids = cluster_vectors(whole_vectors(embeddings, "vec_id", "embedding"))
    assigned = stored(assigned, "clustered_vectors")
    digests = spark.createDataFrame([(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                                     for k, c in enumerate(centroids.tolist())], "cluster long, centroid_sha256 string")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38)")).alias("total")).collect()}  # one row per centroid
    sums = spark.createDataFrame([(k, v, sum(inertia.values())) for k, v in inertia.items()],
                                 "cluster long, cluster_inertia long, inertia long")
    known = F.broadcast(digests.join(sums, "cluster"))
    return assigned.join(known, "cluster").select(
        F.col("key").alias("vec_id"), F.col("cluster").cast("int"), "distance", "cluster_inertia", "inertia", "centroid_sha256")
