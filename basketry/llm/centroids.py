"""Centroid clustering of embeddings by scalar lookup tables.

Components are rounded to whole steps, so few distinct values occur in each
dimension. Every batch tabulates, for each dimension, the squared difference of
each value that occurs there to each centroid. Distances are then sums of table
entries, and all sums are whole numbers: the result is the same however rows are
stored or tasks repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_texts, stored

DIMENSIONS = 64
STEPS = 256  # whole steps in a unit
CENTROIDS = 40
ROUNDS = 5
LARGEST = 1 << 27  # steps; beyond, a squared distance may not fit into 64 bits


def whole_vectors(table: DataFrame, vec_id: str, vector: str, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``steps``, the components in whole steps, of the usable vectors.

    Left out are vectors of another length, null ones, and those with a null, NaN,
    infinite or huge component (half a million and more).
    """
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * STEPS))
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * STEPS) < LARGEST))
    kept = table.where((F.size(vector) == dimensions) & F.coalesce(usable, F.lit(False)))
    return kept.select(F.col(vec_id).cast("long").alias("vec_id"), scaled.cast("array<int>").alias("steps"))


def starting_centroids(vectors: DataFrame, count: int, order: Column) -> np.ndarray:
    """The first ``count`` vectors by ``order``, equal ones by their components."""
    first = vectors.where(order.isNotNull()).orderBy(order, "steps").limit(count).select("steps").collect()
    return np.array([r["steps"] for r in first], np.int64)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every point, the smallest on a tie, and the squared distance to it."""
    total = np.zeros((len(points), len(centroids)), np.int64)
    for dimension in range(points.shape[1]):
        values, places = np.unique(points[:, dimension], return_inverse=True)
        table = (values[:, None] - centroids[:, dimension]) ** 2
        total += table[places]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(points)), nearest]


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch["steps"].flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the mean of the vectors nearest to each, rounded down; one without any stays.

    Tasks add up their vectors by centroid and dimension, so that only sums are shuffled.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if len(batch):
                points = _points(batch)
                nearest, _ = nearest_centroids(points, centroids)
                order = np.argsort(nearest, kind="stable")
                found, starts = np.unique(nearest[order], return_index=True)
                sums[found] += np.add.reduceat(points[order], starts, axis=0)
                counts += np.bincount(nearest, minlength=len(centroids))
        some = np.flatnonzero(counts)
        dimensions = centroids.shape[1]
        columns = [np.repeat(some, dimensions), np.tile(np.arange(dimensions), len(some)), sums[some].ravel(), np.repeat(counts[some], dimensions)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "dimension", "total", "n"])

    parts = vectors.select("steps").mapInArrow(add, "cluster long, dimension long, total long, n long")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[r["cluster"], r["dimension"]] = r["total"] // r["n"]
    return moved


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` to its centroid for every vector."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nearest, distance = nearest_centroids(_points(batch), centroids)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", count: int = CENTROIDS,
                    rounds: int = ROUNDS, order: Column | None = None) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector with its ``cluster`` and squared ``distance``, and the centroids, all in whole steps.

    Starts from the ``count`` vectors that come first by ``order``, by default a
    hash of their id; with fewer vectors there are fewer clusters. Only ``vec_id``
    and ``vector`` are read from the table, whatever else it holds. Repeated rows
    count as often as they occur; rows without an id are clustered but start none.
    """
    vectors = stored(whole_vectors(table, vec_id, vector), "vectors")
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    centroids = starting_centroids(vectors, count, by_hash if order is None else order)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false"), centroids
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    return assigned(vectors, centroids), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    found, centroids = cluster_vectors(read_texts(spark, data_dir, "embeddings"))
    found = stored(found, "clusters")
    sums = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(k, sums[k], sum(sums.values()), digests[k]) for k in sums],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
