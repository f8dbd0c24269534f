"""Clusters around centroids, with most distances ruled out by an n-simplex projection.

Distances from every vector to several pivots are measured once. They place
the vector as the apex of a simplex over the pivots: its shadow on the space
that the pivots span, and its height above it. The distance of two apexes
with heights on the same side is never more than that of the vectors, and
with heights on opposite sides never less. So only centroids whose lower
bound is not above the smallest upper bound are compared, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.sources.tables import read_table

#: Beyond it, squared distances of long vectors would not fit 64 bits.
LARGEST_COMPONENT = 1 << 27
#: Rounding errors of the bounds, relative to the squared distances they come from.
SLACK = 1e-6


def whole_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and vector with components floor(scale * x).

    Rows whose embedding is null, has another number of components or holds a
    null or non-finite one are left out.
    """
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(usable).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every other one."""
    return np.stack([((vectors - other) ** 2).sum(axis=1) for other in others], axis=1)


@dataclass
class Simplex:
    """The simplex over some of ``vectors``; those that lie in the span of earlier ones are left out."""

    vectors: np.ndarray
    pivots: np.ndarray = field(init=False)
    inverse: np.ndarray = field(init=False)

    def __post_init__(self):
        between = squared_distances(self.vectors, self.vectors).astype(float)
        products = (between[0] + between[:, :1] - between) / 2  # of the edges from the first pivot
        chosen, edges = [0], np.zeros((0, 0))
        for k in range(1, len(between)):
            shadow = np.linalg.solve(edges, products[chosen[1:], k])
            height = products[k, k] - shadow @ shadow
            if height > SLACK * products[k, k]:
                edges = np.block([[edges, np.zeros((len(edges), 1))], [shadow, np.sqrt(height)]])
                chosen.append(k)
        self.pivots, self.inverse = self.vectors[chosen], np.linalg.inv(edges)
        self.sides = between[0, chosen[1:]]

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Shadow and, last, height of each vector over the simplex, from its distances to the pivots."""
        distances = squared_distances(vectors, self.pivots).astype(float)
        first = distances[:, :1]
        shadows = (first + self.sides - distances[:, 1:]) / 2 @ self.inverse.T
        heights = np.sqrt(np.maximum(first[:, 0] - (shadows ** 2).sum(axis=1), 0))
        return np.column_stack([shadows, heights])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, their_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller one) and exact squared distance to it."""
    shadows = squared_distances(apexes[:, :-1], their_apexes[:, :-1])
    heights, theirs = apexes[:, -1:], their_apexes[:, -1]
    size = (apexes ** 2).sum(axis=1, keepdims=True) + (their_apexes ** 2).sum(axis=1).max()
    highest = (shadows + (heights + theirs) ** 2).min(axis=1, keepdims=True)
    row, centroid = np.nonzero(shadows + (heights - theirs) ** 2 <= highest + SLACK * size)
    distances = np.full(shadows.shape, np.iinfo(np.int64).max)
    distances[row, centroid] = ((vectors[row] - centroids[centroid]) ** 2).sum(axis=1)
    return distances.argmin(axis=1), distances.min(axis=1)


def rows_of(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign whole-number vectors to centroids that are moved to their vectors' mean ``rounds`` times.

    ``vectors`` has vec_id and vector (array of long, all of one length).
    Centroids start as the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``, or all where there are fewer. A mean is rounded down
    in every component, and a centroid without vectors stays. Equal distances
    go to the centroid with the smaller number. Repeated rows count again.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256 (of
    the centroid's components, joined by commas). Components of 2^27 or more
    raise an error.
    """
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    drawn = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = vectors.orderBy(drawn, "vector").limit(clusters).select("vector").collect()
    if not start:
        return vectors.sparkSession.createDataFrame([], schema)
    centroids = np.array([r.vector for r in start], np.int64)
    dimensions, simplex = centroids.shape[1], Simplex(centroids)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = rows_of(batch.column("vector"), dimensions)
            if (np.abs(rows) >= LARGEST_COMPONENT).any():
                raise ValueError(f"a vector has a component of {LARGEST_COMPONENT} or more")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([*simplex.apexes(rows)], pa.list_(pa.float64()))], ["vec_id", "vector", "apex"])

    placed = stored(vectors.select("vec_id", "vector").mapInArrow(
        project, "vec_id long, vector array<long>, apex array<double>"), "apexes")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray, apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = rows_of(batch.column("vector"), dimensions)
        return rows, *nearest(rows, rows_of(batch.column("apex"), apexes.shape[1]), centroids, apexes)

    def totals(centroids: np.ndarray) -> list:
        """Per centroid with vectors: its number, how many they are, their distances' sum and each component's."""
        apexes = simplex.apexes(centroids)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), 2 + dimensions), np.int64)
            for batch in batches:
                rows, cluster, distance = assigned(batch, centroids, apexes)
                np.add.at(total, cluster, np.column_stack([np.ones_like(distance), distance, rows]))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array([*total])], ["cluster", "total"])

        sums = [F.sum(F.get("total", F.lit(k))) for k in range(2 + dimensions)]
        found = placed.mapInArrow(add, "cluster long, total array<long>").groupBy("cluster").agg(*sums)
        return [r for r in found.collect() if r[1]]

    for _ in range(rounds):
        moved = centroids.copy()
        for cluster, number, _, *components in totals(centroids):
            moved[cluster] = [component // number for component in components]
        centroids = moved
    inertia = np.zeros(len(centroids), np.int64)
    for cluster, _, distance, *_ in totals(centroids):
        inertia[cluster] = distance
    digests = np.array([sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()])
    apexes = simplex.apexes(centroids)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids, apexes)
            columns = [cluster.astype(np.int32), distance, inertia[cluster], np.full(len(cluster), inertia.sum()), digests[cluster]]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *map(pa.array, columns)],
                                             ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return placed.mapInArrow(describe, schema)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings with 64 components, in steps of 1/64."""
    return cluster_vectors(whole_vectors(read_table(spark, data_dir, "embeddings"), 64, 64))
