"""Clusters against a plain version that measures every distance."""

import math
from hashlib import sha256

import numpy as np
import pytest

from tradelens.llm.clustering import Simplex, cluster_vectors, nearest, squared_distances, whole_vectors


def plain_clusters(vectors, clusters, rounds):
    ids = sorted(vectors, key=lambda i: sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in ids[:clusters]]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return {i: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c)) for i, v in vectors.items()}

    for _ in range(rounds):
        cluster = assign()
        for c in range(len(centroids)):
            own = [vectors[i] for i in vectors if cluster[i] == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    cluster = assign()
    found = {i: distance(v, centroids[cluster[i]]) for i, v in vectors.items()}
    inertia = {c: sum(found[i] for i in vectors if cluster[i] == c) for c in range(len(centroids))}
    return sorted((i, c, found[i], inertia[c], sum(found.values()), sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for i, c in cluster.items())


@pytest.mark.parametrize("number, spread", [(400, 0.3), (400, 0.02), (5, 0.3)])
def test_clusters_match_plain_version(spark, number, spread):
    rng = np.random.default_rng(number)
    centers = rng.normal(size=(6, 8))
    rows = [(i, (centers[i % 6] + spread * rng.normal(size=8)).tolist(), "extra") for i in range(number)]
    rows += [(1000 + i, rows[0][1], "a copy") for i in range(9)]
    # Not used: null, too short, too long, with a null, not finite.
    odd = [None, [1.0], [0.0] * 9, [None] + [0.0] * 7, [math.nan] * 8, [math.inf] + [0.0] * 7]
    table = spark.createDataFrame(rows + [(2000 + i, v, "odd") for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<double>, cluster string")
    vectors = whole_vectors(table, 8, 64)
    assert sorted(map(tuple, cluster_vectors(vectors, 7).collect())) == plain_clusters(
        {i: [math.floor(64 * x) for x in v] for i, v, _ in rows}, 7, 3)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert cluster_vectors(whole_vectors(empty, 64, 64)).isEmpty()


def test_bounds_never_rule_out_the_nearest():
    rng = np.random.default_rng(1)
    for size in (1, 2, 10, 1_000_000):
        vectors, centroids = (rng.integers(-size, size, (n, 6), endpoint=True) for n in (300, 9))
        simplex = Simplex(centroids[[0, 0, 1, 2, 3, 4, 5, 6, 7]])
        assert len(simplex.pivots) <= 7
        found, distance = nearest(vectors, simplex.apexes(vectors), centroids, simplex.apexes(centroids))
        every = squared_distances(vectors, centroids)
        assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
