"""Clustering along a space-filling curve against plain k-means in whole numbers."""

import hashlib
import itertools
import math

import numpy as np
import pytest

from gridstats.llm import curve_clusters, queries

COLUMNS = "vec_id long, embedding array<double>, v string, cluster int, place int"


def plain(vectors, k, dims, rounds):
    """The expected rows for {vec_id: vector}."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[v for v in kept.values() if nearest(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(x) for x in zip(*o)] if o else c for o, c in zip(own, centroids)]
    found = {i: nearest(v) for i, v in kept.items()}
    inertia = [sum(d for d, n in found.values() if n == m) for m in range(len(centroids))]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, *(min(x, 2**63 - 1) for x in (d, inertia[n], sum(inertia))), sha[n]) for i, (d, n) in found.items())


@pytest.fixture
def folder(spark, tmp_path):
    def write(vectors):
        rows = [(i, v, "x", 1, 2) for i, v in vectors.items()]
        spark.createDataFrame(rows, COLUMNS).write.mode("overwrite").parquet(f"{tmp_path}/embeddings.parquet")
        return str(tmp_path)
    return write


@pytest.mark.parametrize("scale", [0.1, 1e9])
def test_equals_plain_clustering(spark, folder, scale):
    """Clumps, ties, equal vectors and vectors that take no part; the large scale exceeds exact doubles."""
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(4, 3)) * 5
    vectors = {i: (scale * (middles[i % 4] + rng.normal(size=3).round(1))).tolist() for i in range(300)}
    vectors |= {i: [scale, -scale, 0.0] for i in range(300, 360)}
    vectors |= {400: None, 401: [1.0], 402: [1.0, None, 2.0], 403: [1.0, math.nan, 2.0], 404: [1.0, math.inf, 0.0], 405: []}
    found = queries.clustered_vectors(spark, folder(vectors), k=7, dims=3, rounds=3).collect()
    assert sorted(map(tuple, found)) == plain(vectors, 7, 3, 3)


def test_fewer_vectors_than_clusters_and_none(spark, folder):
    few = {1: [0.5, 0.5], 2: [-0.5, 0.1]}
    assert sorted(map(tuple, queries.clustered_vectors(spark, folder(few), 5, 2).collect())) == plain(few, 5, 2, 5)
    assert queries.clustered_vectors(spark, folder({3: None}), 5, 2).collect() == []


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 2), (5, 1)])
def test_curve_visits_neighbours(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = [bytes(key) for key in curve_clusters.curve_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_boxes_rule_out_far_centroids_only():
    low, high = np.array([0, 0]), np.array([2, 2])
    centroids = np.array([[1, 1], [3, 1], [50, 50]])
    assert curve_clusters.candidates(low, high, centroids).tolist() == [0, 1]
