"""Vectors made up for the tests, compared with plain k-means in Python integers."""

import hashlib
import math
import random

from scoutlake.llm.centroids import cluster_vectors


def plain_kmeans(rows, k, rounds, size, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda row: (hashlib.sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted(kept, key=key)[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[v for _, v in kept if nearest(v)[1] == c] for c in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted((i or -1, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for i, v in kept)


def clustered(spark, rows, **how):
    df = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, ids string")
    return sorted((r.vec_id or -1, r.cluster, r.distance, r.centroid) for r in cluster_vectors(df.repartition(3), **how).collect())


def test_same_as_plain_kmeans(spark):
    rnd = random.Random(3)
    rows = [(i, [rnd.gauss(i % 4, 0.7) for _ in range(5)]) for i in range(300)]
    rows += rows[:40] + [(7, [0.0] * 5)] * 60  # repeated rows and one very common vector
    odd = [(900, None), (901, []), (902, [1.0] * 4), (903, [1.0] * 6), (904, [1.0, None, 1.0, 1.0, 1.0]), (905, [math.nan] * 5),
           (906, [math.inf] * 5), (None, [2.0] * 5)]
    how = dict(k=6, rounds=3, size=5, scale=64)
    assert clustered(spark, rows + odd, **how) == plain_kmeans(rows + odd, **how)


def test_few_or_no_vectors(spark):
    how = dict(k=4, rounds=2, size=2, scale=1)
    assert clustered(spark, [(1, [0.5, -0.5]), (2, [3.0, 3.0])], **how) == plain_kmeans([(1, [0.5, -0.5]), (2, [3.0, 3.0])], **how)
    assert clustered(spark, [], **how) == []
    assert clustered(spark, [(1, None)], **how) == []


def test_equally_near_centroids(spark):
    """A vector between two centroids goes to the smaller number; equal vectors can fill several centroids."""
    rows = [(i, [float(x)]) for i, x in enumerate([0, 0, 4, 4, 2, 2, 2])]
    how = dict(k=5, rounds=1, size=1, scale=1)
    assert clustered(spark, rows, **how) == plain_kmeans(rows, **how)
