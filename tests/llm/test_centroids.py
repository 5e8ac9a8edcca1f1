"""Clusters against plain rounds over all centroids, on vectors made up for the test."""

import hashlib
import math
import random

import numpy as np

from optiscore.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int, key string"


def plain_rounds(vectors, k, rounds, dims):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in vectors
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in v)]
    at = [v for _, _, v in sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), i, v) for i, v in kept if i is not None)[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(at)) for _, v in kept]

    for _ in range(rounds):
        chosen = assign()
        for j in range(len(at)):
            members = [v for (_, v), (_, c) in zip(kept, chosen) if c == j]
            if members:
                at[j] = [sum(column) // len(members) for column in zip(*members)]
    chosen = assign()
    total = {j: sum(d for d, c in chosen if c == j) for j in range(len(at))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in at]
    return sorted((str(i), c, d, total[c], sum(total.values()), digest[c]) for (i, _), (d, c) in zip(kept, chosen))


def test_clusters_match_plain_rounds(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.choice([0.0, 0.25, -0.5, rng.gauss(0, 1)]) for _ in range(6)]) for i in range(300)]
    vectors += [(i, [0.5] * 6) for i in range(300, 420)]     # one very common vector
    vectors += [(500, None), (501, []), (502, [1.0] * 5), (503, [1.0] * 5 + [None]), (504, [1.0] * 5 + [math.nan]),
                (505, [math.inf] + [1.0] * 5), (506, [1e9] * 6), (7, [0.25] * 6), (7, [0.25] * 6), (None, [0.25] * 6)]
    table = spark.createDataFrame([(i, v, "x", 1, "y") for i, v in vectors], SCHEMA).repartition(4)
    rows = centroids.cluster_vectors(table, k=25, rounds=3, dims=6).collect()
    assert sorted((str(r.vec_id), *r[1:]) for r in rows) == plain_rounds(vectors, 25, 3, 6)


def test_tree_finds_the_nearest_with_the_smallest_number():
    rng = np.random.default_rng(1)
    for k in (1, 3, 5, 40, 200):
        # Few different values make many equal distances and equal centroids.
        points, x = rng.integers(-2, 3, (k, 4)), rng.integers(-3, 4, (500, 4))
        chosen, distance = centroids.nearest(x, centroids.build_tree(points))
        every = ((x[:, None] - points) ** 2).sum(2)
        assert (chosen == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_distances_of_large_components_are_exact():
    largest = centroids.LARGEST
    points = np.array([[largest] * 64, [-largest] * 64, [1 - largest] * 64], np.int64)
    chosen, distance = centroids.nearest(points[:1], centroids.build_tree(points[1:]))
    assert (chosen[0], distance[0]) == (1, 64 * (2 * largest - 1) ** 2)


def test_few_or_no_vectors(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA), dims=2).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0], "", 0, "")], SCHEMA)
    assert [(r.cluster, r.distance, r.inertia) for r in centroids.cluster_vectors(one, dims=2).collect()] == [(0, 0, 0)]
