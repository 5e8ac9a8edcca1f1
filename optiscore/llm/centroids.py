"""Clustering vectors around centroids, with exact whole-number arithmetic.

Each round builds a vantage-point tree over the centroids and broadcasts it.  A node
of the tree is a centroid that divides the others by their distance to it; the
distances on each side bound how near a vector can come to them.  Every vector
opens its most promising node first and stops when no open node can hold a centroid
as near as its best.  All vectors of a batch take a step at a time together.

Components are scaled to whole numbers, so that distances, sums and ties do not
depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from optiscore.session import materialize

LEAF = 4
LARGEST = 1 << 26     # of a scaled component; keeps squared distances within 64 bits
SLACK = 1e-5          # distances are rounded when they are compared as bounds
ROWS = 4096           # vectors searched together


@dataclass
class Tree:
    """Centroids and the nodes over them; the root is node 0.

    Inner nodes have a vantage centroid and children (node, least and greatest
    distance of its centroids to the vantage centroid); leaves have members.
    """

    centroids: np.ndarray
    vantage: list[int | None] = field(default_factory=list)
    children: list[list[tuple[int, float, float]]] = field(default_factory=list)
    members: list[np.ndarray] = field(default_factory=list)


def squared_distances(x: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    gap = x - centroid
    return np.einsum("ij,ij->i", gap, gap)


def build_tree(centroids: np.ndarray) -> Tree:
    tree = Tree(centroids)

    def add(members: np.ndarray) -> int:
        node = len(tree.vantage)
        tree.vantage.append(None)
        tree.children.append([])
        tree.members.append(members)
        if len(members) > LEAF:
            # The centroid farthest from the first one tells the others apart well.
            away = squared_distances(centroids[members], centroids[members[0]])
            vantage = members[int(np.argmax(away))]
            rest = members[members != vantage]
            distance = np.sqrt(squared_distances(centroids[rest], centroids[vantage]))
            order = np.argsort(distance, kind="stable")
            tree.vantage[node], tree.members[node] = int(vantage), rest[:0]
            for part in np.array_split(order, 2):
                tree.children[node].append((add(rest[part]), distance[part].min(), distance[part].max()))
        return node

    add(np.arange(len(centroids)))
    return tree


def nearest(x: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each row; ties: the smaller number."""
    rows = np.arange(len(x))
    best = np.full(len(x), np.iinfo(np.int64).max)
    chosen = np.full(len(x), len(tree.centroids))
    bound = np.full((len(x), len(tree.vantage)), np.inf)
    bound[:, 0] = 0

    def offer(some, centroid):
        distance = squared_distances(x[some], tree.centroids[centroid])
        better = (distance < best[some]) | (distance == best[some]) & (centroid < chosen[some])
        best[some[better]], chosen[some[better]] = distance[better], centroid
        return distance

    while len(rows):
        node = bound[rows].argmin(1)
        # A node at just the best distance may hold a tie, so that it is opened too.
        within = bound[rows, node] <= np.sqrt(best[rows]) + SLACK
        rows, node = rows[within], node[within]
        for v in np.unique(node):
            some = rows[node == v]
            low = bound[some, v]
            bound[some, v] = np.inf
            for centroid in tree.members[v]:
                offer(some, centroid)
            if tree.vantage[v] is not None:
                distance = np.sqrt(offer(some, tree.vantage[v]))
                for child, least, greatest in tree.children[v]:
                    bound[some, child] = np.maximum(low, np.maximum(least - distance, distance - greatest))
    return chosen, best


def scaled_vectors(vectors: DataFrame, key: str, vector: str, dims: int, scale: int) -> DataFrame:
    """key and v, the vector's components times ``scale`` as whole numbers, rounded down.

    Vectors of another length are left out, and those with a component that is null, not
    finite, or 2^26 or more in size once scaled.
    """
    value = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector) == dims) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return vectors.where(usable).select(F.col(key).alias("key"), value.cast("array<int>").alias("v"))


def _batches(batches, dims: int):
    """Keys and vectors of Arrow batches, a bounded number of rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part.column(0), part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dims)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after a round: the mean of the vectors nearest to each, rounded down."""
    k, dims = centroids.shape
    shared = vectors.sparkSession.sparkContext.broadcast(build_tree(centroids))

    def run(batches):
        sums = np.zeros((k, dims + 1), np.int64)
        for _, x in _batches(batches, dims):
            chosen, _ = nearest(x, shared.value)
            for c in np.unique(chosen):
                members = x[chosen == c]
                sums[c] += np.append(members.sum(0), len(members))
        used = np.flatnonzero(sums[:, -1])
        ends = pa.array(np.arange(len(used) + 1, dtype=np.int32) * (dims + 1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.ListArray.from_arrays(ends, pa.array(sums[used].ravel()))],
                                         ["cluster", "sums"])

    parts = vectors.mapInArrow(run, "cluster long, sums array<long>").select("cluster", F.posexplode("sums"))
    totals = parts.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()
    total = {(r["cluster"], r["pos"]): int(r["total"]) for r in totals}
    shared.unpersist()
    return np.array([[total[c, i] // total[c, dims] for i in range(dims)] if (c, dims) in total else centroids[c]
                     for c in range(k)], np.int64)


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 40, rounds: int = 5,
                    dims: int = 64, scale: int = 256, seed: str = "2") -> DataFrame:
    """Cluster of every usable vector after ``rounds`` rounds from ``k`` of the vectors.

    The first centroids are the vectors whose key, after ``seed`` and a colon, has the
    smallest SHA-256.  Returns key, cluster, distance (squared, in scaled units),
    cluster_inertia and inertia (distances summed over the cluster and over all) and
    centroid_sha256 (of the cluster's last centroid).  Clusters without vectors keep
    their centroid.  See ``scaled_vectors`` for vectors that are left out; with fewer
    than ``k`` there are fewer clusters, and without any the result is empty.  Repeated
    rows are vectors of their own, rows without a key too, but the latter never start
    a cluster.
    """
    kept = materialize(scaled_vectors(vectors, key, vector, dims, scale), "vectors")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")).cast("binary"), 256)
    first = kept.where("key IS NOT NULL").select(hashed.alias("hash"), "v").orderBy("hash", "v").limit(k).collect()
    centroids = np.array([r["v"] for r in sorted(first)], np.int64).reshape(-1, dims)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(kept, centroids)
    tree = kept.sparkSession.sparkContext.broadcast(build_tree(centroids))

    def run(batches):
        for keys, x in _batches(batches, dims):
            chosen, distance = nearest(x, tree.value)
            yield pa.RecordBatch.from_arrays([keys, pa.array(chosen.astype(np.int32)), pa.array(distance)],
                                             ["key", "cluster", "distance"])

    kind = kept.schema["key"].dataType.simpleString()
    placed = materialize((kept if len(first) else kept.limit(0)).mapInArrow(
        run, f"key {kind}, cluster int, distance long"), "clusters")
    # One row per cluster: k at most.
    sums = dict(map(tuple, placed.groupBy("cluster").agg(F.sum("distance")).collect()))
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = kept.sparkSession.createDataFrame(
        [(c, total, sum(sums.values()), digest[c]) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
