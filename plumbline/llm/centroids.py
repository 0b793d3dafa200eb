"""Centroid clustering of vectors, with exact assignments found through a vantage-point tree.

Vectors are integers, so distances, ties and means are exact and don't depend on how rows are spread over
tasks. In each round the centroids form a tree that is sent to all tasks. Every vector walks it on its own,
nearest branch first, and skips a branch only if all centroids in it are certainly farther than the best one
found. A task returns one row of sums per cluster, so what moves between machines doesn't grow with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import materialize

CENTROIDS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
LEAF = 4                    # centroids that a leaf holds at most
LARGEST = 2**27             # components below this keep squared distances of 64 dimensions within 64 bits


class VantageTree:
    """Nearest point of many vectors at once. Ties go to the point with the smaller number.

    An inner node holds one point and splits the others by their distance to it; each half keeps the range of
    these distances, which by the triangle inequality bounds the distance from a vector to any point in it.
    """

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points = points
        self.nodes: list[tuple[list[int], list[tuple[int, float, float]]]] = []  # own points; child, least and most distance
        if len(points):
            self._grow(np.arange(len(points)), leaf)

    def _grow(self, members: np.ndarray, leaf: int) -> int:
        at = len(self.nodes)
        if len(members) <= leaf:
            self.nodes.append((members.tolist(), []))
            return at
        children: list[tuple[int, float, float]] = []
        self.nodes.append((members[:1].tolist(), children))
        away = np.sqrt(squared_distances(self.points[members[1:]], self.points[members[0]]))
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            children.append((self._grow(members[1:][half], leaf), away[half].min(), away[half].max()))
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest point and the squared distance to it, for every vector."""
        owner = np.full(len(vectors), len(self.points))
        best = np.full(len(vectors), np.iinfo("i8").max)
        # Least possible distance to the points below each node that a vector has yet to visit.
        waiting = np.full((len(vectors), len(self.nodes)), np.inf)
        waiting[:, 0] = 0
        rows = np.arange(len(vectors))
        while True:
            node = waiting[rows].argmin(axis=1)
            inside = waiting[rows, node] <= np.sqrt(best[rows])  # equal ones too: a smaller number may be there
            rows, node = rows[inside], node[inside]
            if not len(rows):
                return owner, best
            for at in np.unique(node).tolist():
                own = rows[node == at]
                self._visit(at, vectors[own], own, owner, best, waiting)

    def _visit(self, at: int, vectors: np.ndarray, rows: np.ndarray, owner: np.ndarray, best: np.ndarray, waiting: np.ndarray) -> None:
        waiting[rows, at] = np.inf
        members, children = self.nodes[at]
        for member in members:
            squared = squared_distances(vectors, self.points[member])
            better = (squared < best[rows]) | (squared == best[rows]) & (member < owner[rows])
            owner[rows[better]], best[rows[better]] = member, squared[better]
        for child, least, most in children:
            away = np.sqrt(squared)
            # Less what rounding may have added.
            waiting[rows, child] = np.maximum(0, np.maximum(least - away, away - most) - 1e-12 * (away + most))


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def integer_vectors(vectors: DataFrame, key: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """(_key, _vector): floor(scale * x) of every component, for vectors with `dimensions` finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    components = F.col(vector).cast("array<double>")
    return vectors.where((F.size(components) == dimensions) & F.forall(components, finite)).select(
        F.col(key).alias("_key"), F.transform(components, lambda x: F.floor(x * scale).cast("int")).alias("_vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The `k` vectors whose keys, after the seed and a colon, have the smallest sha256; null keys come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_key").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "_vector").limit(k).collect()
    return np.array([r["_vector"] for r in rows], "i8")


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterable[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            block = batch.column("_vector").flatten().to_numpy(zero_copy_only=False).astype("i8").reshape(batch.num_rows, -1)
            if abs(block).max() >= LARGEST:
                raise ValueError(f"components must be below {LARGEST} for exact distances")
            yield batch, block


def cluster_sums(vectors: DataFrame, tree) -> DataFrame:
    """(cluster, n, sums): per task and non-empty cluster the number of its vectors and the sum of each component."""
    def task(batches):
        total: dict[int, np.ndarray] = {}
        for _, block in _blocks(batches):
            owner, _ = tree.value.nearest(block)
            order = np.argsort(owner, kind="stable")
            clusters, starts, counts = np.unique(owner[order], return_index=True, return_counts=True)
            sums = np.column_stack([counts, np.add.reduceat(block[order], starts)])
            for cluster, row in zip(clusters.tolist(), sums, strict=True):
                total[cluster] = total.get(cluster, 0) + row
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int32()), pa.array([int(t[0]) for t in total.values()]),
                 pa.array([t[1:] for t in total.values()], pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    return vectors.select("_vector").mapInArrow(task, "cluster int, n long, sums array<long>")


def assigned(vectors: DataFrame, tree) -> DataFrame:
    """(_key, cluster, distance) of every vector."""
    def task(batches):
        for batch, block in _blocks(batches):
            owner, best = tree.value.nearest(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), pa.array(owner.astype("i4")), pa.array(best)], ["_key", "cluster", "distance"])

    kind = vectors.schema["_key"].dataType.simpleString()
    return vectors.mapInArrow(task, f"_key {kind}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = CENTROIDS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = 2) -> DataFrame:
    """Key, cluster, distance (squared), cluster_inertia, inertia and centroid of every usable vector.

    Components become floor(scale * x). Vectors that are null, have another number of components, or a null or
    infinite one are left out. `k` vectors drawn by the seed are the first centroids, fewer if there are
    fewer vectors. Each round moves every centroid to the floor of its vectors' mean; one without vectors stays.
    A vector belongs to the nearest centroid, at equal distance to the one with the smaller number. Rows that
    share a key, or have none, are vectors of their own. An empty table gives no rows; further columns are ignored.
    Components of 2^27 or more after scaling are refused, as distances would no longer be exact.
    """
    spark = vectors.sparkSession
    whole = materialize(integer_vectors(vectors, key, vector, dimensions, scale))
    centroids = first_centroids(whole, k, seed)
    parts: list[Column] = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(dimensions)]
    for _ in range(rounds if len(centroids) else 0):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))
        moved = centroids.copy()
        for cluster, n, *sums in cluster_sums(whole, tree).groupBy("cluster").agg(F.sum("n"), *parts).collect():
            moved[cluster] = [s // n for s in sums]
        tree.unpersist()
        if (moved == centroids).all():
            break
        centroids = moved
    if not len(centroids):
        found = spark.createDataFrame([], f"_key {whole.schema['_key'].dataType.simpleString()}, cluster int, distance long")
    else:
        found = materialize(assigned(whole, spark.sparkContext.broadcast(VantageTree(centroids))))
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("_key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
