"""Centroid clustering against a plain version that compares every vector with every centroid."""

import hashlib

import numpy as np
import pytest

from plumbline.llm.centroids import VantageTree, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def plain_clusters(rows, k, rounds):
    """{vec_id: (cluster, distance)} of (vec_id, vector) rows with distinct ids."""
    ids, vectors = [i for i, _ in rows], np.floor(256 * np.array([v for _, v in rows], "f4").astype("f8")).astype("i8")
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:k]]
    for _ in range(rounds):
        owner = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([vectors[owner == c].sum(axis=0) // (owner == c).sum() if (owner == c).any() else centroids[c]
                              for c in range(len(centroids))])
    away = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    return {i: (int(d.argmin()), int(d.min())) for i, d in zip(ids, away, strict=True)}, centroids


@pytest.mark.parametrize("low", [2, 5, 1000])
def test_tree_finds_the_nearest_point_with_the_smallest_number(low):
    rng = np.random.default_rng(low)
    points, vectors = rng.integers(-low, low, (33, 3)), rng.integers(-low, low, (500, 3))
    away = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    owner, best = VantageTree(points).nearest(vectors)
    assert (owner == away.argmin(axis=1)).all() and (best == away.min(axis=1)).all()


def test_tree_of_equal_or_distant_points():
    owner, best = VantageTree(np.full((20, 2), 7)).nearest(np.array([[7, 7], [0, 0]]))
    assert owner.tolist() == [0, 0] and best.tolist() == [0, 98]
    far = np.array([[i * 2**22, -i * 2**22] for i in range(30)])
    assert VantageTree(far).nearest(far)[0].tolist() == list(range(30))


def test_clusters_equal_the_plain_version(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(0, 4, 4) / 8 + rng.normal(size=4) * (i % 3 > 0) / 50).tolist()) for i in range(300)]
    expected, centroids = plain_clusters(rows, 12, 4)
    table = spark.createDataFrame([(i, v, "other", 0) for i, v in rows], SCHEMA)
    found = cluster_vectors(table, k=12, rounds=4, dimensions=4).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected and len(found) == len(rows)
    for r in found:
        assert r["centroid"] == centroids[r["cluster"]].tolist()
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in expected.values())


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [1.0, float("nan")]), (5, [float("-inf"), 0.0]), (6, [1.0, 2.0, 3.0]),
            (7, [1.0, 2.0]), (7, [1.0, 2.0]), (None, [0.0, -0.001]), (None, [0.0, 5.0])]
    table = spark.createDataFrame([(i, v, "other", 0) for i, v in rows], SCHEMA)
    found = sorted(((r["vec_id"] or 0), r["distance"]) for r in cluster_vectors(table, dimensions=2).collect())
    assert found == [(0, 0), (0, 0), (7, 0), (7, 0)]
    assert cluster_vectors(table.limit(0), dimensions=2).collect() == []
    assert cluster_vectors(table.where("vec_id < 7"), dimensions=2).collect() == []


def test_components_too_large_for_exact_distances_are_refused(spark):
    with pytest.raises(Exception, match="exact distances"):
        cluster_vectors(spark.createDataFrame([(1, [1e6], "", 0)], SCHEMA), dimensions=1).collect()
