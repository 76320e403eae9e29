"""Clustering with skipped distances against plain k-means in integers."""

from __future__ import annotations

import numpy as np
import pytest

from daymark.llm import clustering


def plain_clusters(points, places, rounds):
    places = places.copy()
    for _ in range(rounds):
        nearest = ((points[:, None] - places[None]) ** 2).sum(axis=2).argmin(axis=1)
        for c in np.unique(nearest):
            mine = points[nearest == c]
            places[c] = mine.sum(axis=0) // len(mine)
    apart = ((points[:, None] - places[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1), places


@pytest.mark.parametrize("count", [1, 2, 9])
def test_clusters_equal_plain_k_means(spark, count):
    rng = np.random.default_rng(count)
    points = np.concatenate([rng.integers(-9, 10, (500, 3)), rng.integers(-9, 10, (300, 3)) + 40, np.full((50, 3), 7)])
    first = points[:count].copy()
    first[-1] = first[0]  # two equal centroids, of which one stays empty
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "vec_id bigint, point array<int>")
    found, places = clustering.cluster(spark, frame, first, rounds=5)
    nearest, apart, want = plain_clusters(points, first, 5)
    assert (places == want).all()
    rows = {r.vec_id: (r.cluster, r.distance) for r in found.collect()}
    assert rows == {i: (int(c), int(d)) for i, (c, d) in enumerate(zip(nearest, apart))}


def test_settled_vectors_are_not_compared_again(monkeypatch):
    rng = np.random.default_rng(0)
    points = np.concatenate([rng.integers(-50, 50, (400, 4)) + 10_000 * c for c in range(5)])
    places = points[[0, 400, 800, 1200, 1600]]
    memory = clustering.Centroids(places).assign(points, None)
    searched = []
    monkeypatch.setattr(clustering.Centroids, "search", lambda self, vectors, memory: searched.append(len(vectors)))
    after = clustering.Centroids(places + 3, places).assign(points, memory)
    assert not searched
    assert (after["nearest"] == np.arange(2000) // 400).all()


def test_odd_vectors(spark):
    # Made up: vectors that can't be measured, a null and a repeated id, a tie and a clashing column.
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5]), (2, None), (3, []), (4, [1.0]), (5, [None, 1.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [1e30, 0.0]),
            (None, [2.0, 2.0]), (9, [2.5, 1.5]), (9, [2.5, 1.5])]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, cluster int")
    points = clustering.whole_points(frame, width=2, scale=1)
    assert sorted(((r.vec_id or 0), r.point) for r in points.collect()) == [(0, [2, 2]), (1, [0, -1]), (9, [2, 1]), (9, [2, 1])]
    found, _ = clustering.cluster(spark, points, np.array([[2, 2], [2, 0]]), rounds=0)
    assert sorted(((r.vec_id or 0), r.cluster, r.distance) for r in found.collect()) == [(0, 0, 0), (1, 1, 5), (9, 0, 1), (9, 0, 1)]
    assert len(clustering.drawn(points, 8, seed=3)) == 4
    assert len(clustering.drawn(points.where("false"), 8, seed=3)) == 0
