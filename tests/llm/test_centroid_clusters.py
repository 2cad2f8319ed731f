"""Clusters against a plain version that computes every distance."""

import hashlib
import random

import numpy as np

from capstan.llm.centroid_clusters import Centroids, cluster_vectors

SCHEMA = "vec_id long, vector array<long>, cluster string"


def _plain(rows, clusters, rounds):
    rows = [(i, np.array(v)) for i, v in rows]
    order = sorted(rows, key=lambda r: (
        r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    points = [v for _, v in order[:clusters]]
    for step in range(rounds + 1):
        own = [min((int(((v - p) ** 2).sum()), c) for c, p in enumerate(points)) for _, v in rows]
        if step < rounds:
            for c in range(len(points)):
                mine = [v for (_, v), (_, o) in zip(rows, own, strict=True) if o == c]
                points[c] = sum(mine) // len(mine) if mine else points[c]
    inertia = {c: sum(d for d, o in own if o == c) for c in range(len(points))}
    return sorted(((i, c, d, inertia[c], sum(inertia.values()), points[c].tolist())
                   for (i, _), (d, c) in zip(rows, own, strict=True)), key=str)


def _found(frame, clusters, rounds):
    return sorted(map(tuple, cluster_vectors(frame, clusters, rounds).collect()), key=str)


def test_same_as_with_every_distance(spark):
    draw = random.Random(5)
    # A coarse grid makes for ties and repeated vectors.
    rows = [(i % 390 if i else None, [draw.randint(-3, 3) * 10 for _ in range(3)], "own")
            for i in range(400)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for clusters, rounds in ((12, 3), (1, 2), (30, 0)):
        assert _found(frame, clusters, rounds) == _plain([r[:2] for r in rows], clusters, rounds)


def test_odd_rows(spark):
    rows = [(1, [1, 2], "a"), (1, [1, 2], "a"), (2, None, "b"), (3, [None, 1], None), (4, [], None),
            (5, [1 << 40, 0], None), (6, [-(1 << 63), 0], None), (7, [100_000_000, 0], None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    usable = [r[:2] for r in rows if r[0] in (1, 7)]
    assert _found(frame, 5, 2) == _plain(usable, 5, 2)
    empty = cluster_vectors(frame.filter("false"))
    assert empty.count() == 0 and empty.columns == cluster_vectors(frame).columns


def test_search_finds_the_two_nearest_from_any_start():
    draw = np.random.default_rng(3)
    centroids = Centroids(draw.integers(-9, 9, (25, 2)))
    vectors = draw.integers(-9, 9, (500, 2))
    near = draw.integers(0, 25, 500)
    found = centroids.search(vectors, near, (near + draw.integers(1, 25, 500)) % 25)
    for row, vector in enumerate(vectors):
        best = sorted((int(((vector - p) ** 2).sum()), c) for c, p in enumerate(centroids.points))
        assert [(found[2][row], found[0][row]), (found[3][row], found[1][row])] == best[:2]
