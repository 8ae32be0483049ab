"""Clusters must be exactly those of a plain k-means that measures every distance."""

import hashlib
import math

import numpy as np

from reviewlens.llm.centroid_clustering import cluster, loosening

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k, rounds, dims, scale=1024, seed=3):
    """Ids, clusters and squared distances by comparing every vector with every centroid."""
    kept = [(i, [math.floor(float(np.float32(x)) * scale) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    draw = lambda row: (hashlib.sha256(f"{seed}:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1])
    centres = [v for _, v in sorted(kept, key=draw)[:k]]
    apart = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c, strict=True))
    for turn in range(rounds + 1):
        found = [min((apart(v, c), j) for j, c in enumerate(centres)) for _, v in kept]
        for j in range(len(centres) if turn < rounds else 0):
            own = [v for (_, v), (_, at) in zip(kept, found, strict=True) if at == j]
            centres[j] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centres[j]
    return sorted(((i, j, d) for (i, _), (d, j) in zip(kept, found, strict=True)), key=repr), centres


def test_equals_plain_kmeans(spark):
    rng = np.random.default_rng(5)
    groups = rng.normal(size=(7, 6))
    rows = [(i, [float(x) for x in groups[i % 7] + rng.normal(size=6) * rng.choice([0.05, 0.6])]) for i in range(600)]
    rows += [(i, rows[3][1]) for i in range(600, 900)]  # one vector holds a third of all rows
    rows += [(3, rows[3][1]), (None, rows[9][1]), (None, None), (901, []), (902, [0.5] * 5), (903, [None] * 6), (904, [math.nan] * 6), (905, [math.inf] * 6), (906, [0.0] * 6)]
    table = spark.createDataFrame([(i, v, "own column") for i, v in rows], SCHEMA).repartition(5)
    for k, rounds in ((8, 10), (3, 1), (1, 2), (40, 25)):
        expected, centres = plain(rows, k, rounds, 6)
        got = cluster(table, k, rounds, dims=6)
        assert sorted((tuple(r) for r in got.rows.collect()), key=repr) == expected
        assert got.centroids.tolist() == centres


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], SCHEMA)
    assert sorted(map(tuple, cluster(few, dims=2).rows.collect())) == [(1, 0, 0), (2, 0, 0)]
    assert cluster(few, dims=3).rows.count() == 0


def test_bound_holds_for_all_points_of_the_sphere():
    rng = np.random.default_rng(0)
    drifts, bounds = [], []
    for turn in range(300):
        was = rng.normal(size=(4, 1 + turn % 5)) * 5
        now = was + rng.normal(size=was.shape) * rng.choice([0, 0.1, 1, 5])
        radius = rng.random(4) * rng.choice([0.1, 1, 5])
        most = loosening(was, now, radius)
        for i in range(4):
            way = rng.normal(size=(200, was.shape[1]))
            points = was[i] + radius[i] * way / np.linalg.norm(way, axis=1)[:, None] * rng.random((200, 1)) ** 0.2
            distance = lambda centres: np.linalg.norm(points[:, None] - np.delete(centres, i, 0)[None], axis=2)
            assert (distance(was) - distance(now)).max() <= most[i] + 1e-9
            drifts.append(np.linalg.norm(np.delete(now - was, i, 0), axis=1).max())
            bounds.append(most[i])
    assert sum(bounds) < 0.8 * sum(drifts)
