"""The graphs must find nearly all true neighbours, with exact scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import graph_search

SCHEMA = "vec_id long, embedding array<double>, score string"


def nearest(spark, rows, k=20):
    table = spark.createDataFrame([(i, v, "own column") for i, v in rows], SCHEMA)
    got = {}
    for r in sorted(graph_search.nearest(table, F.col("id") % 20 == 0, k).collect()):
        got.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    return got


def every_pair(rows, k=20):
    """Neighbours by scoring each query with every other vector."""
    kept = [(i, np.pad(v, (0, 24 - len(v)))) for i, v in rows if v and i is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    ids, values = np.array([i for i, _ in kept]), np.array([v for _, v in kept])
    out = {}
    for q in sorted({i for i, _ in kept if i % 20 == 0}):
        scores = {}
        for i, s in zip(ids, (values @ values[ids == q].T).max(axis=1), strict=True):
            scores[i] = max(s, scores.get(i, s))
        out[q] = sorted((-round(s, 9), i) for i, s in scores.items() if i != q)[:k]
    return out


def test_finds_nearly_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 900)
    monkeypatch.setattr(graph_search, "QUERY_ROWS", 60)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 24))
    rows = [(i, (centres[i % 9] * rng.random() + 0.4 * rng.normal(size=24)).tolist()) for i in range(3000)]
    rows += [(i, rows[40][1]) for i in range(3000, 4500)]  # one vector holds a third of all rows
    rows += [(7, rows[8][1]), (7, rows[7][1]), (None, rows[9][1]), (4501, [1.5]), (4520, [2.0, 1.0])]
    rows += [(4540, None), (4560, []), (4580, [math.nan] * 24), (4600, [None] * 24), (4620, [math.inf] * 24), (4640, [0.0] * 24)]
    got, expected = nearest(spark, rows), every_pair(rows)
    assert got.keys() == expected.keys()
    caught = 0
    for query, found in got.items():
        assert [rank for rank, _, _ in found] == list(range(1, 21))
        assert found == sorted(found, key=lambda r: (-r[2], r[1]))
        wanted = {i: -s for s, i in expected[query]}
        caught += sum(i in wanted for _, i, _ in found)
        copies = [i for _, i, _ in found if 3000 <= i < 4500]
        assert copies == list(range(3000, 3000 + len(copies)))  # of equal vectors, the smallest ids
        assert all(s == pytest.approx(wanted[i]) for _, i, s in found if i in wanted)
    assert caught >= 0.95 * 20 * len(got)


def test_few_and_no_vectors(spark):
    assert nearest(spark, [(0, [1.0, 0.5]), (3, [0.5, 1.0]), (4, [-1.0, 0.0])]) == {0: [(1, 3, 1.0), (2, 4, -1.0)]}
    assert nearest(spark, [(20, [1.0])]) == {}
    assert nearest(spark, []) == {}
