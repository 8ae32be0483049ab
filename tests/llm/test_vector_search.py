"""The search must return exactly what scoring every pair returns."""

import math

import numpy as np
from pyspark.sql import functions as F

from reviewlens.llm import vector_search


def test_matches_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 90)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 9)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 40))
    rows = [(i, [float(x) for x in centres[i % 6] + 0.3 * rng.normal(size=40)]) for i in range(400)]
    rows += [(i, rows[5][1]) for i in range(400, 440)]  # many equal vectors
    rows += [(440, None), (460, []), (480, [math.nan] * 40), (500, [None] * 40), (520, [math.inf] * 40), (540, [1.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.array([math.floor(64 * x) for x in v] + [0] * (40 - len(v))) for i, v in rows if i < 440 or i == 540}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    got = vector_search.top_k(table, F.col("id") % 20 == 0, k=20)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.5]), (3, [0.5, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.top_k(few, F.col("id") == 0).collect()] == [(0, 1, 3, 64 * 32 + 32 * 64)]
    assert vector_search.top_k(few.limit(0), F.col("id") == 0).count() == 0
