"""Term weights and hashed text vectors: their values, and that documents stay where they are."""

import math

import numpy as np
from reviewlens.operators.features import tfidf_long

# Made-up texts for the test.
DOCS = [(1, "good tablet good tablet"), (2, "a good case for the tablet"), (3, ""), (4, None), (5, "the")]


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_term_weights_need_no_shuffle_of_the_documents(spark, capsys):
    docs = spark.createDataFrame(DOCS, "review_id long, cleaned string")
    stops = spark.createDataFrame([("The",)], "word string")
    found = tfidf_long(docs, stops)
    assert "Exchange" not in _plan(found, capsys)

    terms = {1: ["good", "tablet", "good", "tablet", "good tablet", "tablet good", "good tablet"],
             2: ["good", "case", "for", "tablet", "good case", "case for", "for tablet"]}
    df = {t: sum(t in held for held in terms.values()) for held in terms.values() for t in held}
    want = {}
    for doc, held in terms.items():
        raw = {t: held.count(t) * (math.log(6 / (1 + df[t])) + 1) for t in held}
        want |= {(doc, t): w / math.hypot(*raw.values()) for t, w in raw.items()}
    got = {(r.review_id, r.term): r.weight for r in found.collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in want)
    # Of equally frequent terms the first in order stay.
    assert {r.term for r in tfidf_long(docs, stops, max_features=3).collect()} == {"good", "tablet", "good tablet"}
