"""Lexicon polarity of made-up texts, scored without a row per word."""

import math

from reviewlens.operators import sentiment

# A made-up lexicon and texts for the test.
LEXICON = [("Good", "word", 0.5, None), ("bad", "word", -0.6, None), ("odd", "word", None, None), ("very", "intensifier", None, 1.5), ("not", "negator", None, None)]
TEXTS = {
    "good": (0.5, 1), "very good": (0.75, 1), "not very good": (-0.375, 1), "not a bad day": (0.3, 1), "not so very bad": (-0.9, 1),
    "good bad": (-0.05, 2), "odd": (0.0, 0), "": (0.0, 0), None: (None, 0), "bad not": (-0.6, 1),
}


def test_texts_are_scored_in_place_and_not_across_their_ends(spark, monkeypatch):
    lexicon = spark.createDataFrame(LEXICON, "term string, kind string, polarity double, multiplier double")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, cleaned string").coalesce(1)
    scored = sentiment.lexicon_polarity(docs, lexicon, ["id"])
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()

    def check(rows):
        for row in rows:
            polarity, matches = TEXTS[list(TEXTS)[row.id]]
            assert row.matches == matches
            assert row.polarity is None if polarity is None else math.isclose(row.polarity, polarity, abs_tol=1e-12)

    check(scored.collect())
    monkeypatch.setattr(sentiment, "MAX_BROADCAST_ROWS", 2)  # such a lexicon is joined to the words
    check(sentiment.lexicon_polarity(docs, lexicon, ["id"]).collect())


def test_repeated_reviews_keep_their_number(spark):
    lexicon = spark.createDataFrame(LEXICON, "term string, kind string, polarity double, multiplier double")
    reviews = spark.createDataFrame([(1, "Good!"), (1, "Good!"), (1, "bad"), (2, None)], "review_id long, text string")
    labels = [(r.review_id, r.polarity_label) for r in sentiment.label_reviews(reviews, lexicon).collect()]
    assert sorted(labels, key=str) == [(1, "negative"), (1, "positive"), (1, "positive"), (2, None)]
