"""Typical words of good and bad reviews, scores from the prepared table, and numbering by ranges."""

from reviewlens.operators.contrast import praise_and_complaints
from reviewlens.operators.util import fresh_path
from reviewlens.plans import scoring


def test_words_of_one_side_are_its_praise_or_complaints(spark):
    # Made-up reviews for the test.
    rows = [
        (1, "a", "u1", "The lid leaks badly", 1.0),
        (2, "a", "u2", "Lid LEAKS again", 2.0),
        (3, "a", "u3", "Sturdy lid", 5.0),
        (4, "a", "u4", "sturdy, love it", 4.0),
        (5, "a", "u5", "leaks sturdy", 3.0),
        (6, "a", "u4", "Sturdy love it!", 1.0),
        (7, None, "u1", "leaks leaks", 1.0),
        (8, "b", None, None, 1.0),
    ]
    reviews = spark.createDataFrame(rows, "review_id long, asin string, username string, text string, rating double")
    stops = spark.createDataFrame([("the",), ("it",)], "word string")
    got = {(r.asin, r.side, r.rank): (r.word, round(r.gap, 9), r.low_reviews, r.high_reviews) for r in praise_and_complaints(reviews, stops).collect()}
    assert got == {
        ("a", "complaint", 1): ("leaks", 1.0, 2, 0),
        ("a", "complaint", 2): ("lid", 0.5, 2, 1),
        ("a", "praise", 1): ("sturdy", 1.0, 0, 2),
    }


def test_scores_need_only_the_prepared_table(spark, sf0001):
    path = fresh_path(spark, "prepared-test")
    first = {tuple(r) for r in scoring.score_stored_reviews(spark, sf0001, path).collect()}
    assert first == {tuple(r) for r in scoring.score_prepared(spark, path).collect()}
    plain = {r.asin: r for r in scoring.product_scores(spark, sf0001).collect()}
    assert {(r[0], r[3], r[4]) for r in first} == {(a, r.review_count, r.avg_rating) for a, r in plain.items()}
