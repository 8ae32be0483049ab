"""Agreement of own and landed vectors on made-up reviews, and its laws."""
from reviewlens.plans.semantic import review_text_vectors_agreement
from reviewlens.sources.tables import read_vectors


def test_own_vectors_are_compared_for_every_landed_one(spark, sf0001):
    got = {r.landed_category: r for r in review_text_vectors_agreement(spark, sf0001).collect()}
    every = got.pop("All")
    assert every.reviews == read_vectors(spark, sf0001).where("vector is not null").count() == sum(r.reviews for r in got.values())
    assert every.agreeing == sum(r.agreeing for r in got.values())
    assert every.agreement > 1 / len(got)  # better than guessing
