"""Selection by pattern and the attributes of first reviews."""

from reviewlens.operators.cleaning import filter_by_pattern
from reviewlens.operators.scoring import product_scores


def test_case_is_ignored_for_accented_letters(spark):
    rows = spark.createDataFrame([("un ÉTÉ chaud",), ("Été",), ("hiver",), (None,)], "text string")
    kept = lambda **how: sorted(r.text for r in filter_by_pattern(rows, "text", "été", **how).collect())
    assert kept() == ["un ÉTÉ chaud", "Été"]
    assert kept(negate=True) == ["hiver"]
    assert kept(ignore_case=False) == []


def test_scores_take_name_and_category_from_the_first_review_without_sorting(spark, capsys):
    rows = [
        (5, "a", "later", "Batteries", 1.0), (2, "a", "first", None, 5.0), (9, "b", "named", "Batteries", 4.0),
        (3, "b", None, "Batteries", 4.0), (4, None, "no code", "Batteries", 4.0), (7, "c", "only", "Pet Products", None),
    ]
    reviews = spark.createDataFrame(
        [(*row, True, 1.0) for row in rows],
        "review_id long, asin string, name string, meta_category string, rating double, do_recommend boolean, num_helpful double",
    )
    scores = product_scores(reviews)
    assert sorted((r.asin, r.product_name, r.category, r.review_count, r.avg_rating) for r in scores.collect()) == [
        ("a", "first", None, 2, 3.0), ("c", "only", "Pet Products", 1, 3.0)
    ]
    scores.explain()
    assert "HashAggregate" in (plan := capsys.readouterr().out) and "SortAggregate" not in plan
