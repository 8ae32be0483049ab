"""Per-product text, summaries and overlap on small hand-built rows."""

from pyspark.sql import functions as F

from reviewlens.operators import reports
from reviewlens.operators.ranking import sample_per_group

ROWS = [
    # review_id, asin, text -- made-up reviews for the test, with null, empty and blank texts.
    (1, "A", "Great sound. Battery lasts long!"),
    (2, "A", None),
    (3, "A", ""),
    (4, "A", "   "),
    (5, "A", "Battery is great. Great value"),
    (6, "B", "Bad <b>fit</b> &amp; poor finish."),
    (7, None, "orphan text"),
    (70_000, "A", "Late copy. Great sound."),
    (8, "C", None),
]
SCHEMA = "review_id long, asin string, text string"


def _df(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA)


def test_concat_texts_keeps_order_empties_and_chunks(spark):
    got = {r["asin"]: r for r in reports.concat_texts(_df(spark), chunk=4).collect()}
    texts_a = [t for i, a, t in sorted(ROWS) if a == "A" and t is not None]
    want = " ".join(texts_a)
    assert got["A"]["document"] == want
    assert got["A"]["reviews"] == len(texts_a)
    assert got["A"]["total_chars"] == len(want)
    assert set(got) == {"A", "B"}


def test_first_texts_skip_blank_and_null(spark):
    got = {r["asin"]: r for r in reports.first_texts(_df(spark), 2).collect()}
    assert got["A"]["texts"] == ["Great sound. Battery lasts long!", "Battery is great. Great value"]
    assert got["A"]["used"] == 2
    assert got["B"]["used"] == 1
    assert "C" not in got


def test_ngram_overlap(spark):
    df = _df(spark)
    usable = reports.usable_texts(df)
    summary = usable.filter(F.col("review_id").isin(1, 6))
    keys = df.filter(F.col("asin").isNotNull()).select("asin")
    got = {r["asin"]: r for r in reports.ngram_overlap(summary, usable, keys).collect()}

    # Product A: all 5 words of the summary occur among 14 reference words.  Product B: both are the same 5 words.
    for asin, want in (("A", (1.0, 5 / 14, 10 / 19)), ("B", (1.0, 1.0, 1.0))):
        assert all(abs(got[asin][k] - x) < 1e-12 for k, x in zip(("precision", "recall", "f1"), want, strict=True))
    assert got["C"]["precision"] == got["C"]["recall"] == got["C"]["f1"] == 0.0


def test_extractive_summary_is_made_of_distinct_source_sentences(spark):
    texts = reports.usable_texts(_df(spark)).select("asin", "review_id", "text")
    got = {r["asin"]: r for r in reports.extractive_summaries(texts, max_sentences=2).collect()}
    assert got["A"]["sentences"] == 2
    # "Great sound." appears twice in A's texts but may be picked once only.
    assert got["A"]["extract"].count("Great sound.") <= 1
    assert got["B"]["extract"] == "Bad fit & poor finish."


def test_sample_per_group_is_exact_and_seeded(spark):
    rows = spark.createDataFrame([(i, "big" if i % 3 else "small") for i in range(200)], "review_id long, g string")
    s1 = sample_per_group(rows, "g", 5, seed=42)
    counts = {r["g"]: r["count"] for r in s1.groupBy("g").count().collect()}
    assert counts == {"big": 5, "small": 5}
    again = sample_per_group(rows.repartition(7), "g", 5, seed=42)
    assert sorted(r[0] for r in s1.select("review_id").collect()) == sorted(r[0] for r in again.select("review_id").collect())
    other = sample_per_group(rows, "g", 5, seed=7)
    assert sorted(r[0] for r in other.select("review_id").collect()) != sorted(r[0] for r in s1.select("review_id").collect())
    tiny = sample_per_group(rows.filter("review_id < 3"), "g", 5)
    assert tiny.count() == 3


def test_category_reports_round_trip_and_missing_folders_are_skipped(spark):
    from reviewlens.operators.util import fresh_path
    from reviewlens.sources.files import read_reports, write_category_reports

    report = spark.createDataFrame([("Batteries", 1, "B0A"), ("Pet Products", 1, "B0B")], "category string, rank int, asin string")
    insights = spark.createDataFrame([("Batteries", "best_score", "0.80")], "category string, metric string, value string")
    base = fresh_path(spark, "reports-test")
    write_category_reports(report, insights, base)
    one = read_reports(spark, [f"{base}/reports/category=Batteries", f"{base}/reports/category=Missing"])
    assert [(r["category"], r["asin"]) for r in one.collect()] == [("Batteries", "B0A")]
    both = read_reports(spark, [f"{base}/reports"])
    assert sorted(r["asin"] for r in both.collect()) == ["B0A", "B0B"]
    assert read_reports(spark, [f"{base}/nothing"]) is None


def test_csv_keeps_empty_and_null_apart(spark):
    from reviewlens.operators.util import fresh_path
    from reviewlens.sources.files import read_csv, write_csv

    rows = [("", 1), (None, 2), ('a "b", c\nd', 3), (" x ", None), ("\\N", 4)]
    path = fresh_path(spark, "csv-test")
    write_csv(spark.createDataFrame(rows, "name string, n int"), path)
    assert sorted(map(tuple, read_csv(spark, path, "name string, n int").collect()), key=str) == sorted(rows, key=str)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert ",2" in lines and '"",1' in lines  # a null is an empty field
