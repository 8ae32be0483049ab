"""Text cleaning on edge cases with their expected results written out."""

from reviewlens.functions.text import ascii_letter_tokens, clean_clustering_text, clean_text, light_clean

# Made-up review snippets for the test: text, cleaned, cleaned for clustering, with white space collapsed.
CASES = [
    ("Unclear.<br>Figured it out", "unclear figured it out", "unclear figured it out", "Unclear.<br>Figured it out"),
    ("Great!!<b>Loud</b>&amp; clear", "great loud amp clear", "great loud amp clear", "Great!!<b>Loud</b>&amp; clear"),
    ("  Tabs\tand\nnew lines  ", "tabs and new lines", "tabs and new lines", "Tabs and new lines"),
    ("Très bien, 10/10 — 5 stars", "très bien 10 10 5 stars", "très bien stars", "Très bien, 10/10 — 5 stars"),
    ("<<not a tag", "not a tag", "not a tag", "<<not a tag"),
    ("", "", "", ""),
    (None, None, "", None),
]


def test_cleaning(spark):
    df = spark.createDataFrame([(i, case[0]) for i, case in enumerate(CASES)], "id int, text string")
    got = df.select("id", clean_text("text"), clean_clustering_text("text"), light_clean("text")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {i: case[1:] for i, case in enumerate(CASES)}


def test_letter_tokens_are_cut_before_lower_casing(spark):
    df = spark.createDataFrame([("İpad Mini-2 CASE",)], "text string")
    assert df.select(ascii_letter_tokens("text")).first()[0] == ["pad", "mini", "case"]
