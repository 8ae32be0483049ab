"""Meta-category assignment: dictionary lookup, keyword rules and audits.

The hand-kept category map is a small dimension table.  It is reduced to one
label per exact category string (the row with the highest position wins) and
joined to the reviews with a size-checked broadcast, so the review side is
never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import META_CATEGORIES, UNKNOWN
from reviewlens.functions.text import is_blank
from reviewlens.operators.util import bounded_broadcast


def category_lookup(category_map: DataFrame) -> DataFrame:
    """One label per exact category string; the last (highest-position) row wins.

    Rows with a null or blank label are ignored.  ``label_rows`` counts the
    string's labelled rows and ``conflicting`` flags strings whose rows carry
    more than one distinct label.
    """
    labelled = category_map.filter(
        F.col("category").isNotNull() & F.col("meta_category").isNotNull() & ~is_blank("meta_category")
    )
    return labelled.groupBy("category").agg(
        F.max_by("meta_category", "position").alias("meta_category"),
        F.count(F.lit(1)).alias("label_rows"),
        (F.count_distinct("meta_category") > 1).alias("conflicting"),
    )


def attach_meta_category(
    reviews: DataFrame,
    lookup: DataFrame,
    key: str = "categories",
    out: str = "meta_category",
    default: str | None = UNKNOWN,
) -> DataFrame:
    """Exact-string lookup of ``key`` in ``lookup``; misses get ``default``."""
    dim = bounded_broadcast(lookup.select(F.col("category").alias("_cat_key"), F.col("meta_category").alias("_cat_label")))
    joined = reviews.join(dim, reviews[key] == dim["_cat_key"], "left")
    label = F.col("_cat_label") if default is None else F.coalesce(F.col("_cat_label"), F.lit(default))
    return joined.withColumn(out, label).drop("_cat_key", "_cat_label")


def distinct_category_strings(reviews: DataFrame) -> DataFrame:
    """Distinct non-null category strings with how many reviews carry each."""
    return reviews.filter(F.col("categories").isNotNull()).groupBy("categories").agg(F.count(F.lit(1)).alias("reviews"))


def unmapped_categories(reviews: DataFrame, lookup: DataFrame) -> DataFrame:
    """Category strings without a label, with review and product counts (a labelling worklist)."""
    dim = bounded_broadcast(lookup.select(F.col("category").alias("categories")))
    missing = reviews.filter(F.col("categories").isNotNull()).join(dim, "categories", "left_anti")
    return missing.groupBy("categories").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("asin").alias("products")
    )


def category_training_set(reviews: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct labelled category strings of both feeds with their multiplicity.

    Instead of joining review rows many-to-many, each distinct string is kept
    once and ``weight`` carries how many reviews hold it.  ``primary_categories``
    is the most frequent non-null value among the current-layout rows (ties to
    the smallest string).
    """
    cats = reviews.filter(F.col("categories").isNotNull())
    per_string = cats.groupBy("categories").agg(
        F.count(F.lit(1)).alias("weight"),
        F.max(F.col("layout") == "legacy").alias("in_legacy"),
        F.max(F.col("layout") == "current").alias("in_current"),
    )
    prim_counts = (
        cats.filter((F.col("layout") == "current") & F.col("primary_categories").isNotNull())
        .groupBy("categories", "primary_categories")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most frequent value, ties to the smallest string: max over (n, -string order).
    prim = prim_counts.groupBy("categories").agg(
        F.min_by("primary_categories", F.struct((-F.col("n")).alias("neg_n"), F.col("primary_categories"))).alias(
            "primary_categories"
        )
    )
    dim = bounded_broadcast(lookup.select(F.col("category").alias("categories"), "meta_category"))
    return (
        per_string.join(dim, "categories", "inner")
        .join(prim, "categories", "left")
        .select("categories", "meta_category", "weight", "in_legacy", "in_current", "primary_categories")
    )


def keyword_category(
    strings: DataFrame,
    rules: DataFrame,
    lookup: DataFrame,
    key: str = "categories",
) -> DataFrame:
    """Ordered keyword rules on the lower-cased category string, overriding the map.

    A rule matches when its keyword is a substring of the lower-cased string
    (so ``cat`` matches ``location``).  The matching rule with the lowest
    priority wins, ties to the alphabetically first keyword.  The map is the
    fallback and ``Unknown`` the last resort.

    Rules are a bounded dimension table: the distinct strings are matched
    against the broadcast rule list with a non-equi join, which stays linear in
    the number of strings.
    """
    rule_dim = bounded_broadcast(
        rules.select(F.lower("keyword").alias("_kw"), "priority", F.col("meta_category").alias("_kw_cat")).distinct()
    )
    base = strings.select(key).distinct()
    hits = base.join(rule_dim, F.lower(F.col(key)).contains(F.col("_kw")), "inner")
    best = hits.groupBy(key).agg(
        F.min_by("_kw_cat", F.struct("priority", "_kw")).alias("keyword_category")
    )
    mapped = attach_meta_category(base, lookup, key=key, out="mapped_category", default=None)
    out = mapped.join(best, key, "left")
    return out.select(
        key,
        "keyword_category",
        "mapped_category",
        F.coalesce("keyword_category", "mapped_category", F.lit(UNKNOWN)).alias("final_category"),
    )


def label_suggestions(unmapped: DataFrame, keywords: DataFrame, votes: DataFrame) -> DataFrame:
    """A keyword category and the category most reviews vote for, per unlabelled category string.

    ``votes`` has one row per review that votes: ``categories`` and ``vote``.  Ties go to the
    category that ``META_CATEGORIES`` lists first.
    """
    order = F.array_position(F.array(*[F.lit(c) for c in META_CATEGORIES]), F.col("vote"))
    counted = votes.groupBy("categories", "vote").agg(F.count(F.lit(1)).alias("n")).withColumn("order", order)
    best = counted.groupBy("categories").agg(
        F.sum("n").alias("voters"), F.min(F.struct((-F.col("n")).alias("less"), "order", "vote")).alias("best")
    )
    joined = unmapped.join(keywords.select("categories", "keyword_category"), "categories", "left").join(best, "categories", "left")
    text_category = F.col("best.vote")
    return joined.select(
        "categories",
        "reviews",
        "keyword_category",
        F.coalesce("voters", F.lit(0)).alias("voters"),
        text_category.alias("text_category"),
        (-F.col("best.less") / F.col("voters")).alias("text_share"),
        F.coalesce(F.col("keyword_category") == text_category, F.lit(False)).alias("agree"),
    )
