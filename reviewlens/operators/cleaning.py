"""Row-level preparation: completeness filters, defaults, selection, dedup, validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_text, is_blank


def drop_incomplete(df: DataFrame, need_rating: bool = True) -> DataFrame:
    """Keep reviews with non-null text and, with ``need_rating``, a non-null rating."""
    cond = F.col("text").isNotNull()
    if need_rating:
        cond = cond & F.col("rating").isNotNull()
    return df.filter(cond)


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null metrics become 0 and null strings become '' so reports show no nulls."""
    strings = ["name", "categories", "text", "title", "username", "image_urls"]
    out = df.select(
        "review_id",
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("num_helpful"), F.lit(0.0)).alias("num_helpful"),
        F.when(F.col("do_recommend"), 1).otherwise(0).cast("int").alias("do_recommend_num"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in strings],
    )
    return out


def filter_by_key(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.filter(F.col(column) == F.lit(value))


def filter_by_pattern(
    df: DataFrame, column: str, pattern: str, negate: bool = False, ignore_case: bool = True
) -> DataFrame:
    """Keep (or with ``negate`` exclude) rows whose column matches the regex; null never matches."""
    regex = ("(?iu)" if ignore_case else "") + pattern
    hit = F.col(column).rlike(regex)
    cond = F.col(column).isNotNull() & (~hit if negate else hit)
    return df.filter(cond)


def dedup_reviews(df: DataFrame) -> DataFrame:
    """One row per (cleaned text, username, asin) with null keys equal: the lowest review_id.

    A plain grouping aggregate (nulls group together), so a hot key is
    combined map-side before the shuffle.
    """
    keyed = df.withColumn("cleaned_text", clean_text("text"))
    return keyed.groupBy("cleaned_text", "username", "asin").agg(
        F.min("review_id").alias("review_id"), F.count(F.lit(1)).alias("copies")
    ).select("review_id", "asin", "username", "cleaned_text", "copies")


def distinct_products(df: DataFrame) -> DataFrame:
    """Distinct (name, categories, primary_categories) with all three non-null, and their row counts."""
    keys = ["name", "categories", "primary_categories"]
    rows = df.filter(F.col("name").isNotNull() & F.col("categories").isNotNull() & F.col("primary_categories").isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("reviews"))


# Validation reasons in the order they are checked.
VALIDATION_REASONS = ["bad_rating", "negative_helpful", "no_asin", "no_text"]


def validation_reason(rating: Column, num_helpful: Column, asin: Column, text: Column) -> Column:
    """The first failing check of a review row, or null when the row is valid."""
    bad_rating = rating.isNotNull() & ~((rating >= 1) & (rating <= 5) & (rating == F.floor(rating)))
    return (
        F.when(bad_rating, "bad_rating")
        .when(F.coalesce(num_helpful < 0, F.lit(False)), "negative_helpful")
        .when(asin.isNull(), "no_asin")
        .when(text.isNull() | is_blank(text), "no_text")
    )


def validate_reviews(df: DataFrame) -> DataFrame:
    """Adds ``reason`` (first failing check or null) and ``valid``."""
    reason = validation_reason(F.col("rating"), F.col("num_helpful"), F.col("asin"), F.col("text"))
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
