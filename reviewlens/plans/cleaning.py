"""Preparation jobs: text normalisation, completeness, selection, dedup and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_alpha, clean_clustering_text as clustering_clean, clean_text, combine_text
from reviewlens.functions.urls import best_image_url as best_image, first_image_url as first_image
from reviewlens.operators import cleaning
from reviewlens.operators.ranking import head_rows
from reviewlens.plans import common
from reviewlens.sources.tables import read_review_feed


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text normalised for sentiment features."""
    return common.reviews(spark, data_dir).select("review_id", clean_text("text").alias("cleaned"))


def clean_clustering_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, category string and text of current-feed reviews, cleaned for clustering (no digits)."""
    rows = read_review_feed(spark, data_dir)
    combined = combine_text("name", "categories", "text", commas_to_spaces=False)
    return rows.select("review_id", clustering_clean(combined).alias("cleaned"))


def clean_category_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct category string reduced to lower-case letters and single spaces."""
    cats = common.reviews(spark, data_dir).filter(F.col("categories").isNotNull()).select("categories").distinct()
    return cats.select("categories", clean_alpha("categories").alias("cleaned"))


def combined_text(spark: SparkSession, data_dir: str, commas_to_spaces: bool = True) -> DataFrame:
    """One text per review from product name, category string and review text."""
    rows = common.reviews(spark, data_dir)
    return rows.select("review_id", combine_text("name", "categories", "text", commas_to_spaces).alias("combined"))


def complete_reviews(spark: SparkSession, data_dir: str, need_rating: bool = True) -> DataFrame:
    """Reviews with text (and, by default, a rating), ready for labelling and training."""
    kept = cleaning.drop_incomplete(common.reviews(spark, data_dir), need_rating)
    return kept.select("review_id", "asin", "rating", "text")


def filled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with missing metrics as 0 and missing strings as ''."""
    return cleaning.fill_defaults(common.reviews(spark, data_dir))


def reviews_in_category(spark: SparkSession, data_dir: str, category: str = "Batteries") -> DataFrame:
    """The reviews of one meta category ('Unknown' selects unmapped ones)."""
    rows = cleaning.filter_by_key(common.reviews_with_meta(spark, data_dir), "meta_category", category)
    return rows.select("review_id", "asin", "rating")


def reviews_matching_pattern(
    spark: SparkSession,
    data_dir: str,
    pattern: str = r"<[^>]+>|&amp;",
    negate: bool = False,
    ignore_case: bool = True,
) -> DataFrame:
    """Reviews whose text matches (or, negated, does not match) a regular expression."""
    rows = cleaning.filter_by_pattern(common.reviews(spark, data_dir), "text", pattern, negate, ignore_case)
    return rows.select("review_id", "text")


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """First review per (cleaned text, user, product) with the number of copies."""
    return cleaning.dedup_reviews(common.reviews(spark, data_dir))


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product name and category combinations of the current feed."""
    return cleaning.distinct_products(read_review_feed(spark, data_dir))


def head_reviews(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` reviews in load order."""
    return head_rows(common.reviews(spark, data_dir).select("review_id", "asin", "text"), n)


def validate_review_rows(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Validate every review row; invalid rows go to a quarantine table with their reason.

    The quarantine table is written as Parquet (under the work folder unless
    a path is given); valid rows are what downstream jobs read.
    """
    from reviewlens.operators.util import fresh_path
    from reviewlens.sources.files import write_parquet

    checked = cleaning.validate_reviews(common.reviews(spark, data_dir))
    write_parquet(checked.filter(~F.col("valid")), quarantine_path or fresh_path(spark, "quarantine"))
    return checked.select("review_id", "valid", "reason")


def valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews that pass validation, for downstream jobs."""
    return cleaning.validate_reviews(common.reviews(spark, data_dir)).filter("valid").drop("valid", "reason")


def best_image_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display image of each current-feed review: first decoded URL on a trusted host, else the placeholder."""
    return read_review_feed(spark, data_dir).select("review_id", best_image("image_urls").alias("image_url"))


def first_image_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """First non-blank image-list entry of each current-feed review as written, else the placeholder."""
    return read_review_feed(spark, data_dir).select("review_id", first_image("image_urls").alias("image_url"))
