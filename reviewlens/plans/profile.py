"""Profiling jobs: completeness, distributions, frequencies, approximations and arrival audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import profile
from reviewlens.operators.audit import late_arrivals
from reviewlens.operators.sentiment import review_polarity
from reviewlens.operators.util import materialize
from reviewlens.plans import common
from reviewlens.sources.tables import read_review_feed, read_table

PROFILED_COLUMNS = [
    "review_id",
    "asin",
    "name",
    "categories",
    "primary_categories",
    "image_urls",
    "rating",
    "do_recommend",
    "num_helpful",
    "text",
    "title",
    "username",
    "review_date",
]


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and blank texts per column across all reviews."""
    return profile.profile_missing(common.reviews(spark, data_dir), PROFILED_COLUMNS)


def describe_ratings(spark: SparkSession, data_dir: str, column: str = "rating") -> DataFrame:
    """Count, mean, deviation, min, quartiles and max per layout and overall."""
    rows = common.reviews(spark, data_dir)
    return profile.describe_numeric(rows, column, group="layout", total_label="all")


def _column_values(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    if column == "meta_category":
        return common.reviews_with_meta(spark, data_dir)
    return common.reviews(spark, data_dir)


def value_counts(spark: SparkSession, data_dir: str, column: str = "meta_category", top_n: int | None = None) -> DataFrame:
    """Frequency and share of each value of a review column."""
    return profile.value_counts(_column_values(spark, data_dir, column), column, top_n)


def distinct_values(spark: SparkSession, data_dir: str, column: str = "meta_category") -> DataFrame:
    """Sorted distinct values of a pick-list column with their number."""
    return profile.distinct_values(_column_values(spark, data_dir, column), column)


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of rating (5 bins), text length (50) and lexicon polarity (30)."""
    rows = common.reviews(spark, data_dir)
    lexicon = read_table(spark, data_dir, "lexicon_terms")
    rating = profile.histogram(rows, "rating", 5, "rating")
    length = profile.histogram(rows.select(F.length("text").alias("text_length")), "text_length", 50, "text_length")
    # Polarity is the costly input and the histogram reads it twice (bounds, then bins):
    # compute the one column once.
    polarity = profile.histogram(materialize(review_polarity(rows, lexicon).select("polarity")), "polarity", 30, "polarity")
    return rating.unionByName(length).unionByName(polarity)


def approx_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products and reviewers per meta category (mergeable sketches)."""
    rows = common.reviews_with_meta(spark, data_dir)
    return profile.approx_distinct_by(rows, "meta_category", {"asin": "approx_products", "username": "approx_users"})


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of rating and helpful votes per meta category."""
    rows = common.reviews_with_meta(spark, data_dir)
    return profile.approx_quartiles_by(rows, "meta_category", ["rating", "num_helpful"])


def late_arrivals_audit(spark: SparkSession, data_dir: str, late_days: int = 180) -> DataFrame:
    """Late and out-of-order arrivals per crawl file and month seen."""
    return late_arrivals(read_review_feed(spark, data_dir), late_days)


def sample_reviews_per_category(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A seeded sample of ``n`` reviews per meta category, fixed only by the seed and the review ids."""
    from reviewlens.operators.ranking import sample_per_group

    rows = common.reviews_with_meta(spark, data_dir).select(F.col("meta_category").alias("category"), "review_id", "text")
    return sample_per_group(rows, "category", n, seed)
