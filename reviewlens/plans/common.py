"""Shared building blocks of the jobs: the unified review table and its lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.categories import attach_meta_category, category_lookup
from reviewlens.operators.scoring import product_scores
from reviewlens.sources.tables import read_reviews, read_table


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean category lookup: one label per exact category string."""
    return category_lookup(read_table(spark, data_dir, "category_map"))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews of both feeds."""
    return read_reviews(spark, data_dir)


def reviews_with_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews with their meta category ('Unknown' when unmapped)."""
    return attach_meta_category(reviews(spark, data_dir), lookup(spark, data_dir))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product scores over both feeds."""
    return product_scores(reviews_with_meta(spark, data_dir))
