"""Product scoring.

``product_scores`` is one ``groupBy(asin)`` aggregate: Spark's partial
aggregation combines each partition's rows before the shuffle, so even a
product holding a third of all reviews costs one row per partition on the
wire.  The aggregate holds numbers only, so it hashes and never sorts the
reviews; of a product's first review it keeps the id, and a join on that id
fetches the strings afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import LOW_DATA_CATEGORIES, is_low_data_category, sentiment_score, volume_factor

FULL_METHOD = "full_model_based"
SIMPLIFIED_METHOD = "simplified_rating_based"

# Weights of the full composite score: rating, sentiment, recommendations, helpfulness.
FULL_WEIGHTS = (0.4, 0.3, 0.2, 0.1)

PRODUCT_SCORE_COLUMNS = [
    "asin",
    "product_name",
    "category",
    "review_count",
    "avg_rating",
    "avg_sentiment",
    "recommend_ratio",
    "helpfulness",
    "composite_score",
    "scoring_method",
]


def with_first_review(groups: DataFrame, reviews: DataFrame, key: str, *columns) -> DataFrame:
    """``groups`` with ``first``, a struct of ``columns`` of the review whose id is ``first_id``.

    All fields come from the same review, nulls included.  ``review_id`` is unique.
    """
    attributes = reviews.select(key, F.col("review_id").alias("first_id"), F.struct(*columns).alias("first"))
    return groups.join(attributes, [key, "first_id"]).drop("first_id")


def product_aggregates(reviews: DataFrame, category_col: str = "meta_category", prediction_col: str | None = None) -> DataFrame:
    """Per-product counts and means that every scorer needs, and name and category of the first review."""
    sent = sentiment_score(prediction_col, "rating")
    groups = reviews.filter(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.min("review_id").alias("first_id"),
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("r"),
        F.avg(sent).alias("s"),
        F.avg(F.col("do_recommend").cast("double")).alias("rr"),
        F.avg(F.coalesce(F.col("num_helpful"), F.lit(0.0))).alias("h"),
    )
    return with_first_review(groups, reviews, "asin", "name", F.col(category_col).alias("category"))


def score_products(
    aggregates: DataFrame,
    low_data_categories: list[str] | None = None,
    weights: tuple[float, float, float, float] = FULL_WEIGHTS,
) -> DataFrame:
    """Composite score per product from :func:`product_aggregates`.

    Products whose first review has no name are skipped.  Low-data categories
    use the simplified score ``(r-1)/4 + min(n/10, 0.1)`` with a null mean
    rating taken as 3; every other product gets the weighted composite, scaled
    by 0.8 under five reviews and 0.9 under ten.  A null term (for example no
    recommendation data) leaves the score null, which ranks last.
    """
    w_r, w_s, w_rr, w_h = weights
    named = aggregates.filter(F.col("first.name").isNotNull())
    low = is_low_data_category(F.col("first.category"), low_data_categories or LOW_DATA_CATEGORIES)
    n, r, s, rr, h = F.col("n"), F.col("r"), F.col("s"), F.col("rr"), F.col("h")
    r_simple = F.coalesce(r, F.lit(3.0))
    simple_score = (r_simple - 1) / 4 + F.least(n / 10, F.lit(0.1))
    full = w_r * (r - 1) / 4 + w_s * (s + 1) / 2 + w_rr * rr + w_h * F.least(h / 10, F.lit(1.0))
    full_score = full * F.when(n < 5, 0.8).when(n < 10, 0.9).otherwise(1.0)
    return named.select(
        "asin",
        F.col("first.name").alias("product_name"),
        F.col("first.category").alias("category"),
        n.alias("review_count"),
        F.when(low, r_simple).otherwise(r).alias("avg_rating"),
        F.when(low, (r_simple - 3) / 2).otherwise(s).alias("avg_sentiment"),
        rr.alias("recommend_ratio"),
        h.alias("helpfulness"),
        F.when(low, simple_score).otherwise(full_score).alias("composite_score"),
        F.when(low, F.lit(SIMPLIFIED_METHOD)).otherwise(F.lit(FULL_METHOD)).alias("scoring_method"),
    )


def product_scores(
    reviews: DataFrame,
    category_col: str = "meta_category",
    prediction_col: str | None = None,
    low_data_categories: list[str] | None = None,
) -> DataFrame:
    """Score every product from reviews that already carry a meta category."""
    return score_products(product_aggregates(reviews, category_col, prediction_col), low_data_categories)


def volume_tiers(reviews: DataFrame) -> DataFrame:
    """Review count and volume factor of every non-null asin."""
    counts = reviews.filter(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("review_count"))
    return counts.withColumn("volume_factor", volume_factor("review_count"))
