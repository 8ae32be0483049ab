"""Scoring and selection jobs: product scores, top products and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import LOW_DATA_CATEGORIES, sentiment_description as describe_sentiment
from reviewlens.operators import ranking
from reviewlens.operators.profile import describe_spread
from reviewlens.operators.scoring import PRODUCT_SCORE_COLUMNS, SIMPLIFIED_METHOD, volume_tiers as tiers
from reviewlens.operators.scoring import product_scores as score_reviews
from reviewlens.operators.sentiment import label_reviews
from reviewlens.operators.util import fresh_path
from reviewlens.plans import common
from reviewlens.plans.enrich import build_enriched_reviews
from reviewlens.sources.files import write_parquet
from reviewlens.sources.tables import read_table


def product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite score of every product from its reviews in both feeds."""
    return common.scores(spark, data_dir).select(*PRODUCT_SCORE_COLUMNS)


def prepare_reviews(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the enriched reviews with the sentiment label of their text to ``path``."""
    write_parquet(label_reviews(build_enriched_reviews(spark, data_dir), read_table(spark, data_dir, "lexicon_terms")), path)


def score_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Product scores from the table of :func:`prepare_reviews` alone, by text sentiment where there is one."""
    label = F.col("polarity_label")
    classes = F.when(label == "negative", 0).when(label == "neutral", 1).when(label == "positive", 2)
    rows = spark.read.parquet(path).withColumn("predicted_class", classes)
    return score_reviews(rows, prediction_col="predicted_class").select(*PRODUCT_SCORE_COLUMNS)


def score_stored_reviews(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Prepare all reviews once in a stored table, then score every product from that table."""
    path = path or fresh_path(spark, "prepared-reviews")
    prepare_reviews(spark, data_dir, path)
    return score_prepared(spark, path)


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three best-scoring products of every meta category: the main result."""
    top = ranking.top_products_per_category(common.scores(spark, data_dir), k)
    return top.select(
        "category",
        F.col("rank").cast("int").alias("rank"),
        "asin",
        "product_name",
        "composite_score",
        "review_count",
        "avg_rating",
        "scoring_method",
    )


def top_products_overall(spark: SparkSession, data_dir: str, k: int = 3, category: str | None = None) -> DataFrame:
    """The ``k`` best products overall, or within one category."""
    top = ranking.top_products(common.scores(spark, data_dir), k, category)
    return top.select(F.col("rank").cast("int").alias("rank"), "asin", "category", "composite_score")


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products, rated reviews and all reviews per meta category."""
    rows = common.reviews_with_meta(spark, data_dir)
    return rows.groupBy("meta_category").agg(
        F.count_distinct("asin").alias("unique_products"),
        F.count("rating").alias("total_reviews"),
        F.count(F.lit(1)).alias("all_reviews"),
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: products, mean score, rating and sentiment, reviews, method and low-data flag."""
    s = common.scores(spark, data_dir)
    summary = s.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("composite_score").alias("avg_score"),
        F.avg("avg_rating").alias("avg_rating"),
        F.avg("avg_sentiment").alias("avg_sentiment"),
        F.sum("review_count").alias("total_reviews"),
        F.min("scoring_method").alias("scoring_method"),
    )
    return summary.withColumn("is_low_data", F.coalesce(F.col("category").isin(LOW_DATA_CATEGORIES), F.lit(False)))


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall statistics of the product scores as one long (section, item, value) table."""
    s = common.scores(spark, data_dir)
    overall = s.agg(
        F.count(F.lit(1)).cast("double").alias("products"),
        F.avg("composite_score").alias("mean_score"),
        F.avg("avg_rating").alias("mean_rating"),
        F.avg("avg_sentiment").alias("mean_sentiment"),
        F.avg("recommend_ratio").alias("mean_recommend"),
    )
    overall_long = overall.select(
        F.lit("overall").alias("section"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in overall.columns])
        ).alias("kv"),
    ).select("section", "kv.item", "kv.value")
    dist = describe_spread(s, "composite_score")
    stat_cols = ["count", "mean", "stddev", "min", "q25", "median", "q75", "max"]
    score_long = dist.select(
        F.lit("score").alias("section"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in stat_cols])).alias(
            "kv"
        ),
    ).select("section", "kv.item", "kv.value")
    by_cat = s.groupBy(F.col("category").alias("item")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    by_method = s.groupBy(F.col("scoring_method").alias("item")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    return (
        overall_long.unionByName(score_long)
        .unionByName(by_cat.select(F.lit("category").alias("section"), "item", "value"))
        .unionByName(by_method.select(F.lit("method").alias("section"), "item", "value"))
    )


def sentiment_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word description of each product's mean sentiment."""
    s = common.scores(spark, data_dir)
    return s.select("asin", "avg_sentiment", describe_sentiment("avg_sentiment").alias("description"))


def volume_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review volume tier factor of every product."""
    return tiers(common.reviews(spark, data_dir))


def _selected(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_products_per_category(common.scores(spark, data_dir), 3)


def report_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating, score and review-count ranks among the selected products of each category."""
    top = _selected(spark, data_dir)
    top = ranking.descending_rank(top, "category", "avg_rating", "rating_rank")
    top = ranking.descending_rank(top, "category", "composite_score", "composite_rank")
    top = ranking.descending_rank(top, "category", "review_count", "review_count_rank")
    return top.select(
        "category",
        "asin",
        F.col("rating_rank").cast("int"),
        F.col("composite_rank").cast("int"),
        F.col("review_count_rank").cast("int"),
    )


def insights(top: DataFrame) -> DataFrame:
    """Highlight rows per category from the selected products.

    ``highest_rated``, ``most_reviewed`` and ``best_score`` take the maximum
    over positive values (ties to the lower rank); ``data_quality`` counts the
    selected products scored with the simplified method.
    """
    specs = [
        ("highest_rated", "avg_rating", "%.2f"),
        ("most_reviewed", "review_count", "%d"),
        ("best_score", "composite_score", "%.2f"),
    ]
    parts = []
    for metric, col, fmt in specs:
        pos = top.filter(F.col(col).isNotNull() & (F.col(col) > 0))
        best = pos.groupBy("category").agg(
            F.min_by(F.struct("product_name", F.col(col).alias("v")), F.struct((-F.col(col)).alias("neg"), F.col("rank"))).alias("b")
        )
        parts.append(
            best.select(
                "category",
                F.lit(metric).alias("metric"),
                F.col("b.product_name").alias("product_name"),
                F.format_string(fmt, F.col("b.v")).alias("value"),
            )
        )
    quality = top.groupBy("category").agg(
        F.count_if(F.col("scoring_method") == SIMPLIFIED_METHOD).alias("n")
    ).select(
        "category",
        F.lit("data_quality").alias("metric"),
        F.lit(None).cast("string").alias("product_name"),
        F.col("n").cast("string").alias("value"),
    )
    out = parts[0]
    for p in parts[1:] + [quality]:
        out = out.unionByName(p)
    return out


def product_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest rated, most reviewed and best score per category, plus a data-quality row."""
    return insights(_selected(spark, data_dir))


def export_product_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write chosen score columns as a headed CSV folder and read it back.

    Fields holding separators, quotes or newlines are quoted; nulls are
    written as empty fields and read back as null.
    """
    from reviewlens.operators.util import fresh_path
    from reviewlens.sources.files import read_csv, write_csv

    cols = ["asin", "product_name", "category", "review_count", "avg_rating", "composite_score"]
    path = out_path or fresh_path(spark, "product-scores-csv")
    write_csv(common.scores(spark, data_dir).select(*cols), path)
    schema = "asin string, product_name string, category string, review_count long, avg_rating double, composite_score double"
    return read_csv(spark, path, schema)

