"""What changed over time: category ratings by month, top products by crawl, and re-crawled copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.audit import utc_month
from reviewlens.operators.ranking import top_products_per_category
from reviewlens.operators.scoring import product_scores
from reviewlens.operators.util import materialize
from reviewlens.plans import common

LATEST_CRAWL = "crawl_2019_05"


def category_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean rating per meta category and month, with the change since the last rated month."""
    dated = common.reviews_with_meta(spark, data_dir).where("review_date is not null")
    months = dated.groupBy("meta_category", utc_month("review_date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"), F.avg("rating").alias("mean_rating")
    )
    earlier = Window.partitionBy("meta_category").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return months.withColumn("change", F.col("mean_rating") - F.last("mean_rating", ignorenulls=True).over(earlier))


def recrawl_copies_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per crawl file and month seen that repeat an earlier review, up to case and spacing.

    Each review is reduced to a digest before the shuffle.  The lowest id per digest is a
    partial aggregate, and the join back to the reviews can split a digest that very many share.
    """
    text = F.trim(F.regexp_replace(F.lower("text"), r"(?U)\s+", " "))
    same = F.struct("asin", "username", "rating", "do_recommend", F.unix_micros("review_date").alias("at"), text.alias("text"))
    rows = common.reviews(spark, data_dir).select(
        "review_id", "source", utc_month("date_seen").alias("month"), F.md5(F.to_json(same)).alias("digest")
    )
    lowest = rows.groupBy("digest").agg(F.min("review_id").alias("first_id"))
    counts = rows.join(lowest, "digest").groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("review_id") > F.col("first_id")).alias("copies")
    )
    return counts.withColumn("copy_share", F.col("copies") / F.col("reviews"))


def crawl_ranking_changes(spark: SparkSession, data_dir: str, crawl: str = LATEST_CRAWL, k: int = 3) -> DataFrame:
    """Products that enter, leave or move within each category's top ``k`` when ``crawl`` is added."""
    reviews = common.reviews_with_meta(spark, data_dir)
    columns = ["category", "asin", "product_name", "composite_score"]
    after = materialize(product_scores(reviews).select(*columns))
    before = materialize(product_scores(reviews.where(~F.col("source").eqNullSafe(crawl))).select(*columns))

    def ranked(scores: DataFrame, when: str) -> DataFrame:
        return top_products_per_category(scores, k).select("category", "asin", F.col("rank").cast("int").alias(f"rank_{when}"))

    def scored(scores: DataFrame, when: str) -> DataFrame:
        return scores.select("category", "asin", F.col("composite_score").alias(f"score_{when}"))

    names = after.select("asin", F.col("product_name").alias("name_after"))
    old_names = before.select("asin", F.col("product_name").alias("name_before"))
    listed = ranked(before, "before").join(ranked(after, "after"), ["category", "asin"], "full")
    for scores, when in ((before, "before"), (after, "after")):
        listed = listed.join(scored(scores, when), ["category", "asin"], "left")
    change = (
        F.when(F.col("rank_before").isNull(), "entered")
        .when(F.col("rank_after").isNull(), "left")
        .when(F.col("rank_after") < F.col("rank_before"), "up")
        .when(F.col("rank_after") > F.col("rank_before"), "down")
        .otherwise("same")
    )
    return listed.join(names, "asin", "left").join(old_names, "asin", "left").select(
        "category",
        "asin",
        F.coalesce("name_after", "name_before").alias("product_name"),
        "rank_before",
        "rank_after",
        "score_before",
        "score_after",
        change.alias("change"),
    )
