"""Words that set a product's bad reviews apart from its good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import clean_text
from reviewlens.operators.ranking import top_k_per_group

# A word must be in so many reviews of a side to be typical of it.
LEAST_REVIEWS = 2


def praise_and_complaints(reviews: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` words most typical of its low reviews (complaints) and high ones (praise).

    A word's ``gap`` is the share of one side's reviews that hold it less the share of the
    other's.  Reviews rated at most 2 are low, at least 4 high; copies of a text by the same
    user count once, with the rating of the lowest review_id.
    """
    rows = reviews.where("asin is not null and text is not null").withColumn("cleaned", clean_text("text"))
    kept = rows.groupBy("cleaned", "username", "asin").agg(F.min(F.struct("review_id", "rating")).alias("first"))
    sided = kept.select("asin", "cleaned", (F.col("first.rating") <= 2).alias("low"), (F.col("first.rating") >= 4).alias("high"))
    sided = sided.where("low or high")
    totals = sided.groupBy("asin").agg(F.count_if("low").alias("all_low"), F.count_if("high").alias("all_high"))
    long_words = F.filter(F.split("cleaned", " "), lambda w: F.length(w) >= 2)
    words = sided.select("asin", "low", "high", F.explode(F.array_distinct(long_words)).alias("word"))
    words = words.join(stop_words.select(F.lower("word").alias("word")), "word", "left_anti")
    counts = words.groupBy("asin", "word").agg(F.count_if("low").alias("low_reviews"), F.count_if("high").alias("high_reviews"))
    share = lambda side: F.coalesce(F.try_divide(F.col(f"{side}_reviews"), F.col(f"all_{side}")), F.lit(0.0))
    lead = share("low") - share("high")
    sides = F.array(
        F.struct(F.lit("complaint").alias("side"), lead.alias("gap"), F.col("low_reviews").alias("held")),
        F.struct(F.lit("praise").alias("side"), (-lead).alias("gap"), F.col("high_reviews").alias("held")),
    )
    gaps = counts.join(totals, "asin").select("asin", "word", "low_reviews", "high_reviews", F.inline(sides))
    gaps = gaps.where((F.col("held") >= LEAST_REVIEWS) & (F.round("gap", 9) > 0))
    top = top_k_per_group(gaps, ["asin", "side"], [F.round("gap", 9).desc(), F.col("word").asc()], k)
    return top.select("asin", "side", F.col("rank").cast("int"), "word", "gap", "low_reviews", "high_reviews")
