"""Quality-weighted scoring: review coherence and quality, weighted product metrics.

Product centroids are one partial aggregate by asin.  Joining them back to
the reviews is left to adaptive execution: it broadcasts the centroids when
their measured size is under the broadcast threshold, and otherwise keeps a
shuffle join whose hot-product partition it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import volume_factor
from reviewlens.functions.vectors import cosine
from reviewlens.operators.profile import by_group_and_all
from reviewlens.operators.semantic import mean_vector

NEUTRAL_COHERENCE = 0.5


def review_coherence(reviews_with_vectors: DataFrame) -> DataFrame:
    """Adds ``coherence``: cosine of each review's vector to its product's mean vector.

    Reviews without a vector or asin, and products with fewer than two
    vectors, get 0.5.
    """
    rows = reviews_with_vectors
    centroids = mean_vector(rows.filter(F.col("asin").isNotNull()), "asin", "vector", "_centroid").withColumnRenamed(
        "vectors", "_nvec"
    )
    # A plain join: adaptive execution broadcasts the centroids when their measured
    # size is small and otherwise keeps the shuffle join, splitting a hot product.
    joined = rows.join(centroids, "asin", "left")
    ok = F.col("vector").isNotNull() & F.col("asin").isNotNull() & (F.coalesce(F.col("_nvec"), F.lit(0)) >= 2)
    coh = F.when(ok, F.coalesce(cosine("vector", "_centroid"), F.lit(NEUTRAL_COHERENCE))).otherwise(F.lit(NEUTRAL_COHERENCE))
    return joined.withColumn("coherence", coh).drop("_centroid", "_nvec")


def review_quality(rows: DataFrame) -> DataFrame:
    """Adds length, helpfulness and quality scores (rows already carry ``coherence``).

    ``length_score`` is min-max scaled text length (0 when all lengths are
    equal), ``helpful_score`` helpful votes over their maximum (0 when the
    maximum is 0); ``quality = 0.3 length + 0.4 helpful + 0.3 coherence``.
    Bounds are global and computed once as scalar subqueries.
    """
    length = F.length("text").cast("double")
    helpful = F.coalesce(F.col("num_helpful"), F.lit(0.0))
    # One scalar subquery for all three bounds, so the rows are aggregated once.
    bounds = rows.agg(F.struct(F.min(length).alias("lo"), F.max(length).alias("hi"), F.max(helpful).alias("hmax"))).scalar()
    lo, hi, hmax = bounds["lo"], bounds["hi"], bounds["hmax"]
    ls = F.when(hi > lo, (length - lo) / (hi - lo)).otherwise(F.lit(0.0))
    hs = F.when(hmax > 0, helpful / hmax).otherwise(F.lit(0.0))
    out = rows.withColumn("length_score", ls).withColumn("helpful_score", hs)
    return out.withColumn(
        "quality", 0.3 * F.col("length_score") + 0.4 * F.col("helpful_score") + 0.3 * F.col("coherence")
    )


def _weighted(value: Column, weight: Column, fallback: Column) -> Column:
    """sum(w * x) / sum(w) over rows with a value, or ``fallback`` unless the weights sum above 0."""
    w = F.when(value.isNotNull(), weight)
    num = F.sum(w * value)
    den = F.sum(w)
    return F.when(den > 0, num / den).otherwise(fallback)


def weighted_product_metrics(rows: DataFrame, category_col: str = "meta_category") -> DataFrame:
    """Per-product rating spread, quality-weighted rating and sentiment, class ratios, volume.

    ``rows`` carry ``quality``, ``sentiment`` (in [-1, 1]) and ``confidence``.
    """
    r = F.col("rating")
    s = F.col("sentiment")
    n = F.count(F.lit(1))
    agg = rows.filter(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.min_by(F.struct(F.col("name").alias("name"), F.col(category_col).alias("cat")), "review_id").alias("first"),
        n.alias("review_count"),
        F.avg(r).alias("avg_rating"),
        F.median(r).alias("median_rating"),
        F.stddev_samp(r).alias("rating_std"),
        _weighted(r, F.col("quality"), F.avg(r)).alias("quality_weighted_rating"),
        F.avg(s).alias("avg_rf_sentiment"),
        _weighted(s, F.col("quality") * F.col("confidence"), F.avg(s)).alias("quality_weighted_sentiment"),
        F.avg("confidence").alias("avg_rf_confidence"),
        (F.count_if(s > 0.1) / n).alias("positive_ratio"),
        (F.count_if(s < -0.1) / n).alias("negative_ratio"),
        F.avg(F.col("do_recommend").cast("double")).alias("recommend_ratio"),
    )
    agg = agg.withColumn("neutral_ratio", 1.0 - F.col("positive_ratio") - F.col("negative_ratio"))
    return agg.withColumn("volume_factor", volume_factor("review_count"))


def advanced_score(metrics: DataFrame) -> DataFrame:
    """Confidence-scaled composite of weighted rating, sentiment, recommendations and consistency.

    ``(0.35 (rating-1)/4 + 0.35 (sentiment+1)/2 + 0.2 recommend + 0.1 (1 - min(sd/4, 0.3)))
    * volume * (0.8 + 0.2 confidence)``; a null rating counts as 3, sentiment
    as 0, confidence as 0.8, and a null or zero deviation as 0.5.
    """
    rating = F.coalesce("quality_weighted_rating", "avg_rating", F.lit(3.0))
    sent = F.coalesce("quality_weighted_sentiment", F.lit(0.0))
    sd = F.when(F.col("rating_std") > 0, F.col("rating_std")).otherwise(F.lit(0.5))
    conf = F.coalesce("avg_rf_confidence", F.lit(0.8))
    base = (
        0.35 * (rating - 1) / 4
        + 0.35 * (sent + 1) / 2
        + 0.2 * F.col("recommend_ratio")
        + 0.1 * (1 - F.least(sd / 4, F.lit(0.3)))
    )
    return metrics.withColumn("composite_score", base * F.col("volume_factor") * (0.8 + 0.2 * conf))


def normalize_predictions(df: DataFrame, column: str, out: str = "normalized") -> DataFrame:
    """Map a whole column of model outputs to [-1, 1] by one rule chosen from its values.

    Class labels (all values in {0, 1, 2}) map to -1, 0, 1 with missing as 0;
    values within [0, 1] become ``2x - 1`` (missing stays missing); values
    within [-1, 1] are kept (missing as 0); anything else is min-max scaled
    to [-1, 1] (missing as 0), and a constant column gives 0.  The rule is
    decided once from a one-row aggregate evaluated as a scalar subquery.
    """
    x = F.col(column).cast("double")
    stats = df.agg(
        F.struct(
            F.coalesce(F.bool_and(x.isin(0.0, 1.0, 2.0)), F.lit(True)).alias("is_class"),
            F.min(x).alias("lo"),
            F.max(x).alias("hi"),
        )
    ).scalar()
    is_class, lo, hi = stats["is_class"], stats["lo"], stats["hi"]
    class_map = F.coalesce(F.when(x == 0, -1.0).when(x == 1, 0.0).when(x == 2, 1.0), F.lit(0.0))
    unit = x * 2 - 1
    ident = F.coalesce(x, F.lit(0.0))
    minmax = F.when(hi != lo, F.coalesce(2 * (x - lo) / (hi - lo) - 1, F.lit(0.0))).otherwise(F.lit(0.0))
    rule = (
        F.when(is_class, F.lit("class_map"))
        .when((lo >= 0) & (hi <= 1), F.lit("unit_interval"))
        .when((lo >= -1) & (hi <= 1), F.lit("identity"))
        .otherwise(F.lit("min_max"))
    )
    value = (
        F.when(is_class, class_map)
        .when((lo >= 0) & (hi <= 1), unit)
        .when((lo >= -1) & (hi <= 1), ident)
        .otherwise(minmax)
    )
    return df.withColumn(out, value).withColumn("rule", rule)


def scoring_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Coverage and confidence of the predictions and means of the product scores, per category and for ``All``.

    ``products`` are scored from ``reviews``.  Reviews of no product count for ``All`` only.
    """
    per_product = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("has_prediction").alias("valid"), F.sum("confidence").alias("sure")
    )
    means = ["composite_score", "positive_ratio", "negative_ratio", "neutral_ratio"]
    rows = per_product.join(products.select("asin", "category", *means), "asin", "left")
    sums = [F.count("asin").alias("products"), F.sum("n").alias("reviews"), F.sum("valid").alias("valid_predictions"), F.sum("sure").alias("sure")]
    summary = by_group_and_all(rows, "category", sums + [F.avg(c).alias(f"avg_{c}") for c in means], "All")
    return summary.where("category is not null").select(
        "category",
        "products",
        "reviews",
        "valid_predictions",
        F.try_divide("valid_predictions", "reviews").alias("coverage"),
        F.try_divide("sure", "reviews").alias("avg_confidence"),
        *[f"avg_{c}" for c in means],
    )
