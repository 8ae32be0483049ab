"""Weak-sentiment jobs: lexicon polarity, rule labels and their evaluation.

Until a trained model is applied, the lexicon's polarity label stands in for
the predicted sentiment and the star rating's label for the truth.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import hybrid_sentiment as hybrid, polarity_label, rating_band, sentiment_score
from reviewlens.operators import evaluate
from reviewlens.operators.profile import by_group_and_all, crosstab_with_margins
from reviewlens.operators.ranking import top_k_per_group
from reviewlens.operators.sentiment import review_polarity, rule_labels
from reviewlens.plans import common
from reviewlens.sources.tables import read_table


def _polarity(spark: SparkSession, data_dir: str, carry: list[str] | None = None, rows: DataFrame | None = None) -> DataFrame:
    rows = rows if rows is not None else common.reviews(spark, data_dir)
    return review_polarity(rows, read_table(spark, data_dir, "lexicon_terms"), carry)


def _labels(spark: SparkSession, data_dir: str, carry: list[str] | None = None) -> DataFrame:
    carry = ["rating"] + [c for c in (carry or []) if c != "rating"]
    return rule_labels(_polarity(spark, data_dir, carry))


def lexicon_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak polarity per review from the word lexicon with negators and intensifiers."""
    return _polarity(spark, data_dir).select("review_id", "polarity", "matches")


def rule_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity label, rating band and rating sentiment per review."""
    return _labels(spark, data_dir).select("review_id", "polarity_label", "rating_band", "rating_sentiment")


def hybrid_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted label corrected by the rating only when the two are opposite poles."""
    labels = _labels(spark, data_dir)
    h = hybrid("polarity_label", "rating_sentiment")
    return labels.select(
        "review_id",
        F.col("polarity_label").alias("predicted"),
        "rating_sentiment",
        h.alias("hybrid"),
        F.coalesce(~F.col("polarity_label").eqNullSafe(h), F.lit(False)).alias("overridden"),
    )


def review_sentiment_scores(spark: SparkSession, data_dir: str, prediction_col: str | None = None) -> DataFrame:
    """Per-review sentiment score in [-1, 1]: a class prediction or the rating fallback."""
    rows = common.reviews(spark, data_dir)
    return rows.select("review_id", "rating", sentiment_score(prediction_col, "rating").alias("sentiment_score"))


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, coverage and balance of sentiment scores per layout and overall."""
    rows = common.reviews(spark, data_dir).withColumn("s", sentiment_score(None, "rating"))
    s = F.col("s")
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count(s).alias("valid"),
        F.count_if(s > 0.1).alias("positive"),
        F.count_if(s < -0.1).alias("negative"),
        F.count_if((s >= -0.1) & (s <= 0.1)).alias("neutral"),
        F.avg(s).alias("mean_score"),
    ]
    out = by_group_and_all(rows, "layout", aggs)
    return out.select(
        "layout",
        "total",
        "valid",
        F.try_divide(F.col("valid").cast("double"), F.col("total")).alias("coverage"),
        "positive",
        "negative",
        "neutral",
        "mean_score",
    )


def sentiment_by_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak sentiment against rating band with All margins (null text skipped)."""
    pol = _polarity(spark, data_dir, ["rating"]).filter(F.col("polarity").isNotNull())
    labelled = pol.select(
        polarity_label("polarity").alias("sentiment"), rating_band("rating", null_as_high=True).alias("band")
    )
    return crosstab_with_margins(labelled, "sentiment", "band")


def label_rating_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often weak sentiment contradicts the star rating, per layout and overall."""
    rows = common.reviews(spark, data_dir).filter(F.col("text").isNotNull() & F.col("rating").isNotNull())
    pol = _polarity(spark, data_dir, ["rating", "layout"], rows=rows)
    label = polarity_label("polarity")
    pos_low = (label == "positive") & (F.col("rating") <= 2)
    neg_high = (label == "negative") & (F.col("rating") >= 4)
    aggs = [
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(pos_low).alias("positive_low"),
        F.count_if(neg_high).alias("negative_high"),
    ]
    out = by_group_and_all(pol, "layout", aggs)
    mism = F.col("positive_low") + F.col("negative_high")
    return out.select(
        "layout",
        "reviews",
        "positive_low",
        "negative_high",
        mism.alias("mismatches"),
        F.try_divide(mism.cast("double"), F.col("reviews")).alias("mismatch_rate"),
    )


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment labels as alphabetical integer ids, with counts, and a decoding check."""
    labels = _labels(spark, data_dir).filter(F.col("polarity_label").isNotNull())
    counts = labels.groupBy(F.col("polarity_label").alias("label")).agg(F.count(F.lit(1)).alias("count"))
    indexer = StringIndexer(inputCol="label", outputCol="_id", stringOrderType="alphabetAsc").fit(counts)
    encoded = indexer.transform(counts)
    decoded = IndexToString(inputCol="_id", outputCol="_decoded", labels=indexer.labels).transform(encoded)
    return decoded.select("label", F.col("_id").cast("int").alias("label_id"), "count", "_decoded").filter(
        F.col("_decoded") == F.col("label")
    ).drop("_decoded")


def _stand_in_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labels(spark, data_dir)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating label (truth) against polarity label (prediction), zero cells included."""
    return evaluate.confusion_matrix(_stand_in_pairs(spark, data_dir), "rating_sentiment", "polarity_label")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the polarity label against the rating label."""
    return evaluate.classification_report(_stand_in_pairs(spark, data_dir), "rating_sentiment", "polarity_label")


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of predicted and hybrid labels with the weak and the rating labels."""
    labels = _labels(spark, data_dir).select(
        F.col("polarity_label").alias("predicted"),
        hybrid("polarity_label", "rating_sentiment").alias("hybrid"),
        F.col("polarity_label").alias("weak"),
        F.col("rating_sentiment").alias("rating"),
    )
    return evaluate.label_agreement(labels, ["predicted", "hybrid"], ["weak", "rating"])


def avg_positive_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of each product name's positive reviews, rounded half-to-even to 2 decimals."""
    rows = common.reviews(spark, data_dir).filter(F.col("text").isNotNull())
    pol = _polarity(spark, data_dir, ["rating", "name"], rows=rows).filter(F.col("name").isNotNull())
    positive_rating = F.when(polarity_label("polarity") == "positive", F.col("rating"))
    return pol.groupBy("name").agg(F.bround(F.avg(positive_rating), 2).alias("avg_positive_rating"))


def positive_count_ranking(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per meta category, the product names with the most positive reviews."""
    rows = common.reviews_with_meta(spark, data_dir).filter(F.col("text").isNotNull() & F.col("name").isNotNull())
    pol = _polarity(spark, data_dir, ["name", "meta_category"], rows=rows)
    counts = (
        pol.filter(polarity_label("polarity") == "positive")
        .groupBy(F.col("meta_category").alias("category_cluster"), "name")
        .agg(F.count(F.lit(1)).alias("positive_count"))
    )
    top = top_k_per_group(counts, "category_cluster", [F.col("positive_count").desc(), F.col("name").asc()], n)
    return top.select("category_cluster", F.col("rank").cast("int"), "name", "positive_count")
