"""Report jobs: per-product texts, summary requests and summaries, reports, cards and their publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import polarity_label
from reviewlens.functions.urls import best_image_url
from reviewlens.operators import reports
from reviewlens.operators.contrast import praise_and_complaints
from reviewlens.operators.ranking import top_k_per_group, top_products_per_category
from reviewlens.operators.scoring import product_scores, with_first_review
from reviewlens.operators.sentiment import review_polarity
from reviewlens.operators.util import bounded_broadcast, fresh_path, materialize
from reviewlens.plans import common, scoring
from reviewlens.sources.files import read_reports, write_category_reports, write_parquet
from reviewlens.sources.tables import read_table


def product_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's review texts joined with spaces in load order, with counts."""
    return reports.concat_texts(common.reviews(spark, data_dir))


def product_review_parts(spark: SparkSession, data_dir: str, size: int = 10_000) -> DataFrame:
    """Every product's whole review text in ordered parts small enough to summarise one by one."""
    return reports.text_parts(common.reviews(spark, data_dir), size)


def first_reviews_per_product(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` non-blank review texts of every product, in load order."""
    return reports.first_texts(common.reviews(spark, data_dir), n)


def first_review_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, image list, rating and asin of each product name's first review."""
    rows = common.reviews_with_meta(spark, data_dir).filter(F.col("name").isNotNull())
    names = rows.groupBy("name").agg(F.min("review_id").alias("first_id"))
    first = with_first_review(names, rows, "name", "meta_category", "image_urls", "rating", "asin")
    return first.select("name", "first.*")


def selection(spark: SparkSession, data_dir: str, k: int = 3) -> tuple[DataFrame, DataFrame]:
    """The selected top ``k`` products per category and the reviews of those products.

    The selection is materialised once (it is at most ``k`` rows per
    category) so that its size is checked before it is broadcast into the
    semi-join that cuts the review table down to the selected products.
    """
    rows = common.reviews_with_meta(spark, data_dir)
    top = materialize(top_products_per_category(product_scores(rows), k))
    chosen = bounded_broadcast(top.select("asin"))
    return top, rows.join(chosen, "asin", "left_semi")


def _requests_and_texts(top: DataFrame, product_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Summary requests and the (asin, review_id, text) rows each request uses."""
    ranked = top_k_per_group(
        reports.usable_texts(product_rows).select("asin", "review_id", "text"), "asin", [F.col("review_id").asc()],
        reports.FULL_TEXTS, rank_col="_pos",
    )
    firsts = ranked.groupBy("asin").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "text"))), lambda x: x["text"]).alias("texts")
    )
    requests = reports.summary_requests(top, firsts)
    limits = requests.select("asin", "texts_used")
    used = ranked.join(limits, "asin").filter(F.col("_pos") <= F.col("texts_used")).select("asin", "review_id", "text")
    return requests, used


def summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary request per selected product: route, texts, token budget and review note."""
    top, product_rows = selection(spark, data_dir)
    requests, _ = _requests_and_texts(top, product_rows)
    return requests.drop("review_count")


def _summaries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    top, product_rows = selection(spark, data_dir)
    requests, used = _requests_and_texts(top, product_rows)
    summaries = reports.extractive_summaries(used, read_table(spark, data_dir, "stop_words"))
    return top, product_rows, requests, summaries


def extractive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five extracted sentences per selected product, with a low-data flag, or the rating without text."""
    top, _, requests, summaries = _summaries(spark, data_dir)
    joined = top.join(requests.select("asin", "low_data", "texts_used"), "asin").join(summaries, "asin", "left")
    summary = reports.summary_text(F.col("extract"), F.col("product_name"), F.col("avg_rating"), F.col("review_count"))
    return joined.select(
        "category",
        "asin",
        "low_data",
        "texts_used",
        F.coalesce(F.col("sentences"), F.lit(0)).alias("sentences"),
        summary.alias("summary"),
    )


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    top, product_rows, requests, summaries = _summaries(spark, data_dir)
    return reports.product_report(top, requests, summaries, reports.first_image_lists(product_rows))


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-category report of the selected products: metrics, image list, summary, note and ranks."""
    return _report(spark, data_dir)


def product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a page shows of each reported product: title, best image, facts, summary and low-data flag."""
    return reports.product_cards(_report(spark, data_dir))


def rouge_overlap(spark: SparkSession, data_dir: str, summary_texts: int = 3, n: int = 1) -> DataFrame:
    """Unigram overlap of each product's first three texts (the stand-in summary) against all its texts."""
    rows = common.reviews(spark, data_dir).select("review_id", "asin", "text")
    usable = reports.usable_texts(rows)
    summary = top_k_per_group(usable, "asin", [F.col("review_id").asc()], summary_texts, rank_col="_pos")
    keys = rows.filter(F.col("asin").isNotNull()).select("asin")
    return reports.ngram_overlap(summary, usable, keys, n=n)


def publish_category_reports(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the report and the insights table per category, plus the combined report; return the latter.

    Layout under ``out_path`` (a fresh folder in the work folder by default):
    ``reports/category=<name>/``, ``insights/category=<name>/`` and
    ``combined/``.  Each write replaces its folder as a whole, so a rerun after
    a failure leaves the same files.
    """
    base = out_path or fresh_path(spark, "category-reports")
    report = materialize(_report(spark, data_dir))
    top = report.select(
        "category", "rank", "product_name", "avg_rating", "review_count", "composite_score", "scoring_method"
    )
    insights = scoring.insights(top)
    write_category_reports(report, insights, base)
    combined = read_reports(spark, [f"{base}/reports"]).select(*report.columns)
    write_parquet(combined.coalesce(1), f"{base}/combined")
    return spark.read.parquet(f"{base}/combined")


def _predicted_reviews(spark: SparkSession, data_dir: str, model_path: str | None) -> DataFrame:
    """``review_id``, ``name``, ``meta_category``, ``rating`` and the predicted label of reviews with text.

    With ``model_path`` the saved text model predicts; without one the
    lexicon's polarity label is the prediction.
    """
    rows = common.reviews_with_meta(spark, data_dir).filter(F.col("text").isNotNull())
    carry = ["name", "meta_category", "rating"]
    if model_path is None:
        pol = review_polarity(rows, read_table(spark, data_dir, "lexicon_terms"), carry)
        return pol.select("review_id", *carry, polarity_label("polarity").alias("predicted_label"))
    from reviewlens.operators.models import load_model, predict_labels

    return predict_labels(load_model(model_path), rows, keep=["review_id", *carry]).select("review_id", *carry, "predicted_label")


def positive_review_report(
    spark: SparkSession, data_dir: str, model_path: str | None = None, n: int = 3, texts: int = 20
) -> DataFrame:
    """Top product names by positive-review count per category, each with a summary of its positive reviews.

    Per category the ``n`` names with most positive reviews (ties by name) get
    an extractive summary of their first ``texts`` positive reviews, the mean
    rating of the name's positive reviews (over all categories), and the best
    image of the name's first review when that review is in the same category.
    """
    predicted = _predicted_reviews(spark, data_dir, model_path).filter(F.col("name").isNotNull())
    positive = predicted.filter(F.col("predicted_label") == "positive").withColumnRenamed("meta_category", "category")
    counts = positive.groupBy("category", "name").agg(F.count(F.lit(1)).alias("positive_count"))
    top = materialize(top_k_per_group(counts, "category", [F.col("positive_count").desc(), F.col("name").asc()], n))
    chosen = bounded_broadcast(top.select("category", "name"))
    names = bounded_broadcast(top.select("name").distinct())

    mean_positive = positive.join(names, "name", "left_semi").groupBy("name").agg(
        F.bround(F.avg("rating"), 2).alias("avg_positive_rating")
    )
    rows = common.reviews_with_meta(spark, data_dir).withColumnRenamed("meta_category", "category")
    chosen_rows = rows.join(chosen, ["category", "name"], "left_semi")
    positive_ids = positive.join(chosen, ["category", "name"], "left_semi").select("review_id")
    keyed = chosen_rows.join(positive_ids, "review_id", "left_semi").withColumn("product", F.concat_ws("\u0001", "category", "name"))
    picked = top_k_per_group(
        reports.usable_texts(keyed, "product").select("product", "review_id", "text"), "product", [F.col("review_id").asc()],
        texts, rank_col="_pos",
    )
    summaries = reports.extractive_summaries(picked, read_table(spark, data_dir, "stop_words"), key="product")
    first = rows.join(names, "name", "left_semi").groupBy("name").agg(
        F.min_by(F.struct("category", "image_urls"), "review_id").alias("f")
    ).select("name", "f.category", "f.image_urls")
    out = (
        top.withColumn("product", F.concat_ws("\u0001", "category", "name"))
        .join(summaries, "product", "left")
        .join(mean_positive, "name", "left")
        .join(first, ["name", "category"], "left")
    )
    return out.select(
        "category",
        F.col("rank").cast("int").alias("rank"),
        "name",
        "positive_count",
        "avg_positive_rating",
        F.coalesce(F.col("extract"), F.lit("")).alias("summary"),
        best_image_url("image_urls").alias("image_url"),
    )


def product_praise_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that set each product's bad reviews apart from its good ones, and the reverse."""
    return praise_and_complaints(common.reviews(spark, data_dir), read_table(spark, data_dir, "stop_words"))
