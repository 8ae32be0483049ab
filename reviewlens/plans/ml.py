"""Model jobs: holdout split, TF-IDF, sentiment and category classifiers, persistence and inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.labels import hybrid_sentiment, polarity_label, rating_band, rating_sentiment
from reviewlens.functions.text import clean_text
from reviewlens.operators import evaluate, models, naive_bayes
from reviewlens.operators.categories import category_training_set as training_strings
from reviewlens.operators.cleaning import dedup_reviews
from reviewlens.operators.features import letter_runs_sql, tfidf_long
from reviewlens.operators.model_store import fitted
from reviewlens.operators.profile import crosstab_with_margins
from reviewlens.operators.sentiment import lexicon_polarity, review_polarity
from reviewlens.operators.text_forest import fit_text_forest
from reviewlens.operators.split import stratified_folds, stratified_split
from reviewlens.operators.util import fresh_path, materialize
from reviewlens.plans import common
from reviewlens.sources.files import write_parquet
from reviewlens.sources.tables import read_table


def _labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = common.reviews(spark, data_dir).filter(F.col("text").isNotNull() & F.col("rating").isNotNull())
    pol = review_polarity(rows, read_table(spark, data_dir, "lexicon_terms"))
    return pol.select("review_id", polarity_label("polarity").alias("label"))


def train_test_split(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded holdout of labelled reviews, exactly stratified by label."""
    return stratified_split(_labelled_reviews(spark, data_dir), "label", fraction, seed).select("review_id", "label", "split")


def tfidf_features(spark: SparkSession, data_dir: str, max_features: int = 10_000) -> DataFrame:
    """Long-form TF-IDF of cleaned review text over a capped uni- and bigram vocabulary."""
    docs = common.reviews(spark, data_dir).filter(F.col("text").isNotNull()).select("review_id", clean_text("text").alias("cleaned"))
    return tfidf_long(docs, read_table(spark, data_dir, "stop_words"), "review_id", "cleaned", max_features)


def sentiment_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, deduplicated reviews with text and rating, weakly labelled by lexicon polarity."""
    rows = common.reviews(spark, data_dir).filter(F.col("text").isNotNull() & F.col("rating").isNotNull())
    deduped = dedup_reviews(rows)
    pol = lexicon_polarity(deduped, read_table(spark, data_dir, "lexicon_terms"), ["review_id", "cleaned_text"], "cleaned_text")
    return pol.select("review_id", F.col("cleaned_text").alias("text"), polarity_label("polarity").alias("weak_label"))


def _split(spark: SparkSession, rows: DataFrame, fraction: float = 0.2, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    labelled = stratified_split(rows, "weak_label", fraction, seed)
    path = fresh_path(spark, "sentiment-split")
    write_parquet(labelled, path)
    split = spark.read.parquet(path)
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def train_sentiment_model(spark: SparkSession, data_dir: str, trees: int = 100, store: str | None = None) -> tuple[DataFrame, str]:
    """The TF-IDF and random forest sentiment model, fitted once for the same training rows.

    Returns ``(holdout predictions, folder)``.  The folder holds the ``model``, the
    predictions (``holdout``) and their accuracy and per-class metrics (``report``).
    """
    stops = read_table(spark, data_dir, "stop_words")

    def fit(folder: str) -> None:
        train, test = _split(spark, rows)
        model = fit_text_forest(train, "text", "weak_label", stops, trees)
        models.save_model(model, folder + "/model")
        write_parquet(models.predict_labels(model, test, keep=["review_id", "weak_label"]), folder + "/holdout")
        holdout = spark.read.parquet(folder + "/holdout")
        write_parquet(evaluate.classification_report(holdout, "weak_label", "predicted_label"), folder + "/report")

    rows = materialize(sentiment_training_rows(spark, data_dir))
    words = sorted(r.word for r in stops.select(F.lower("word").alias("word")).distinct().collect())
    path = fitted("sentiment-forest", rows, {"trees": trees, "stop_words": words}, fit, store)
    return spark.read.parquet(path + "/holdout"), path


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak labels, 20% stratified holdout, TF-IDF + 100-tree random forest; holdout predictions."""
    holdout, _ = train_sentiment_model(spark, data_dir)
    return holdout.select("review_id", "weak_label", "predicted_label")


def sentiment_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and per-class metrics of the random forest on its holdout."""
    _, path = train_sentiment_model(spark, data_dir)
    return spark.read.parquet(path + "/report")


def sentiment_model_vs_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the sentiment model beside each review's star rating.

    ``hybrid_label`` is the prediction after the rating has overruled an opposite one.  A new
    folder in the work folder gets the accuracy of both labels against the rating's
    (``agreement``), predictions per rating band (``bands``) and the mismatches (``mismatches``).
    """
    holdout, _ = train_sentiment_model(spark, data_dir)
    path = fresh_path(spark, "sentiment-vs-ratings")
    ratings = common.reviews(spark, data_dir).select("review_id", "rating").dropDuplicates(["review_id"])
    rated = holdout.join(ratings, "review_id").select(
        "review_id",
        "rating",
        rating_band("rating").alias("rating_band"),
        rating_sentiment("rating").alias("rating_sentiment"),
        "weak_label",
        "predicted_label",
    )
    wrong = lambda label, band: (F.col("predicted_label") == label) & (F.col("rating_band") == band)
    mismatch = F.coalesce(wrong("positive", "low") | wrong("negative", "high"), F.lit(False))
    judged = rated.withColumn("hybrid_label", hybrid_sentiment("predicted_label", "rating_sentiment")).withColumn("mismatch", mismatch)
    write_parquet(judged, path + "/reviews")
    judged = spark.read.parquet(path + "/reviews")
    agreement = evaluate.label_agreement(judged, ["predicted_label", "hybrid_label"], ["rating_sentiment"])
    write_parquet(agreement, path + "/agreement")
    write_parquet(crosstab_with_margins(judged, "predicted_label", "rating_band"), path + "/bands")
    counts = judged.agg(F.count_if("mismatch").alias("mismatches"), F.avg(F.col("mismatch").cast("int")).alias("share"))
    write_parquet(counts, path + "/mismatches")
    return judged


def train_logistic_sentiment(spark: SparkSession, data_dir: str, max_iter: int = 200) -> DataFrame:
    """The comparison model: multinomial logistic regression on the same features and holdout."""
    train, test = _split(spark, sentiment_training_rows(spark, data_dir))
    stops = read_table(spark, data_dir, "stop_words")
    n = train.count()
    lr = models.logistic(max_iter, reg_param=1.0 / max(n, 1))
    model = models.train_text_classifier(train, "text", "weak_label", lr, stops)
    return models.predict_labels(model, test, keep=["review_id", "weak_label"])


def reload_saved_model(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Save the sentiment model, reload it and predict every review with both copies.

    ``same`` is true where the reloaded model's label equals the in-memory one.
    """
    _, fitted_path = train_sentiment_model(spark, data_dir, trees)
    model = models.load_model(fitted_path + "/model")
    path = fresh_path(spark, "reload-model")
    models.save_model(model, path)
    reloaded = models.load_model(path)
    rows = common.reviews(spark, data_dir).filter(F.col("text").isNotNull()).select("review_id", "text")
    before = models.predict_labels(model, rows, keep=["review_id"]).withColumnRenamed("predicted_label", "before")
    after = models.predict_labels(reloaded, rows, keep=["review_id"]).select("review_id", F.col("predicted_label").alias("after"))
    both = before.drop("probability").join(after, "review_id")
    return both.withColumn("same", F.col("before") == F.col("after"))


def predict_sentiment(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Apply the saved sentiment model to every review with text: clean, vectorise, predict, decode."""
    path = model_path
    if path is None:
        _, base = train_sentiment_model(spark, data_dir)
        path = base + "/model"
    model = models.load_model(path)
    rows = common.reviews(spark, data_dir).filter(F.col("text").isNotNull()).select("review_id", "asin", "name", "text")
    return models.predict_labels(model, rows, keep=["review_id", "asin", "name"])


def _category_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled category strings with their weight and the words of the string."""
    strings = training_strings(common.reviews(spark, data_dir), common.lookup(spark, data_dir))
    return strings.select("categories", "meta_category", F.col("weight").cast("double"), F.expr(letter_runs_sql("categories")).alias("words"))


def train_naive_bayes_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes on TF-IDF of category-string letter runs; a prediction for every string."""
    train = materialize(_category_strings(spark, data_dir))
    model = naive_bayes.fit(train, "words", "meta_category", "weight")
    strings = common.reviews(spark, data_dir).filter(F.col("categories").isNotNull()).select("categories").distinct()
    found = naive_bayes.predict(model, strings.withColumn("words", F.expr(letter_runs_sql("categories"))), "categories", "words")
    labelled = train.select("categories", F.lit(True).alias("labelled"))
    return found.join(labelled, "categories", "left").select("categories", F.coalesce("labelled", F.lit(False)).alias("labelled"), "predicted")


CV_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("spread", T.DoubleType()),
        T.StructField("folds", T.IntegerType()),
    ]
)


def category_classifier_cv(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Stratified k-fold comparison of naive Bayes and logistic category classifiers.

    The featuriser is refitted on each fold's training part.  Per model and
    metric (accuracy, macro precision, recall, F1): the mean over folds and
    twice the population standard deviation.
    """
    strings = _category_strings(spark, data_dir).withColumn("_id", F.xxhash64("categories"))
    assigned = materialize(stratified_folds(strings, "meta_category", folds, seed, "_id"))
    model = naive_bayes.fit(assigned, "words", "meta_category", "weight", folds)
    judged = materialize(naive_bayes.predict(model, assigned, "categories", "words", folds=True).join(assigned, "categories"))
    fold_metrics = []

    def add(name: str, fold: int, predicted: DataFrame, column: str) -> None:
        report = evaluate.classification_report(predicted, "meta_category", column)
        fold_metrics.append(report.withColumn("model", F.lit(name)).withColumn("fold", F.lit(fold)))

    for k in range(folds):
        add("naive_bayes", k, judged.filter(F.col("fold") == k), "predicted")
        logistic = models.train_text_classifier(
            assigned.filter(F.col("fold") != k), "categories", "meta_category", models.logistic(1000, 0.0, "weight"), None, ngram_max=1,
            words_sql=letter_runs_sql("categories"),
        )
        held = assigned.filter(F.col("fold") == k)
        add("logistic", k, models.predict_labels(logistic, held, keep=["meta_category"]), "predicted_label")
    allm = fold_metrics[0]
    for m in fold_metrics[1:]:
        allm = allm.unionByName(m)
    picked = allm.filter(F.col("label").isin("accuracy", "macro avg")).select(
        "model",
        "fold",
        F.explode(
            F.when(
                F.col("label") == "accuracy",
                F.array(F.struct(F.lit("accuracy").alias("metric"), F.col("f1").alias("v"))),
            ).otherwise(
                F.array(
                    F.struct(F.lit("macro_precision").alias("metric"), F.col("precision").alias("v")),
                    F.struct(F.lit("macro_recall").alias("metric"), F.col("recall").alias("v")),
                    F.struct(F.lit("macro_f1").alias("metric"), F.col("f1").alias("v")),
                )
            )
        ).alias("m"),
    ).select("model", "fold", "m.metric", "m.v")
    return picked.groupBy("model", "metric").agg(
        F.avg("v").alias("mean"), (2 * F.stddev_pop("v")).alias("spread"), F.count(F.lit(1)).cast("int").alias("folds")
    )
