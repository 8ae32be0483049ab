"""Vector jobs: semantic categories, coherence, quality-weighted scores and vector-model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import UNKNOWN, polarity_label
from reviewlens.operators import quality, semantic as sem
from reviewlens.operators.categories import attach_meta_category, keyword_category, label_suggestions, unmapped_categories
from reviewlens.operators.embedding import embed_texts
from reviewlens.operators.models import predict_with_confidence as with_confidence, train_vector_classifier
from reviewlens.operators.ranking import top_k_per_group, top_products_per_category
from reviewlens.operators.sentiment import review_polarity
from reviewlens.operators.util import bounded_broadcast, materialize
from reviewlens.plans import common
from reviewlens.sources.tables import read_table, read_vectors


def reviews_with_vectors(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Reviews left-joined to their (deduplicated) vector."""
    rows = rows if rows is not None else common.reviews(spark, data_dir)
    return rows.join(read_vectors(spark, data_dir), "review_id", "left")


def _prototypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sem.category_prototypes(read_table(spark, data_dir, "seed_phrases"))


def category_prototypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean seed-phrase vector per meta category."""
    return _prototypes(spark, data_dir).select("meta_category", "phrases", "prototype")


def _assigned(spark: SparkSession, data_dir: str, threshold: float = sem.DEFAULT_THRESHOLD) -> DataFrame:
    rows = reviews_with_vectors(spark, data_dir, common.reviews(spark, data_dir).select("review_id"))
    return sem.nearest_prototype(rows, _prototypes(spark, data_dir), "vector", threshold)


def semantic_category(spark: SparkSession, data_dir: str, threshold: float = sem.DEFAULT_THRESHOLD) -> DataFrame:
    """Nearest seed-phrase prototype per review, 'Unknown' below the threshold."""
    return _assigned(spark, data_dir, threshold).select("review_id", "best_category", "similarity", "semantic_category")


def category_label_suggestions(spark: SparkSession, data_dir: str, threshold: float = sem.DEFAULT_THRESHOLD) -> DataFrame:
    """A meta category for every unlabelled category string, from keyword rules and from its reviews' vectors."""
    reviews, lookup = common.reviews(spark, data_dir).select("review_id", "categories", "asin"), common.lookup(spark, data_dir)
    unmapped = materialize(unmapped_categories(reviews, lookup).select("categories", "reviews"))
    keywords = keyword_category(unmapped, read_table(spark, data_dir, "keyword_rules"), lookup)
    rows = reviews.join(bounded_broadcast(unmapped.select("categories")), "categories", "left_semi")
    found = sem.nearest_prototype(reviews_with_vectors(spark, data_dir, rows), _prototypes(spark, data_dir), "vector", threshold)
    votes = found.filter(F.col("semantic_category") != UNKNOWN).select("categories", F.col("semantic_category").alias("vote"))
    return label_suggestions(unmapped, keywords, votes)


def review_text_vectors_agreement(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """How often the library's own text vectors find the same meta category as the landed vectors.

    Review texts and seed phrases are embedded together, by the native encoder or a given one.
    """
    phrases = read_table(spark, data_dir, "seed_phrases")
    landed = sem.nearest_prototype(read_vectors(spark, data_dir).filter(F.col("vector").isNotNull()), _prototypes(spark, data_dir))
    landed = landed.select("review_id", F.col("best_category").alias("landed_category"))
    texts = common.reviews(spark, data_dir).select(
        F.struct("review_id", F.lit(None).cast("string").alias("meta_category")).alias("of"), "text"
    ).union(phrases.select(F.struct(F.lit(None).cast("long"), "meta_category"), "phrase"))
    own = materialize(embed_texts(texts, id_col="of", encoder=encoder).select("of.*", "vector"))
    prototypes = sem.mean_vector(own.filter(F.col("meta_category").isNotNull()), "meta_category", "vector", "prototype")
    found = sem.nearest_prototype(own.filter(F.col("review_id").isNotNull()).select("review_id", "vector"), prototypes)
    return sem.category_agreement(found.select("review_id", F.col("best_category").alias("own_category")).join(landed, "review_id"))


def semantic_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, shares and similarity statistics per semantic category."""
    return sem.mapping_report(_assigned(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned reviews per category at thresholds 0.1 to 0.5."""
    return sem.threshold_sweep(_assigned(spark, data_dir))


def semantic_extremes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The most similar reviews per assigned category and the least similar assigned reviews overall."""
    assigned = _assigned(spark, data_dir).filter(F.col("semantic_category") != "Unknown")
    top = top_k_per_group(assigned, "semantic_category", [F.col("similarity").desc(), F.col("review_id").asc()], n)
    top = top.select(F.lit("top").alias("kind"), F.col("semantic_category").alias("category"), "rank", "review_id", "similarity")
    bottom = assigned.orderBy(F.col("similarity").asc(), F.col("review_id").asc()).limit(n)
    bottom = top_k_per_group(bottom.withColumn("_all", F.lit(1)), "_all", [F.col("similarity").asc(), F.col("review_id").asc()], n)
    bottom = bottom.select(F.lit("bottom").alias("kind"), F.col("semantic_category").alias("category"), "rank", "review_id", "similarity")
    return top.unionByName(bottom).withColumn("rank", F.col("rank").cast("int"))


def _coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.review_coherence(reviews_with_vectors(spark, data_dir))


def review_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of each review's vector to its product's mean vector (0.5 when undefined)."""
    return _coherence(spark, data_dir).select("review_id", "coherence")


def _quality(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _coherence(spark, data_dir).filter(F.col("text").isNotNull() & F.col("rating").isNotNull())
    return quality.review_quality(rows)


def review_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-review quality weight from text length, helpful votes and coherence."""
    return _quality(spark, data_dir).select("review_id", "length_score", "helpful_score", "coherence", "quality")


def _vector_model(spark: SparkSession, data_dir: str):
    """A sentiment model on review vectors, trained against the lexicon's weak labels."""
    rows = common.reviews(spark, data_dir).filter(F.col("text").isNotNull())
    pol = review_polarity(rows, read_table(spark, data_dir, "lexicon_terms"))
    labelled = pol.select("review_id", polarity_label("polarity").alias("weak_label")).join(
        read_vectors(spark, data_dir).filter(F.col("vector").isNotNull()), "review_id"
    )
    # Fitting reads its input once per pass; computing it once keeps each pass a plain scan.
    return train_vector_classifier(materialize(labelled), "vector", "weak_label")


def predict_with_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, class probabilities and top probability per review from the vector model."""
    model = _vector_model(spark, data_dir)
    rows = reviews_with_vectors(spark, data_dir, common.reviews(spark, data_dir).select("review_id"))
    scored = with_confidence(rows, model, "vector")
    return scored.select("review_id", "predicted_class", "probabilities", "confidence", "has_prediction")


def normalize_prediction_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector-model class predictions mapped to [-1, 1] by the rule their range selects."""
    preds = predict_with_confidence(spark, data_dir)
    raw = F.when(F.col("has_prediction"), F.col("predicted_class").cast("double"))
    out = quality.normalize_predictions(preds.withColumn("raw_prediction", raw), "raw_prediction", "sentiment")
    return out.select("review_id", "raw_prediction", "sentiment", "rule")


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with text and rating, their quality, meta category, and the vector model's sentiment and confidence."""
    rated = _quality(spark, data_dir)
    model = _vector_model(spark, data_dir)
    scored = with_confidence(rated, model, "vector")
    raw = F.when(F.col("has_prediction"), F.col("predicted_class").cast("double"))
    norm = quality.normalize_predictions(scored.withColumn("_raw", raw), "_raw", "sentiment")
    return attach_meta_category(norm, common.lookup(spark, data_dir))


def advanced_scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, confidence, mean score and class ratios of the advanced scores, per category and overall."""
    needed = ["asin", "review_id", "name", "meta_category", "rating", "do_recommend", "quality", "sentiment", "confidence"]
    judged = materialize(_judged(spark, data_dir).select(*needed, "has_prediction"))
    products = quality.advanced_score(quality.weighted_product_metrics(judged))
    return quality.scoring_summary(judged, products.withColumn("category", F.col("first.cat")))


def advanced_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-weighted product scores over reviews with text and rating."""
    metrics = quality.weighted_product_metrics(_judged(spark, data_dir))
    scored_products = quality.advanced_score(metrics)
    return scored_products.select(
        "asin",
        F.col("first.name").alias("product_name"),
        F.col("first.cat").alias("meta_category"),
        "review_count",
        "avg_rating",
        "median_rating",
        "rating_std",
        "quality_weighted_rating",
        "avg_rf_sentiment",
        "quality_weighted_sentiment",
        "avg_rf_confidence",
        "positive_ratio",
        "negative_ratio",
        "neutral_ratio",
        "recommend_ratio",
        "volume_factor",
        "composite_score",
    )


def advanced_product_scores(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` products per meta category by the quality-weighted, confidence-scaled score."""
    scores = advanced_scores(spark, data_dir).withColumnRenamed("meta_category", "category")
    top = top_products_per_category(scores, k)
    return top.withColumn("rank", F.col("rank").cast("int")).withColumnRenamed("category", "meta_category")
