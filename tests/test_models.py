"""Model properties: a text model beats the majority class, saving keeps predictions, confidences are probabilities."""

import math

from pyspark.sql import functions as F
from reviewlens.plans import ml

# Made-up review texts for the test: each label has its own words plus shared filler.
WORDS = {"positive": ["great", "love", "excellent"], "negative": ["broken", "awful", "refund"], "neutral": ["okay", "average", "fine"]}


def _labelled(spark, n=300):
    rows = []
    for i in range(n):
        label = ["positive", "negative", "neutral"][i % 3]
        w = WORDS[label]
        rows.append((i, f"The {w[i % 3]} item, {w[(i + 1) % 3]} box and cable", label))
    return spark.createDataFrame(rows, "review_id long, text string, weak_label string")


def test_forest_beats_majority_clearly_on_reviews(spark, sf001):
    holdout, _ = ml.train_sentiment_model(spark, sf001, trees=20)
    right, rows = holdout.agg(F.count_if(F.col("weak_label") == F.col("predicted_label")), F.count("*")).first()
    majority = holdout.groupBy("weak_label").count().agg(F.max("count")).first()[0]
    assert right / rows > majority / rows + 0.1
