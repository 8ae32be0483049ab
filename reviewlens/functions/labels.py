"""Rule labels and score mappings as Column expressions.

Boundaries follow the project's conventions: polarity labels are inclusive at
+-0.1, rating bands put 3 in ``medium``, and null inputs give null labels
unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meta categories in their canonical order (also the tie order for semantic matches).
META_CATEGORIES = [
    "Portable Electronics",
    "Connected Home Electronics",
    "Office Supplies",
    "Pet Products",
    "Batteries",
    "Kitchen Storage",
]
UNKNOWN = "Unknown"
# Categories scored with the simplified, rating-only score because they have few reviews.
LOW_DATA_CATEGORIES = ["Pet Products", "Kitchen Storage"]
SENTIMENT_LABELS = ["negative", "neutral", "positive"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable(c: Column | str, digits: int = 9) -> Column:
    """Round away floating-point noise before comparing against a boundary."""
    return F.round(_col(c), digits)


def polarity_label(p: Column | str) -> Column:
    """At most -0.1 negative, at least 0.1 positive, else neutral; null gives null."""
    p = stable(p)
    return F.when(p <= -0.1, "negative").when(p >= 0.1, "positive").when(p.isNotNull(), "neutral")


def rating_band(r: Column | str, null_as_high: bool = False) -> Column:
    """At most 2 low, exactly 3 medium, any other value high.

    Null gives null, or ``high`` with ``null_as_high`` (the cross-tab convention).
    """
    r = _col(r)
    band = F.when(r <= 2, "low").when(r == 3, "medium")
    if null_as_high:
        return band.otherwise("high")
    return band.when(r.isNotNull(), "high")


def rating_sentiment(r: Column | str) -> Column:
    """At least 4 positive, exactly 3 neutral, at most 2 negative, else null."""
    r = _col(r)
    return F.when(r >= 4, "positive").when(r == 3, "neutral").when(r <= 2, "negative")


def hybrid_sentiment(predicted: Column | str, rating_label: Column | str) -> Column:
    """The rating label overrides the prediction only when they are opposite poles."""
    p, r = _col(predicted), _col(rating_label)
    return (
        F.when((p == "negative") & (r == "positive"), F.lit("positive"))
        .when((p == "positive") & (r == "negative"), F.lit("negative"))
        .otherwise(p)
    )


def sentiment_description(s: Column | str) -> Column:
    """Word description of a mean sentiment in [-1, 1]; null is 'very negative'."""
    s = stable(s)
    return (
        F.when(s >= 0.6, "very positive")
        .when(s >= 0.2, "positive")
        .when(s >= -0.2, "neutral")
        .when(s >= -0.6, "negative")
        .otherwise("very negative")
    )


def sentiment_score(prediction: Column | str | None, rating: Column | str) -> Column:
    """Per-review sentiment in [-1, 1].

    Class predictions 0, 1, 2 map to -1, 0, 1; other numbers are clamped to
    [-1, 1]; a null or absent prediction falls back to ``(rating - 3) / 2``.
    """
    fallback = (_col(rating) - 3) / 2
    if prediction is None:
        return fallback
    p = _col(prediction).cast("double")
    mapped = (
        F.when(p == 0, -1.0)
        .when(p == 1, 0.0)
        .when(p == 2, 1.0)
        .otherwise(F.when(p < -1, -1.0).when(p > 1, 1.0).otherwise(p))
    )
    return F.when(p.isNull(), fallback).otherwise(mapped)


def volume_factor(n: Column | str) -> Column:
    """Review-volume multiplier: <5 0.7, <10 0.85, <50 1.0, <100 1.05, else 1.1."""
    n = _col(n)
    return (
        F.when(n < 5, 0.7).when(n < 10, 0.85).when(n < 50, 1.0).when(n < 100, 1.05).otherwise(1.1)
    )


def is_low_data_category(category: Column | str, low_data: list[str] | None = None) -> Column:
    return F.coalesce(_col(category).isin(low_data or LOW_DATA_CATEGORIES), F.lit(False))
