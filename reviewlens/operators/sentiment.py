"""Lexicon polarity: the weak sentiment signal used to label reviews.

The lexicon is a word list, so it goes to the texts: each batch of texts is split into words
and scored where it is, without a row per word and without a shuffle.  Only a lexicon of more
than ``MAX_BROADCAST_ROWS`` terms is joined to the words instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import polarity_label, rating_band, rating_sentiment
from reviewlens.functions.text import clean_text, tokens
from reviewlens.operators.util import MAX_BROADCAST_ROWS, bounded_broadcast

NEGATION_FACTOR = -0.5


def text_scorer(lexicon: DataFrame):
    """A column function from cleaned text to its ``polarity`` and ``matches``; None if the lexicon is too large to hold."""
    terms = lexicon.filter("term != ''").groupBy("kind", F.lower("term").alias("term"))
    held = terms.agg(F.first("polarity").alias("polarity"), F.first("multiplier").alias("multiplier")).limit(MAX_BROADCAST_ROWS + 1).toArrow()
    return F.arrow_udf(_batch_scorer(held), "polarity double, matches int") if held.num_rows <= MAX_BROADCAST_ROWS else None


def _batch_scorer(terms: pa.Table):
    """A function from cleaned texts to their ``polarity`` and ``matches``, by a lexicon held in memory."""
    def listed(kind: str, column: str) -> tuple[pa.Array, np.ndarray]:
        rows = terms.filter(pc.equal(terms["kind"], kind)).select(["term", column])
        return rows["term"].combine_chunks(), rows[column].cast("double").to_numpy()

    words, polarities = listed("word", "polarity")
    intensifiers, multipliers = listed("intensifier", "multiplier")
    negators, _ = listed("negator", "multiplier")

    def found(tokens: pa.Array, among: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(tokens, value_set=among), -1).to_numpy(zero_copy_only=False)

    def score(texts: pa.Array) -> pa.Array:
        split = pc.split_pattern(texts, " ")
        tokens, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
        polarity = np.append(polarities, np.nan)[found(tokens, words)]
        factor = np.append(np.nan_to_num(multipliers, nan=1.0), 1.0)[found(tokens, intensifiers)]
        negates = found(tokens, negators) >= 0
        at = np.flatnonzero(~np.isnan(polarity))
        one, two = np.maximum(at - 1, 0), np.maximum(at - 2, 0)
        has_one, has_two = (at >= 1) & (text[one] == text[at]), (at >= 2) & (text[two] == text[at])
        negated = has_one & negates[one] | has_two & negates[two]
        each = polarity[at] * np.where(has_one, factor[one], 1.0) * np.where(negated, NEGATION_FACTOR, 1.0)
        matches = np.bincount(text[at], minlength=len(texts))
        mean = np.clip(np.bincount(text[at], each, len(texts)) / np.maximum(matches, 1), -1.0, 1.0)
        missing = texts.is_null().to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays([pa.array(mean, mask=missing), pa.array(matches.astype(np.int32))], ["polarity", "matches"])

    return score


def lexicon_polarity(
    df: DataFrame,
    lexicon: DataFrame,
    keys: list[str],
    cleaned_col: str = "cleaned",
) -> DataFrame:
    """Mean matched-word polarity per row of ``df``, keyed by ``keys``.

    A word's polarity is multiplied by the multiplier of an intensifier
    directly before it and by -0.5 when a negator is one of the two tokens
    before it.  The mean is clamped to [-1, 1]; no match gives 0 and a null
    text gives null.  ``matches`` counts the contributing tokens (0 for a null
    text); a lexicon word without a polarity contributes nothing.
    """
    lex = lexicon.select(F.lower("term").alias("term"), "kind", "polarity", "multiplier")
    score = text_scorer(lexicon)
    if score is not None:
        return df.select(*keys, score(F.col(cleaned_col)).alias("_s")).select(*keys, "_s.polarity", "_s.matches")
    words = bounded_broadcast(
        lex.filter(F.col("kind") == "word").groupBy("term").agg(F.first("polarity").alias("w_pol"))
    )
    intens = bounded_broadcast(
        lex.filter(F.col("kind") == "intensifier").groupBy("term").agg(F.first("multiplier").alias("i_mult"))
    )
    negs = bounded_broadcast(lex.filter(F.col("kind") == "negator").select(F.col("term")).distinct())

    toks = df.select(*keys, F.col(cleaned_col).alias("_c")).select(
        *keys, F.col("_c").isNull().alias("_null"), tokens("_c").alias("_t")
    )
    exploded = toks.select(*keys, "_null", "_t", F.posexplode_outer("_t").alias("_pos", "_tok"))
    exploded = exploded.select(
        *keys,
        "_null",
        "_tok",
        F.get("_t", F.col("_pos") - 1).alias("_p1"),
        F.get("_t", F.col("_pos") - 2).alias("_p2"),
    )
    m = exploded.join(words, exploded["_tok"] == words["term"], "left").drop("term")
    m = m.join(intens, m["_p1"] == intens["term"], "left").drop("term")
    n1 = negs.select(F.col("term").alias("_n1"))
    n2 = negs.select(F.col("term").alias("_n2"))
    m = m.join(n1, m["_p1"] == n1["_n1"], "left").join(n2, m["_p2"] == n2["_n2"], "left")
    negated = F.col("_n1").isNotNull() | F.col("_n2").isNotNull()
    contrib = (
        F.col("w_pol")
        * F.coalesce(F.col("i_mult"), F.lit(1.0))
        * F.when(negated, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
    )
    agg = m.groupBy(*keys).agg(
        F.max("_null").alias("_null"),
        F.avg(contrib).alias("_mean"),
        F.count(contrib).cast("int").alias("matches"),
    )
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(F.col("_mean"), F.lit(0.0))))
    return agg.select(
        *keys,
        F.when(F.col("_null"), F.lit(None).cast("double")).otherwise(clamped).alias("polarity"),
        F.col("matches"),
    )


def review_polarity(reviews: DataFrame, lexicon: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Polarity of each review's cleaned text, keyed by review_id plus ``carry`` columns."""
    keys = ["review_id"] + (carry or [])
    cleaned = reviews.select(*keys, clean_text("text").alias("cleaned"))
    return lexicon_polarity(cleaned, lexicon, keys, "cleaned")


def rule_labels(polarity_df: DataFrame) -> DataFrame:
    """Adds polarity label, rating band and rating sentiment (needs ``polarity`` and ``rating``)."""
    return polarity_df.select(
        "*",
        polarity_label("polarity").alias("polarity_label"),
        rating_band("rating").alias("rating_band"),
        rating_sentiment("rating").alias("rating_sentiment"),
    )


def label_reviews(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``reviews`` with the ``polarity_label`` of their text; rows may repeat, ids included."""
    score = text_scorer(lexicon)
    if score is not None:
        scored = reviews.withColumn("_s", score(clean_text("text")))
        return scored.select(*reviews.columns, polarity_label("_s.polarity").alias("polarity_label"))
    keyed = reviews.withColumn("_text", F.xxhash64("text"))
    found = review_polarity(keyed, lexicon, ["_text"]).select("review_id", "_text", polarity_label("polarity").alias("polarity_label"))
    return keyed.join(found, ["review_id", "_text"], "left").select(*reviews.columns, "polarity_label")
