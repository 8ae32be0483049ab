"""Category jobs: the clean lookup, training set, audits, keyword rules and token normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import ascii_letter_tokens
from reviewlens.operators import categories as cats
from reviewlens.operators.util import bounded_broadcast
from reviewlens.plans import common
from reviewlens.sources.tables import read_table


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-kept map reduced to one label per category string, the last row winning."""
    return common.lookup(spark, data_dir).select("category", "meta_category", "label_rows", "conflicting")


def category_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled category strings of both feeds with their review weight."""
    return cats.category_training_set(common.reviews(spark, data_dir), common.lookup(spark, data_dir))


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category strings without a label, with review and product counts."""
    return cats.unmapped_categories(common.reviews(spark, data_dir), common.lookup(spark, data_dir))


def keyword_meta_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-rule category per distinct category string, with the map as fallback."""
    strings = common.reviews(spark, data_dir).filter(F.col("categories").isNotNull()).select("categories")
    rules = read_table(spark, data_dir, "keyword_rules")
    return cats.keyword_category(strings, rules, common.lookup(spark, data_dir))


def normalize_tokens(strings: DataFrame, stop_words: DataFrame, lemmas: DataFrame, column: str = "categories") -> DataFrame:
    """Lower-case ASCII-letter tokens of each distinct string, stop words dropped, lemmatised.

    Tokens keep their order and repeats.  The stop list and lemma table are
    size-checked broadcasts; the distinct strings are regrouped on the same
    partitioning they were deduplicated on, so there is one shuffle.
    """
    base = strings.filter(F.col(column).isNotNull()).select(column).distinct()
    toks = base.select(column, F.posexplode_outer(ascii_letter_tokens(column)).alias("pos", "tok"))
    stops = bounded_broadcast(stop_words.select(F.lower("word").alias("_stop")).distinct())
    lem = bounded_broadcast(lemmas.select(F.col("form").alias("_form"), F.col("lemma").alias("_lemma")).dropDuplicates(["_form"]))
    t = toks.join(stops, toks["tok"] == stops["_stop"], "left").join(lem, toks["tok"] == lem["_form"], "left")
    kept = F.when(F.col("tok").isNotNull() & F.col("_stop").isNull(), F.struct("pos", F.coalesce("_lemma", "tok").alias("w")))
    grouped = t.groupBy(column).agg(F.array_sort(F.collect_list(kept)).alias("_ws"))
    tokens = F.transform("_ws", lambda x: x["w"])
    return grouped.select(column, tokens.alias("tokens")).withColumn("normalized", F.array_join("tokens", " "))


def normalized_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenised, stop-word-free, lemmatised distinct category strings for clustering."""
    strings = common.reviews(spark, data_dir).select("categories")
    return normalize_tokens(
        strings, read_table(spark, data_dir, "stop_words"), read_table(spark, data_dir, "lemma_forms")
    )
