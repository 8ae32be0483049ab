"""Turn a table of documents into shards of clean, mixed training text.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and returns the
documents that it leaves, with the columns of ``docs``; the last one adds each document's
``shard`` and ``slot``.  ``run`` applies them to ``documents``, writing every step's result
to the shared work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, ngram_join, quality_model, sharding, source_mixing
from reviewlens.llm.components import stored
from reviewlens.llm.jobs import GOOD_FROM, MIX_POWER, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, doesn't reject."""
    model = quality_model.fit(docs, table(spark, data_dir, "labels"), "quality", F.lit(True))
    return quality_model.keep_good(docs, model, GOOD_FROM)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Rows that share an id are one document.  Rows without an id all stay.
    """
    copies = ngram_join.link_similar(docs).where("id != component_id").select(F.col("id").alias("doc_id")).distinct()
    named = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.drop_leaks(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out by their source's rate, in random order."""
    rates = source_mixing.source_rates(docs, F.pow("size", F.lit(MIX_POWER)))
    return source_mixing.mix(docs, rates, number=None)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its shard; equal texts stay together as far as shards are even."""
    keyed = docs.withColumn("_same_text", F.xxhash64(F.coalesce("text", F.lit(""))))
    return sharding.assign_shards(keyed, "_same_text").drop("_same_text")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_alike),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
