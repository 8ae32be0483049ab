"""One job per operator over the stored tables: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as ``<name>.parquet``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import centroid_clustering, decontamination, fill_in_middle, graph_search, language_model, ngram_join, quality_model
from reviewlens.llm import repeated_passages, secret_scan, sharding, source_mixing, token_counts, vector_search

#: Documents score below this chance of being good are rejected.
GOOD_FROM = 0.3
#: A source's weight in a mix is its size to this power, which raises small sources and lowers large ones.
MIX_POWER = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(id_col: str) -> Column:
    """One of five folds of the rows, by the checksum of the id's digits."""
    return F.crc32(F.col(id_col).cast("string")) % 5


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of 50 or more words in each document that other documents hold too."""
    return repeated_passages.find_repeats(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sources in one shuffled mix, in which large sources weigh less than their size."""
    docs = table(spark, data_dir, "documents")
    return source_mixing.mix(docs, source_mixing.source_rates(docs, F.pow("size", F.lit(MIX_POWER))))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality, learned from the labels of four folds of five."""
    docs = table(spark, data_dir, "documents")
    model = quality_model.fit(docs, table(spark, data_dir, "labels"), "quality", fold("doc_id") != 0)
    return quality_model.score(docs, model).select(
        F.col("id").alias("doc_id"),
        (fold("id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and how alike they are."""
    found = decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "similarity", "start")


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document and of each of its paragraphs."""
    found = token_counts.count_tokens(table(spark, data_dir, "documents"), token_counts.default_ranks())
    return found.withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, named by its smallest id."""
    return ngram_join.link_similar(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the base rules' finds, and the spans of all."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda s: s.kind.isin(kinds))
    return found.select(
        F.col("id").alias("doc_id"), *map(count, kinds), F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans")
    )


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard from 0 to 7 for each document, with counts at most one apart and equal texts together."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    rows = table(spark, data_dir, "documents").select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same_text")
    )
    return sharding.assign_shards(rows, "same_text").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, by exact search."""
    found = vector_search.top_k(table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document by models learned from four folds of five."""
    scored = language_model.score_texts(table(spark, data_dir, "documents"), fold("doc_id") != 1)
    return scored.select(F.col("id").alias("doc_id"), (fold("id") == 1).alias("held_out"), *scored.columns[1:])


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector among eight, its squared distance, and how compact the clusters are."""
    found = centroid_clustering.cluster(table(spark, data_dir, "embeddings"))
    held = {r.cluster: r.n for r in found.rows.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    about = [(j, held.get(j, 0), sum(held.values()), digest(c)) for j, c in enumerate(found.centroids.tolist())]
    named = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.rows.join(F.broadcast(named), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of each document rearranged for filling in its middle, with digests of the output and of the text got back."""
    found = fill_in_middle.rearrange(table(spark, data_dir, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 vectors with the largest inner product for every twentieth vector, by graph search."""
    found = graph_search.nearest(table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
