"""Schemas and readers for the review tables.

Every table is read with an explicit schema, so a malformed or drifting file
fails loudly instead of silently changing column types, and Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REVIEW_FEED_SCHEMA = _schema(
    ("review_id", _L),
    ("asin", _S),
    ("name", _S),
    ("categories", _S),
    ("primary_categories", _S),
    ("image_urls", _S),
    ("rating", _D),
    ("do_recommend", T.BooleanType()),
    ("num_helpful", _D),
    ("text", _S),
    ("title", _S),
    ("username", _S),
    ("review_date", _TS),
    ("date_seen", _TS),
    ("source", _S),
)

LEGACY_FEED_SCHEMA = _schema(
    ("review_id", _L),
    ("asin", _S),
    ("name", _S),
    ("categories", _S),
    ("rating", _D),
    ("do_recommend", T.BooleanType()),
    ("num_helpful", _D),
    ("text", _S),
    ("title", _S),
    ("username", _S),
    ("review_date", _TS),
)

REVIEW_VECTORS_SCHEMA = _schema(("review_id", _L), ("vector", T.ArrayType(T.FloatType())))
CATEGORY_MAP_SCHEMA = _schema(("position", _L), ("category", _S), ("meta_category", _S))
KEYWORD_RULES_SCHEMA = _schema(("priority", T.IntegerType()), ("meta_category", _S), ("keyword", _S))
SEED_PHRASES_SCHEMA = _schema(
    ("phrase_id", _L), ("meta_category", _S), ("phrase", _S), ("embedding", T.ArrayType(T.FloatType()))
)
LEXICON_SCHEMA = _schema(("term", _S), ("kind", _S), ("polarity", _D), ("multiplier", _D))
LEMMA_SCHEMA = _schema(("form", _S), ("lemma", _S))
STOP_WORDS_SCHEMA = _schema(("word", _S))

SCHEMAS: dict[str, T.StructType] = {
    "review_feed": REVIEW_FEED_SCHEMA,
    "review_feed_legacy": LEGACY_FEED_SCHEMA,
    "review_vectors": REVIEW_VECTORS_SCHEMA,
    "category_map": CATEGORY_MAP_SCHEMA,
    "keyword_rules": KEYWORD_RULES_SCHEMA,
    "seed_phrases": SEED_PHRASES_SCHEMA,
    "lexicon_terms": LEXICON_SCHEMA,
    "lemma_forms": LEMMA_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}

# Columns of the unified review table, in output order.
REVIEW_COLUMNS = [
    "review_id",
    "layout",
    "source",
    "asin",
    "name",
    "categories",
    "primary_categories",
    "image_urls",
    "rating",
    "do_recommend",
    "num_helpful",
    "text",
    "title",
    "username",
    "review_date",
    "date_seen",
]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a folder or a ``.parquet`` path)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-layout reviews tagged with ``layout = 'current'``."""
    return read_table(spark, data_dir, "review_feed").withColumn("layout", F.lit("current"))


def read_legacy_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy-layout reviews tagged with ``layout = 'legacy'``."""
    return read_table(spark, data_dir, "review_feed_legacy").withColumn("layout", F.lit("legacy"))


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing from a frame become null."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews of both layouts in one table with the unified column set.

    Legacy rows have null ``primary_categories``, ``image_urls``, ``date_seen``
    and ``source``.  ``review_id`` is unique across both feeds.
    """
    unified = union_sources([read_legacy_feed(spark, data_dir), read_review_feed(spark, data_dir)])
    return unified.select(*REVIEW_COLUMNS)


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per review: duplicate vector rows are identical, so keep one."""
    vectors = read_table(spark, data_dir, "review_vectors")
    return vectors.groupBy("review_id").agg(F.first("vector", ignorenulls=True).alias("vector"))
