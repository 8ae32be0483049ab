"""Writers and readers for exchanged files: Parquet tables, headed CSV and report folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.tables import REVIEW_FEED_SCHEMA, union_sources

# Headers of landed review files and the columns they fill; other headers equal their column's name.
CSV_HEADERS = {
    "asins": "asin",
    "primaryCategories": "primary_categories",
    "imageURLs": "image_urls",
    "reviews.rating": "rating",
    "reviews.doRecommend": "do_recommend",
    "reviews.numHelpful": "num_helpful",
    "reviews.text": "text",
    "reviews.title": "title",
    "reviews.username": "username",
}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, optionally partitioned into one folder per key value."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# What the CSV reader returns for a quoted empty field, so that it differs from an empty one.
QUOTED_EMPTY = "\0quoted empty\0"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV folder; fields with separators, quotes or newlines are quoted, nulls are empty and empty texts ``""``."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed CSV folder written by :func:`write_csv` with an explicit schema."""
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", QUOTED_EMPTY)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    texts = {name: F.when(F.col(name) == QUOTED_EMPTY, "").otherwise(F.col(name)) for name, kind in rows.dtypes if kind == "string"}
    return rows.withColumns(texts)


def read_reviews_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Landed review CSV files as one table with the columns and types of the review feed.

    The files under one path share a layout; layouts may differ between paths, as columns are
    found by their header.  Columns that a path lacks are null, and so are empty fields.
    Quoted texts may hold line breaks, so a file is read by one task: land many files.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "lineSep": "\n"}

    def typed(path: str) -> DataFrame:
        raw = spark.read.options(**options).csv(path)
        found = {CSV_HEADERS.get(header, header): F.col(f"`{header}`") for header in raw.columns}
        return raw.select(*[
            F.nullif(found.get(f.name, F.lit(None).cast("string")), F.lit("")).cast(f.dataType).alias(f.name)
            for f in REVIEW_FEED_SCHEMA.fields
        ])

    return union_sources([typed(path) for path in paths])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def write_category_reports(report: DataFrame, insights: DataFrame, path: str) -> None:
    """One report folder and one insights folder per category (``category=<name>``), replaced as a whole."""
    write_parquet(report, f"{path}/reports", partition_by=["category"])
    write_parquet(insights, f"{path}/insights", partition_by=["category"])


def read_reports(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    """Union by name of the report tables at ``paths``; missing paths are skipped (None if all are).

    A partitioned folder is read with its partition column, so per-category
    folders come back with their ``category``.
    """
    found = [p for p in paths if path_exists(spark, p)]
    if not found:
        return None
    frames = []
    for p in found:
        reader = spark.read
        if "/category=" in p:
            # Keep the category of a single partition folder as a column.
            reader = reader.option("basePath", p.rsplit("/category=", 1)[0])
        frames.append(reader.parquet(p))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
