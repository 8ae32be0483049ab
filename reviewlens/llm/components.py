"""Connected components of large edge tables, and intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.util import fresh_path, materialize


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so later steps don't recompute it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (columns ``a`` and ``b``).

    Returns ``node`` and ``root``, one row per node that has an edge to another one.
    Alternates two steps until the edges form stars: every node hangs its larger
    neighbours on its smallest neighbour, then hangs itself and its smaller neighbours
    there.  Both only take a minimum per node, which is combined before the shuffle, so
    a node with very many edges needs no task of its own.
    """
    def hung(pairs: DataFrame, larger: bool) -> DataFrame:
        lowest = pairs.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("low"))
        onto = pairs.join(lowest, "v")
        if larger:
            return onto.where("u > v").select(F.col("u").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        up = onto.where("u != low").select(F.col("u").alias("a"), F.col("low").alias("b"))
        return up.union(lowest.select(F.col("v").alias("a"), F.col("low").alias("b"))).where("a != b").distinct()

    def are_stars(edges: DataFrame) -> bool:
        ends = edges.select("a").union(edges.select("b").distinct())
        return ends.groupBy("a").count().where("count > 1").isEmpty()

    edges = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    )
    while not are_stars(edges):
        both = edges.select(F.col("a").alias("v"), F.col("b").alias("u")).union(
            edges.select(F.col("b").alias("v"), F.col("a").alias("u"))
        )
        stars = hung(both, larger=True)
        edges = materialize(hung(stars.select(F.col("a").alias("v"), F.col("b").alias("u")), larger=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b"), F.col("b")).distinct()
    )
