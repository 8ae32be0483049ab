"""Top-k, ranks, first-n and seeded sampling.

Per-group top-k uses ``row_number() <= k`` over a window, which Spark plans
as a partial ``WindowGroupLimit`` before the shuffle: each task keeps only its
local top k per group, so a hot group costs k rows per task, not all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.util import materialize


def _score_order(score: str) -> Column:
    # Scores are rounded before ordering so floating-point noise cannot beat the tie-breaker.
    return F.round(F.col(score), 10).desc_nulls_last()


def numbered(df: DataFrame, column: str, out: str = "position") -> DataFrame:
    """``df`` with each row's 1-based place in the order of ``column``, without one task for all rows.

    Rows are dealt into ranges of the column; each range is numbered on its own, from the
    count of rows in the ranges before it.
    """
    placed = materialize(df.repartitionByRange(column).withColumn("_range", F.spark_partition_id()))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(column))
    return placed.join(before, "_range").withColumn(out, F.col("_before") + place).drop("_range", "_before")


def top_k_per_group(
    df: DataFrame,
    group: str | list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank."""
    groups = [group] if isinstance(group, str) else group
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_products_per_category(scores: DataFrame, k: int = 3, category_col: str = "category") -> DataFrame:
    """Best ``k`` products by composite score in every category; null scores last, ties by asin."""
    return top_k_per_group(scores, category_col, [_score_order("composite_score"), F.col("asin").asc()], k)


def top_products(scores: DataFrame, k: int = 3, category: str | None = None, category_col: str = "category") -> DataFrame:
    """Best ``k`` products overall or within one category (a global top-k)."""
    rows = scores if category is None else scores.filter(F.col(category_col) == category)
    ordered = rows.orderBy(_score_order("composite_score"), F.col("asin").asc()).limit(k)
    # The ranked rows are at most k, so numbering them in one window is bounded.
    w = Window.orderBy(_score_order("composite_score"), F.col("asin").asc())
    return ordered.withColumn("rank", F.row_number().over(w))


def descending_rank(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """1 + the number of rows in the group with a strictly greater value (nulls as 0)."""
    w = Window.partitionBy(group).orderBy(F.coalesce(F.col(value).cast("double"), F.lit(0.0)).desc())
    return df.withColumn(out, F.rank().over(w))


def first_n_per_key(
    df: DataFrame,
    key: str,
    n: int,
    order_col: str = "review_id",
    value_col: str = "text",
) -> DataFrame:
    """The first ``n`` values per key in ``order_col`` order, as an ordered array.

    The row_number filter runs as a partial group limit before the shuffle,
    so only at most ``n`` rows per key and task travel.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).asc())
    firsts = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return firsts.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")))),
            lambda x: x["v"],
        ).alias("texts")
    ).withColumn("used", F.size("texts"))


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A deterministic pseudo-random key fixed only by the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def sample_per_group(df: DataFrame, group: str, n: int, seed: int = 42, id_col: str = "review_id") -> DataFrame:
    """Exactly ``min(n, group size)`` rows per group, chosen by a seeded hash of the id.

    The choice depends only on the seed and the ids, so any cluster layout
    yields the same sample.
    """
    order = [seeded_hash(seed, id_col).asc(), F.col(id_col).asc()]
    return top_k_per_group(df, group, order, n, rank_col="_sample_rank").drop("_sample_rank")


def head_rows(df: DataFrame, n: int, order_col: str = "review_id") -> DataFrame:
    """The first ``n`` rows in ``order_col`` order (a global top-n)."""
    return df.orderBy(F.col(order_col).asc()).limit(n)


def preceding_sum(rows: DataFrame, key: str, order_col: str, value: Column, span: int, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the key's rows with a smaller ``order_col``.

    Totals are first taken per range of ``span`` values of ``order_col`` and added up over
    the ranges; within a range the rows are added up in order.  So no task holds all rows of
    a key.  A key's ``order_col`` values are distinct numbers.
    """
    ranged = rows.withColumn("_value", value).withColumn("_range", F.floor(F.col(order_col) / span))
    totals = ranged.groupBy(key, "_range").agg(F.sum("_value").alias("_total"))
    earlier = F.sum("_total").over(Window.partitionBy(key).orderBy("_range")) - F.col("_total")
    within = F.sum("_value").over(Window.partitionBy(key, "_range").orderBy(order_col)) - F.col("_value")
    joined = ranged.withColumn("_within", within).join(totals.withColumn("_earlier", earlier), [key, "_range"])
    return joined.select(*rows.columns, (F.col("_earlier") + F.col("_within")).alias(out))
