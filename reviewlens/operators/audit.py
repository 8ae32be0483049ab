"""Arrival audits over the landed feed: late rows and rows out of load order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Target rows per review_id block for the running-maximum computation.
ROWS_PER_BLOCK = 200_000


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))
    return F.trunc(day, "month")


def is_late(seen: Column, written: Column, days: int) -> Column:
    """True when ``seen`` is more than ``days`` days after a non-null ``written``."""
    return F.coalesce(F.unix_micros(seen) - F.unix_micros(written) > days * MICROS_PER_DAY, F.lit(False))


def out_of_order_flags(df: DataFrame, group: str = "source", order_col: str = "review_id", ts_col: str = "date_seen") -> DataFrame:
    """Flags rows whose timestamp is earlier than that of some earlier row (by ``order_col``) of the group.

    A running maximum over a whole group would put each source in one task.
    Instead rows are cut into contiguous ``order_col`` blocks of bounded size:
    the running maximum is taken inside each block, and the maximum over all
    earlier blocks comes from a small per-block summary.
    """
    bounds = df.agg(
        F.struct(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n"))
    ).scalar()
    lo, hi, n = bounds["lo"], bounds["hi"], bounds["n"]
    n_blocks = F.greatest(F.lit(1), F.ceil(n / F.lit(ROWS_PER_BLOCK)))
    width = F.greatest(F.lit(1), F.ceil((hi - lo + 1) / n_blocks))
    blocked = df.withColumn("_block", F.floor((F.col(order_col) - lo) / width))

    in_block = Window.partitionBy(group, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_prev_in_block", F.max(ts_col).over(in_block))

    summary = blocked.groupBy(group, "_block").agg(F.max(ts_col).alias("_block_max"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(group, "_block", F.max("_block_max").over(earlier).alias("_prev_blocks"))

    joined = blocked.join(summary, [group, "_block"], "left")
    prior = F.greatest(F.col("_prev_in_block"), F.col("_prev_blocks"))
    flagged = joined.withColumn("out_of_order", F.coalesce(F.col(ts_col) < prior, F.lit(False)))
    return flagged.drop("_block", "_prev_in_block", "_prev_blocks")


def late_arrivals(feed: DataFrame, late_days: int = 180) -> DataFrame:
    """Rows, late rows and out-of-order rows per (source, UTC month of date_seen)."""
    rows = feed.select("review_id", "source", "date_seen", "review_date")
    flagged = out_of_order_flags(rows)
    return flagged.groupBy("source", utc_month("date_seen").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late(F.col("date_seen"), F.col("review_date"), late_days)).alias("late"),
        F.count_if("out_of_order").alias("out_of_order"),
    )
