"""Mix document sources to target weights by Poisson replication.

Each source has a rate, the mean number of times that its documents should occur.  Every
document draws its own number of copies by inverting the Poisson distribution at a value
hashed from the document, so the draw needs no state and is the same in every run.  The
copies are then shuffled over the whole data set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rates above this are drawn as a sum of several draws, as exp(-rate) would vanish.
LARGEST_DRAW = 64


def source_rates(docs: DataFrame, weight: Column, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``source``, ``size`` in bytes of text and ``rate`` of each source.

    ``weight`` is a column over ``source`` and ``size``.  Rates are such that each source's
    expected size is in proportion to its weight and the whole keeps its size.  A negative or
    null weight counts as 0.
    """
    size = F.sum(F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + F.lit(1).cast("long"))
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(size.alias("size"))
    weighed = sizes.withColumn("weight", F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0)))
    whole = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size"))
    return weighed.join(F.broadcast(whole)).select("source", "size", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def poisson(rate: Column, *seed: Column) -> Column:
    """A whole number that follows the Poisson distribution over seeds with mean ``rate``."""
    draws = F.greatest(F.ceil(rate / LARGEST_DRAW), F.lit(1)).cast("int")
    mean = rate / draws

    def one(draw: Column) -> Column:
        place = F.shiftrightunsigned(F.xxhash64(*seed, draw), 11) / float(1 << 53)
        start = F.struct(F.exp(-mean).alias("chance"), F.exp(-mean).alias("below"), F.lit(0).alias("count"))

        def step(state: Column, k: Column) -> Column:
            chance = state.chance * mean / k
            return F.struct(
                chance.alias("chance"),
                (state.below + chance).alias("below"),
                F.when(place >= state.below, k).otherwise(state["count"]).alias("count"),
            )

        most = (mean + F.sqrt(mean) * 10 + 16).cast("int")
        return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda state: state["count"])

    return F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda total, draw: total + one(draw))


def mix(
    docs: DataFrame, rates: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    number: str | None = "copy",
) -> DataFrame:
    """Repeat each document as often as its source's rate asks for on average, in random order.

    Returns the columns of ``docs`` and, named ``number``, the number of the copy, from 1.  It
    takes the place of a column of that name; with ``None`` there is none.  Documents of a source
    without a rate are left out; null is a source like any other.  Equal rows draw the same number.
    """
    own = [F.lit(seed), F.col(id_col), F.col(text_col)]
    rate = rates.select(F.col("source").alias("_rated"), F.col("rate").alias("_rate"))
    drawn = docs.join(rate, F.col(source_col).eqNullSafe(F.col("_rated"))).withColumn("_times", poisson(F.col("_rate"), *own))
    copies = drawn.where("_times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    order = F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(text_col), F.col("_copy"))
    kept = [name for name in docs.columns if name != number] + ([F.col("_copy").alias(number)] if number else [])
    return copies.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").select(*kept)
