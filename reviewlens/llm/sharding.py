"""Deal documents into shards of even size that keep linked documents together.

Balanced label propagation: every document starts in a shard by its hash.  In each round,
documents move towards the shard where most of their neighbours are, as far as that shard
has room.  Afterwards the shards are levelled to exactly even counts, at the expense of
documents without links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.util import materialize

#: Rows that are numbered in one piece, on average.
NUMBERED = 5_000


def star_links(docs: DataFrame, id_col: str, link_col: str) -> DataFrame:
    """``a``, ``b``: each id with the smallest id of the same ``link_col`` value."""
    named = docs.where(F.col(id_col).isNotNull() & F.col(link_col).isNotNull())
    hubs = named.groupBy(link_col).agg(F.min(id_col).alias("b"), F.max(id_col).alias("_last")).where("b != _last")
    return named.join(hubs, link_col).select(F.col(id_col).alias("a"), "b").where("a != b").distinct()


def propagate(nodes: DataFrame, links: DataFrame, shards: int, room: int, rounds: int) -> DataFrame:
    """Move ``nodes`` (``id``, ``rows``, ``shard``) along ``links`` (``a``, ``b``); at most about ``room`` rows a shard.

    Half of the nodes, by hash, may move in a round, so that neighbours don't swap places.
    """
    both = materialize(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    for turn in range(rounds):
        near = both.join(nodes.select(F.col("id").alias("b"), "shard"), "b").groupBy("a", "shard").agg(F.count("*").alias("votes"))
        wish = near.groupBy("a").agg(F.max(F.struct("votes", -F.col("shard"))).alias("best"))
        wish = wish.select(F.col("a").alias("id"), (-F.col("best")["col2"]).alias("wish"))
        may = F.pmod(F.xxhash64("id", F.lit(turn // 2)), F.lit(2)) == turn % 2
        asked = materialize(nodes.join(wish, "id", "left").withColumn("wish", F.when(may, F.col("wish"))))
        moving = F.when(F.col("wish") != F.col("shard"), F.col("rows")).otherwise(0)
        held = {r.shard: r for r in asked.groupBy("shard").agg(F.sum("rows").alias("rows"), F.sum(moving).alias("out")).collect()}
        into = {r.wish: r.n for r in asked.where("wish != shard").groupBy("wish").agg(F.sum("rows").alias("n")).collect()}
        if not into:
            break
        free = lambda s: room - (held[s].rows - held[s].out if s in held else 0)
        share = F.array(*[F.lit(max(0.0, min(1.0, free(s) / into.get(s, 1)))) for s in range(shards)])
        luck = F.pmod(F.xxhash64("id", F.lit(-turn)), F.lit(1 << 20)) / float(1 << 20)
        moved = F.coalesce(luck < F.get(share, F.col("wish")), F.lit(False))
        nodes = asked.select("id", "rows", F.when(moved, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
    return materialize(nodes)


def assign_shards(docs: DataFrame, link_col: str, shards: int = 8, rounds: int = 6, id_col: str = "doc_id") -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's gapless number in it, to every row.

    They take the place of columns of these names.

    Row counts of shards differ by one at most.  Rows with equal ``link_col`` values are
    linked; a group that is larger than a shard is split.  Rows without an id or a link value
    go wherever there is room.
    """
    docs = docs.drop("shard", "slot")
    total = docs.count()
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    links = materialize(star_links(docs, id_col, link_col))
    ends = links.select(F.col("a").alias(id_col)).union(links.select("b")).distinct()
    first = lambda *of: F.pmod(F.xxhash64(*of), F.lit(shards)).cast("int")
    nodes = docs.join(ends, id_col, "left_semi").groupBy(F.col(id_col).alias("id")).agg(F.count("*").alias("rows"))
    placed = propagate(materialize(nodes.withColumn("shard", first("id"))), links, shards, min(sizes), rounds)

    pieces = max(32, total // shards // NUMBERED)
    known = placed.select(F.col("id").alias(id_col), F.col("shard").alias("_placed"))
    piece = F.pmod(F.xxhash64(id_col, link_col, F.lit(2)), F.lit(pieces)) + F.when(F.col("_placed").isNull(), pieces).otherwise(0)
    dealt = docs.join(known, id_col, "left").select(
        *docs.columns, F.coalesce("_placed", first(id_col, link_col)).alias("_shard"), piece.alias("_piece")
    )
    counts = materialize(dealt.groupBy("_shard", "_piece").agg(F.count("*").alias("_rows")))
    before = F.sum("_rows").over(Window.partitionBy("_shard").orderBy("_piece")) - F.col("_rows")
    place = F.row_number().over(Window.partitionBy("_shard", "_piece").orderBy(id_col, link_col)) - 1
    numbered = dealt.withColumn("_place", place).join(counts.withColumn("_before", before), ["_shard", "_piece"])
    numbered = numbered.withColumn("_slot", F.col("_place") + F.col("_before"))

    held = {r._shard: r.n for r in counts.groupBy("_shard").agg(F.sum("_rows").alias("n")).collect()}
    held = [held.get(s, 0) for s in range(shards)]
    surplus, gaps = [0], [0]
    for have, size in zip(held, sizes, strict=True):
        surplus.append(surplus[-1] + max(0, have - size))
        gaps.append(gaps[-1] + max(0, size - have))
    numbers = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    own = lambda values: F.get(numbers(values), F.col("_shard"))
    over = F.when(F.col("_slot") >= own(sizes), own(surplus) + F.col("_slot") - own(sizes))
    target = F.size(F.filter(numbers(gaps[1:]), lambda end: end <= F.col("_over")))
    moved = F.get(numbers(held), F.col("_to")) + F.col("_over") - F.get(numbers(gaps), F.col("_to"))
    return (
        numbered.withColumn("_over", over)
        .withColumn("_to", F.when(F.col("_over").isNotNull(), target))
        .select(*docs.columns, F.coalesce("_to", "_shard").alias("shard"), F.coalesce(moved, "_slot").cast("long").alias("slot"))
    )
