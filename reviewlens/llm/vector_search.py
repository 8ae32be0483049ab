"""Exact top-k search by inner product over quantised vectors, by branch and bound on columns.

Vectors lie in blocks, one array per dimension.  A query adds up its products over a few
dimensions at a time.  After each step the largest product that the remaining dimensions
can add is known from the remaining norms; vectors that can't reach the k-th best score any
more are dropped and the survivors are packed together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, which one task holds at a time, and queries in a block.
BLOCK_ROWS = 8192
QUERY_ROWS = 4096
STEP = 16


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``v``, the vector's components times ``scale`` rounded down; one row per id.

    Vectors that are null or empty, or hold a null or non-finite component, are left out.  Of
    rows that share an id, the one with the smallest vector counts.
    """
    wide = F.transform(vector_col, lambda x: x.cast("double"))
    fine = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & fine)
        .select(F.col(id_col).cast("long").alias("id"), F.transform(wide, lambda x: F.floor(x * scale)).alias("v"))
        .groupBy("id")
        .agg(F.min("v").alias("v"))
    )


def _columns(rows: pd.Series, width: int) -> np.ndarray:
    """One array per dimension; missing components are 0.  Sums in 64-bit floats are exact below 2**53."""
    out = np.zeros((width, len(rows)), np.float64)
    for i, row in enumerate(rows):
        out[: len(row), i] = row
    return out


def _tails(columns: np.ndarray) -> np.ndarray:
    """Norm of each vector over the dimensions from each step on."""
    steps = range(0, len(columns) + STEP, STEP)
    return np.stack([np.sqrt((columns[s:] ** 2).sum(axis=0)) for s in steps])


def best(query: np.ndarray, tail: np.ndarray, own: int, ids: np.ndarray, columns: np.ndarray, tails: np.ndarray, k: int):
    """Ids and scores of the ``k`` best columns for a query, ties to smaller ids, without ``own``."""
    alive = np.flatnonzero(ids != own)
    part = np.zeros(len(alive))
    for step, start in enumerate(range(0, len(query), STEP), 1):
        stop = start + STEP
        part = part + query[start:stop] @ columns[start:stop][:, alive]
        if stop >= len(query) or len(alive) <= k:
            continue
        rest = tail[step] * tails[step][alive]
        floor = np.partition(part - rest, len(part) - k)[len(part) - k]
        keep = part + rest >= floor - 1e-6 * (1 + abs(floor))
        alive, part = alive[keep], part[keep]
    order = np.lexsort((ids[alive], -part))[:k]
    return ids[alive][order], part[order]


def top_k(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` highest inner products of each query vector with all other vectors.

    ``is_query`` is a condition on ``id``.  Returns ``query_id``, ``rank`` from 1, ``id`` and
    the integer ``score``; equal scores go to the smaller id.  Fewer than ``k`` other vectors
    give as many rows.  Vectors of different lengths are compared as if padded with zeros.

    Vectors and queries are dealt into blocks of bounded size, and each pair of blocks is
    one unit of work, which leaves ``k`` rows for each of its queries.
    """
    rows = quantised(vectors, id_col, vector_col, scale)
    queries = rows.where(is_query)
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    asked = max(1, -(-queries.count() // QUERY_ROWS))

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(asked)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("block", block).withColumn("part", every(asked))
    right = queries.withColumn("part", part).withColumn("block", every(blocks))

    def search(those: pd.DataFrame, these: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(those) and len(these):
            width = max(those["v"].str.len().max(), these["v"].str.len().max())
            columns, asking = _columns(those["v"], width), _columns(these["v"], width)
            tails, own_tails = _tails(columns), _tails(asking)
            ids = those["id"].to_numpy()
            for i, query in enumerate(these["id"]):
                found, scores = best(asking[:, i], own_tails[:, i], query, ids, columns, tails, k)
                out.append(pd.DataFrame({"query_id": query, "id": found, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)

    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
        search, "query_id long, id long, score long"
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
