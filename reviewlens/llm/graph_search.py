"""Approximate nearest neighbours by inner product, over one directed graph for each shard of the vectors.

A graph grows in batches.  A greedy search from its entry finds each new vector's neighbours
among the older ones.  Of these, pruning keeps the closest, drops those that it is clearly
closer to than the new vector is, and goes on with the next, so that edges lead into different
directions.  Edges are added backwards too.  Queries walk every shard's graph with a beam of
the best vectors so far.

An extra component gives all vectors of a shard the same norm; the largest inner product
and the smallest distance are then the same, and pruning can measure distances.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.util import materialize

#: Distinct vectors in a shard, and queries that walk a graph in one task.
SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
#: Edges that pruning leaves to a vector, and edges that it may collect before it is pruned again.
DEGREE, ROOM = 32, 48
#: Vectors that a search keeps while a graph grows, and while it is queried.
GROWING, WALKING = 48, 96
#: An edge goes if the kept neighbour is closer to its end by this factor.
RELAXED = 1.2
#: Searches that run side by side, and vectors that each of them expands in a step.
TOGETHER, EXPANDED = 512, 4

GRAPH = "shard int, width int, ids array<long>, counts array<int>, vectors binary, links binary, entry int"


def _single(rows: np.ndarray) -> np.ndarray:
    """Sort each row and replace repeated numbers by -1."""
    rows = np.sort(rows, axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = -1
    return rows


def walk(points: np.ndarray, links: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` best points found for each query, in no order; -1 where there are fewer."""
    best = np.full((len(queries), beam), -1, np.int32)
    best[:, 0] = entry
    score = np.full(best.shape, -np.inf, np.float32)
    score[:, 0] = queries @ points[entry]
    done = best < 0
    active = np.arange(len(queries))
    while len(active):
        at = np.arange(len(active))[:, None]
        own, own_score, own_done = best[active], score[active], done[active]
        pick = np.argpartition(np.where(own_done, np.inf, -own_score), EXPANDED - 1, axis=1)[:, :EXPANDED]
        near = np.where(own_done[at, pick][:, :, None], -1, links[own[at, pick]])
        own_done[at, pick] = True
        near = _single(near.reshape(len(active), -1))
        near[(near[:, :, None] == own[:, None, :]).any(axis=2)] = -1
        new = np.matmul(points[near], queries[active][:, :, None])[:, :, 0]
        new[near < 0] = -np.inf
        every = np.concatenate([own_score, new], axis=1)
        top = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        best[active] = np.concatenate([own, near], axis=1)[at, top]
        score[active] = every[at, top]
        done[active] = np.concatenate([own_done, near < 0], axis=1)[at, top]
        active = active[~done[active].all(axis=1)]
    return best


def prune(points: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` of the candidates ``near`` of each point, closest first, in different directions."""
    at = np.arange(len(own))
    those = points[near]
    away = ((those - points[own][:, None, :]) ** 2).sum(axis=2)
    away[(near < 0) | (near == own[:, None])] = np.inf
    norms = (those**2).sum(axis=2)
    between = norms[:, :, None] + norms[:, None, :] - 2 * np.matmul(those, those.transpose(0, 2, 1))
    kept = np.full((len(own), DEGREE), -1, np.int32)
    left = away.copy()
    for place in range(DEGREE):
        closest = left.argmin(axis=1)
        found = left[at, closest] < np.inf
        if not found.any():
            break
        kept[found, place] = near[at, closest][found]
        left[RELAXED**2 * between[at, closest] <= away] = np.inf
        left[at, closest] = np.inf
    return kept


def grow(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of a graph over ``points``, -1 where there are fewer, and the entry to it."""
    order = np.random.default_rng(len(points)).permutation(len(points)).astype(np.int32)
    links = np.full((len(points), ROOM), -1, np.int32)
    done = 0
    while done < len(order):
        own = order[done : done + min(max(done, TOGETHER // 2), TOGETHER)]
        near = walk(points, links, order[0], points[own], GROWING) if done else np.tile(own, (len(own), 1))
        done += len(own)
        kept = prune(points, own, near)
        links[own, :DEGREE] = kept

        start, end = np.repeat(own, DEGREE)[kept.ravel() >= 0], kept[kept >= 0]
        by_end = np.argsort(end, kind="stable")
        ends, first, count = np.unique(end[by_end], return_index=True, return_counts=True)
        back = np.full((len(ends), ROOM + count.max(initial=0)), -1, np.int32)
        back[:, :ROOM] = links[ends]
        back[np.repeat(np.arange(len(ends)), count), ROOM + np.arange(len(end)) - np.repeat(first, count)] = start[by_end]
        back = np.sort(_single(back), axis=1)[:, ::-1]
        full = (back >= 0).sum(axis=1) > ROOM
        links[ends[~full]] = back[~full, :ROOM]
        crowded, back = ends[full], back[full]
        for i in range(0, len(crowded), TOGETHER):
            some = crowded[i : i + TOGETHER]
            links[some] = -1
            links[some, :DEGREE] = prune(points, some, back[i : i + TOGETHER])
    return links, int(order[0])


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _raised(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to a largest norm of 1, with a component that gives all of them this norm."""
    norms = np.sqrt((vectors**2).sum(axis=1))
    scaled = vectors / norms.max()
    rest = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.column_stack([scaled, rest]).astype(np.float32)


def _ranked(asked: np.ndarray, vectors: np.ndarray, best: np.ndarray, ids: np.ndarray, counts: np.ndarray, own: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best other ids of each query among the points ``best`` that its walk found."""
    score = np.einsum("qd,qbd->qb", asked, vectors[best])
    score[best < 0] = -np.inf
    first = np.cumsum(counts) - counts
    order = np.lexsort((ids[first[best]], -score), axis=1)[:, : k + 1]
    best, score = np.take_along_axis(best, order, 1), np.take_along_axis(score, order, 1)
    query, place = np.nonzero(score > -np.inf)
    node = best[query, place]
    each = np.repeat(np.arange(len(node)), counts[node])
    copy = np.arange(len(each)) - np.repeat(np.cumsum(counts[node]) - counts[node], counts[node])
    found = pd.DataFrame({"query_id": own[query[each]], "id": ids[first[node[each]] + copy], "score": score[query, place][each]})
    found = found[found["query_id"] != found["id"]].sort_values(["query_id", "score", "id"], ascending=[True, False, True])
    return found.drop_duplicates(["query_id", "id"]).groupby("query_id").head(k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """About the ``k`` vectors with the largest inner product with each query vector, itself left out.

    ``is_query`` is a condition on ``id``.  Returns ``query_id``, ``rank`` from 1, ``id`` and the
    exact ``score``; equal scores go to the smaller id.  Fewer than ``k`` others give as many rows.

    Null, empty and zero vectors, ones with a null or non-finite component, and rows without an
    id take no part.  Vectors of different lengths are compared as if padded with zeros.  Rows
    that share an id are one item, whose score is the best of its vectors'.

    Equal vectors are one point of a graph.  It carries their ``k + 1`` smallest ids, which is
    all that a result can hold, so widespread vectors cost no more than others.  Every shard
    holds at most about ``SHARD_ROWS`` points, and each task answers about ``QUERY_ROWS`` queries in one.
    """
    wide = F.transform(vector_col, lambda x: x.cast("double"))
    fine = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(wide, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & fine).select(F.col(id_col).cast("long").alias("id"), wide.alias("v"))
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    points = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("v").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    points = materialize(points)
    queries = rows.where(is_query)
    shards = max(1, -(-points.count() // SHARD_ROWS))
    parts = max(1, -(-queries.count() // QUERY_ROWS))

    def build(those: pd.DataFrame) -> pd.DataFrame:
        those = those.sort_values("ids", key=lambda ids: ids.str[0])
        width = int(those["v"].str.len().max())
        values = _matrix(those["v"], width)
        links, entry = grow(_raised(values))
        return pd.DataFrame({
            "shard": [those["shard"].iloc[0]], "width": [width], "ids": [np.concatenate(those["ids"].to_list())],
            "counts": [those["ids"].str.len().to_numpy(np.int32)], "vectors": [values.tobytes()], "links": [links.tobytes()], "entry": [entry],
        })

    def search(graph: pd.DataFrame, these: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        for shard in graph.itertuples():
            values = np.frombuffer(shard.vectors).reshape(-1, shard.width)
            links, raised = np.frombuffer(shard.links, np.int32).reshape(-1, ROOM), _raised(values)
            for i in range(0, len(these), TOGETHER):
                some = these.iloc[i : i + TOGETHER]
                asked = _matrix(some["v"].str[: shard.width], shard.width)
                scaled = asked / np.maximum(np.abs(asked).max(axis=1, keepdims=True), 1e-300)
                best = walk(raised, links, shard.entry, np.pad(scaled, ((0, 0), (0, 1))).astype(np.float32), max(WALKING, 2 * k))
                out.append(_ranked(asked, values, best, np.asarray(shard.ids), np.asarray(shard.counts), some["id"].to_numpy(), k))
        return pd.concat(out)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    graphs = materialize(points.withColumn("shard", place("v", shards)).groupBy("shard").applyInPandas(build, GRAPH))
    asked = queries.withColumn("part", place("id", parts)).withColumn("shard", every(shards))
    found = graphs.withColumn("part", every(parts)).groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInPandas(
        search, "query_id long, id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (
        found.groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
