"""K-means over whole-number vectors that skips the vectors whose cluster can't have changed.

Each vector keeps an upper bound of the distance to its own centroid and a lower bound of the
distance to any other one.  When centroids move, the lower bound has to be loosened.  Instead
of by the other centroid's full drift, it is loosened by the most that the distance can fall
for any vector in the cluster's sphere, which plane geometry gives.  Vectors whose bounds then
overlap are ambiguous, and their distances to all centroids are computed exactly.

Vectors are packed into blocks that stay where they are; a round moves only the bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.components import stored
from reviewlens.operators.util import materialize

#: Largest size of a component; squared distances then fit into 64 bits for up to 128 dimensions.
LARGEST = 1 << 27
#: Share of a centroid's drift that is added for rounding in the angles.
ROUNDING = 1e-7

BLOCK = "block long, ids array<long>, points binary"
BOUNDS = "block long, nearest binary, upper binary, lower binary, moved array<long>"


@dataclass
class Clusters:
    """``rows`` (``id``, ``cluster``, squared ``distance``) and the final ``centroids``."""

    rows: DataFrame
    centroids: np.ndarray


def whole_vectors(vectors: DataFrame, dims: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v``: the vectors of ``dims`` finite components, times ``scale`` and rounded down."""
    wide = F.transform(vector_col, lambda x: x.cast("double"))
    fine = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.forall("v", lambda x: F.abs(x) <= LARGEST)
    return (
        vectors.where((F.size(vector_col) == dims) & fine)
        .select(F.col(id_col).cast("long").alias("id"), F.transform(wide, lambda x: F.floor(x * scale)).alias("v"))
        .withColumn("v", F.when(fits, F.col("v")).otherwise(F.raise_error(F.lit(f"a scaled component exceeds {LARGEST}"))))
    )


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centre."""
    top = max(np.abs(points).max(initial=0), np.abs(centres).max(initial=0))
    exact = 4 * points.shape[1] * int(top) ** 2 < 1 << 53  # 64-bit floats then hold every sum exactly
    a, b = (x.astype(np.float64 if exact else np.int64) for x in (points, centres))
    return ((a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1)).astype(np.int64)


def loosening(was: np.ndarray, now: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Most by which the distance to another centroid can fall within each cluster's sphere.

    A centroid moves from a to b, with the middle m.  For any x, |x-a| - |x-b| is at most
    |b-a| times the cosine of the angle at m between x and b.  Seen from m, the sphere of ``radius``
    around the cluster's old centroid is a disc, and its point nearest to the direction of the
    move has the largest cosine.  If m is inside the sphere, that is the full drift; if the
    whole disc faces away from the move, nothing.
    """
    move = (now - was).astype(np.float64)
    drift = np.sqrt((move**2).sum(axis=1))
    away = was[:, None, :] - (was + now)[None] / 2
    far = np.sqrt((away**2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        turn = np.clip(np.einsum("ijd,jd->ij", away, move) / (far * drift), -1, 1)
        disc = np.minimum(radius[:, None] / far, 1)
    edge = np.sqrt(1 - disc**2)
    cosine = np.where(turn >= edge, 1.0, turn * edge + np.sqrt(1 - turn**2) * disc)
    most = np.where((disc < 1) & (drift > 0), drift * (np.maximum(cosine, 0) + ROUNDING), drift)
    np.fill_diagonal(most, 0)
    return most.max(axis=1)


def reassign(points: np.ndarray, was: np.ndarray, now: np.ndarray, bounds: tuple | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each point, ties to the smaller number, with its new bounds."""
    if bounds is None:
        nearest, upper, lower = np.zeros(len(points), np.int32), np.zeros(len(points)), np.zeros(len(points))
        unsure = np.arange(len(points))
    else:
        nearest, upper, lower = (b.copy() for b in bounds)
        radius = np.zeros(len(was))
        np.maximum.at(radius, nearest, upper)
        lower -= loosening(was, now, radius)[nearest]
        upper += np.sqrt(((now - was).astype(np.float64) ** 2).sum(axis=1))[nearest]
        overlap = lambda rows: rows[upper[rows] * (1 + 1e-9) + 1e-3 >= lower[rows]]
        unsure = overlap(np.arange(len(points)))
        upper[unsure] = np.sqrt(((points[unsure] - now[nearest[unsure]]).astype(np.float64) ** 2).sum(axis=1))
        unsure = overlap(unsure)
    if len(unsure):
        found = squared(points[unsure], now)
        nearest[unsure] = found.argmin(axis=1)
        two = np.sqrt(np.partition(found, 1, axis=1)[:, :2]) if len(now) > 1 else np.sqrt(found) + [[0, np.inf]]
        upper[unsure], lower[unsure] = two.T
    return nearest, upper, lower


def moves(points: np.ndarray, before: np.ndarray | None, after: np.ndarray, k: int) -> np.ndarray | None:
    """What reassigned points add to each cluster's component sums and, last, its count."""
    changed = np.arange(len(after)) if before is None else np.flatnonzero(before != after)
    if not len(changed):
        return None
    rows = np.column_stack([points[changed], np.ones(len(changed), np.int64)]).astype(np.int64)
    total = np.zeros((k, rows.shape[1]), np.int64)
    np.add.at(total, after[changed], rows)
    if before is not None:
        np.subtract.at(total, before[changed], rows)
    return total.ravel()


@contextmanager
def _fixed_partitions(spark: SparkSession) -> Iterator[None]:
    """Plan without adaptive changes, so that a checkpoint knows how its rows are partitioned."""
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _packed(rows: DataFrame) -> DataFrame:
    """``rows`` in blocks, one for each Arrow batch, dealt over the shuffle partitions."""
    def read(batches):
        first = TaskContext.get().partitionId() << 32
        for at, batch in enumerate(batches):
            ids, v = batch.columns
            whole = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            points = v.flatten().to_numpy(zero_copy_only=False).astype(np.int32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([first + at]), whole, pa.array([points], pa.binary())], ["block", "ids", "points"])

    with _fixed_partitions(rows.sparkSession):
        return materialize(rows.mapInArrow(read, BLOCK).repartition("block"))


def cluster(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> Clusters:
    """Cluster the vectors of ``dims`` components by k-means, in exact whole numbers.

    Components are multiplied by ``scale`` and rounded down.  The first centroids are the
    vectors whose ids have the smallest SHA-256 with ``seed``.  A round assigns every vector to
    the nearest centroid (ties: the smaller number) and moves centroids to the mean of their
    vectors, rounded down; an empty one stays.  At last, vectors are assigned once more.

    Vectors of another length, and null ones or ones with a null or non-finite component, are
    left out.  Every other row is clustered, repeated ones and ones without an id too.
    Fewer than ``k`` vectors give as many centroids.  Scaled components above 2**27 are an error.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, dims, scale, id_col, vector_col)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    now = np.array([r.v for r in rows.orderBy(draw, "v").limit(k).collect()], np.int64).reshape(-1, dims)
    if not len(now):
        return Clusters(spark.createDataFrame([], "id long, cluster int, distance long"), now)
    blocks = _packed(rows)
    sums = np.zeros((len(now), dims + 1), np.int64)
    was, bounds = now, None

    def read_bounds(row: dict) -> tuple | None:
        if "nearest" not in row:
            return None
        return tuple(np.frombuffer(row[c], t) for c, t in (("nearest", np.int32), ("upper", np.float64), ("lower", np.float64)))

    def step(was: np.ndarray, now: np.ndarray):
        def read(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    points, before = np.frombuffer(row["points"], np.int32).reshape(-1, dims).astype(np.int64), read_bounds(row)
                    after = reassign(points, was, now, before)
                    moved = moves(points, before and before[0], after[0], len(now))
                    packed = [pa.array([x.tobytes()], pa.binary()) for x in after]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["block"]]), *packed, pa.array([moved], pa.list_(pa.int64()))], ["block", "nearest", "upper", "lower", "moved"]
                    )
        return read

    def last(batches):
        for batch in batches:
            for row in batch.to_pylist():
                points = np.frombuffer(row["points"], np.int32).reshape(-1, dims).astype(np.int64)
                nearest, _, _ = reassign(points, was, now, read_bounds(row))
                distance = ((points - now[nearest]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(nearest), pa.array(distance)], ["id", "cluster", "distance"])

    def joined(*columns: str) -> DataFrame:
        kept = blocks.select("block", *columns)
        return kept if bounds is None else kept.join(bounds.drop("moved").hint("shuffle_hash"), "block")

    for _ in range(rounds):
        bounds = materialize(joined("points").mapInArrow(step(was, now), BOUNDS))
        changes = bounds.select(F.posexplode("moved").alias("at", "by")).groupBy("at").agg(F.sum("by").alias("by"))
        for change in changes.collect():
            sums.flat[change["at"]] += change["by"]
        count = sums[:, -1:]
        was, now = now, np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), now)
        if (was == now).all():
            break
    return Clusters(stored(joined("ids", "points").mapInArrow(last, "id long, cluster int, distance long"), "clusters"), now)
