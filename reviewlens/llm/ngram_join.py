"""Link documents whose word 5-gram sets are alike, by a parity-sketch join.

Each document's set of shingles is sketched by lanes: the hash range is cut into as many
equal lanes as the set's size band allows differences, plus one, and the hashes in a lane
are XOR-ed together.  The number of lanes in which two sketches differ is at most the size
of the sets' symmetric difference, so two sets within the allowed difference agree in a
lane.  Documents that agree in a lane are candidates, and their sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import components, stored
from reviewlens.llm.text_arrays import long_lists, mixed, pieces, run_hashes, text_bytes, words_of
from reviewlens.operators.util import bounded_broadcast, materialize

SHINGLE = 5
#: Sets below this size are joined on their smallest hashes, which needs no more keys and is exact.
SMALL_SET = 32
#: Lanes that a sketch keeps by default.  Larger bands have more lanes; a linked pair at the very threshold
#: then agrees in none of the kept ones with a chance below 1e-8.
LANES = 40
#: Sets of 128 shingles or more have at least ``LANES`` lanes; linked ones agree in fewer than
#: ``AGREEING`` of them with a chance below 1e-5 at the very threshold, and are seldom that close to it.
LARGE_NODE = int(6 * 7) << 56
AGREEING = 3
#: Pairs and ids are sent to all executors up to this many rows of 16 bytes, and shuffled beyond.
BROADCAST_ROWS = 1_000_000
#: Shingles that are ordered by how many sets hold them, at most.
FREQUENT = 1_000_000


def _sets(batch: pa.RecordBatch, text: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle as a whole."""
    words = words_of(*text_bytes(batch.column(text)))
    runs = run_hashes(words.hashes, SHINGLE)
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= SHINGLE:
            yield np.unique(runs[a : b - SHINGLE + 1])
        elif b > a:
            yield run_hashes(words.hashes[a:b], int(b - a)) ^ np.uint64(b - a)
        else:
            yield words.hashes[:0]


def _nodes(sets: list[np.ndarray]) -> pa.Array:
    """A positive 64-bit name for each set, its size class first: smaller sets have smaller names."""
    sizes = np.array([len(s) for s in sets], np.uint64)
    digests = mixed(np.array([np.sum(mixed(s), dtype=np.uint64) for s in sets], np.uint64) + sizes)
    classes = np.minimum(6 * np.log2(np.maximum(sizes, 1)), 127).astype(np.uint64)
    return pa.array((classes << np.uint64(56) | digests >> np.uint64(8)).view(np.int64))


def _lanes(found: np.ndarray, percent: int, most: int | None) -> np.ndarray:
    """Join keys of one set: a key for each band that it may meet a partner in, and lane, ``most`` of a band."""
    size = len(found)
    if size == 0:
        return found
    largest = size * 100 // percent
    bands = {size.bit_length(), largest.bit_length()}
    keys = []
    if size < SMALL_SET:
        keys.append(mixed(found[: size - -(-size * percent // 100) + 1]))
    for band in bands:
        top = (1 << band) - 1
        if top < SMALL_SET:
            continue
        lanes = 2 * top * (100 - percent) // (100 + percent) + 1
        width = np.uint64((1 << 64) // lanes)
        kept = found[: np.searchsorted(found, width * np.uint64(most))] if most and lanes > most else found
        if len(kept):
            lane = kept // width
            at = np.flatnonzero(np.diff(lane, prepend=lane[0] + np.uint64(1)))
            keys.append(mixed(mixed(np.bitwise_xor.reduceat(kept, at)) + lane[at] * np.uint64(131) + np.uint64(band)))
    return np.concatenate(keys)


def profiles(docs: DataFrame, id_col: str, text_col: str, percent: int, most: int | None) -> DataFrame:
    """``id``, set size ``n_shingles``, the set's name ``node`` and sketch ``lanes`` of each document."""
    def read(batches):
        for batch in batches:
            for part in pieces(batch, 1):
                sets = list(_sets(part, 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        _nodes(sets),
                        long_lists([_lanes(s, percent, most) for s in sets]),
                    ],
                    ["id", "n_shingles", "node", "lanes"],
                )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        read, "id long, n_shingles long, node long, lanes array<long>"
    )


def _shingles(docs: DataFrame, text_col: str, percent: int, most: int | None) -> DataFrame:
    """``node``, ``lanes``, the sketch cut to 16 bits a lane, and sorted distinct ``shingles`` of each text."""
    def read(batches):
        for batch in batches:
            for part in pieces(batch, 0):
                sets = list(_sets(part, 0))
                lanes = long_lists([_lanes(s, percent, most) >> np.uint64(48) for s in sets])
                lanes = pa.ListArray.from_arrays(lanes.offsets, pa.array(lanes.values.to_numpy().astype(np.int16)))
                yield pa.RecordBatch.from_arrays([_nodes(sets), lanes, long_lists(sets)], ["node", "lanes", "shingles"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(read, "node long, lanes array<short>, shingles array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int, agreeing: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are alike enough: first by their sketches, then exactly."""
    side = lambda name, column: sets.select(F.col("node").alias(name), F.col(column).alias(f"of_{name}"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    large = F.least("a", "b") >= LARGE_NODE
    close = pairs.join(side("a", "lanes"), "a").join(side("b", "lanes"), "b")
    close = close.where(shared >= F.when(large, agreeing).otherwise(1)).select("a", "b").distinct()
    close = bounded_broadcast(materialize(close), BROADCAST_ROWS)
    both = side("b", "shingles").join(close, "b")
    both = both.join(side("a", "shingles").join(bounded_broadcast(close.select("a").distinct(), BROADCAST_ROWS), "a"), "a")
    sizes = F.size("of_a") + F.size("of_b")
    return both.where(shared * 100 >= (sizes - shared) * percent).select("a", "b")


def _grouped(members: DataFrame) -> DataFrame:
    """Rows ``key``, ``node`` of keys that several nodes have, with the group's ``size`` and ``hub``.

    The hub is the member that shares keys with the most others.  Among edited copies of a
    text that is the original or the closest to it, which most copies are linked with.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    rows = stored(members.join(sizes, "key"), "groups")
    weighed = rows.join(rows.groupBy("node").agg(F.sum("size").alias("met")), "node")
    hubs = weighed.groupBy("key").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    return rows.join(hubs, "key")


def _open(members: DataFrame, links: DataFrame, agreeing: int) -> DataFrame:
    """``node`` and ``root``, its component by ``links``, of nodes that may have links to other components.

    Such a node shares lanes with members of another component, a large one ``agreeing`` of them.
    """
    rooted = members.join(components(links).withColumnRenamed("root", "known"), "node", "left")
    rooted = rooted.select("key", "node", F.coalesce("known", "node").alias("root"))
    mixed_keys = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    shared = rooted.join(mixed_keys, "key", "left_semi").groupBy("node", "root").agg(F.count("*").alias("lanes"))
    return shared.where((F.col("lanes") >= agreeing) | (F.col("node") < LARGE_NODE)).select("node", "root")


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """``key``, ``node``, ``n``, ``left``: of each set the rarest shingles, so many that alike sets share one.

    The sets' order of shingles is the same everywhere: first, by hash, all but the most frequent
    ones, then those by their number of sets.  Sets are cut to their first shingles before they
    are spread over rows.  Only the most frequent shingles, ``FREQUENT`` at most, are sent to the
    executors.
    """
    held = sets.select(F.explode("shingles").alias("key")).groupBy("key").agg(F.count("*").alias("held"))
    held = stored(held.where("held > 1"), "shared-shingles")
    often, listed = 1, 0
    for count in held.groupBy("held").agg(F.count("*").alias("n")).orderBy(F.desc("held")).collect():
        listed += count.n
        if listed > FREQUENT:
            often = count.held
            break
    frequent = held.where(F.col("held") > often).toArrow().sort_by("key")
    shared = sets.sparkSession.sparkContext.broadcast([c.to_numpy() for c in frequent.columns])

    def read(batches):
        known, counts = shared.value
        for batch in batches:
            cut = []
            for row in batch.column(1):
                keys = row.values.to_numpy()
                at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                weight = np.where(known[at] == keys, counts[at], 0) if len(known) else np.zeros(len(keys))
                first = len(keys) + -len(keys) * percent // 100 + 1
                cut.append(keys[np.lexsort((keys, weight))[:first]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.list_value_length(batch.column(1)), long_lists(cut)], ["node", "n", "keys"])

    cut = sets.select("node", "shingles").mapInArrow(read, "node long, n int, keys array<long>")
    return cut.select("node", "n", F.posexplode("keys").alias("place", "key")).select("key", "node", "n", (F.col("n") - F.col("place")).alias("left"))


def _between(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in different components that share a key and can be alike enough.

    Keys are shingles in an order common to all sets, and ``left`` says how many of a node's
    shingles come from this one on.  If it is the first that two alike sets share, all their
    common ones do; pairs for which that is too few are left out, and so are, beforehand,
    rows for which it is too few with the key's smallest set.
    """
    enough = lambda left, sizes: left * (100 + percent) >= sizes * percent
    keys = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("n").alias("least"))
    rows = members.join(keys.where("low != high").select("key", "least"), "key")
    rows = materialize(rows.where(enough(F.col("left"), F.col("n") + F.col("least"))).drop("least"))
    other = rows.select("key", *[F.col(c).alias(f"{c}_b") for c in rows.columns if c != "key"])
    apart = (F.col("node") < F.col("node_b")) & (F.col("root") != F.col("root_b"))
    pairs = rows.join(other, (rows["key"] == other["key"]) & apart & enough(F.least("left", "left_b"), F.col("n") + F.col("n_b")))
    return pairs.select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct()


def link_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, lanes: int | None = LANES
) -> DataFrame:
    """Group documents whose sets of word 5-grams overlap by ``percent`` of their union.

    Returns ``id``, ``n_shingles`` and ``component_id``, one row per input row: the smallest
    id that links lead to, the row's own included.  A text of fewer than five words counts
    as one shingle; null, empty and blank texts have none and are linked with nothing.
    Rows with equal sets are compared once for all.  Rows without an id have no component.

    ``lanes`` limits the lanes that a large set's sketch keeps.  With ``None`` it keeps all, and
    every link is found for certain; this costs a key for every three or four shingles.

    Candidates are compared in two steps, so that no group is expanded into all its pairs: each
    member with the group's hub; then, members of different components, which share a
    widespread passage or are distant copies.  These are joined on their rarest shingles, of
    which alike sets share at least one.
    """
    agreeing = AGREEING if lanes else 1
    found = stored(profiles(docs, id_col, text_col, percent, lanes), "set-profiles")
    firsts = found.where("n_shingles > 0 and id is not null").groupBy("node").agg(F.min("id").alias("id"))
    keys = found.join(firsts, ["node", "id"], "left_semi").select("node", F.explode("lanes").alias("key"))
    members = stored(_grouped(keys), "lane-groups")
    wanted = firsts.join(members.select("node").distinct(), "node", "left_semi").select(F.col("id").alias(id_col))
    chosen = docs.join(bounded_broadcast(materialize(wanted), BROADCAST_ROWS), id_col, "left_semi")
    sets = stored(_shingles(chosen, text_col, percent, lanes), "shingle-sets")

    hubs = members.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(_linked(hubs, sets, percent, agreeing))
    still = materialize(_open(members, links, agreeing))
    open_sets = stored(sets.select("node", "shingles").join(still.select("node"), "node", "left_semi").dropDuplicates(["node"]), "open-sets")
    rarest = _rarest(open_sets, percent).join(still, "node")
    links = links.union(_linked(_between(rarest, percent), sets, percent, agreeing))

    rooted = firsts.join(components(links), "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(lowest, "root").select("node", "component_id")
    return found.join(named, "node", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )
