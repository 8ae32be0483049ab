"""Find passages that several documents share, by a sparse suffix array over words.

Suffixes are kept at minimisers only: positions whose next ``KEY`` words have the smallest
hash within ``WINDOW`` positions.  Every passage of ``PASSAGE`` words has one, and all its
copies have the same.  The suffixes are sorted over the cluster, neighbours that share
their first words are compared, and their match is extended to the right and to the left.
Matches reach as far as ``REACH`` words on either side of the key; as minimisers lie closer
together than that, those of a longer passage cover it whole.

Where a key stands in more than two places, the suffix that shares most with another need
not be its neighbour.  There, every run of ``PASSAGE`` words whose minimiser is the key is
looked up by its hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import stored
from reviewlens.llm.text_arrays import long_lists, pieces, run_hashes, text_bytes, words_of

PASSAGE = 50
KEY = 25
WINDOW = PASSAGE - KEY + 1
REACH = PASSAGE - KEY

SUFFIX = "key long, onward binary, back binary, id long, at int"


def minimisers(runs: np.ndarray) -> np.ndarray:
    """For each ``WINDOW`` neighbouring values, the position of the smallest one."""
    if len(runs) < WINDOW:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    return np.arange(len(views)) + views.argmin(axis=1)


def anchors(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``digest`` of the words, number of ``words``, and ``keys`` at the minimisers' positions ``at``."""
    def read(batches):
        for batch in batches:
            for part in pieces(batch, 1):
                words = words_of(*text_bytes(part.column(1)))
                runs = run_hashes(words.hashes, KEY)
                places, keys, digests = [], [], []
                for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                    own = runs[a : max(a, b - KEY + 1)]
                    places.append(np.unique(minimisers(own)))
                    keys.append(own[places[-1]])
                    digests.append(run_hashes(words.hashes[a:b], int(b - a))[0] if b > a else np.uint64(0))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.array(digests, np.uint64).view(np.int64)),
                        pa.array(np.diff(words.bounds)),
                        long_lists([k.astype(np.uint64) for k in keys]),
                        long_lists(places),
                    ],
                    ["id", "digest", "words", "keys", "at"],
                )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        read, "id long, digest long, words long, keys array<long>, at array<long>"
    )


def suffixes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The suffixes at positions ``at`` of each text: the words after the key, and those before it in reverse."""
    def read(batches):
        for batch in batches:
            for part in pieces(batch, 1):
                words = words_of(*text_bytes(part.column(1)))
                runs = run_hashes(words.hashes, KEY)
                short = (words.hashes >> np.uint64(32)).astype(">u4")
                rows = []
                for i, places in enumerate(part.column(2).to_pylist()):
                    a, b = words.bounds[i], words.bounds[i + 1]
                    for p in places:
                        if (now := a + p) + KEY <= b:
                            onward = short[now + KEY : min(now + KEY + REACH, b)]
                            back = short[max(now - REACH, a) : now][::-1]
                            rows.append((int(runs[now : now + 1].view(np.int64)[0]), onward.tobytes(), back.tobytes(), i, p))
                keys, onward, back, of, at = zip(*rows, strict=True) if rows else ([], [], [], [], [])
                ids = part.column(0).take(pa.array(of, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(onward, pa.binary()), pa.array(back, pa.binary()), ids, pa.array(at, pa.int32())],
                    ["key", "onward", "back", "id", "at"],
                )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), "at").mapInArrow(read, SUFFIX)


def passages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, hash ``run`` and first word ``start`` of the runs of ``PASSAGE`` words with a minimiser in ``at``."""
    def read(batches):
        for batch in batches:
            for part in pieces(batch, 1):
                words = words_of(*text_bytes(part.column(1)))
                keys, runs = run_hashes(words.hashes, KEY), run_hashes(words.hashes, PASSAGE)
                starts, found = [], []
                for i, places in enumerate(part.column(2).to_pylist()):
                    a, b = words.bounds[i], words.bounds[i + 1]
                    starts.append(np.flatnonzero(np.isin(minimisers(keys[a : max(a, b - KEY + 1)]), places)))
                    found.append(runs[a + starts[-1]])
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(starts)), [len(s) for s in starts])))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(starts).astype(np.int32))],
                    ["id", "run", "start"],
                )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"), "at").mapInArrow(read, "id long, run long, start int")


def _common(a: bytes, b: bytes) -> int:
    """How many leading words two runs of four-byte words share."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // 4
    return int(np.argmax(np.frombuffer(a, np.uint32, most // 4) != np.frombuffer(b, np.uint32, most // 4)))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of neighbours in sorted suffixes, and the first and last suffix as they are."""
    names = ["key", "onward", "back", "id", "at", "start", "end"]
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]

    def given(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    first = before = None
    for batch in batches:
        found = []
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            first = first or row
            if before is not None and before[0] == row[0] and before[3] != row[3]:
                right, left = _common(before[1], row[1]), _common(before[2], row[2])
                if left + KEY + right >= PASSAGE:
                    for _, _, _, key, at in (before, row):
                        found.append((None, None, None, key, None, at - left, at + KEY + right))
            before = row
        yield given(found)
    if first is not None:
        yield given([(*first, None, None), (*before, None, None)])


def _joined(spans: Column) -> Column:
    """Sorted spans with those that touch made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1).end >= span.start), joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``PASSAGE`` or more words that other documents hold too.

    Returns ``id``, ``spans``, an array of (start, end) in words, the end exclusive, and
    ``n_repeated``, the words in them; documents without such passages have no row, nor have
    rows without an id.  Documents of equal words are represented by the one with the
    smallest id and repeated as a whole.  Every place that holds such a passage is found,
    also if a document holds it several times or much of it is common to many documents.
    """
    found = stored(anchors(docs.where(F.col(id_col).isNotNull()), id_col, text_col), "anchors")
    long = found.where(F.col("words") >= PASSAGE)
    texts = long.groupBy("digest", "words").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    alone = long.join(texts.select("digest", "id"), ["digest", "id"], "left_semi").dropDuplicates(["digest", "id"])
    each = alone.select("id", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("at").alias("at"))))
    held = each.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("places"))
    shared = stored(held.where("low != high").select("key", "places"), "shared-keys")

    def texts_with(keys: DataFrame) -> DataFrame:
        wanted = each.join(keys, "key", "left_semi").groupBy("id").agg(F.collect_list("at").alias("at"))
        return docs.select(F.col(id_col).cast("long").alias("id"), text_col).join(wanted, "id")

    order = ["key", "onward", "id", "at"]
    result = SUFFIX + ", start int, end int"
    ordered = suffixes(texts_with(shared.where("places = 2")), "id", text_col).repartitionByRange(*order).sortWithinPartitions(*order)
    matched = stored(ordered.mapInArrow(_compare, result), "matches")
    edges = matched.where("key is not null").select("key", "onward", "back", "id", "at")
    across = edges.repartition(1).sortWithinPartitions(*order).mapInArrow(_compare, result)
    spans = matched.union(across).where("start is not null").select("id", "start", "end")
    runs = stored(passages(texts_with(shared.where("places > 2")), "id", text_col), "passages")
    common = runs.groupBy("run").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    found_runs = runs.join(common.select("run"), "run", "left_semi")
    spans = spans.union(found_runs.select("id", "start", (F.col("start") + PASSAGE).alias("end")))
    copied = long.join(texts.where("id != last").select("digest", "words"), ["digest", "words"], "left_semi")
    spans = spans.union(copied.select("id", F.lit(0), F.col("words").cast("int")))
    joined = spans.groupBy("id").agg(_joined(F.collect_set(F.struct("start", "end"))).alias("spans"))
    return joined.withColumn("n_repeated", F.aggregate("spans", F.lit(0), lambda n, s: n + s.end - s.start))
