"""Find passages of benchmark items in documents by SimHash fingerprints of item-sized windows.

A window of as many words as an item has, and the item itself, are fingerprinted from their
five-word shingles, weighted by how often each occurs.  Fingerprints are looked up in one
table per byte: two fingerprints within ``RADIUS`` bits differ in at most ``NEAR`` bits in
one of their eight bytes, so the tables find all of them.  What they find is compared by
exact weighted similarity.  Windows that share too few shingles with any item to reach the
similarity are skipped before fingerprinting.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text_arrays import keep_rows, pieces, run_hashes, text_bytes, words_of

SHINGLE = 5
#: Alike texts at a similarity of 0.75 differ in 11 of 64 bits on average, with a deviation of 3.
RADIUS = 23
NEAR = RADIUS // 8
#: Items that are searched for in one pass over the documents; their index takes a few MB.
PASS_ITEMS = 10_000


def fingerprints(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of each range of shingles: the majority of each bit over the range."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(2 * bits - 1, axis=0, out=sums[1:])
    return np.packbits(sums[ends] > sums[starts], axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Shingles and fingerprints of benchmark items; those of fewer than five words are left out."""

    def __init__(self, ids: list[int], texts: list[str | None], percent: int):
        words = words_of(*text_bytes(pa.array(texts, pa.string())))
        sizes = np.diff(words.bounds)
        self.percent = percent
        self.ids = [key for key, size in zip(ids, sizes, strict=True) if size >= SHINGLE]
        spans = [(a, b - SHINGLE + 1) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True) if b - a >= SHINGLE]
        runs = run_hashes(words.hashes, SHINGLE)
        self.counts = [Counter(runs[a:b].tolist()) for a, b in spans]
        self.sizes = np.array([b - a for a, b in spans], np.int64)
        self.shingles = np.unique(np.concatenate([runs[a:b] for a, b in spans])) if spans else runs[:0]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.shingles >> np.uint64(44)] = True
        if spans:
            self.prints = fingerprints(runs, *np.array(spans).T)
            own = self.prints.view(np.uint8).reshape(-1, 8).T
            near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None, None] ^ own[None]) <= NEAR
            self.tables = np.packbits(near, axis=2)  # byte value, place of the byte, items

    def hits(self, runs: np.ndarray) -> np.ndarray:
        """Which shingles some item has."""
        maybe = np.flatnonzero(self.seen[runs >> np.uint64(44)])
        found = np.zeros(len(runs), bool)
        if len(maybe):
            at = np.minimum(np.searchsorted(self.shingles, runs[maybe]), len(self.shingles) - 1)
            found[maybe] = self.shingles[at] == runs[maybe]
        return found

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """Text number, item number, similarity and first word of the best window of each pair that is alike."""
        if not len(self.sizes):
            return
        words = words_of(*text_bytes(texts))
        runs = run_hashes(words.hashes, SHINGLE)
        found = self.hits(runs)
        if not found.any():
            return
        for text in np.unique(np.searchsorted(words.bounds, np.flatnonzero(found), side="right") - 1):
            first, last = words.bounds[text], words.bounds[text + 1] - SHINGLE + 1
            if last > first:
                for item, (alike, start) in self._best(runs[first:last], found[first:last]).items():
                    yield int(text), item, alike, start

    def _best(self, runs: np.ndarray, found: np.ndarray) -> dict[int, tuple[float, int]]:
        total = np.concatenate([[0], np.cumsum(found)])
        best: dict[int, tuple[float, int]] = {}
        for size in np.unique(self.sizes):
            starts = np.arange(max(1, len(runs) - size + 1))
            ends = np.minimum(starts + size, len(runs))
            fit = (total[ends] - total[starts]) * 100 >= self.percent * size
            starts, ends = starts[fit], ends[fit]
            if not len(starts):
                continue
            low = starts[0]
            prints = fingerprints(np.ascontiguousarray(runs[low : ends[-1]]), starts - low, ends - low)
            split = prints.view(np.uint8).reshape(-1, 8)
            near = np.bitwise_or.reduce([self.tables[split[:, k], k] for k in range(8)])
            window, item = np.nonzero(np.unpackbits(near, axis=1, count=len(self.sizes)) & (self.sizes == size))
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            for w, i in zip(window[close].tolist(), item[close].tolist(), strict=True):
                common = (Counter(runs[starts[w] : ends[w]].tolist()) & self.counts[i]).total()
                alike = common / (ends[w] - starts[w] + size - common)
                if alike * 100 >= self.percent and alike > best.get(i, (0.0, 0))[0]:
                    best[i] = (float(alike), int(starts[w]))
        return best


def _passes(items: DataFrame, id_col: str, text_col: str, percent: int) -> Iterator[ItemIndex]:
    """An index for each share of the items; a pass has about ``PASS_ITEMS`` of them."""
    known = items.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    number = -(-known.count() // PASS_ITEMS)
    for k in range(number):
        rows = known.where(F.pmod(F.xxhash64("id"), F.lit(number)) == k).orderBy("id", "text").collect()
        yield ItemIndex([r.id for r in rows], [r.text for r in rows], percent)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Pairs of documents and items of which the document holds an alike passage.

    Returns ``id``, ``item``, ``similarity`` and ``start``, the passage's first word in the
    document, for the most similar window.  Null and empty texts hold nothing.  Items without
    an id and items of fewer than five words, which any text may hold by chance, aren't searched for.
    """
    def search(index: ItemIndex) -> DataFrame:
        def read(batches):
            for batch in batches:
                for part in pieces(batch, 1):
                    found = list(index.matches(part.column(1)))
                    ids = part.column(0).take(pa.array([x[0] for x in found], pa.int64()))
                    columns = [[index.ids[x[1]] for x in found], [x[2] for x in found], [x[3] for x in found]]
                    kinds = [pa.int64(), pa.float64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [ids, *map(pa.array, columns, kinds)], ["id", "item", "similarity", "start"]
                    )

        texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
        return texts.mapInArrow(read, "id long, item long, similarity double, start long")

    found = docs.sparkSession.createDataFrame([], "id long, item long, similarity double, start long")
    for index in _passes(items, item_col, text_col, percent):
        found = found.union(search(index))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """The documents that hold no passage of any item that ``find_leaks`` searches for."""
    def clean(index: ItemIndex):
        def test(texts: pa.Array) -> np.ndarray:
            mask = np.ones(len(texts), bool)
            mask[[x[0] for x in index.matches(texts)]] = False
            return mask

        return lambda: test

    for index in _passes(items, item_col, text_col, percent):
        docs = keep_rows(docs, text_col, clean(index))
    return docs
