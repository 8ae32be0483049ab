"""Words and word runs of Arrow text columns as numpy arrays.

The operators that need hashes of every word of every text work on the UTF-8 bytes of a
whole Arrow batch at once.  A word is a maximal run of characters other than space, tab,
line feed, vertical tab, form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

PIECE_BYTES = 512 << 10
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[BREAKS] = 0
    return codes


BYTE_CODES = _byte_codes()
BASE = np.uint64(0xD1342543DE82EF95)


@dataclass
class Words:
    """Words of several texts: where each starts, its hash, and each text's range of words."""

    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and each text's first byte; null counts as empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find and hash the words of texts given as ``text_bytes`` returns them."""
    inside = ~BREAKS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(starts, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.add.reduceat(BYTE_CODES[data[starts[0] :]] * powers[place], starts - starts[0])
    return Words(starts, mixed(sums), np.searchsorted(starts, bounds))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; ``len(words) - length + 1`` values."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    total, done, power, width = None, 0, words, 1
    left = length
    while left:
        if left & 1:
            part = power[done:]
            total = part if total is None else mixed(total[: len(part)] * BASE + part[: len(total)])
            done += width
        left >>= 1
        if left:
            power = mixed(power[:-width] * BASE + power[width:])
            width *= 2
    return total[: len(words) - length + 1]


def pieces(batch: pa.RecordBatch, text: int, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``most`` bytes of text, so that work arrays stay small."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield batch.slice(at, end - at)
        at = end


def long_lists(values: list[np.ndarray]) -> pa.Array:
    """An Arrow column of lists of 64-bit integers."""
    bounds = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=bounds[1:])
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))


def keep_rows(docs: DataFrame, text_col: str, decide: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """The rows of ``docs`` whose texts a test accepts, without a join or shuffle.

    ``decide`` is called once in each task and returns the test, which maps a column of texts
    to a mask.
    """
    at = docs.columns.index(text_col)

    def read(batches):
        test = decide()
        for batch in batches:
            for part in pieces(batch, at):
                yield part.filter(pa.array(test(part.column(at))))

    return docs.mapInArrow(read, docs.schema)
