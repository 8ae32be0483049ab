"""Score text quality with supervised subword embeddings.

A document is the sum of three averages of learned vectors: of its words, its word pairs and
its character trigrams, all hashed into buckets; a softmax layer turns it into class
probabilities.  Vectors and layer are trained by stochastic gradient descent in numpy on a
bounded sample of labelled documents.  Scoring needs one number per bucket only: how far a
feature moves the odds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text_arrays import keep_rows, pieces, text_bytes, words_of

BUCKETS = 1 << 16
DIMENSIONS = 8


@dataclass
class QualityModel:
    """Log odds that each bucket's feature adds (words, word pairs, trigrams), and those of an empty text."""

    odds: np.ndarray
    bias: float


def _features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all words, word pairs and trigrams, each with where every text's begin and end.

    A pair is hashed as the XOR of its words, so that a repeated word is one feature,
    whichever word it is.
    """
    data, bounds = text_bytes(column)
    words = words_of(data, bounds)
    code = data.astype(np.uint32)
    code = code[:-2] | code[1:-1] << 8 | code[2:] << 16 if len(code) > 2 else code[:0]
    grams = (code * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64)
    pairs = words.hashes[1:] ^ words.hashes[:-1]
    return [
        ((words.hashes >> np.uint64(48)).astype(np.int64), words.bounds[:-1], words.bounds[1:]),
        ((pairs >> np.uint64(48)).astype(np.int64) + BUCKETS, *_shorter(words.bounds, 1)),
        (grams + 2 * BUCKETS, *_shorter(bounds, 2)),
    ]


def _shorter(bounds: np.ndarray, by: int) -> tuple[np.ndarray, np.ndarray]:
    return bounds[:-1], np.maximum(bounds[1:] - by, bounds[:-1])


def _averages(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    most = len(values)
    return (total[np.minimum(ends, most)] - total[np.minimum(starts, most)]) / np.maximum(ends - starts, 1)


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], steps: int = 24_000, rate: float = 0.6, seed: int = 7) -> QualityModel:
    """Fit on (label, distinct buckets, weights) of each document, in an order fixed by ``seed``."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (3 * BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    share = (sum(label for label, _, _ in examples) + 1) / (len(examples) + 2)
    bias = np.log(np.array([1 - share, share], np.float32))
    for done in range(steps):
        if done % len(examples) == 0:
            order = rng.permutation(len(examples))
        label, buckets, weights = examples[order[done % len(examples)]]
        step = rate * (1 - done / steps)
        hidden = weights @ vectors[buckets]
        raised = np.exp((out := hidden @ layer + bias) - out.max())
        error = raised / raised.sum()
        error[label] -= 1
        back = layer @ error
        layer -= 0.1 * step * np.outer(hidden, error)
        bias -= 0.01 * step * error
        vectors[buckets] -= step * weights[:, None] * back
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label_col: str, learn: Column, id_col: str = "doc_id", text_col: str = "text", sample: int = 6000) -> QualityModel:
    """Fit on the whole texts of at most ``sample`` labelled documents, for which ``learn`` holds.

    The sample is the labelled rows with the smallest hashes of their ids.  Without usable
    labels every score is one half.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & learn)
    chosen = known.select(id_col, F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(sample)

    def read(batches):
        for batch in batches:
            for part in pieces(batch, 2):
                features = _features(part.column(2))
                buckets, weights = [], []
                for i in range(part.num_rows):
                    found = []
                    for values, starts, ends in features:
                        each, times = np.unique(values[starts[i] : ends[i]], return_counts=True)
                        found.append((each, times / max(1, ends[i] - starts[i])))
                    buckets.append(np.concatenate([x for x, _ in found]))
                    weights.append(np.concatenate([x for _, x in found]).astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(buckets, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32()))],
                    ["place", "label", "buckets", "weights"],
                )

    def learned(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        model = train(list(zip(rows["label"], rows["buckets"], rows["weights"], strict=True)))
        return pd.DataFrame({"odds": [model.odds.astype(np.float32).tobytes()], "bias": [model.bias]})

    examples = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), id_col)
    found = (
        examples.select(F.xxhash64(id_col, "text"), "label", "text")
        .mapInArrow(read, "place long, label int, buckets array<int>, weights array<float>")
        .withColumn("task", F.lit(0))
        .groupBy("task")
        .applyInPandas(learned, "odds binary, bias double")
        .first()
    )
    if found is None:
        return QualityModel(np.zeros(3 * BUCKETS, np.float32), 0.0)
    return QualityModel(np.frombuffer(found.odds, np.float32), found.bias)


def chances(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability of label 1 for each whole text; null counts as empty."""
    odds = model.bias + sum(_averages(model.odds[x], a, b) for x, a, b in _features(texts))
    return 1 / (1 + np.exp(-odds))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score``, the probability of label 1, one row per input row."""
    def read(batches):
        for batch in batches:
            for part in pieces(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(chances(part.column(1), model))], ["id", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(read, "id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float, text_col: str = "text") -> DataFrame:
    """The documents that score ``least`` or more."""
    return keep_rows(docs, text_col, lambda: lambda texts: chances(texts, model) >= least)
