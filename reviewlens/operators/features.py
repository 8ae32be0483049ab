"""Text features: tokens, capped uni+bigram vocabulary and TF-IDF weights.

Weights follow the common smoothed form ``tf * (ln((1 + N) / (1 + df)) + 1)``
with every document scaled to unit length, and the vocabulary keeps the
``max_features`` terms of highest total count, ties broken by term.

Two forms are offered over the same definitions:

* :func:`tfidf_long` -- one row per (document, term).  Batches of texts are split into terms,
  counted and weighted where they are, without a row per word and without a shuffle of the
  documents; only each batch's distinct terms are shuffled, to choose the vocabulary.
* :func:`fit_tfidf` -- a fitted ``PipelineModel`` (tokenise, count over the
  fixed vocabulary, scale by the IDF vector, normalise) for MLlib models.
  Vocabulary and IDF vector are at most ``max_features`` long.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, SQLTransformer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.text import clean_text_sql

MAX_FEATURES = 10_000


def adjacent_pairs(words: Column) -> Column:
    """Each word joined by a space to the next one.

    Built with ``zip_with`` over the array and its tail, so the word array is
    computed once per row rather than once per element.
    """
    tail = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    pairs = F.zip_with(words, tail, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda x: x.isNotNull())


def batch_terms(cleaned: pa.Array, stops: pa.Array, min_len: int = 2) -> tuple[pa.Array, np.ndarray]:
    """Terms of a batch of cleaned texts, and the text of each.

    Terms are space-split words of at least ``min_len`` characters that aren't in ``stops``,
    and pairs of words that are then adjacent.
    """
    split = pc.split_pattern(pc.fill_null(cleaned, ""), " ")
    words, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    keep = pc.and_(pc.greater_equal(pc.utf8_length(words), min_len), pc.invert(pc.is_in(words, value_set=stops)))
    words, text = words.filter(keep), text[keep.to_numpy(zero_copy_only=False)]
    same = text[1:] == text[:-1]
    pairs = pc.binary_join_element_wise(words[:-1], words[1:], " ").filter(pa.array(same))
    return pa.concat_arrays([words, pairs]), np.concatenate([text, text[1:][same]])


def vocabulary(docs: DataFrame, cleaned_col: str, stops: pa.Array, max_features: int | None = MAX_FEATURES) -> DataFrame:
    """Terms with their ``total`` count and the number ``df`` of documents that hold them.

    Only the ``max_features`` terms of highest total are kept, ties by term.
    """
    def count(batches):
        for batch in batches:
            terms, text = batch_terms(batch.column(0), stops)
            coded = terms.dictionary_encode()
            codes, size = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
            once = np.unique(text * size + codes) % max(size, 1)
            counts = [pa.array(np.bincount(x, minlength=size)) for x in (codes, once)]
            yield pa.RecordBatch.from_arrays([coded.dictionary, *counts], ["term", "total", "df"])

    each = docs.select(cleaned_col).mapInArrow(count, "term string, total long, df long")
    totals = each.groupBy("term").agg(F.sum("total").alias("total"), F.sum("df").alias("df"))
    if max_features is None:
        return totals
    return totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)


def idf_weight(df_col: Column, n_docs: Column) -> Column:
    return F.log((1 + n_docs) / (1 + df_col)) + 1


def batch_weigher(stops: pa.Array, known: pa.Array, idf: np.ndarray):
    """A function that weighs a batch of cleaned texts by the terms ``known``.

    It returns the text, the term's number in ``known`` and the unit-normalised weight of each
    pair of a text and a term in it.
    """
    def weigh(cleaned: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms, text = batch_terms(cleaned, stops)
        codes = pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        found = codes >= 0
        pairs, times = np.unique(text[found] * max(len(known), 1) + codes[found], return_counts=True)
        at, code = np.divmod(pairs, max(len(known), 1))
        weights = times * idf[code]
        norms = np.sqrt(np.bincount(at, weights**2, len(cleaned)))
        return at, code, weights / norms[at]

    return weigh


def held_vocabulary(fit_docs: DataFrame, stop_words: DataFrame | None, cleaned_col: str, max_features: int) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """The stop words, and the vocabulary of ``fit_docs`` with each term's weight, held in memory."""
    stops = pa.array([] if stop_words is None else [r[0] for r in stop_words.select(F.lower("word")).distinct().collect()], pa.string())
    chosen = vocabulary(fit_docs, cleaned_col, stops, max_features)
    held = chosen.select("term", idf_weight(F.col("df"), F.lit(fit_docs.count())).alias("idf")).toArrow()
    return stops, held["term"].combine_chunks().cast(pa.string()), held["idf"].to_numpy()


def text_weigher(fit_docs: DataFrame, stop_words: DataFrame | None, cleaned_col: str, max_features: int):
    """The vocabulary of ``fit_docs`` and a function that weighs a batch of cleaned texts by it (see :func:`batch_weigher`)."""
    stops, known, idf = held_vocabulary(fit_docs, stop_words, cleaned_col, max_features)
    return known, batch_weigher(stops, known, idf)


def tfidf_long(
    docs: DataFrame,
    stop_words: DataFrame | None,
    id_col: str = "review_id",
    cleaned_col: str = "cleaned",
    max_features: int = MAX_FEATURES,
    vocab_docs: DataFrame | None = None,
) -> DataFrame:
    """Long-form TF-IDF: one row per (document, vocabulary term) with its unit-normalised weight.

    The vocabulary, document frequencies and N come from ``vocab_docs``
    (the training rows; all ``docs`` by default) and are applied to ``docs``.
    ``docs`` has one row per document.  The vocabulary is held in memory.
    """
    known, weigh = text_weigher(docs if vocab_docs is None else vocab_docs, stop_words, cleaned_col, max_features)

    def rows(batches):
        for batch in batches:
            at, code, weights = weigh(batch.column(1))
            columns = [batch.column(0).take(pa.array(at)), known.take(pa.array(code)), pa.array(weights)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "term", "weight"])

    schema = T.StructType([docs.schema[id_col], T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())])
    return docs.select(id_col, cleaned_col).mapInArrow(rows, schema)


def _words_sql(text_col: str, stop_words: list[str], min_len: int = 2) -> str:
    """Cleaned, space-split words of at least ``min_len`` characters without stop words."""
    stops = ", ".join("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in sorted(stop_words))
    stop_test = f" AND NOT array_contains(array({stops}), t)" if stop_words else ""
    return f"filter(split(coalesce({clean_text_sql(text_col)}, ''), ' '), t -> length(t) >= {min_len}{stop_test})"


def letter_runs_sql(text_col: str) -> str:
    """Maximal runs of Unicode letters of the lower-cased text."""
    return f"regexp_extract_all(lower(coalesce({text_col}, '')), r'(\\p{{L}}+)', 1)"


def _tokenizer_sql(words: str, ngram_max: int) -> str:
    if ngram_max < 2:
        terms = "_w"
    else:
        terms = "concat(_w, filter(zip_with(_w, slice(_w, 2, greatest(size(_w), 1)), (a, b) -> concat(a, ' ', b)), x -> x IS NOT NULL))"
    return f"SELECT *, {terms} AS _terms FROM (SELECT *, {words} AS _w FROM __THIS__) t"


def fit_tfidf(
    train: DataFrame,
    text_col: str,
    stop_words: DataFrame | None,
    features_col: str = "features",
    max_features: int = MAX_FEATURES,
    ngram_max: int = 2,
    words_sql: str | None = None,
) -> PipelineModel:
    """Fit the TF-IDF featuriser on ``train`` raw text and return it as one PipelineModel.

    Cleaning and tokenising are SQL stages, so the saved model applies the
    same normalisation to new text.  Only the capped vocabulary and its IDF
    vector reach the driver.  ``words_sql`` replaces the default word
    expression (cleaned words of two or more characters without stop words).
    """
    stops = [] if stop_words is None else [r[0] for r in stop_words.select(F.lower("word")).distinct().collect()]
    words = words_sql or _words_sql(text_col, stops)
    tokenize = SQLTransformer(statement=_tokenizer_sql(words, ngram_max))
    tokens = tokenize.transform(train.select(text_col))
    terms = tokens.select(F.explode("_terms").alias("term"))
    totals = terms.groupBy("term").agg(F.count(F.lit(1)).alias("total"))
    doc_freq = tokens.select(F.explode(F.array_distinct("_terms")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df")
    )
    stats = totals.join(doc_freq, "term").orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    n_docs = train.count()
    rows = sorted(stats.collect(), key=lambda r: (-r["total"], r["term"]))
    vocab = [r["term"] for r in rows]
    idf = [math.log((1 + n_docs) / (1 + r["df"])) + 1 for r in rows]
    counter = CountVectorizerModel.from_vocabulary(vocab, inputCol="_terms", outputCol="_tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=features_col)
    drop = SQLTransformer(statement="SELECT * EXCEPT (_w, _terms, _tf, _tfidf) FROM __THIS__")
    return Pipeline(stages=[tokenize, counter, scale, norm, drop]).fit(train.limit(0))
