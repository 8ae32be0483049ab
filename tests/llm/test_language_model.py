"""Counts and single-word scores must equal a plain computation; the tree must be a probability model that learns."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import language_model


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("common", [5e-7, 0.05])
def test_matches_plain_counts(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    texts = ["The cat sat on the mat", None, "", " \n", "a b A é\x00É", "the dog", "Unknown words here", "the the the cat"]
    rows = list(enumerate(texts * 4)) + [(6, "Unknown words here"), (None, "cat")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score_texts(docs, F.col("doc_id") % 8 != 6).collect()
    train = [words(t) for i, t in rows if i is not None and i % 8 != 6]
    counts = Counter(w for t in train for w in t) + Counter({"\n": len(train)})
    total = sum(counts.values())
    expected = []
    for i, t in rows:
        tokens = [*words(t), "\n"]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        expected.append((str(i), len(tokens), sum(w in counts for w in tokens), total, round(base, 6)))
    assert sorted((str(r.id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(expected)
    assert all(r.score < 0 for r in got)


def test_tree_is_a_distribution_that_prefers_what_it_has_seen(spark):
    seen = spark.createDataFrame([("banana bandana cabana " * 200,), ("xyz",)], "text string")
    rows = language_model.count_contexts(language_model.count_words(seen, "text")).toPandas()
    tree = language_model.grow(rows["context"].to_numpy(), rows["symbol"].to_numpy(), rows["times"].to_numpy(float))
    each = 10.0 ** tree.scores[:, tree.column]
    assert np.allclose(each.sum(axis=1), 1, atol=1e-4)
    good, bad = tree.word_scores([b"banana", b"nabana"])
    assert good > bad


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = language_model.score_texts(docs, F.lit(False)).orderBy("id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(3, 0, 0), (1, 0, 0)]
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("runs", [4_000_000, 7])
def test_score_depends_on_the_order_of_words(spark, monkeypatch, runs):
    """After training on a phrase, it scores above its own words in another order, and chances still sum to one."""
    monkeypatch.setattr(language_model, "BLOCK_RUNS", runs)
    words_seen = ["red", "green", "blue", "grey"]
    train = [(i, "red green blue grey") for i in range(20)] + [(20 + i, "grey red") for i in range(5)]
    asked = ["red green blue grey", "blue red grey green", "red green", "red green red", "red green blue", "red green green", "red green grey"]
    docs = spark.createDataFrame(train + [(100 + i, t) for i, t in enumerate(asked)] + [(100, asked[0])], "doc_id long, text string")
    rows = language_model.score_texts(docs, F.col("doc_id") < 100).where("id >= 100").collect()
    score = {asked[r.id - 100]: r.score for r in rows}
    assert len({round(r.score, 9) for r in rows if r.id == 100}) == 1
    assert score["red green blue grey"] > score["blue red grey green"] + 2
    assert sum(10 ** score[f"red green {w}"] for w in words_seen) + 10 ** score["red green"] <= 1


def test_contexts_grow_with_the_texts(spark):
    """A phrase's contexts are kept for its own counts, however much other text there is."""
    def kept(others):
        texts = [("one two three four",)] * 8 + [(f"a{i} b{i} c{i} d{i}",) for i in range(others) for _ in range(8)]
        docs = spark.createDataFrame(texts, "text string")
        words = docs.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").agg(F.sum(F.lit(1)).alias("total"))
        hashes = language_model.count_words(docs, "text").select("hash", F.col("word").cast("string").alias("word"))
        known = words.join(hashes, "word")
        tree, longest = language_model.word_tree(
            docs, "text", known.select(F.col("hash").alias("context"), "total"), known.select(F.col("hash").alias("run"), F.lit(0.001).alias("chance"))
        )
        assert longest >= 2
        return tree.count()

    few, many = kept(10), kept(1000)
    assert many > 50 * few


def test_runs_that_cannot_count_are_not_shuffled(spark):
    """Only runs with a marked context and a marked suffix are counted."""
    docs = spark.createDataFrame([("a b c",), ("a b c",), ("d c",), ("d c",)], "text string")
    words = {r.word.decode(): r.hash for r in language_model.count_words(docs, "text").collect()}

    def marked(*names):
        return language_model.run_bits(spark.createDataFrame([(words[n],) for n in names], "run long"), "run")

    runs = language_model.count_runs(docs, "text", 2, 4, marked("a", "b"), marked("c")).collect()
    assert [(r.context, r.suffix, r.times) for r in runs] == [(words["b"], words["c"], 2)]


def plain_gains(train, asked, alone):
    """log10 gain of each text over single-word chances, by a tree built from plain dictionaries."""
    least, worth, prior, off = language_model.LEAST, language_model.WORTH, language_model.PRIOR, language_model.DISCOUNT
    follow = defaultdict(Counter)
    for text in train:
        tokens = ("^", *text.split(), "$")
        for i in range(1, len(tokens)):
            for start in range(i):
                follow[tokens[start:i]][tokens[i]] += 1
    kept, tried = {}, {()}

    def chance(context, word):
        while context and context not in kept:
            context = context[1:]
        if not context:
            return alone
        counts, freed, total = kept[context]
        return (counts.get(word, 0) + freed * chance(context[1:], word)) / (total + prior)

    for context in sorted(follow, key=len):
        total = sum(follow[context].values())
        if total < least or context[:-1] not in tried or (len(context) > 1 and context[1:] not in kept):
            continue
        tried.add(context)
        counts = {w: n - off for w, n in follow[context].items() if n > 1}
        freed = total - sum(counts.values()) + prior
        gain = 0.0
        for word, n in follow[context].items():
            shorter = chance(context[1:], word)
            gain += n * math.log((counts.get(word, 0) + freed * shorter) / (total + prior) / shorter)
        if gain >= worth:
            kept[context] = counts, freed, total
    gains = []
    for text in asked:
        tokens = ("^", *text.split(), "$")
        gains.append(sum(math.log10(chance(tokens[:i], tokens[i]) / alone) for i in range(1, len(tokens))))
    return gains, max(map(len, kept))


def test_gains_match_a_plain_tree(spark):
    """Odd texts included: empty, blank, one repeated word and words not seen in training."""
    rng = np.random.default_rng(5)
    after = {w: rng.permutation(list("abcdefgh"))[:3] for w in "abcdefgh"}
    train = ["p q r s t", "u q r s v"] * 30 + ["", "a", "z z z z z z z z"] * 3
    for _ in range(150):
        text = [str(rng.choice(list("abcdefgh")))]
        while len(text) < 12:
            text.append(str(rng.choice(after[text[-1]])))
        train.append(" ".join(text))
    asked = [*train[-20:], "p q r s t", "u q r s t", "u q r s v", "", "never seen", "z z z", "t s r q p"]
    docs = spark.createDataFrame([(t,) for t in train], "text string")
    alone, counts = 0.01, language_model.count_words(docs, "text")
    ends = [int(x.astype(np.int64)) for x in (language_model.START, language_model.END)]
    totals = counts.selectExpr("hash as context", "times as total").union(spark.createDataFrame([(ends[0], len(train))], "context long, total long"))
    chances = counts.select(F.col("hash").alias("run")).union(spark.createDataFrame([(ends[1],)], "run long")).withColumn("chance", F.lit(alone))
    tree, longest = language_model.word_tree(docs, "text", totals, chances)
    rows = spark.createDataFrame(list(enumerate(asked)), "row long, text string")
    got = [r.gain for r in language_model.context_gains(rows, "text", tree, longest).orderBy("row").collect()]
    expected, depth = plain_gains(train, asked, alone)
    assert depth >= 3
    assert np.allclose(got, expected, atol=1e-4)
