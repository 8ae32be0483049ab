"""Mixing must reach its rates and repeat itself; sharding must be exactly even and cut few links."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reviewlens.llm.sharding import assign_shards
from reviewlens.llm.source_mixing import mix, poisson, source_rates


def test_poisson_draws_follow_the_distribution(spark):
    for rate in (0.0, 0.4, 3.0, 150.0):
        got = [r.n for r in spark.range(20_000).select(poisson(F.lit(rate), F.lit(1), F.col("id")).alias("n")).collect()]
        mean = sum(got) / len(got)
        assert abs(mean - rate) <= 5 * math.sqrt(rate / len(got))
        assert abs(sum((x - mean) ** 2 for x in got) / len(got) - rate) <= 0.1 * rate
        if rate < 5:
            seen = Counter(got)
            for k in range(5):
                chance = math.exp(-rate) * rate**k / math.factorial(k)
                assert abs(seen[k] / len(got) - chance) < 0.015


def test_mix_reaches_target_weights(spark):
    sources = ["big"] * 3000 + ["small"] * 500 + [None] * 500
    docs = spark.createDataFrame([(i, "text " * 5, s, 1) for i, s in enumerate(sources)], "doc_id long, text string, source string, copy_of int")
    rates = source_rates(docs, F.when(F.col("source") == "big", 2).otherwise(1))
    got = mix(docs, rates, seed=3)
    rows = got.collect()
    seen = Counter(r.source for r in rows)
    assert abs(seen["big"] - 2000) < 200 and abs(seen["small"] - 1000) < 160 and abs(seen[None] - 1000) < 160
    assert got.columns == [*docs.columns, "copy"]
    copies = defaultdict(set)
    for r in rows:
        copies[r.doc_id].add(r.copy)
    assert all(c == set(range(1, len(c) + 1)) for c in copies.values())
    assert sorted(mix(docs.repartition(7), rates, seed=3).collect(), key=str) == sorted(rows, key=str)
    assert mix(docs.limit(0), source_rates(docs.limit(0), F.lit(1))).count() == 0


def check(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_shards_are_even_and_keep_groups_together(spark):
    texts = ["hot"] * 700 + [f"group {i // 4}" for i in range(600)] + [f"single {i}" for i in range(703)]
    rows = list(enumerate(texts)) + [(None, "no id"), (None, None), (5, None), (3, "hot"), (3, "hot")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = assign_shards(docs, "text", shards=8).collect()
    check(got, 8)
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(a), str(b)) for a, b in rows)
    groups = defaultdict(set)
    for r in got:
        groups[r.text].add(r.shard)
    whole = sum(len(s) == 1 for text, s in groups.items() if str(text).startswith("group"))
    assert whole >= 130  # of 150


def test_sharding_of_small_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    check(assign_shards(docs, "text", shards=8).collect(), 8)
    assert assign_shards(docs.limit(0), "text").count() == 0


def test_own_columns_named_like_the_new_ones(spark):
    docs = spark.createDataFrame([(i, "x", "a", 7, 8, 9) for i in range(40)], "doc_id long, text string, source string, copy int, shard int, slot int")
    rates = source_rates(docs, F.lit(1))
    assert mix(docs, rates).columns == ["doc_id", "text", "source", "shard", "slot", "copy"]
    assert {r.copy for r in mix(docs, rates, number=None).collect()} == {7}
    dealt = assign_shards(docs, "text")
    assert dealt.columns == ["doc_id", "text", "source", "copy", "shard", "slot"]
    assert {r.shard for r in dealt.collect()} == set(range(8))
