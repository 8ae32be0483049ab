"""Leaked passages must be found wherever a plain comparison of all windows finds them."""

import random
from collections import Counter

from reviewlens.llm import decontamination


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_matches_comparing_all_windows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_ITEMS", 7)
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([12, 25, 40])))) for i in range(15)]
    items += [(90, None), (91, ""), (92, "too short"), (None, items[0][1])]
    texts = [None, "", "w1", items[3][1].upper()]
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.choice([0, 3, 60, 300]))
        if i % 3:
            passage = items[rng.randrange(15)][1].split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                passage[rng.randrange(len(passage))] = "edit"
            if rng.random() < 0.3:
                del passage[rng.randrange(len(passage))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        texts.append(" \n".join(words))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    table = spark.createDataFrame(items, "item_id long, text string")

    expected = {}
    for d, text in enumerate(texts):
        words = (text or "").lower().split()
        for i, item in items[:15]:
            own = shingles(item.split())
            size = len(item.split())
            alike = 0.0
            for at in range(max(1, len(words) - size + 1)):
                window = shingles(words[at : at + size])
                alike = max(alike, (window & own).total() / max(1, (window | own).total()))
            if alike >= 0.75:
                expected[d, i] = round(alike, 9)
    got = {(r.id, r.item): round(r.similarity, 9) for r in decontamination.find_leaks(docs, table).collect()}
    assert got == expected and len(expected) > 30
    kept = {r.doc_id for r in decontamination.drop_leaks(docs, table).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in expected}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.drop_leaks(docs, items.limit(0)).count() == 1
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert decontamination.drop_leaks(docs, items).count() == 0
