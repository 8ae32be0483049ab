"""Repeated passages must be those that a plain comparison of all 50-word runs finds."""

import random
from collections import defaultdict

from reviewlens.llm.repeated_passages import find_repeats


def brute_force(rows):
    held = defaultdict(set)
    for key, text in rows:
        words = (text or "").lower().split()
        for i in range(len(words) - 49):
            held[tuple(words[i : i + 50])].add((key, i))
    covered = defaultdict(set)
    for places in held.values():
        if len({key for key, _ in places}) > 1:
            for key, i in places:
                covered[key].update(range(i, i + 50))
    return dict(covered)


def test_matches_comparing_all_runs(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(2000)]
    passages = [rng.choices(vocabulary, k=k) for k in (50, 51, 55, 60, 75, 130, 400)] + [rng.choices(vocabulary, k=49)]
    rows = [(0, None), (1, ""), (2, "same " * 80)]
    for i in range(150):
        words = rng.choices(vocabulary, k=rng.choice([0, 30, 200, 700]))
        if i % 3:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passages[rng.randrange(len(passages))]
        rows.append((len(rows), " ".join(words)))
    rows += [(len(rows) + i, rows[k][1]) for i, k in enumerate([5, 5, 9, 30])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {r.id: {w for s in r.spans for w in range(s.start, s.end)} for r in find_repeats(docs).collect()}
    assert got == brute_force(rows)
    assert len(got) > 60


def test_empty_table(spark):
    assert find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_around_a_common_formula(spark):
    """A formula that many documents hold must not hide a longer passage that only two share."""
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(2000)]
    formula = rng.choices(vocabulary, k=40)
    rows = [(i, " ".join(rng.choices(vocabulary, k=30) + formula + rng.choices(vocabulary, k=30))) for i in range(300)]
    for _ in range(30):
        before = rng.randrange(13)
        passage = rng.choices(vocabulary, k=before) + formula + rng.choices(vocabulary, k=12 - before)
        for _ in range(2):
            rows.append((len(rows), " ".join(rng.choices(vocabulary, k=30) + passage + rng.choices(vocabulary, k=30))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {r.id: {w for s in r.spans for w in range(s.start, s.end)} for r in find_repeats(docs).collect()}
    assert got == brute_force(rows)
    assert len(got) >= 60


def test_passages_held_several_times_by_one_document(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(2000)]
    rows = []
    for _ in range(10):
        passage = rng.choices(vocabulary, k=55)
        for times in (5, 1):
            words = [word for _ in range(times) for word in passage + rng.choices(vocabulary, k=20)]
            rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.n_repeated, {w for s in r.spans for w in range(s.start, s.end)}) for r in find_repeats(docs).collect()}
    assert got == {key: (len(held), held) for key, held in brute_force(rows).items()}
    assert sum(n for n, _ in got.values()) >= 10 * 6 * 55
