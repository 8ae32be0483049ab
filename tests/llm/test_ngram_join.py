"""The join must find the same components as comparing every pair of texts."""

import random
import re
from itertools import combinations

import pytest

from reviewlens.llm.ngram_join import LANES, link_similar


def brute_force(rows, percent=75):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets[key] = runs
    root = {key: key for key in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {key: (len(sets[key]), find(key)) for key in sets}


@pytest.mark.parametrize("lanes", [LANES, None])
def test_matches_brute_force_on_edited_copies_and_shared_passages(spark, lanes):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    shared = rng.choices(vocabulary, k=90)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "one two three four"), (6, "a\x0bb c d E f")]
    for _ in range(60):
        text = rng.choices(vocabulary, k=rng.choice([5, 8, 12, 30, 60, 200, 900]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(text)
            for _ in range(rng.choice([0, 1, len(copy) // 40, len(copy) // 25])):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append((len(rows), " ".join(copy)))
    for extra in (5, 12, 20, 60):  # one passage in many texts, alone or among other words
        for _ in range(70):
            rows.append((len(rows), " ".join(shared + rng.choices(vocabulary, k=extra))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.id: (r.n_shingles, r.component_id) for r in link_similar(docs, lanes=lanes).collect()}
    assert got == brute_force(rows)


def test_all_lanes_find_every_pair_at_the_very_threshold(spark):
    """Pairs of large sets that share exactly three quarters of their union, and pairs just below."""
    rows = []
    for size in (140, 280, 700, 1400):
        for below in (0, 1):
            words = [f"w{size}x{below}x{i}" for i in range(size + 4)]
            other = words[: size * 6 // 7 + 4 - below] + [f"v{size}x{below}x{i}" for i in range(size // 7 + below)]
            rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.n_shingles, r.component_id) for r in link_similar(docs, lanes=None).collect()}
    assert got == brute_force(rows)
    assert sum(root != key for key, (_, root) in got.items()) == 4


def test_empty_table_and_repeated_rows(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(7, text), (7, text), (9, text), (None, text)], "doc_id long, text string")
    got = sorted((r.id is None, r.id, r.component_id) for r in link_similar(docs).collect())
    assert got == [(False, 7, 7), (False, 7, 7), (False, 9, 7), (True, None, 7)]


def test_copies_of_a_copy_in_a_large_family(spark):
    """Texts too far from the family's original, but alike to one of its copies, belong to the family."""
    rng = random.Random(8)
    rows = []
    for _ in range(4):
        original = [f"w{rng.randrange(10**6)}" for _ in range(250)]
        rows.append((len(rows), " ".join(original)))
        for i in range(70):
            copy = list(original)
            copy[rng.randrange(20, 230)] = f"first{i}"
            rows.append((len(rows), " ".join(copy)))
            if i < 25:
                changed = {j for j, word in enumerate(copy) if word.startswith("first")}
                spots = rng.sample([j for j in range(4, 246, 5) if not changed & set(range(j - 5, j + 6))], 7)
                for spot in spots:
                    copy[spot] = f"second{i}"
                rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()}
    assert got == brute_force(rows)
