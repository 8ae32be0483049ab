"""Models kept in tables must predict what a plain computation over the same rows predicts."""

import math
import random
from collections import Counter

from reviewlens.operators import naive_bayes

SCHEMA = "id long, words array<string>, label string, weight double, fold int"


def plain(train, words, smoothing=1.0):
    """The likeliest label of ``words`` by a multinomial model with smoothed inverse document frequencies."""
    df = Counter(w for _, ws, *_ in train for w in set(ws))
    idf = {w: math.log((1 + len(train)) / (1 + n)) + 1 for w, n in df.items()}
    labels = sorted({row[2] for row in train})
    scores = []
    for label in labels:
        rows = [row for row in train if row[2] == label]
        mass = Counter()
        for _, ws, _, weight, _ in rows:
            for w in ws:
                mass[w] += weight * idf[w]
        total = sum(mass.values()) + smoothing * len(idf)
        prior = (sum(r[3] for r in rows) + smoothing) / (sum(r[3] for r in train) + smoothing * len(labels))
        likelihood = sum(idf[w] * math.log((mass[w] + smoothing) / total) for w in words or [] if w in idf)
        scores.append((-round(math.log(prior) + likelihood, 9), label))
    return min(scores)[1]


def test_equals_a_plain_computation_with_and_without_folds(spark):
    rng = random.Random(4)
    topics = {"pets": "dog cat collar bowl", "power": "volt cell charger bowl", "desk": "pen paper stapler"}
    rows = []
    for i in range(90):
        label = rng.choice(["pets", "pets", "power", "desk"])
        words = rng.choices(topics[label].split() + ["new", "set"], k=rng.randrange(6)) + rng.choices(["odd", "cat", "pen"], k=i % 2)
        rows.append((i, words, label, float(rng.randrange(1, 9)), i % 4))
    odd = [(90, None, "pets", 1.0, 0), (91, ["dog"], None, 1.0, 1), (92, ["unheard"], None, 1.0, 2), (93, ["dog"], "pets", None, 3)]
    table = spark.createDataFrame(rows + odd, SCHEMA)

    model = naive_bayes.fit(table, "words", "label", "weight")
    got = {r.id: r.predicted for r in naive_bayes.predict(model, table, "id", "words").collect()}
    assert got == {row[0]: plain(rows, row[1]) for row in rows + odd}

    model = naive_bayes.fit(table, "words", "label", "weight", folds=4)
    got = {r.id: r.predicted for r in naive_bayes.predict(model, table, "id", "words", folds=True).collect()}
    assert got == {row[0]: plain([r for r in rows if r[4] != row[4]], row[1]) for row in rows + odd}
