"""Every text is cut as slicing it in Python cuts it, and comes back whole."""

import hashlib
import re

from pyspark.sql import functions as F

from reviewlens.llm import fill_in_middle as fim

SCHEMA = "doc_id long, text string, form string"


def sliced(doc_id, text, seed=1, plain=10, spm=20):
    """Form, cuts and output by plain slicing."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 100 - plain:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    first, middle, last = text[:a], text[a:b], text[b:]
    if h[3] % 100 < spm:
        return n, "spm", a, b - a, f"<S>{last}<P>{first}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{first}<S>{last}<M>{middle}"


def test_cuts_and_restores_every_text(spark):
    texts = [
        None, "", " ", "a", "\n", "\r\n x", "plain words here", "price $1 \\2 {3}+ (x", "x<P>y", "<S>", "a <M", "<", "<P<S", "S><M<",
        "naïve café \U0001f600\U0001f680 é end", "\U0001f600" * 3000, "tab\tand\x00nul", "ab" * 512, "ab" * 1024, "line\n" * 40_000,
    ]
    rows = [(i, t, "own column") for i, t in enumerate(texts * 9)] + [(3, "a", "x")] * 2 + [(None, "no id at all", None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = fim.rearrange(table).withColumn("restored", fim.restore(F.col("output"), F.col("form")))
    got = sorted((tuple(r) for r in found.collect()), key=repr)
    assert got == sorted(((i, *sliced(i, t), t or "") for i, t, _ in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_cuts_between_words_and_lines(spark):
    text = "one  two three\nfour five \n" * 300 + "last line "
    table = spark.createDataFrame([(i, text, None) for i in range(20)], SCHEMA)
    for unit, step in ((fim.WORD, r"\s*\S+"), (fim.LINE, r"[^\n]*\n")):
        units = re.findall(step, text)
        for row in fim.rearrange(table, plain=0, spm=0, unit=unit).collect():
            first, last, middle = re.fullmatch(r"(?s)<P>(.*)<S>(.*)<M>(.*)", row.output).groups()
            assert row.n == len(units) and first + middle + last == text
            assert first == "".join(units[: row.prefix_units])
            assert middle == "".join(units[row.prefix_units :][: row.middle_units])


def test_empty_table(spark):
    assert fim.rearrange(spark.createDataFrame([], SCHEMA)).count() == 0
