"""Find secrets in texts: regular-expression rules behind a trigram index.

Every block of texts gets an inverted index from trigrams to the texts that hold them.  A
rule's pattern yields a Boolean query of trigrams that each match must contain; only texts
that satisfy it are searched with the pattern itself.  A rule without such trigrams is run
on all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text_arrays import pieces, text_bytes


@dataclass(frozen=True)
class Rule:
    """What a secret looks like; ``group`` must have ``least`` characters for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: Assigned passwords and tokens, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats with fixed marks of their own.
MARKED_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MARKED_RULES

#: A query of more alternatives than this is cut short; it then asks for fewer trigrams.
ALTERNATIVES = 64


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams of which each match holds at least one set; None if there is no such rule."""
    def runs(parsed, before: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        """Extend each alternative, a tuple of literal runs whose last one is still growing."""
        for kind, value in parsed:
            name = str(kind)
            if name == "LITERAL":
                options = [[(kind, value)]]
                before = [(*x[:-1], x[-1] + chr(value)) for x in before]
                continue
            if name == "SUBPATTERN":
                options = [value[-1]]
            elif name == "BRANCH":
                options = value[1]
            elif name == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
                options = [[item] for item in value]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                options = [[], value[2]]
            elif name == "MAX_REPEAT" and value[0] > 0:
                before = [(*x, "") for x in runs(value[2], before)]
                continue
            else:
                options = None
            if options is None or len(options) * len(before) > ALTERNATIVES:
                before = [(*x, "") for x in before]
            else:
                before = [x for option in options for x in runs(option, before)]
        return before

    found = [
        frozenset(run[i : i + 3].lower() for run in option for i in range(len(run) - 2) if run.isascii())
        for option in runs(_parser.parse(pattern), [("",)])
    ]
    return found if all(found) else None


def _code(trigram: str) -> int:
    a, b, c = trigram.encode()
    return a | b << 8 | c << 16


class TrigramIndex:
    """Which texts of a block hold which of the wanted trigrams, upper and lower case alike."""

    def __init__(self, wanted: list[str]):
        self.numbers = {t: i for i, t in enumerate(wanted, 1)}
        self.table = np.zeros(1 << 24, np.uint16)
        for t, i in self.numbers.items():
            self.table[_code(t)] = i
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[ord("A") : ord("Z") + 1] += 32

    def read(self, column: pa.Array) -> None:
        data, bounds = text_bytes(column)
        low = self.lower[data]
        found = self.table[low[:-2] | low[1:-1] << 8 | low[2:] << 16] if len(low) > 2 else self.table[:0]
        at = np.flatnonzero(found)
        self.texts = np.searchsorted(bounds, at, side="right") - 1
        self.found = found[at]
        self.postings = {}

    def holding(self, trigram: str) -> np.ndarray:
        number = self.numbers[trigram]
        if number not in self.postings:
            self.postings[number] = np.unique(self.texts[self.found == number])
        return self.postings[number]

    def candidates(self, query: list[frozenset[str]]) -> np.ndarray:
        options = [reduce(np.intersect1d, (self.holding(t) for t in sorted(option))) for option in query]
        return np.unique(np.concatenate(options))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of each text: ``id`` and ``spans``, an array of (kind, start, end).

    One row per input row, in which null counts as an empty text.  Positions count
    characters, the end is exclusive.  Matches of one rule don't overlap; those of different
    rules may.  Spans are ordered by start, then by the rule's place in ``rules``.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]

    def read(batches):
        index = TrigramIndex(sorted({t for query in queries if query for option in query for t in option}))
        patterns = [rule.compiled() for rule in rules]
        for batch in batches:
            for part in pieces(batch, 1):
                texts = part.column(1).to_pylist()
                index.read(part.column(1))
                spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for k, (rule, query) in enumerate(zip(rules, queries, strict=True)):
                    for i in range(len(texts)) if query is None else index.candidates(query):
                        for m in patterns[k].finditer(texts[i] or ""):
                            if len(m[rule.group]) >= rule.least:
                                spans[i].append((m.start(), k, m.end()))
                rows = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in spans]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, kind)], ["id", "spans"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        read, "id long, spans array<struct<kind string, start long, end long>>"
    )
