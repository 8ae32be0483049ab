"""Count tokens of whole documents and attribute them to fields and sections.

A document's fields are joined and encoded once, as a model would see them.  Token spans are
then matched with the spans of fields and of the sections in them.  A token that crosses a
boundary counts for one section only: the one that holds its first byte, or its last.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How text is split before byte-pair merges: contractions, words, numbers, marks and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Sections end after line breaks.
SECTION = r"\n+"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of one base64 token and rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def attribute(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens cross the end of one; ``bounds`` are the sections' ends."""
    first = np.searchsorted(bounds, starts, side="right")
    last = np.searchsorted(bounds, ends - 1, side="right")
    return np.bincount(first if rule == "first" else last, minlength=len(bounds)), int((first != last).sum())


def count_tokens(docs: DataFrame, ranks_path: str, fields: tuple[str, ...] = ("text",), id_col: str = "doc_id", section: str = SECTION, rule: str = "first") -> DataFrame:
    """Tokens of each document: ``id``, ``n_tokens``, ``n_crossing`` and ``sections``.

    ``sections`` has one entry (field, tokens) per section, in order; they add up to
    ``n_tokens``.  Fields are joined by a line break, which belongs to the field before it.
    Null and empty fields have no sections.  ``rule`` is ``first`` or ``last``: which byte of
    a crossing token decides.  ``ranks_path`` is read once, here, and sent along.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"rule must be first or last, not {rule}")
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kind = pa.list_(pa.struct([("field", pa.string()), ("tokens", pa.int64())]))
    breaks = re.compile(section.encode())

    def read(batches):
        import tiktoken

        ranks = shared.value
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        sizes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        for batch in batches:
            totals, crossing, sections = [], [], []
            for values in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True):
                held = [(name, value) for name, value in zip(fields, values, strict=True) if value]
                whole = "\n".join(value for _, value in held)
                ends, names, at = [], [], 0
                for k, (name, value) in enumerate(held):
                    raw = value.encode() + (b"\n" if k + 1 < len(held) else b"")
                    own = sorted({m.end() for m in breaks.finditer(raw) if m.end()} | {len(raw)})
                    ends += [at + end for end in own]
                    names += [name] * len(own)
                    at += len(raw)
                stops = np.cumsum(sizes[encoding.encode_to_numpy(whole, disallowed_special=())])
                counts, over = attribute(np.concatenate([[0], stops[:-1]]) if len(stops) else stops, stops, np.array(ends, np.int64), rule)
                totals.append(len(stops))
                crossing.append(over)
                sections.append([{"field": n, "tokens": int(c)} for n, c in zip(names, counts, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(crossing, pa.int64()), pa.array(sections, kind)],
                ["id", "n_tokens", "n_crossing", "sections"],
            )

    return docs.select(F.col(id_col).cast("long"), *[F.col(f).cast("string") for f in fields]).mapInArrow(
        read, "id long, n_tokens long, n_crossing long, sections array<struct<field string, tokens long>>"
    )


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
