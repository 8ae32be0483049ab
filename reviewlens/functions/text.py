"""Text normalisation as native Column expressions.

Python-style ``\\w`` and ``\\s`` are Unicode aware, Java's are ASCII only, so
the character classes are spelled out: letters ``\\p{L}``, numbers ``\\p{N}``
and whitespace ``WS`` (ASCII whitespace, Unicode separators such as the
non-breaking space, the information separators and NEL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: ASCII whitespace, every separator (\p{Z}: spaces, line
# and paragraph separators), the information separators 0x1C-0x1F and NEL.
WS = r"[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]"
WS_RUN = WS + "+"
_EDGE_WS = r"^" + WS_RUN + r"|" + WS_RUN + r"$"
HTML_TAG = r"<[^>]*>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c: Column | str) -> Column:
    """Every whitespace run becomes one space; edges are trimmed.

    After the runs are replaced, an edge holds at most one plain space, which
    ``trim`` removes: one regular-expression pass instead of two.
    """
    return F.trim(F.regexp_replace(_col(c), WS_RUN, " "))


def light_clean(c: Column | str) -> Column:
    """Collapse whitespace runs to one space and trim; null stays null."""
    return collapse_ws(c)


def clean_text(c: Column | str) -> Column:
    """Sentiment-feature cleaning.

    Lower-case, HTML tags to a space, everything but letters, numbers,
    underscore and whitespace to a space, whitespace collapsed and trimmed.
    """
    # Tags and single non-word characters in one pass: at each position the tag
    # alternative is tried first, as when tags are removed before the rest.
    c = F.lower(_col(c))
    c = F.regexp_replace(c, HTML_TAG + r"|[^\p{L}\p{N}_" + WS[1:-1] + r"]", " ")
    return collapse_ws(c)


def clean_clustering_text(c: Column | str) -> Column:
    """As :func:`clean_text`, and number runs also become a space; never null."""
    # Number runs are covered by the non-letter class; once whitespace is
    # collapsed the result equals replacing each run by a single space.
    c = F.lower(F.coalesce(_col(c), F.lit("")))
    c = F.regexp_replace(c, HTML_TAG + r"|[^\p{L}_" + WS[1:-1] + r"]", " ")
    return collapse_ws(c)


def clean_alpha(c: Column | str) -> Column:
    """Delete all but letters and whitespace, lower-case, collapse and trim.

    ``'Tablets,Kids Tablets'`` becomes ``'tabletskids tablets'``.
    """
    c = F.regexp_replace(_col(c), r"[^\p{L}" + WS[1:-1] + r"]", "")
    return collapse_ws(F.lower(c))


def combine_text(name: Column | str, categories: Column | str, text: Column | str, commas_to_spaces: bool = True) -> Column:
    """Name, category string and text joined by single spaces, null parts as ''."""
    cats = F.coalesce(_col(categories), F.lit(""))
    if commas_to_spaces:
        cats = F.translate(cats, ",", " ")
    return F.concat_ws(" ", F.coalesce(_col(name), F.lit("")), cats, F.coalesce(_col(text), F.lit("")))


# The named HTML entities review pages use most, with the character each stands for.
HTML_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&apos;": "'", "&nbsp;": " "}


def unescape_entities(c: Column | str) -> Column:
    """Replace the common named HTML entities by their characters (``&amp;`` last, so it is not decoded twice)."""
    c = _col(c)
    for entity, char in HTML_ENTITIES.items():
        if entity != "&amp;":
            c = F.replace(c, F.lit(entity), F.lit(char))
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


def is_blank(c: Column | str) -> Column:
    """True for strings that are empty or whitespace only (null stays null)."""
    return F.regexp_replace(_col(c), WS_RUN, "") == F.lit("")


def tokens(cleaned: Column | str) -> Column:
    """Split cleaned text on spaces; empty text gives an empty array."""
    c = _col(cleaned)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def ascii_letter_tokens(c: Column | str) -> Column:
    """Maximal runs of ASCII letters, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(r"([A-Za-z]+)"), 1), F.lower)


def _sql_regex(pattern: str) -> str:
    return "r'" + pattern + "'"


def clean_text_sql(column: str) -> str:
    """:func:`clean_text` as a Spark SQL expression over ``column`` (for SQL pipeline stages)."""
    keep = r"[^\p{L}\p{N}_" + WS[1:-1] + r"]"
    x = f"regexp_replace(lower({column}), {_sql_regex(HTML_TAG)}, ' ')"
    x = f"regexp_replace({x}, {_sql_regex(keep)}, ' ')"
    x = f"regexp_replace({x}, {_sql_regex(_EDGE_WS)}, '')"
    return f"regexp_replace({x}, {_sql_regex(WS_RUN)}, ' ')"
