"""Rearrange texts so that a model learns to fill in their middle.

A text is a row of units, code points by default.  Counting the unit's pattern gives their
number, the row's id gives two places to cut, and a pattern built for the row, with the
counts as possessive quantifiers, captures prefix, middle and suffix in one match.
Possessive quantifiers never step back, so long texts need neither time nor stack for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns of a unit.  Units must follow each other without gaps from the start of the text;
#: what is left after the last one belongs to the suffix.
CODE_POINT = r"(?s:.)"
WORD = r"(?:\s*+\S++)"
LINE = r"(?:[^\n]*+\n)"

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: How each form writes the captured parts, and the pattern and replacement that undo it.
WRITTEN = {
    "psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2",
    "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2",
}
UNDONE = {
    "psm": (rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)", "$1$3$2"),
    "spm": (rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)", "$2$3$1"),
}
#: Units that are counted as one match, so that a long text isn't split into single ones.
COUNTED = 1024


def count_units(text: Column, unit: str = CODE_POINT) -> Column:
    """Number of units from the start of ``text`` on."""
    many = rf"{unit}{{{COUNTED}}}+"
    rest = F.regexp_replace(text, rf"\A(?:{many})++", "")
    return (F.regexp_count(text, F.lit(rf"\G{many}")) * COUNTED + F.regexp_count(rest, F.lit(rf"\G{unit}"))).cast("long")


def restore(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` wrote as ``output`` in the given ``form``."""
    undo = lambda name: F.regexp_replace(output, *UNDONE[name])
    return F.when(form == "psm", undo("psm")).when(form == "spm", undo("spm")).otherwise(output)


def rearrange(
    docs: DataFrame, seed: int = 1, plain: int = 10, spm: int = 20, unit: str = CODE_POINT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut each text into prefix, middle and suffix and write the middle last.

    Returns, one row per input row, ``id``, the number ``n`` of units, the ``form``,
    ``prefix_units`` and ``middle_units``, and the ``output``.  The form is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix first; ``spm`` percent of the rest) or ``plain`` (the text
    as it is; ``plain`` percent, and without cuts).  Empty texts, null ones, which count as
    empty, and texts that contain a marker stay plain, so ``restore`` always gives the text back.

    Cuts and form depend on ``seed``, the id and the text alone: repeated rows give equal
    results.  A null id counts as an empty one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | marked | (draws[2] % 100 >= 100 - plain), "plain")
        .when(draws[3] % 100 < spm, "spm")
        .otherwise("psm")
    )
    cut = lambda pick: pick(draws[0] % (F.col("n") + 1), draws[1] % (F.col("n") + 1))
    held = lambda count: F.concat(F.lit(f"({unit}{{"), count.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), held(F.col("prefix_units")), held(F.col("middle_units")), F.lit("(.*+)"))
    written = F.when(F.col("form") == "psm", WRITTEN["psm"]).otherwise(WRITTEN["spm"])
    return (
        docs.select(F.col(id_col).alias("id"), text.alias("text"), digest.alias("digest"))
        .select("id", "text", "digest", count_units(F.col("text"), unit).alias("n"), form.alias("form"))
        .withColumn("prefix_units", F.when(F.col("form") != "plain", cut(F.least)))
        .withColumn("middle_units", cut(F.greatest) - F.col("prefix_units"))
        .withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, written)))
        .select("id", "n", "form", "prefix_units", "middle_units", "output")
    )
