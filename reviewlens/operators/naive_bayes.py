"""Multinomial naive Bayes on TF-IDF term counts, with the model held in tables.

Counts per class and term are one aggregate, and prediction joins texts with them on their
terms, so neither the vocabulary nor the model has to fit on the driver or in one task.
Models that leave out one fold each are sums of the same counts over the other folds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.util import materialize

NO_FOLD = -1


@dataclass
class NaiveBayes:
    """Models by the fold that they leave out (``held``).

    ``terms`` has each term's ``idf``, ``masses`` its weighted count per label, and ``classes``
    each label's log ``prior`` and log ``total``, its smoothed sum over all terms.
    """

    terms: DataFrame
    masses: DataFrame
    classes: DataFrame
    smoothing: float


def fit(docs: DataFrame, terms_col: str, label_col: str, weight_col: str, folds: int = 0, smoothing: float = 1.0) -> NaiveBayes:
    """Fit on rows with an array of terms, a label and a weight; rows lacking one are left out.

    With ``folds``, column ``fold`` numbers the rows' folds from 0, and one model is fitted for
    each from the rows of the others.  Without, the one model has ``held`` = ``NO_FOLD``.
    """
    models = F.array([F.lit(f) for f in range(folds)] or F.lit(NO_FOLD))
    fold = F.col("fold") if folds else F.lit(None).cast("int")
    held = F.explode(F.filter(models, lambda m: ~m.eqNullSafe(F.col("_fold")))).alias("held")
    rows = docs.filter(F.col(label_col).isNotNull() & F.col(terms_col).isNotNull() & F.col(weight_col).isNotNull())
    rows = rows.select(fold.alias("_fold"), F.col(label_col).alias("label"), F.col(weight_col).alias("_w"), F.col(terms_col).alias("_terms"))

    sizes = rows.groupBy("_fold", "label").agg(F.sum("_w").alias("weight"), F.count(F.lit(1)).alias("docs"))
    sizes = materialize(sizes.select(held, "label", "weight", "docs").groupBy("held", "label").agg(F.sum("weight").alias("weight"), F.sum("docs").alias("docs")))
    whole = sizes.groupBy("held").agg(F.sum("weight").alias("_all"), F.sum("docs").alias("_docs"), F.count(F.lit(1)).alias("_labels"))

    # Sorted, equal terms stand together; the first of them counts for the document frequency.
    before = lambda i: F.get("_terms", i - 1)
    marked = F.transform("_terms", lambda t, i: F.struct(t.alias("term"), (~t.eqNullSafe(before(i))).alias("new")))
    each = rows.withColumn("_terms", F.array_sort("_terms")).select("_fold", "label", "_w", F.explode(marked).alias("_t"))
    counted = each.groupBy("_fold", "label", "_t.term").agg(F.sum("_w").alias("count"), F.count_if("_t.new").alias("df"))
    counts = materialize(
        counted.select(held, "label", "term", "count", "df").groupBy("held", "label", "term").agg(F.sum("count").alias("count"), F.sum("df").alias("df"))
    )
    idf = F.log((1 + F.first("_docs")) / (1 + F.sum("df"))) + 1
    terms = materialize(counts.join(F.broadcast(whole), "held").groupBy("held", "term").agg(idf.alias("idf")))
    masses = materialize(counts.join(terms, ["held", "term"]).select("held", "label", "term", (F.col("count") * F.col("idf")).alias("mass")))
    vocabulary = terms.groupBy("held").agg(F.count(F.lit(1)).alias("_terms"))
    totals = masses.groupBy("held", "label").agg(F.sum("mass").alias("_mass"))
    classes = sizes.join(whole, "held").join(vocabulary, "held", "left").join(totals, ["held", "label"], "left").select(
        "held",
        "label",
        F.log((F.col("weight") + smoothing) / (F.col("_all") + smoothing * F.col("_labels"))).alias("prior"),
        F.log(F.coalesce("_mass", F.lit(0.0)) + smoothing * F.coalesce("_terms", F.lit(1))).alias("total"),
    )
    return NaiveBayes(terms, masses, materialize(classes), smoothing)


def predict(model: NaiveBayes, docs: DataFrame, id_col: str, terms_col: str, folds: bool = False) -> DataFrame:
    """``id_col`` and ``predicted``, the likeliest label of each text; ties go to the first label.

    With ``folds``, each row is judged by the model that left out its ``fold``.  Terms that a
    model doesn't know say nothing; texts without known terms get the most frequent label.
    """
    rows = docs.select(id_col, (F.col("fold") if folds else F.lit(NO_FOLD)).alias("held"), F.col(terms_col).alias("_terms"))
    counted = rows.select(id_col, "held", F.explode("_terms").alias("term")).groupBy(id_col, "held", "term").agg(F.count(F.lit(1)).alias("tf"))
    weighed = counted.join(model.terms, ["held", "term"]).select(id_col, "held", "term", (F.col("tf") * F.col("idf")).alias("x"))
    # A term that a label lacks has the smoothed count alone, so only terms that it has are joined.
    smallest = F.log(F.lit(model.smoothing))
    known = weighed.join(model.masses, ["held", "term"]).groupBy(id_col, "label").agg(
        F.sum(F.col("x") * (F.log(F.col("mass") + model.smoothing) - smallest)).alias("_known")
    )
    sizes = weighed.groupBy(id_col).agg(F.sum("x").alias("_size"))
    every = rows.select(id_col, "held").join(F.broadcast(model.classes), "held").join(sizes, id_col, "left").join(known, [id_col, "label"], "left")
    zero = lambda name: F.coalesce(name, F.lit(0.0))
    score = F.col("prior") + zero("_known") + zero("_size") * (smallest - F.col("total"))
    best = every.groupBy(id_col).agg(F.min(F.struct((-F.round(score, 9)).alias("less"), "label"))["label"].alias("predicted"))
    return best
