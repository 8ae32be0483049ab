"""Per-product text gathering, summary requests, extractive summaries, n-gram overlap and report tables.

Every operator here works on whole tables.  Per-product text is gathered in
two levels -- ordered partial documents per (product, id range), then the
partials in range order -- so no single task sorts all texts of a hot product.
Summaries and reports are computed for the selected products only: the
review side is cut down to their reviews by a semi-join before any per-product
text work starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import LOW_DATA_CATEGORIES, is_low_data_category, sentiment_description
from reviewlens.functions.text import HTML_TAG, WS_RUN, clean_text, collapse_ws, is_blank, tokens, unescape_entities
from reviewlens.functions.urls import best_image_url
from reviewlens.operators.ranking import descending_rank, first_n_per_key, preceding_sum, top_k_per_group

# Review ids per partial document when concatenating a product's texts.
CHUNK_IDS = 1 << 16

# Route of a summary request: texts and token budget for low-data and normal products.
LOW_DATA_TEXTS, LOW_DATA_TOKENS = 3, 200
FULL_TEXTS, FULL_TOKENS = 10, 300
MIN_REVIEWS_FOR_FULL_SUMMARY = 5

# A sentence ends at '.', '!' or '?' followed by whitespace.
SENTENCE_BREAK = r"(?<=[.!?])" + WS_RUN

NO_IMAGE = "No image available"


def usable_texts(reviews: DataFrame, key: str = "asin", text_col: str = "text") -> DataFrame:
    """Rows with a non-null key and non-null, non-blank text."""
    return reviews.filter(F.col(key).isNotNull() & F.col(text_col).isNotNull() & ~is_blank(text_col))


def concat_texts(
    reviews: DataFrame,
    key: str = "asin",
    order_col: str = "review_id",
    text_col: str = "text",
    sep: str = " ",
    chunk: int = CHUNK_IDS,
) -> DataFrame:
    """One document per key: its non-null texts joined by ``sep`` in ``order_col`` order.

    Adds ``reviews`` (texts joined) and ``total_chars`` (length of the
    document).  Texts are first joined per (key, id range of ``chunk`` ids)
    in parallel; the second level only orders and joins those partials.
    """
    rows = reviews.filter(F.col(key).isNotNull() & F.col(text_col).isNotNull())
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(text_col).alias("v"))))
    parts = rows.groupBy(key, F.floor(F.col(order_col) / chunk).alias("_chunk")).agg(
        F.array_join(F.transform(pairs, lambda x: x["v"]), sep).alias("_part"),
        F.count(F.lit(1)).alias("_n"),
    )
    ordered = F.array_sort(F.collect_list(F.struct(F.col("_chunk").alias("c"), F.col("_part").alias("p"))))
    docs = parts.groupBy(key).agg(
        F.array_join(F.transform(ordered, lambda x: x["p"]), sep).alias("document"),
        F.sum("_n").alias("reviews"),
    )
    return docs.select(key, "reviews", F.length("document").cast("long").alias("total_chars"), "document")


def text_parts(reviews: DataFrame, size: int, key: str = "asin", order_col: str = "review_id", text_col: str = "text") -> DataFrame:
    """Each key's document of :func:`concat_texts` in ordered parts of about ``size`` characters.

    A text belongs to the block of ``size`` characters in which it starts, so no text is cut
    and only a part's last text can reach beyond ``size``.  Blocks that hold texts are numbered from 1.
    """
    rows = reviews.filter(F.col(key).isNotNull() & F.col(text_col).isNotNull()).select(key, order_col, text_col)
    placed = preceding_sum(rows, key, order_col, F.length(text_col) + 1, CHUNK_IDS, "_start")
    texts = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(text_col).alias("v"))))
    parts = placed.groupBy(key, F.floor(F.col("_start") / size).alias("_block")).agg(
        F.min(order_col).alias("first_review_id"),
        F.max(order_col).alias("last_review_id"),
        F.count(F.lit(1)).alias("reviews"),
        F.array_join(F.transform(texts, lambda x: x["v"]), " ").alias("text"),
    )
    blocks = placed.select(key, F.floor(F.col("_start") / size).alias("_block")).distinct()
    numbers = preceding_sum(blocks, key, "_block", F.lit(1), CHUNK_IDS, "_before")
    return parts.join(numbers, [key, "_block"]).select(
        key, (F.col("_before") + 1).cast("int").alias("part"), "first_review_id", "last_review_id", "reviews",
        F.length("text").cast("long").alias("chars"), "text",
    )


def first_texts(reviews: DataFrame, n: int, key: str = "asin", text_col: str = "text") -> DataFrame:
    """The first ``n`` usable texts per key by review_id: ``key``, ``used`` and ``texts``."""
    firsts = first_n_per_key(usable_texts(reviews, key, text_col), key, n, value_col=text_col)
    return firsts.select(key, F.col("used").cast("int").alias("used"), "texts")


def is_low_data(category: Column | str, review_count: Column | str, min_reviews: int = MIN_REVIEWS_FOR_FULL_SUMMARY,
                low_data_categories: list[str] | None = None) -> Column:
    """Listed low-data category, or fewer than ``min_reviews`` reviews."""
    n = F.col(review_count) if isinstance(review_count, str) else review_count
    return is_low_data_category(category, low_data_categories or LOW_DATA_CATEGORIES) | F.coalesce(n < min_reviews, F.lit(False))


def summary_requests(top: DataFrame, firsts: DataFrame, min_reviews: int = MIN_REVIEWS_FOR_FULL_SUMMARY) -> DataFrame:
    """One request per selected product.

    ``top`` holds ``category``, ``asin`` and ``review_count``; ``firsts`` the
    first :data:`FULL_TEXTS` usable texts per asin (:func:`first_texts`).
    Low-data products take the first 3 texts and 200 tokens, others the
    first 10 and 300.  Products without usable text get no prompt and the
    note ``N/A``.
    """
    low = is_low_data("category", "review_count", min_reviews)
    joined = top.join(firsts.select("asin", "texts"), "asin", "left")
    texts = F.coalesce(F.when(low, F.slice("texts", 1, LOW_DATA_TEXTS)).otherwise(F.col("texts")), F.array().cast("array<string>"))
    staged = joined.select("category", "asin", "review_count", low.alias("low_data"), texts.alias("_texts"))
    used = F.size("_texts")
    return staged.select(
        "category",
        "asin",
        "low_data",
        used.cast("int").alias("texts_used"),
        F.when(F.col("low_data"), LOW_DATA_TOKENS).otherwise(FULL_TOKENS).cast("int").alias("max_tokens"),
        F.when(used > 0, F.array_join("_texts", "\n")).alias("prompt_text"),
        F.when(used > 0, F.format_string("Based on %d reviews", F.col("review_count"))).otherwise(F.lit("N/A")).alias("review_note"),
        "review_count",
    )


def split_sentences(texts: DataFrame, key: str = "asin", text_col: str = "text", order_col: str = "review_id") -> DataFrame:
    """One row per non-empty sentence: ``key``, ``order_col``, ``pos`` and ``sentence``.

    Markup is removed, common entities decoded and whitespace collapsed
    before splitting at sentence ends.
    """
    plain = collapse_ws(unescape_entities(F.regexp_replace(F.col(text_col), HTML_TAG, " ")))
    exploded = texts.select(key, order_col, F.posexplode(F.split(plain, SENTENCE_BREAK)).alias("pos", "sentence"))
    return exploded.filter(F.col("sentence") != "")


def extractive_summaries(
    texts: DataFrame,
    stop_words: DataFrame | None = None,
    key: str = "asin",
    max_sentences: int = 5,
    min_word_len: int = 3,
) -> DataFrame:
    """At most ``max_sentences`` sentences per key, chosen by the key's own term weights.

    A word's weight is its count over the key's texts divided by the highest
    count of any word there; a sentence scores the mean weight of its words.
    Sentences repeated within a key (equal up to case and spacing) compete
    once, as their first occurrence.  The best sentences (ties to the earlier
    one) are joined in text order.  ``texts`` holds ``key``, ``review_id`` and
    ``text``.
    """
    split = split_sentences(texts, key)
    first = split.groupBy(key, F.lower("sentence").alias("_norm")).agg(
        F.min_by(F.struct("review_id", "pos", "sentence"), F.struct("review_id", "pos")).alias("_s")
    )
    sentences = first.select(key, "_s.review_id", "_s.pos", "_s.sentence")
    stops = (
        stop_words.agg(F.collect_set(F.lower("word"))).scalar()
        if stop_words is not None
        else F.array().cast("array<string>")
    )
    staged = sentences.withColumn("_stops", stops)
    words = staged.select(
        key,
        "review_id",
        "pos",
        F.explode(
            F.filter(tokens(clean_text("sentence")), lambda w: (F.length(w) >= min_word_len) & ~F.array_contains(F.col("_stops"), w))
        ).alias("word"),
    )
    counts = words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("_c"))
    top_count = counts.groupBy(key).agg(F.max("_c").alias("_max"))
    weights = counts.join(top_count, key).select(key, "word", (F.col("_c") / F.col("_max")).alias("weight"))
    sentence_scores = words.join(weights, [key, "word"]).groupBy(key, "review_id", "pos").agg(F.avg("weight").alias("score"))
    scored = sentences.join(sentence_scores, [key, "review_id", "pos"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    best = top_k_per_group(
        scored, key, [F.col("score").desc(), F.col("review_id").asc(), F.col("pos").asc()], max_sentences, rank_col="_rank"
    )
    ordered = F.array_sort(F.collect_list(F.struct(F.col("review_id").alias("o"), F.col("pos").alias("p"), F.col("sentence").alias("s"))))
    return best.groupBy(key).agg(
        F.array_join(F.transform(ordered, lambda x: x["s"]), " ").alias("extract"),
        F.count(F.lit(1)).cast("int").alias("sentences"),
    )


def summary_text(extract: Column, product_name: Column, avg_rating: Column, review_count: Column) -> Column:
    """The report summary: the extract, or the product's rating if it has no review text."""
    rating = F.format_string("%.1f", F.coalesce(avg_rating, F.lit(0.0)))
    name = F.coalesce(product_name, F.lit("This product"))
    rated = F.concat(name, F.lit(" has no review text to summarise; rated "), rating, F.lit(" from "), review_count, F.lit(" reviews."))
    return F.coalesce(extract, rated)


def first_image_lists(reviews: DataFrame, key: str = "asin") -> DataFrame:
    """The image list of each key's first review (lowest review_id), null included."""
    return reviews.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min_by("image_urls", "review_id").alias("image_urls"))


REPORT_COLUMNS = [
    "category",
    "rank",
    "asin",
    "product_name",
    "image_url",
    "avg_rating",
    "review_count",
    "avg_sentiment",
    "sentiment_description",
    "recommend_ratio",
    "helpfulness",
    "composite_score",
    "scoring_method",
    "reviews_used_for_summary",
    "summary",
    "review_note",
    "is_low_data_category",
    "rating_rank",
    "composite_rank",
    "review_count_rank",
]


def product_report(top: DataFrame, requests: DataFrame, summaries: DataFrame, images: DataFrame) -> DataFrame:
    """The per-category report of the selected products with three ranks.

    ``top`` comes from the top-k selection of product scores, ``requests``
    from :func:`summary_requests`, ``summaries`` from
    :func:`extractive_summaries` and ``images`` from :func:`first_image_lists`.
    Null metrics show as 0; products without text get ``N/A`` as sentiment
    description.
    """
    req = requests.select("asin", "low_data", F.col("texts_used").alias("reviews_used_for_summary"), "review_note")
    joined = top.join(req, "asin", "left").join(summaries.select("asin", "extract"), "asin", "left").join(images, "asin", "left")
    zero = F.lit(0.0)
    used = F.coalesce(F.col("reviews_used_for_summary"), F.lit(0))
    low = F.coalesce(F.col("low_data"), F.lit(False))
    report = joined.select(
        "category",
        F.col("rank").cast("int").alias("rank"),
        "asin",
        "product_name",
        F.coalesce(F.col("image_urls"), F.lit(NO_IMAGE)).alias("image_url"),
        F.coalesce(F.col("avg_rating"), zero).alias("avg_rating"),
        F.col("review_count").cast("long").alias("review_count"),
        F.coalesce(F.col("avg_sentiment"), zero).alias("avg_sentiment"),
        F.when(used == 0, F.lit("N/A")).otherwise(sentiment_description(F.coalesce(F.col("avg_sentiment"), zero))).alias(
            "sentiment_description"
        ),
        F.coalesce(F.col("recommend_ratio"), zero).alias("recommend_ratio"),
        F.coalesce(F.col("helpfulness"), zero).alias("helpfulness"),
        F.coalesce(F.col("composite_score"), zero).alias("composite_score"),
        "scoring_method",
        used.cast("int").alias("reviews_used_for_summary"),
        summary_text(F.col("extract"), F.col("product_name"), F.col("avg_rating"), F.col("review_count")).alias("summary"),
        F.coalesce(F.col("review_note"), F.lit("N/A")).alias("review_note"),
        low.alias("is_low_data_category"),
    )
    report = descending_rank(report, "category", "avg_rating", "rating_rank")
    report = descending_rank(report, "category", "composite_score", "composite_rank")
    report = descending_rank(report, "category", "review_count", "review_count_rank")
    return report.select(*[F.col(c).cast("int").alias(c) if c.endswith("_rank") else F.col(c) for c in REPORT_COLUMNS])


def product_cards(report: DataFrame) -> DataFrame:
    """What a page shows of each reported product, one column per fact.

    ``image`` is the first trusted, decoded image URL of the product's image
    list, or the placeholder; ``title`` is the name, or the code without one.
    """
    listed = F.when(F.col("image_url") != NO_IMAGE, F.col("image_url"))
    facts = ["avg_rating", "review_count", "sentiment_description", "summary", "is_low_data_category"]
    title = F.coalesce("product_name", "asin").alias("title")
    return report.select("category", "rank", "asin", title, best_image_url(listed).alias("image"), *facts)


def ngrams(words: Column, n: int) -> Column:
    """The ``n``-grams of a word array, each joined by one space (empty when too short)."""
    if n == 1:
        return words
    idx = F.sequence(F.lit(0), F.size(words) - n)
    grams = F.transform(idx, lambda i: F.array_join(F.slice(words, i + 1, n), " "))
    return F.when(F.size(words) >= n, grams).otherwise(F.array().cast("array<string>"))


def ngram_overlap(
    summary: DataFrame,
    reference: DataFrame,
    keys: DataFrame | None = None,
    key: str = "asin",
    text_col: str = "text",
    n: int = 1,
) -> DataFrame:
    """ROUGE-n style precision, recall and F1 of each key's summary texts against its reference texts.

    Texts are cleaned like review text and split on spaces.  Counts are
    multisets: the overlap sums ``min(summary count, reference count)`` over
    n-grams.  Each ratio is 0 when its denominator is 0.  Every key of
    ``keys`` (default: the keys of ``reference``) gets a row.
    """
    def grams(df: DataFrame, side: str) -> DataFrame:
        return df.select(key, F.explode(ngrams(tokens(clean_text(text_col)), n)).alias("gram"), F.lit(side).alias("side"))

    both = grams(summary, "s").unionByName(grams(reference, "r"))
    per_gram = both.groupBy(key, "gram").agg(
        F.count_if(F.col("side") == "s").alias("sc"), F.count_if(F.col("side") == "r").alias("rc")
    )
    per_key = per_gram.groupBy(key).agg(
        F.sum(F.least("sc", "rc")).alias("overlap"), F.sum("sc").alias("sn"), F.sum("rc").alias("rn")
    )
    keys = (keys if keys is not None else reference).select(key).distinct()
    totals = keys.join(per_key, key, "left").na.fill(0, ["overlap", "sn", "rn"])
    p = F.coalesce(F.try_divide(F.col("overlap").cast("double"), F.col("sn")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("overlap").cast("double"), F.col("rn")), F.lit(0.0))
    staged = totals.select(key, p.alias("precision"), r.alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    return staged.withColumn("f1", f1)
