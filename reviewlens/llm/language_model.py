"""Score texts with a probabilistic suffix tree and, for comparison, single-word counts.

The tree's symbols are words and the end of a text; a context is the run of words before one,
the start of the text included, as long as the texts support.  It is kept if it occurs often
enough and its next-word distribution diverges from that of the context one word shorter.  The
tree is a table that grows with the training texts; texts are scored by one block of it at a time.

The empty context's distribution mixes a word's own frequency with the probability of its
spelling, by the share of tokens that were new words in training.  Spellings have a small
suffix tree of their own, over the bytes of lower-cased words with a space before and after
each.  All counts come from all training texts, by shuffled aggregation.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import stored
from reviewlens.llm.text_arrays import BASE, mixed, pieces, text_bytes, words_of

DEPTH = 6
#: Least number of times that a context of words occurs in training, and its least gain in nats over them.
LEAST = 4
WORTH = 3.0
#: Hashes that stand for the start and the end of a text.
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Spelling contexts below this share of all symbols are not considered; so there are at most DEPTH / SHARE.
SHARE = 2e-5
#: Least gain of a spelling context, in nats per symbol of the whole corpus.
GAIN = 1e-6
#: Weight of the shorter context's distribution, in counts.
PRIOR = 4.0
#: What a next word's count after a context of words loses to words not seen there.
DISCOUNT = 0.75
#: Runs that may be part of a longer one are marked in a bitmap of 2 ** BITS bits, 16 MB.
BITS = 27
#: Words above this share of all tokens are counted in memory while scoring; so there are at most 1 / COMMON.
COMMON = 5e-7
BLOCK_BYTES = 4 << 20
#: Runs of the tree that a task holds at a time, of 12 bytes each.
BLOCK_RUNS = 4_000_000
#: Runs that are added up at a time, of 20 bytes each.
BUCKET_RUNS = 1_000_000
BREAK = b" \t\n\v\f\r"
SPACE = 0x20


def _words_at(data: np.ndarray, starts: np.ndarray, which: np.ndarray) -> list[bytes]:
    """The lower-cased bytes of the words numbered ``which``."""
    raw, ends = data.tobytes(), np.append(starts[1:], len(data))
    return [raw[a:b].rstrip(BREAK).lower() for a, b in zip(starts[which].tolist(), ends[which].tolist(), strict=True)]


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``hash``, ``word`` and how many ``times`` each word occurs in all texts."""
    def read(batches):
        for batch in batches:
            for part in pieces(batch, 0, BLOCK_BYTES):
                data, bounds = text_bytes(part.column(0))
                words = words_of(data, bounds)
                hashes, which, times = np.unique(words.hashes, return_index=True, return_counts=True)
                found = pa.array(_words_at(data, words.starts, which), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), found, pa.array(times)], ["hash", "word", "times"])

    each = docs.select(F.col(text_col).cast("string")).mapInArrow(read, "hash long, word binary, times long")
    return each.groupBy("hash", "word").agg(F.sum("times").alias("times"))


def count_contexts(counts: DataFrame) -> DataFrame:
    """``context`` (its bytes as one number), ``symbol`` that follows, and ``times``, for frequent contexts."""
    def read(batches):
        for batch in batches:
            words = batch.column(0).to_pylist()
            times = batch.column(1).to_numpy()
            data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
            data[data == 0] = 1
            lengths = np.array([len(w) + 1 for w in words])
            weight = np.repeat(times, lengths)
            place = np.arange(len(weight)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            context = np.zeros(len(weight), np.int64)
            keys, weights = [], []
            for depth in range(DEPTH + 1):
                if depth:
                    before = data[np.maximum(np.arange(1, len(data)) - depth, 0)]
                    context = context | before << (8 * (depth - 1))
                known = place + 1 >= depth
                keys.append((context << 8 | data[1:])[known])
                weights.append(weight[known])
            keys, weights = np.concatenate(keys), np.concatenate(weights)
            order = np.argsort(keys)
            keys = keys[order]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(np.add.reduceat(weights[order], first))], ["key", "times"])

    grams = (
        counts.select("word", "times")
        .mapInArrow(read, "key long, times long")
        .groupBy("key")
        .agg(F.sum("times").alias("times"))
        .select(F.shiftright("key", 8).alias("context"), F.col("key").bitwiseAND(255).cast("int").alias("symbol"), "times")
    )
    grams = stored(grams, "contexts")
    totals = grams.groupBy("context").agg(F.sum("times").alias("total"))
    whole = totals.where("context = 0").select(F.col("total").alias("whole"))
    frequent = totals.join(whole, F.col("total") >= F.col("whole") * SHARE).select("context")
    return grams.join(frequent, "context")


@dataclass
class SuffixTree:
    """Kept contexts as states: log10 probability of each symbol, and the state that follows it."""

    column: np.ndarray
    scores: np.ndarray
    follows: np.ndarray
    start: int

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word and the space after it."""
        total = np.zeros(len(words))
        lengths = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        symbols = self.column[np.frombuffer(b" ".join(words) + b" ", np.uint8)]
        alive = np.argsort(-lengths, kind="stable")
        states = np.full(len(words), self.start, np.int32)
        for step in range(int(lengths.max(initial=-1)) + 1):
            alive = alive[: np.searchsorted(-lengths[alive], -step, side="right")]
            states = states[: len(alive)]
            now = symbols[starts[alive] + step]
            total[alive] += self.scores[states, now]
            states = self.follows[states, now]
        return total


def grow(contexts: np.ndarray, symbols: np.ndarray, times: np.ndarray) -> SuffixTree:
    """Choose the contexts to keep, from counts of symbols after each context, and link them."""
    used = np.unique(symbols)
    column = np.full(256, len(used), np.int64)
    column[used] = np.arange(len(used))
    rare = 256 - len(used)
    names, row = np.unique(contexts, return_inverse=True)
    table = np.zeros((len(names), len(used) + 1))
    table[row, column[symbols]] = times
    place = {int(name): i for i, name in enumerate(names)}
    size = lambda name: (int(name).bit_length() + 7) // 8
    suffix = lambda name: int(name) & ((1 << 8 * (size(name) - 1)) - 1)
    whole = max(1.0, table[place[0]].sum()) if place else 1.0

    flat = np.full(len(used) + 1, 1 / 256)
    flat[-1] = max(rare, 1) / 256
    kept = {0: (table[place[0]] + PRIOR * flat) / (whole + PRIOR) if place else flat}
    nearest = {}
    for name in sorted(map(int, names), key=size):
        if not name:
            continue
        shorter = suffix(name)
        while shorter not in kept:
            shorter = suffix(shorter)
        counts = table[place[name]]
        chances = (counts + PRIOR * kept[shorter]) / (counts.sum() + PRIOR)
        nearest[name] = chances
        if name == SPACE or counts @ np.log(chances / kept[shorter]) >= GAIN * whole:
            kept[name] = chances
    kept.setdefault(SPACE, kept[0])
    for name in sorted(kept, key=size, reverse=True):  # a state must be reachable from those of its first symbols
        while name := name >> 8:
            kept.setdefault(name, nearest.get(name, kept[0]))

    states = {name: i for i, name in enumerate(sorted(kept, key=size))}
    scores = np.log10(np.array([kept[name] for name in states]))
    scores[:, -1] -= np.log10(max(rare, 1))
    follows = np.zeros((len(states), len(used) + 1), np.int32)
    children: dict[int, list[int]] = {}
    for name in states:
        if name:
            children.setdefault(name >> 8, []).append(name)
    for name, i in states.items():
        if name:
            shorter = suffix(name)
            while shorter not in states:
                shorter = suffix(shorter)
            follows[i] = follows[states[shorter]]
        for child in children.get(name, []):
            follows[i, column[child & 255]] = states[child]
    return SuffixTree(column, scores.astype(np.float32), follows, states[SPACE])


def _runs(column: pa.Array, longest: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the runs of 1, 2, ... ``longest`` tokens from each token on, its text, and the tokens left in that."""
    words = words_of(*text_bytes(column))
    sizes = np.diff(words.bounds) + 2
    ends = np.cumsum(sizes)
    tokens = np.zeros(int(sizes.sum()), np.uint64)
    tokens[ends - sizes], tokens[ends - 1] = START, END
    tokens[np.arange(len(words.hashes)) + 2 * np.repeat(np.arange(len(sizes)), sizes - 2) + 1] = words.hashes
    left = np.repeat(ends, sizes) - np.arange(len(tokens))
    runs = [tokens]
    while len(runs) < longest:
        runs.append(_joined(runs[-1][:-1], runs[-1][1:]))
    return runs, np.repeat(np.arange(len(sizes)), sizes), left


def _joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash of the run that is ``context`` without its last token and ``suffix`` without its first."""
    return mixed(context * BASE + suffix)


def _added_up(context: np.ndarray, suffix: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct run with its context, its suffix and the sum of its ``times``."""
    runs = _joined(context, suffix)
    order = np.argsort(runs)
    first = np.flatnonzero(np.concatenate([[True], np.diff(runs[order]) != 0])) if len(runs) else order
    at = order[first]
    return runs[at], context[at], suffix[at], np.add.reduceat(times[order], first) if len(runs) else times


def count_runs(docs: DataFrame, text_col: str, length: int, buckets: int, contexts: np.ndarray, suffixes: np.ndarray) -> DataFrame:
    """Runs of ``length`` tokens that occur more than once.

    Returns ``run``, its ``context`` (all but the last token), its ``suffix`` (all but the
    first) and ``times``.  Most runs of a large corpus occur once.  They are told apart after
    the shuffle, to which runs go packed, in ``buckets`` by their hash.  Runs whose context isn't
    in ``contexts`` or whose suffix isn't in ``suffixes``, bitmaps as ``run_bits`` makes them, stay out.
    """
    shared = docs.sparkSession.sparkContext.broadcast([zlib.compress(bits, 1) for bits in (contexts, suffixes)])

    def read(batches):
        contexts, suffixes = (np.frombuffer(zlib.decompress(bits), np.uint64) for bits in shared.value)
        for batch in batches:
            for part in pieces(batch, 0, BLOCK_BYTES):
                runs, _, left = _runs(part.column(0), length - 1)
                at = np.flatnonzero(left >= length)
                at = at[_in_bits(contexts, runs[-1][at])]
                at = at[_in_bits(suffixes, runs[-1][at + 1])]
                found, context, suffix, times = _added_up(runs[-1][at], runs[-1][at + 1], np.ones(len(at), np.int64))
                bucket = (found % np.uint64(buckets)).astype(np.int32)
                order = np.lexsort((context, bucket))
                names, first = np.unique(bucket[order], return_index=True)
                packed = [
                    pa.array([x.tobytes() for x in np.split(column[order], first[1:])][: len(names)], pa.binary())
                    for column in (context, suffix, times.astype(np.int32))
                ]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), *packed], ["bucket", "context", "suffix", "times"])

    def add_up(rows: pa.Table) -> pa.Table:
        held = [np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in (("context", np.uint64), ("suffix", np.uint64), ("times", np.int32))]
        *runs, times = _added_up(held[0], held[1], held[2].astype(np.int64))
        again = times > 1
        return pa.table([*(pa.array(x[again].view(np.int64)) for x in runs), pa.array(times[again])], ["run", "context", "suffix", "times"])

    packed = docs.select(F.col(text_col).cast("string")).mapInArrow(read, "bucket int, context binary, suffix binary, times binary")
    return packed.groupBy("bucket").applyInArrow(add_up, "run long, context long, suffix long, times long")


def run_bits(runs: DataFrame, name: str) -> np.ndarray:
    """A bitmap of 2 ** ``BITS`` bits with one set for each run in the column ``name``; its size doesn't depend on their number."""
    place = F.shiftrightunsigned(name, 64 - BITS)
    bits = runs.groupBy(F.shiftright(place, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({name}, {64 - BITS}) & 63 as int))")).alias("bits")
    ).toArrow()
    out = np.zeros(1 << (BITS - 6), np.uint64)
    out[bits.column("at").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    return out


def _in_bits(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    place = runs >> np.uint64(64 - BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def word_tree(docs: DataFrame, text_col: str, totals: DataFrame, chances: DataFrame, buckets: int = 64) -> tuple[DataFrame, int]:
    """The tree as ``run`` and ``value``, and the tokens of its longest run.

    A run that is a context and a continuation of another has two rows, which add up.  A
    text's log10 gain over ``chances`` is the sum of the values of all its runs.
    ``chances`` has the probability ``chance`` of each ``run`` of one token that occurs more
    than once, ``totals`` how often (``total``) each ``context`` of one token occurs.

    The tree grows by one word at a time, until no context is left to try.  One is tried if it
    occurs ``LEAST`` times, the context without its first word was kept and that without its
    last word was tried.  A kept context takes ``DISCOUNT`` off the count of each next word
    seen more than once and drops the words seen once; what that frees, and ``PRIOR``, goes to
    all words by their chance after the shorter context.  The context's own value is the log10
    of that share, the value of the context with a next word is what the word gains on it.
    """
    values, length, same = [], 2, Window.partitionBy("context")
    totals, chances = stored(totals.where(F.col("total") >= LEAST), "first-contexts"), stored(chances, "word-chances")
    while True:
        # A run counts only if its context is tried and its suffix has a chance: most runs needn't be shuffled.
        runs = count_runs(docs, text_col, length, buckets, run_bits(totals, "context"), run_bits(chances, "run"))
        rows = runs.join(chances.select(F.col("run").alias("suffix"), F.col("chance").alias("shorter")), "suffix")
        rows = rows.join(totals, "context")
        freed = F.col("total") - F.sum(F.col("times") - DISCOUNT).over(same) + PRIOR
        rows = rows.withColumns({"freed": freed, "once": F.col("total") - F.sum("times").over(same)})
        share = F.col("freed") / (F.col("total") + PRIOR)
        rows = rows.withColumn("longer", (F.col("times") - DISCOUNT) / (F.col("total") + PRIOR) + share * F.col("shorter"))
        gain = F.sum(F.col("times") * F.log(F.col("longer") / F.col("shorter"))).over(same) + F.col("once") * F.log(share)
        rows = rows.withColumn("kept", gain >= WORTH)
        more = F.log10((F.col("times") - DISCOUNT) / F.col("freed") / F.col("shorter") + 1)
        own = F.when(F.col("run") == F.min("run").over(same), F.log10(share))  # once for each context
        numbers = [x.cast("float").alias(name) for name, x in (("longer", F.col("longer")), ("own", own), ("more", more))]
        rows = rows.select("context", "run", "suffix", "times", "kept", *numbers).where(F.col("kept") | (F.col("times") >= LEAST))
        rows = stored(rows, "word-contexts")
        kept = rows.where("kept")
        contexts = kept.where("own is not null")
        values.append(contexts.select(F.col("context").alias("run"), F.col("own").alias("value")))
        values.append(kept.select("run", F.col("more").alias("value")))
        next_ones = rows.where(F.col("times") >= LEAST).select("suffix", F.col("run").alias("context"), F.col("times").alias("total"))
        names = contexts.select(F.col("context").alias("suffix"))
        totals = stored(next_ones.join(names, "suffix", "left_semi").select("context", "total"), "next-contexts")
        if totals.isEmpty():
            break
        chances, length = kept.select("run", F.col("longer").alias("chance")), length + 1
    tree = values[0]
    for more in values[1:]:
        tree = tree.union(more)
    return tree, length


def _lookup(known: np.ndarray, values: np.ndarray):
    """A function from runs to their ``values``, 0 for runs that aren't ``known``, which are sorted.

    The first bits of a run tell where those that share them lie; there is about one of them.
    """
    width = max(1, min(24, len(known).bit_length()))
    shift = np.uint64(64 - width)
    bounds = np.concatenate([[0], np.cumsum(np.bincount((known >> shift).astype(np.int64), minlength=1 << width))]).astype(np.int32)

    def find(runs: np.ndarray) -> np.ndarray:
        out = np.zeros(len(runs), np.float32)
        place = (runs >> shift).astype(np.int64)
        at, end = bounds[place], bounds[place + 1]
        left = np.flatnonzero(at < end)
        at, end, runs = at[left], end[left], runs[left]
        while len(left):
            hit = known[at] == runs
            out[left[hit]] = values[at[hit]]
            more = ~hit & (at + 1 < end)
            left, at, end, runs = left[more], at[more] + 1, end[more], runs[more]
        return out

    return find


def context_gains(docs: DataFrame, text_col: str, tree: DataFrame, longest: int) -> DataFrame:
    """``gain`` of all texts with the same ``row`` by the contexts of ``tree``, whose runs have up to ``longest`` tokens.

    A text has as many runs as words, so the tree goes to the texts and not the other way
    round: in blocks of about ``BLOCK_RUNS`` runs, each in one pass over the texts.
    """
    spark = docs.sparkSession
    blocks = max(1, -(-tree.count() // BLOCK_RUNS))
    texts = docs.select("row", F.col(text_col).cast("string"))

    def pass_over(block: int) -> DataFrame:
        part = tree.where(F.pmod("run", F.lit(blocks)) == block).toArrow()
        known, values = part.column("run").to_numpy().view(np.uint64), part.column("value").to_numpy()
        order = np.argsort(known)
        known, values = known[order], values[order]
        first = np.flatnonzero(np.diff(known, prepend=~known[:1]))
        shared = spark.sparkContext.broadcast((known[first], np.add.reduceat(values, first) if len(first) else values))

        def read(batches):
            find = _lookup(*shared.value)
            for batch in batches:
                for part in pieces(batch, 1, BLOCK_BYTES):
                    runs, text, left = _runs(part.column(1), longest)
                    gain = np.zeros(part.num_rows)
                    for length, found in enumerate(runs, 1):
                        at = np.flatnonzero(left >= length)
                        gain += np.bincount(text[at], find(found[at]), part.num_rows)
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(gain)], ["row", "gain"])

        return texts.mapInArrow(read, "row long, gain double")

    gains = pass_over(0)
    for block in range(1, blocks):
        gains = gains.union(pass_over(block))
    return gains.groupBy("row").agg(F.sum("gain").alias("gain"))


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by models of the texts for which ``learn`` holds; null counts as empty.

    One row per input row: ``id``; ``n_tokens``, its words and one end; ``n_known``, those
    that occur in training texts; ``train_tokens``; ``base_score``, the log10 probability
    from single-token counts plus one half; ``score``, the log10 probability of the words and
    the end by the suffix tree, each after the words before it.
    """
    chosen = docs.where(learn)
    counts = stored(count_words(chosen, text_col), "word-counts")
    ends = chosen.count()
    words, kinds = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    tokens = words + ends
    scale = np.log10(tokens + 0.5 * (kinds + (ends > 0) + 1))
    common = counts.where(F.col("times") >= tokens * COMMON).select("hash", "times").toPandas()
    of_count, of_spelling = 1 / max(words + kinds, 1), kinds / (words + kinds) if words else 1.0
    common = common.assign(hash=common["hash"].to_numpy(np.int64).view(np.uint64)).sort_values("hash")
    known, held = common["hash"].to_numpy(np.uint64), common["times"].to_numpy(np.float64)
    rows = count_contexts(counts).toPandas()
    tree = grow(rows["context"].to_numpy(np.int64), rows["symbol"].to_numpy(np.int64), rows["times"].to_numpy(np.float64))
    stop = (ends + 0.5) / (tokens + 1)
    shared = docs.sparkSession.sparkContext.broadcast((known, held, tree))

    def read(batches):
        known, held, tree = shared.value
        for batch in batches:
            for part in pieces(batch, 1, BLOCK_BYTES):
                data, bounds = text_bytes(part.column(1))
                words = words_of(data, bounds)
                hashes, which, back = np.unique(words.hashes, return_index=True, return_inverse=True)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                times = np.where(found, held[at], 0.0) if len(known) else np.zeros(len(hashes))
                base = np.where(found, np.log10(times + 0.5) - scale, 0.0)
                spelled = tree.word_scores(_words_at(data, words.starts, which))
                mixed = np.log10(np.where(found, times * of_count + of_spelling * 10**spelled, 1.0))
                whole = mixed + np.log10(1 - stop)
                sums = [np.concatenate([[0.0], np.cumsum(x[back])]) for x in (base, whole, found)]
                base, whole, hits = (x[words.bounds[1:]] - x[words.bounds[:-1]] for x in sums)
                open_words = ~found[back]
                left = np.concatenate([[0], np.cumsum(open_words)])[words.bounds].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(2),
                        pa.array(np.diff(words.bounds) + 1),
                        pa.array(hits.astype(np.int64)),
                        pa.array(base),
                        pa.array(whole + np.log10(stop)),
                        pa.ListArray.from_arrays(pa.array(left), pa.array(words.hashes[open_words].view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(left), pa.array(spelled[back][open_words].astype(np.float32))),
                    ],
                    ["id", "row", "n_tokens", "hits", "base", "score", "hash", "spelled"],
                )

    text = F.col(text_col).cast("string")
    scored = stored(
        docs.select(F.col(id_col).cast("long"), text, F.xxhash64(id_col, text)).mapInArrow(
            read, "id long, row long, n_tokens long, hits long, base double, score double, hash array<long>, spelled array<float>"
        ),
        "text-scores",
    )
    rest = scored.where(F.size("hash") > 0).dropDuplicates(["row"]).select("row", F.inline(F.arrays_zip("hash", "spelled")))
    rare = rest.join(counts.where(F.col("times") < tokens * COMMON).select("hash", "times"), "hash", "left")
    alone = F.col("spelled") + float(np.log10(of_spelling or 1.0))
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("times", F.lit(0)) + 0.5) - float(scale)).alias("more"),
        F.sum(F.when(F.col("times").isNull(), alone).otherwise(F.log10(F.col("times") * of_count + F.pow(F.lit(10.0), alone)))).alias("spelt"),
        F.count("times").alias("seen"),
    )
    end = float(np.log10(ends + 0.5) - scale)

    def alone_chances(batches):
        tree = shared.value[2]
        for batch in batches:
            chance = batch.column(2).to_numpy() * of_count + of_spelling * 10 ** tree.word_scores(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance * (1 - stop))], ["run", "chance"])

    chances = counts.where("times > 1").select("hash", "word", "times").mapInArrow(alone_chances, "run long, chance double")
    chances = chances.union(docs.sparkSession.createDataFrame([(int(END.astype(np.int64)), float(stop))], "run long, chance double"))
    totals = counts.groupBy(F.col("hash").alias("context")).agg(F.sum("times").alias("total"))
    totals = totals.union(docs.sparkSession.createDataFrame([(int(START.astype(np.int64)), ends)], "context long, total long"))
    words_after, longest = word_tree(chosen, text_col, totals, chances, max(64, tokens // BUCKET_RUNS))
    gains = context_gains(docs.withColumn("row", F.xxhash64(id_col, text)), text_col, words_after, longest)
    gains = gains.join(scored.groupBy("row").agg(F.count("*").alias("copies")), "row").select("row", (F.col("gain") / F.col("copies")).alias("gain"))
    return scored.join(rare, "row", "left").join(gains, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("hits") + F.coalesce("seen", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) + end).alias("base_score"),
        (F.col("score") + F.coalesce("spelt", F.lit(0.0)) + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )
