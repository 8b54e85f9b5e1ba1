"""Quality rules whose cut-offs carry a guarantee against false rejection.

Each rule rejects documents whose share of something undesirable (symbols,
repeated lines, repeated phrases, exclamation marks) is above a cut-off.  All
cut-offs of a stratum are tightened together, in fixed proportions, and are
learned from labelled good documents: a step is accepted only when an exact
binomial test shows, at the stated confidence, that the rules together reject
at most the allowed share of good documents.  The error level is divided among
the strata; within one the steps are tested from lax to strict and the first
failure stops the search, which needs no further correction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlake.llm.expressions import BLANKS, bind, total, words
from tokenlake.sources.paths import stored

SYMBOLS = "#*$%&|<>"

#: Shares in [0, 1] computed from the counts; higher is worse.
SHARES = {
    "symbol_share": "least(1.0, n_symbols / greatest(word_chars, 1))",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "shout_share": "n_shouts / greatest(word_chars, 1)",
}

#: Proportions of the cut-offs: prose repeats lines and phrases more often than it strings symbols together.
PROPORTIONS = {"symbol_share": 0.1, "dup_line_share": 0.3, "repeat_share": 0.5, "shout_share": 0.1}

#: Steps from no cut-off to the strictest; at half of them the cut-offs equal :data:`PROPORTIONS`.
STEPS = 100


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"[{chars}]+", ""))).cast("long")


def repeated_words(tokens: Column, window: int = 3) -> Column:
    """Words inside ``window``-word phrases that occur twice or more in the list."""

    def covered(places: Column) -> Column:
        step = lambda x, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - x, F.lit(window)))
        return total(F.transform(places, step))

    def twice(phrases: Column) -> Column:
        same = lambda x, i: (x["h"] == F.get(phrases, i - 1)["h"]) | (x["h"] == F.get(phrases, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(phrases, same), lambda x: x["i"]))

    def counted(hashes: Column) -> Column:
        # Sorting is only worth it where some phrase does occur twice.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = bind(placed, lambda p: bind(twice(p), covered))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeats)

    def phrases(w: Column) -> Column:
        at = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])
        return F.transform(F.sequence(F.lit(0), F.size(w) - window), at)

    some = lambda w: F.when(F.size(w) > window, bind(phrases(w), counted))
    return F.coalesce(bind(tokens, some), F.lit(0)).cast("long")


def text_counts(documents: DataFrame) -> DataFrame:
    """``doc_id, lang`` and the counts the rules are built on; a NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.ltrim(x, F.lit(BLANKS))) > 0)
    read = documents.select("doc_id", "lang", text.alias("text"), words(text).alias("w"))
    counted = bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d")))
    return read.select(
        "doc_id",
        "lang",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        count_chars(F.col("text"), SYMBOLS).alias("n_symbols"),
        counted.alias("lines"),
        repeated_words(F.col("w")).alias("n_repeat_words"),
        count_chars(F.col("text"), "!").alias("n_shouts"),
    ).select(
        "*",
        F.col("lines.n").cast("long").alias("n_lines"),
        (F.col("lines.n") - F.col("lines.d")).cast("long").alias("n_dup_lines"),
    ).drop("lines")


def log_gamma(z: Column) -> Column:
    """Logarithm of the gamma function for z >= 1 (Stirling's series at z + 7)."""
    x = z + 7.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    rising = z
    for k in range(1, 7):
        rising = rising * (z + float(k))
    return series - F.log(rising)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) where k < n p; 1 elsewhere, which no test accepts.

    Terms fall from k downwards; those beyond nine standard deviations are
    below the precision of a double.
    """
    k, n = k.cast("double"), n.cast("double")
    log_top = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    terms = F.least(k, F.ceil(9 * F.sqrt(n * p)) + 50).cast("int")

    def add(acc: Column, j: Column) -> Column:
        m = k - j
        term = acc["term"] * m * (1 - p) / ((n - m + 1) * p)
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    series = F.aggregate(F.sequence(F.lit(0), terms), start, add, lambda acc: acc["sum"])
    return F.when(k < n * p, F.exp(log_top) * series).otherwise(1.0)


def last_step() -> Column:
    """The last step whose cut-offs a document's shares all keep to."""
    worst = F.greatest(*[F.col(name) / proportion for name, proportion in PROPORTIONS.items()])
    return F.floor(STEPS / (1 + worst)).cast("int")


def learn_cutoffs(
    shares: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02, confidence: float = 0.95
) -> DataFrame:
    """``stratum, step``: the strictest step proven safe (NULL where none is).

    ``shares`` has ``doc_id, lang`` and the columns of :data:`SHARES`;
    documents labelled ``quality = 1`` are the good ones.  The error level is
    split evenly over the strata.
    """
    good = labels.filter("quality = 1").select(F.col("doc_id").alias("labelled")).distinct()
    held = shares.join(good, F.col("doc_id") == F.col("labelled"), "left_semi")
    bins = held.groupBy("lang", last_step().alias("last")).count()
    # Every step is tested, also those at which no further document is rejected.
    grid = bins.groupBy("lang").agg(F.sum("count").alias("n"), F.collect_list(F.struct("last", "count")).alias("seen"))
    tested = grid.select("lang", "n", "seen", F.explode(F.sequence(F.lit(1), F.lit(STEPS - 1))).alias("step"))
    rejected = total(F.transform(F.filter("seen", lambda x: x["last"] < F.col("step")), lambda x: x["count"]))
    level = (1 - confidence) / max(1, shares.select("lang").distinct().count())
    passes = binomial_tail(F.col("k"), F.col("n"), max_false_rejection) <= level
    lax_first = Window.partitionBy("lang").orderBy("step")
    return (
        tested.withColumn("k", rejected)
        .withColumn("failed", F.max(F.when(passes, 0).otherwise(1)).over(lax_first))
        .groupBy(F.col("lang").alias("stratum"))
        .agg(F.max(F.when(F.col("failed") == 0, F.col("step"))).alias("step"))
    )


def judge_quality(documents: DataFrame, labels: DataFrame, **risk: float) -> DataFrame:
    """Counts of every document, the fixed base rule and the learned verdict.

    The base rule fails texts under 50 words and texts more than half of whose
    words stand in repeated phrases; a failed document is never kept.  NULL
    and empty texts have no words and fail.  Strata are languages; one without
    enough labelled documents has no cut-offs and keeps what the base rule
    passes.  Repeated rows are judged alike; other columns are ignored.
    """
    counts = stored(text_counts(documents), "text-counts")
    shares = counts.selectExpr("*", *[f"{rule} as {name}" for name, rule in SHARES.items()])
    cutoffs = stored(learn_cutoffs(shares, labels, **risk), "quality-cutoffs")
    above = F.coalesce(last_step() < F.col("step"), F.lit(False))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return shares.join(cutoffs, F.col("lang").eqNullSafe(F.col("stratum")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~above).alias("kept"),
        *SHARES,
    )
