"""Mix sources to target weights by repeating or thinning their documents.

Each source gets a share of all words in proportion to its weight, but never
more than ``max_repeats`` times its own size; what a capped source cannot use
is shared again among the others.  A source's *rate* is its target divided by
its size: every document is taken ``floor(rate)`` times, plus once more with a
probability equal to the fraction, drawn from a hash of its id, so a rerun
takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlake.llm.expressions import word_count
from tokenlake.sources.paths import stored


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Give the distinct ``source`` values, by code point and NULL last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(w) for w in weights])
    return sources.withColumn("weight", F.get(turn, F.pmod(place, F.lit(len(weights)))))


def mixing_rates(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``source, source_size, weight`` (one row per source) with ``target`` and ``rate`` added.

    Sources fill up in the order of size over weight.  One is capped when the
    share left for it, after those before it are capped, exceeds its cap.  A
    source without words has target and rate 0.
    """
    cap = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    none = F.lit(0.0)
    filled = (
        sources.withColumn("cap", cap)
        .withColumn("words_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), none))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), none))
        .withColumn("capped", F.col("cap") * F.col("weight_left") <= F.col("words_left") * F.col("weight"))
    )
    free = ~F.col("capped")
    share = (F.sum("source_size").over(everything) - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(none)).over(everything)) / F.sum(
        F.when(free, F.col("weight"))
    ).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least(F.col("cap"), share * F.col("weight")))
    return (
        filled.withColumn("target", target)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(none))
        .select("source", "source_size", "weight", "target", "rate")
    )


def copies(rate: Column, key: Column, seed: int = 17) -> Column:
    """How often a document is taken: the whole part of the rate, plus one drawn copy."""
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / float(1 << 53)
    whole = F.floor(rate)
    return (whole + F.when(draw < rate - whole, 1).otherwise(0)).cast("int")


def draw_mix(documents: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``size``, ``source_size``, ``target``, ``copies``.

    ``weights`` holds ``source, weight``; without it the sources weigh 5, 2, 1
    in turn.  A source it lacks weighs nothing and is left out of the mix.
    NULL is a source of its own; a NULL text has size 0.  Repeated rows are
    drawn alike.  An empty table gives an empty result.  The table of rates
    has one row per source and is stored, so the planner knows its size before
    it chooses how to join it.
    """
    sized = documents.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    sources = sized.groupBy(F.col("doc.source").alias("source")).agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = cyclic_weights(sources)
    else:
        given = weights.select(F.col("source").alias("named"), "weight")
        weighted = sources.join(given, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    rates = stored(mixing_rates(weighted, max_repeats), "mixing-rates")
    joined = sized.join(rates, F.col("doc.source").eqNullSafe(F.col("source")), "left")
    return joined.select(
        "doc",
        "size",
        F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        copies(F.coalesce("rate", F.lit(0.0)), F.col("doc.doc_id")).alias("copies"),
    )


def mix(documents: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3) -> DataFrame:
    """The mixed documents themselves: each row as often as it is taken, columns unchanged."""
    drawn = draw_mix(documents, weights, max_repeats).filter("copies > 0")
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
