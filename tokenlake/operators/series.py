"""The chart series: growth curves, peak histogram, daily totals and counts.

A file stands for one session transcript here (the series reading counts files,
not session ids).  Only significant turns (context above 5,000) take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenlake.functions.expressions import MIN_CONTEXT, local_day
from tokenlake.thresholds import HISTOGRAM_BINS, TOP_GROWTH_CURVES
from tokenlake.functions.sql import TURNS_CTE
from tokenlake.operators.ordering import global_row_number
from tokenlake.operators.turns import significant_turns, timed_turns
from tokenlake.sources.paths import stored

FILE_KEY = ("account_id", "file_path")


def file_rollup(turns: DataFrame, min_context: int = MIN_CONTEXT) -> DataFrame:
    """Per file: largest significant context in tokens and K; no row without one."""
    return (
        significant_turns(turns, min_context)
        .groupBy(*FILE_KEY)
        .agg(F.min("project").alias("project"), F.max("context").alias("peak"))
        .select(*FILE_KEY, "project", "peak", (F.col("peak") / 1000.0).alias("peak_k"))
    )


def _index_within_files(sig: DataFrame) -> DataFrame:
    """Number each file's rows from 0 by ``seq`` then ``record_id``.

    A global range sort numbers all rows; a file's index is its position minus
    the position of its first row.  The first positions are stored, so that the
    join can split a file that holds a large share of the turns.
    """
    order = [F.col(c).asc() for c in (*FILE_KEY, "seq", "record_id")]
    numbered = global_row_number(sig, order, "__tl_pos", start=0)
    first = stored(numbered.groupBy(*FILE_KEY).agg(F.min("__tl_pos").alias("__tl_first")), "first-positions")
    return (
        numbered.join(first, list(FILE_KEY))
        .withColumn("turn_index", F.col("__tl_pos") - F.col("__tl_first"))
        .drop("__tl_pos", "__tl_first")
    )


def context_growth(turns: DataFrame, min_context: int = MIN_CONTEXT) -> DataFrame:
    """Each file's significant turns numbered from 0 in line order, context in K."""
    sig = significant_turns(turns, min_context).select(*FILE_KEY, "seq", "record_id", "context")
    return _index_within_files(sig).select(
        *FILE_KEY, "turn_index", (F.col("context") / 1000.0).alias("context_k")
    )


def top_growth_curves(turns: DataFrame, k: int = TOP_GROWTH_CURVES, min_context: int = MIN_CONTEXT) -> DataFrame:
    """Per account: growth curves of the ``k`` files with the highest peaks.

    Ranked by peak descending, then path.  The significant turns are stored
    once (they feed the ranking and the curves).  The ranking keeps at most
    ``k`` rows per account in each task before its shuffle; the ranked files
    select their turns with an equi-join on the file key.
    """
    sig = stored(
        significant_turns(turns, min_context).select(*FILE_KEY, "seq", "record_id", "context"),
        "significant-turns",
    )
    peaks = sig.groupBy(*FILE_KEY).agg(F.max("context").alias("peak"))
    w = Window.partitionBy("account_id").orderBy(F.desc("peak"), F.asc("file_path"))
    ranked = peaks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    chosen = sig.join(stored(ranked.select(*FILE_KEY, "rank"), "ranked-files"), list(FILE_KEY))
    return _index_within_files(chosen).select(
        "account_id",
        "rank",
        "file_path",
        "turn_index",
        (F.col("context") / 1000.0).alias("context_k"),
    )


def peak_histogram(files: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per account: file peaks in ``bins`` equal-width bins, empty bins kept.

    Bins span the account's smallest to largest ``peak_k``; the last bin is
    closed.  With a single distinct peak the range is widened by 0.5 K each way,
    which puts every file in the middle bin.  ``files`` is :func:`file_rollup`.
    """
    # The file peaks feed the ranges, the counts and the grid: stored once.
    files = stored(files.select("account_id", "peak_k"), "file-peaks")
    rng = files.groupBy("account_id").agg(
        F.min("peak_k").alias("lo0"), F.max("peak_k").alias("hi0")
    )
    same = F.col("lo0") == F.col("hi0")
    rng = rng.select(
        "account_id",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    bin_of = F.least(
        F.lit(bins - 1),
        F.floor((F.col("peak_k") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int"),
    )
    counts = (
        files.join(rng, "account_id")
        .select("account_id", bin_of.alias("bin"))
        .groupBy("account_id", "bin")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    width = (F.col("hi") - F.col("lo")) / bins
    grid = rng.select(
        "account_id", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    ).select(
        "account_id",
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("lo_k"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("hi_k"),
    )
    return (
        grid.join(counts, ["account_id", "bin"], "left")
        .select(
            "account_id",
            F.col("bin").cast("int").alias("bin"),
            "lo_k",
            "hi_k",
            F.coalesce("sessions", F.lit(0).cast("bigint")).alias("sessions"),
        )
    )


def daily_tokens(turns: DataFrame, min_context: int = MIN_CONTEXT, tz: str | None = None) -> DataFrame:
    """Per account and day: summed total of timed significant turns, and in M.

    Days are UTC dates, or dates in the IANA zone ``tz`` when given (see
    :func:`tokenlake.operators.breakdowns.daily_tokens_local` for each
    account's own zone).
    """
    day = F.col("day") if tz is None else local_day("ts", F.lit(tz))
    return (
        significant_turns(timed_turns(turns), min_context)
        .groupBy("account_id", day.alias("day"))
        .agg(F.sum("total").alias("total_tokens"))
        .withColumn("total_m", F.col("total_tokens") / 1_000_000.0)
    )


def series_counts(turns: DataFrame, min_context: int = MIN_CONTEXT) -> DataFrame:
    """Per account: files and significant turns behind the series."""
    return significant_turns(turns, min_context).groupBy("account_id").agg(
        F.count_distinct("file_path").alias("sessions"), F.count(F.lit(1)).alias("turns")
    )


# Reference SQL (DuckDB) for the queries above; see tokenlake.functions.sql.
_FILES = """, f AS (
  SELECT account_id, file_path, min(project) AS project, max(context) AS peak
  FROM turns WHERE context > 5000 GROUP BY ALL
)
"""
FILE_ROLLUP_SQL = TURNS_CTE + _FILES + "SELECT account_id, file_path, project, peak, peak / 1000.0 AS peak_k FROM f"
CONTEXT_GROWTH_SQL = TURNS_CTE + """SELECT account_id, file_path,
       row_number() OVER (PARTITION BY account_id, file_path ORDER BY seq, record_id) - 1 AS turn_index,
       context / 1000.0 AS context_k
FROM turns WHERE context > 5000"""
TOP_GROWTH_CURVES_SQL = TURNS_CTE + _FILES + """, r AS (
  SELECT account_id, file_path,
         row_number() OVER (PARTITION BY account_id ORDER BY peak DESC, file_path)::INTEGER AS rank
  FROM f QUALIFY rank <= 10
)
SELECT t.account_id, r.rank, t.file_path,
       row_number() OVER (PARTITION BY t.account_id, t.file_path ORDER BY t.seq, t.record_id) - 1 AS turn_index,
       t.context / 1000.0 AS context_k
FROM turns t JOIN r USING (account_id, file_path) WHERE t.context > 5000"""
PEAK_HISTOGRAM_SQL = TURNS_CTE + _FILES + """, g AS (
  SELECT account_id, min(peak / 1000.0) AS lo0, max(peak / 1000.0) AS hi0 FROM f GROUP BY ALL
),
rg AS (
  SELECT account_id,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM g
),
c AS (
  SELECT f.account_id, least(19, floor((f.peak / 1000.0 - rg.lo) * 20 / (rg.hi - rg.lo)))::INTEGER AS bin,
         count(*) AS sessions
  FROM f JOIN rg USING (account_id) GROUP BY ALL
)
SELECT rg.account_id, b.bin::INTEGER AS bin, rg.lo + b.bin * ((rg.hi - rg.lo) / 20) AS lo_k,
       rg.lo + (b.bin + 1) * ((rg.hi - rg.lo) / 20) AS hi_k, coalesce(c.sessions, 0) AS sessions
FROM rg CROSS JOIN (SELECT range AS bin FROM range(20)) b
LEFT JOIN c ON c.account_id = rg.account_id AND c.bin = b.bin"""
DAILY_TOKENS_SQL = TURNS_CTE + """SELECT account_id, day, sum(total)::BIGINT AS total_tokens,
       sum(total)::DOUBLE / 1000000 AS total_m
FROM turns WHERE ts IS NOT NULL AND context > 5000 GROUP BY ALL"""
SERIES_COUNTS_SQL = TURNS_CTE + """SELECT account_id, count(DISTINCT file_path) AS sessions, count(*) AS turns
FROM turns WHERE context > 5000 GROUP BY ALL"""
