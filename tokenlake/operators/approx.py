"""Approximate aggregates for dashboards over very large lakes.

They use mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile
summary behind ``percentile_approx``), so each task builds a small sketch and
only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.functions.sql import TURNS_CTE
from tokenlake.sources.paths import stored

from tokenlake.operators.turns import timed_turns


def approx_daily_sessions(turns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct sessions with a timed turn.

    ``rsd`` is the sketch's relative standard deviation; 1% keeps every day
    well within a 5% error.
    """
    session = F.struct("account_id", "session_id")
    return timed_turns(turns).groupBy("day").agg(
        F.approx_count_distinct(session, rsd).cast("double").alias("approx_sessions")
    )


def approx_peak_quantiles(
    sessions: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per account: approximate median, 90th and 99th percentile of session peaks.

    ``percentile_approx`` returns actual peaks whose rank error is at most
    ``n / accuracy``.  ``sessions`` needs ``account_id`` and ``peak``.
    """
    q = F.percentile_approx("peak", list(quantiles), accuracy)
    return sessions.groupBy("account_id").agg(q.alias("q")).select(
        "account_id",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def heavy_sessions(turns: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Sessions holding at least ``min_share`` of all tokens, with their totals.

    Session totals come from a partial-then-final aggregate, stored once; the
    grand total is one scalar summed from them, compared in exact decimal
    arithmetic.
    At most ``1 / min_share`` sessions can qualify.  The totals are exact, which
    is within any error an approximate heavy-hitter sketch would be allowed.
    """
    per_session = stored(
        turns.groupBy("account_id", "session_id").agg(F.sum("total").alias("est_tokens")),
        "session-totals",
    )
    grand = per_session.agg(F.sum("est_tokens")).first()[0] or 0
    share = F.col("est_tokens").cast("decimal(38,6)")
    return per_session.where(share >= F.lit(grand).cast("decimal(38,6)") * F.lit(min_share)).select(
        "account_id", "session_id", "est_tokens"
    )


# Reference SQL (DuckDB): the exact values the estimates approximate.
APPROX_DAILY_SESSIONS_SQL = TURNS_CTE + """SELECT day, count(DISTINCT (account_id, session_id))::DOUBLE AS approx_sessions
FROM turns WHERE ts IS NOT NULL GROUP BY ALL"""
APPROX_PEAK_QUANTILES_SQL = TURNS_CTE + """, s AS (SELECT account_id, session_id, max(context) AS peak FROM turns GROUP BY ALL)
SELECT account_id, quantile_disc(peak, 0.5) AS p50, quantile_disc(peak, 0.9) AS p90, quantile_disc(peak, 0.99) AS p99
FROM s GROUP BY ALL"""
APPROX_HEAVY_SESSIONS_SQL = TURNS_CTE + """, s AS (SELECT account_id, session_id, sum(total) AS est FROM turns GROUP BY ALL)
SELECT account_id, session_id, est::BIGINT AS est_tokens FROM s
WHERE est * 1000 >= (SELECT sum(total) FROM turns)"""
