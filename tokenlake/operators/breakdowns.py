"""Usage broken down by day, project, plan and the account's own time zone.

These extend the report's questions to the dimensions a team slices by.  All
are grouped aggregates with partial aggregation before the shuffle; the
``accounts`` dimension is joined after aggregation, when only one row per
account (or session) is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenlake.functions.expressions import MIN_CONTEXT, floor_thousands, local_day, pct_one_decimal
from tokenlake.functions.sql import TURNS_CTE, pct_sql
from tokenlake.operators.sessions import OVERSIZE_LIMITS, session_peaks
from tokenlake.operators.turns import significant_turns, timed_turns
from tokenlake.sources.records import read_checked_parquet

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("context_window", T.LongType()),
        T.StructField("tz", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

UNKNOWN_PLAN = "unknown"


def read_accounts(spark, path: str) -> DataFrame:
    """The accounts dimension, schema-checked."""
    return read_checked_parquet(spark, path, ACCOUNTS_SCHEMA, "accounts")


def daily_usage_by_account(turns: DataFrame) -> DataFrame:
    """Per account and UTC day: active sessions, turns, tokens and misses."""
    return timed_turns(turns).groupBy("account_id", "day").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("turns"),
        F.sum("total").alias("total_tokens"),
        F.count_if("is_miss").alias("cache_misses"),
    )


def daily_cache_hit_rate(turns: DataFrame) -> DataFrame:
    """Per account and UTC day: turns, misses and hit rate, to see when misses happen."""
    agg = timed_turns(turns).groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("turns"), F.count_if("is_miss").alias("cache_misses")
    )
    return agg.withColumn(
        "cache_hit_rate_pct", pct_one_decimal(F.col("turns") - F.col("cache_misses"), "turns")
    )


def daily_tokens_local(turns: DataFrame, accounts: DataFrame, min_context: int = MIN_CONTEXT) -> DataFrame:
    """Daily totals with days cut in each account's own zone (UTC when unknown).

    The zone is attached per turn by a join with the accounts dimension, which
    the planner broadcasts when its measured size is under the broadcast
    threshold; daylight saving follows the zone's rules at each instant.
    """
    zones = accounts.select("account_id", "tz")
    sig = significant_turns(timed_turns(turns), min_context).select("account_id", "ts", "total")
    with_zone = sig.join(zones, "account_id", "left")
    day = local_day("ts", F.coalesce("tz", F.lit("UTC")))
    return with_zone.groupBy("account_id", day.alias("day")).agg(
        F.sum("total").alias("total_tokens")
    )


def project_usage(turns: DataFrame) -> DataFrame:
    """Per account and project: sessions, turns, tokens, largest context, hit rate."""
    agg = turns.groupBy("account_id", "project").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("turns"),
        F.sum("total").alias("total_tokens"),
        F.max("context").alias("_peak"),
        F.count_if("is_miss").alias("cache_misses"),
    )
    return agg.select(
        "account_id",
        "project",
        "sessions",
        "turns",
        "total_tokens",
        floor_thousands("_peak").alias("max_context_k"),
        "cache_misses",
        pct_one_decimal(F.col("turns") - F.col("cache_misses"), "turns").alias("cache_hit_rate_pct"),
    )


def oversized_sessions_by_plan(
    turns: DataFrame, accounts: DataFrame, limits: tuple[int, int] = OVERSIZE_LIMITS
) -> DataFrame:
    """Per subscription plan: sessions and sessions whose peak passed each limit."""
    low, high = limits
    peaks = session_peaks(turns)
    plans = accounts.select("account_id", "plan")
    with_plan = peaks.join(plans, "account_id", "left").withColumn(
        "plan", F.coalesce("plan", F.lit(UNKNOWN_PLAN))
    )
    return with_plan.groupBy("plan").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("peak") > low).alias("sessions_over_200k"),
        F.count_if(F.col("peak") > high).alias("sessions_over_400k"),
    )


def hourly_cache_misses(turns: DataFrame) -> DataFrame:
    """Per account and UTC hour of day: timed turns, misses and hit rate.

    Shows when in the day the cache misses (after breaks, overnight), which
    the daily series averages away.  The hour is taken from the instant, not
    the session zone.
    """
    hour = (F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)) % 24).cast("int")
    agg = timed_turns(turns).groupBy("account_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("turns"), F.count_if("is_miss").alias("cache_misses")
    )
    return agg.withColumn(
        "cache_hit_rate_pct", pct_one_decimal(F.col("turns") - F.col("cache_misses"), "turns")
    )


def cache_reuse(turns: DataFrame) -> DataFrame:
    """Per account: how often each token written to the cache was read back.

    ``reuse_ratio`` is cache reads over cache writes (NULL with no writes);
    ``uncached_input_pct`` is the share of input-side tokens sent uncached, to
    one decimal.  A ratio near 1 means the cache barely pays for its writes.
    """
    agg = turns.groupBy("account_id").agg(
        F.sum("input_tokens").alias("_in"),
        F.sum("cache_read_input_tokens").alias("_cr"),
        F.sum("cache_creation_input_tokens").alias("_cc"),
    )
    return agg.select(
        "account_id",
        floor_thousands("_cr").alias("cache_read_k"),
        floor_thousands("_cc").alias("cache_creation_k"),
        F.try_divide(F.col("_cr").cast("double"), F.col("_cc").cast("double")).alias("reuse_ratio"),
        pct_one_decimal("_in", F.col("_in") + F.col("_cr") + F.col("_cc")).alias("uncached_input_pct"),
    )


# Reference SQL (DuckDB) for the queries above; see tokenlake.functions.sql.
DAILY_USAGE_BY_ACCOUNT_SQL = TURNS_CTE + """SELECT account_id, day, count(DISTINCT session_id) AS sessions,
       count(*) AS turns, sum(total)::BIGINT AS total_tokens, count(*) FILTER (WHERE is_miss) AS cache_misses
FROM turns WHERE ts IS NOT NULL GROUP BY ALL"""
DAILY_CACHE_HIT_RATE_SQL = TURNS_CTE + f"""SELECT account_id, day, count(*) AS turns,
       count(*) FILTER (WHERE is_miss) AS cache_misses,
       {pct_sql("count(*) - count(*) FILTER (WHERE is_miss)", "count(*)")} AS cache_hit_rate_pct
FROM turns WHERE ts IS NOT NULL GROUP BY ALL"""
DAILY_TOKENS_LOCAL_SQL = TURNS_CTE + """SELECT t.account_id,
       CAST(timezone(coalesce(a.tz, 'UTC'), timezone('UTC', t.ts)) AS DATE) AS day,
       sum(t.total)::BIGINT AS total_tokens
FROM turns t LEFT JOIN accounts a USING (account_id)
WHERE t.ts IS NOT NULL AND t.context > 5000 GROUP BY ALL"""
PROJECT_USAGE_SQL = TURNS_CTE + f"""SELECT account_id, project, count(DISTINCT session_id) AS sessions, count(*) AS turns,
       sum(total)::BIGINT AS total_tokens, (max(context) // 1000)::BIGINT AS max_context_k,
       count(*) FILTER (WHERE is_miss) AS cache_misses,
       {pct_sql("count(*) - count(*) FILTER (WHERE is_miss)", "count(*)")} AS cache_hit_rate_pct
FROM turns GROUP BY ALL"""
OVERSIZED_SESSIONS_BY_PLAN_SQL = TURNS_CTE + """, s AS (SELECT account_id, session_id, max(context) AS peak FROM turns GROUP BY ALL)
SELECT coalesce(a.plan, 'unknown') AS plan, count(*) AS sessions,
       count(*) FILTER (WHERE peak > 200000) AS sessions_over_200k,
       count(*) FILTER (WHERE peak > 400000) AS sessions_over_400k
FROM s LEFT JOIN accounts a USING (account_id) GROUP BY ALL"""
HOURLY_CACHE_MISSES_SQL = TURNS_CTE + f"""SELECT account_id, (epoch_us(ts) // 3600000000 % 24)::INTEGER AS hour,
       count(*) AS turns, count(*) FILTER (WHERE is_miss) AS cache_misses,
       {pct_sql("count(*) - count(*) FILTER (WHERE is_miss)", "count(*)")} AS cache_hit_rate_pct
FROM turns WHERE ts IS NOT NULL GROUP BY ALL"""
CACHE_REUSE_SQL = TURNS_CTE + f"""SELECT account_id, (sum(cache_read_input_tokens) // 1000)::BIGINT AS cache_read_k,
       (sum(cache_creation_input_tokens) // 1000)::BIGINT AS cache_creation_k,
       CASE WHEN sum(cache_creation_input_tokens) = 0 THEN NULL
            ELSE sum(cache_read_input_tokens)::DOUBLE / sum(cache_creation_input_tokens)::DOUBLE END AS reuse_ratio,
       {pct_sql("sum(input_tokens)", "sum(input_tokens) + sum(cache_read_input_tokens) + sum(cache_creation_input_tokens)")} AS uncached_input_pct
FROM turns GROUP BY ALL"""
