"""Threshold rules over the usage report, each with a piece of advice.

Every rule yields a row per account whether it fires or not, with the value it
observed and the threshold it compared against, so a dashboard can show how
far an account is from each line.  The rules read the report's truncated and
rounded fields, as a person reading the report would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.operators.report import USAGE_REPORT_SQL
from tokenlake.thresholds import (
    RULE_LARGE_CONTEXT_K,
    RULE_MAX_MISS_PCT,
    RULE_MIN_HIT_PCT,
    RULE_VERBOSE_RATIO,
    RULE_WASTE_LIMIT_K,
)

# (rule, advice) for the six rules, in evaluation order.
ADVICE = {
    "large_context": (
        "Sessions grow large before they end: start a fresh session once a task is "
        "done instead of carrying the whole history forward."
    ),
    "oversized_sessions": (
        "Some sessions passed 400K tokens of context: split long work into separate "
        "sessions and hand over a short summary."
    ),
    "low_hit_rate": (
        "The prompt cache hit rate is low: keep prompting within the cache lifetime "
        "or wrap up before a long pause."
    ),
    "frequent_misses": (
        "More than 5% of turns missed the cache: long pauses in the middle of a "
        "session make the next turn resend its whole context."
    ),
    "miss_waste": (
        "Cache misses cost an estimated million tokens or more: keep sessions short "
        "so a miss resends less."
    ),
    "verbose_output": (
        "Output is large next to the uncached input: ask for shorter answers or "
        "diffs instead of whole files."
    ),
}


def _rule(name: str, fired, observed, threshold: float, any_turns):
    return F.struct(
        F.lit(name).alias("rule"),
        (fired & any_turns).alias("fired"),
        observed.cast("double").alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
        F.lit(ADVICE[name]).alias("advice"),
    )


def rule_large_context(limit_k: int = RULE_LARGE_CONTEXT_K):
    """Mean session peak (truncated K) above ``limit_k``: reset sessions sooner."""
    a = F.col("avg_final_context_k")
    return _rule("large_context", a > limit_k, a, limit_k, F.col("total_turns") > 0)


def rule_oversized_sessions(limit: int = 0):
    """Some session passed 400K tokens: split the work."""
    o = F.col("sessions_over_400k")
    return _rule("oversized_sessions", o > limit, o, limit, F.col("total_turns") > 0)


def rule_low_hit_rate(min_pct: float = RULE_MIN_HIT_PCT):
    """Hit rate (one decimal) below ``min_pct``: prompt before the cache expires."""
    h = F.col("cache_hit_rate_pct")
    return _rule("low_hit_rate", h < min_pct, h, min_pct, F.col("total_turns") > 0)


def rule_frequent_misses(max_pct: float = RULE_MAX_MISS_PCT):
    """Misses above ``max_pct``% of turns (cross-multiplied, exact): pause less."""
    m, n = F.col("cache_misses"), F.col("total_turns")
    observed = F.try_divide(m * 100, n.cast("double"))
    return _rule("frequent_misses", m * 100 > n * max_pct, observed, max_pct, n > 0)


def rule_miss_waste(limit_k: int = RULE_WASTE_LIMIT_K):
    """Estimated waste above ``limit_k`` thousand tokens: keep sessions short."""
    w = F.col("extra_tokens_from_misses_k")
    return _rule("miss_waste", w > limit_k, w, limit_k, F.col("total_turns") > 0)


def rule_verbose_output(max_ratio: float = RULE_VERBOSE_RATIO):
    """Output above ``max_ratio`` of the uncached input (both truncated K): shorter replies.

    Cross-multiplied in whole percent, so an account with no uncached input
    fires as soon as it has output; the observed ratio is then NULL.
    """
    i, u = F.col("total_input_k"), F.col("total_output_k")
    pct = int(round(max_ratio * 100))
    observed = F.try_divide(u, i.cast("double"))
    return _rule("verbose_output", u * 100 > i * pct, observed, max_ratio, F.col("total_turns") > 0)


def recommendations(
    report: DataFrame,
    large_context_k: int = RULE_LARGE_CONTEXT_K,
    min_hit_pct: float = RULE_MIN_HIT_PCT,
    max_miss_pct: float = RULE_MAX_MISS_PCT,
    waste_limit_k: int = RULE_WASTE_LIMIT_K,
    verbose_ratio: float = RULE_VERBOSE_RATIO,
) -> DataFrame:
    """Six rows per account: ``(rule, fired, observed, threshold, advice)``.

    No rule fires for an account without turns.
    """
    rules = F.array(
        rule_large_context(large_context_k),
        rule_oversized_sessions(),
        rule_low_hit_rate(min_hit_pct),
        rule_frequent_misses(max_miss_pct),
        rule_miss_waste(waste_limit_k),
        rule_verbose_output(verbose_ratio),
    )
    return report.select("account_id", F.inline(rules))


def fired_advice(report: DataFrame) -> DataFrame:
    """Only the rules that fire, the form a user reads."""
    return recommendations(report).where("fired").drop("fired")


# Reference SQL (DuckDB): the six rules over the report, one row each.
def _advice_sql(rule: str) -> str:
    return "'" + ADVICE[rule].replace("'", "''") + "'"


RECOMMENDATIONS_SQL = "WITH r AS (" + USAGE_REPORT_SQL + f""")
SELECT account_id, 'large_context' AS rule, avg_final_context_k > 200 AS fired,
       avg_final_context_k::DOUBLE AS observed, 200.0::DOUBLE AS threshold, {_advice_sql('large_context')} AS advice FROM r
UNION ALL SELECT account_id, 'oversized_sessions', sessions_over_400k > 0, sessions_over_400k::DOUBLE, 0.0::DOUBLE,
       {_advice_sql('oversized_sessions')} FROM r
UNION ALL SELECT account_id, 'low_hit_rate', cache_hit_rate_pct < 90, cache_hit_rate_pct, 90.0::DOUBLE,
       {_advice_sql('low_hit_rate')} FROM r
UNION ALL SELECT account_id, 'frequent_misses', cache_misses * 100 > total_turns * 5,
       cache_misses * 100 / total_turns::DOUBLE, 5.0::DOUBLE, {_advice_sql('frequent_misses')} FROM r
UNION ALL SELECT account_id, 'miss_waste', extra_tokens_from_misses_k > 1000, extra_tokens_from_misses_k::DOUBLE,
       1000.0::DOUBLE, {_advice_sql('miss_waste')} FROM r
UNION ALL SELECT account_id, 'verbose_output', total_output_k * 100 > total_input_k * 30,
       CASE WHEN total_input_k = 0 THEN NULL ELSE total_output_k / total_input_k::DOUBLE END, 0.3::DOUBLE,
       {_advice_sql('verbose_output')} FROM r"""
