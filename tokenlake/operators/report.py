"""The per-account usage report, its parts, its JSON form and its advice rules.

The report answers: where did the tokens go, which sessions grew too large,
how often did the prompt cache miss and roughly what did that cost.  It is
built from :func:`~tokenlake.operators.sessions.session_summary`, so turns are
aggregated once per session and every account-level field is a second, much
smaller aggregate.  Rounding follows the report's long-standing conventions:
thousands are truncated, the hit rate has one decimal rounded half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.functions.expressions import exact_div, floor_thousands, pct_one_decimal
from tokenlake.functions.sql import TURNS_CTE, pct_sql
from tokenlake.operators.sessions import OVERSIZE_LIMITS, session_summary, top_sessions
from tokenlake.sources.paths import stored

from tokenlake.thresholds import MISS_WASTE_FACTOR, TOP_SESSIONS

MISS_WASTE_PCT = round(MISS_WASTE_FACTOR * 100)

REPORT_COLUMNS = (
    "account_id",
    "period",
    "sessions_analyzed",
    "total_turns",
    "avg_final_context_k",
    "max_context_k",
    "sessions_over_200k",
    "sessions_over_400k",
    "cache_hit_rate_pct",
    "cache_misses",
    "total_input_k",
    "total_output_k",
    "total_cache_read_k",
    "total_cache_creation_k",
    "extra_tokens_from_misses_k",
    "top_expensive",
)


def token_totals(turns: DataFrame) -> DataFrame:
    """Per account: turn count and the four counters summed, then truncated to K."""
    return turns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total_turns"),
        floor_thousands(F.sum("input_tokens")).alias("total_input_k"),
        floor_thousands(F.sum("output_tokens")).alias("total_output_k"),
        floor_thousands(F.sum("cache_read_input_tokens")).alias("total_cache_read_k"),
        floor_thousands(F.sum("cache_creation_input_tokens")).alias("total_cache_creation_k"),
    )


def _period(first, last):
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" ~ "), F.coalesce(last, F.lit("")))


def report_period(turns: DataFrame) -> DataFrame:
    """Per account: first and last day as written (first 10 characters of the text).

    Compared as text, without parsing, so junk takes part; ``' ~ '`` when no
    turn has a time text.
    """
    day = F.when(
        F.col("ts_text").isNotNull() & (F.col("ts_text") != ""), F.substring("ts_text", 1, 10)
    )
    return turns.groupBy("account_id").agg(
        _period(F.min(day), F.max(day)).alias("period")
    )


def cache_hit_rate(turns: DataFrame) -> DataFrame:
    """Per account: misses and the share of turns that hit, by count not tokens."""
    agg = turns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("is_miss").alias("cache_misses")
    )
    return agg.select(
        "account_id",
        "cache_misses",
        pct_one_decimal(F.col("_n") - F.col("cache_misses"), "_n").alias("cache_hit_rate_pct"),
    )


def _miss_waste_expr(misses, sum_peak, sessions, factor: float = MISS_WASTE_FACTOR):
    # misses * (mean peak in K) * factor, in double arithmetic, truncated.
    mean_k = sum_peak.cast("double") / 1000.0 / sessions.cast("double")
    return F.floor(misses.cast("double") * mean_k * factor).cast("bigint")


def miss_waste(turns: DataFrame, factor: float = MISS_WASTE_FACTOR) -> DataFrame:
    """Per account: estimated extra K tokens from misses.

    ``misses x mean session peak (K) x factor``; the missed turns' own sizes
    play no part.  Peaks are per session, misses per turn.
    """
    sessions = turns.groupBy("account_id", "session_id").agg(
        F.max("context").alias("peak"), F.count_if("is_miss").alias("misses")
    )
    agg = sessions.groupBy("account_id").agg(
        F.sum("misses").alias("m"), F.sum("peak").alias("p"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "account_id",
        _miss_waste_expr(F.col("m"), F.col("p"), F.col("n"), factor).alias("extra_tokens_from_misses_k"),
    )


def account_report_fields(sessions: DataFrame, limits: tuple[int, int] = OVERSIZE_LIMITS) -> DataFrame:
    """Every scalar field of the report, from :func:`session_summary` rows."""
    low, high = limits
    agg = sessions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("sessions_analyzed"),
        F.sum("turns").alias("total_turns"),
        F.sum("peak").alias("_sum_peak"),
        F.max("peak").alias("_max_peak"),
        F.count_if(F.col("peak") > low).alias("sessions_over_200k"),
        F.count_if(F.col("peak") > high).alias("sessions_over_400k"),
        F.sum("misses").alias("cache_misses"),
        F.sum("sum_input").alias("_in"),
        F.sum("sum_output").alias("_out"),
        F.sum("sum_cache_read").alias("_cr"),
        F.sum("sum_cache_creation").alias("_cc"),
        F.min("first_text_day").alias("_first"),
        F.max("last_text_day").alias("_last"),
    )
    return agg.select(
        "account_id",
        _period(F.col("_first"), F.col("_last")).alias("period"),
        "sessions_analyzed",
        "total_turns",
        exact_div("_sum_peak", F.col("sessions_analyzed") * 1000).alias("avg_final_context_k"),
        floor_thousands("_max_peak").alias("max_context_k"),
        "sessions_over_200k",
        "sessions_over_400k",
        pct_one_decimal(F.col("total_turns") - F.col("cache_misses"), "total_turns").alias(
            "cache_hit_rate_pct"
        ),
        "cache_misses",
        floor_thousands("_in").alias("total_input_k"),
        floor_thousands("_out").alias("total_output_k"),
        floor_thousands("_cr").alias("total_cache_read_k"),
        floor_thousands("_cc").alias("total_cache_creation_k"),
        _miss_waste_expr(
            F.col("cache_misses"), F.col("_sum_peak"), F.col("sessions_analyzed")
        ).alias("extra_tokens_from_misses_k"),
    )


def top_expensive_json(sessions: DataFrame, k: int = TOP_SESSIONS) -> DataFrame:
    """Per account: the top sessions as a compact JSON array, in rank order.

    At most ``k`` rows per account reach ``collect_list``, so the list is bounded.
    """
    top = top_sessions(sessions, k)
    entry = F.struct(
        "rank",
        F.struct("session", "project", "max_context_k", "total_tokens_k").alias("e"),
    )
    return top.groupBy("account_id").agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["e"])).alias(
            "top_expensive"
        )
    )


def usage_report_from_sessions(sessions: DataFrame) -> DataFrame:
    """The report from session summaries: one row per account."""
    fields = account_report_fields(sessions)
    top = top_expensive_json(sessions)
    return (
        fields.join(top, "account_id", "left")
        .withColumn("top_expensive", F.coalesce("top_expensive", F.lit("[]")))
        .select(*REPORT_COLUMNS)
    )


def usage_report(turns: DataFrame) -> DataFrame:
    """The flagship usage report, one row per account (see ``REPORT_COLUMNS``).

    The session summary feeds both the scalar fields and the top sessions, so
    it is stored once (one row per session, far fewer than turns) and both
    branches read it; the turns are scanned and de-duplicated once.
    """
    return usage_report_from_sessions(stored(session_summary(turns), "sessions"))


def report_json(report: DataFrame) -> DataFrame:
    """Each account's report as nested JSON text, ``top_expensive`` as an array."""
    top_schema = "array<struct<session:string,project:string,max_context_k:bigint,total_tokens_k:bigint>>"
    fields = [F.col(c) for c in REPORT_COLUMNS if c not in ("account_id", "top_expensive")]
    body = F.struct(*fields, F.from_json("top_expensive", top_schema).alias("top_expensive"))
    return report.select("account_id", F.to_json(body).alias("report_json"))


def report_by_project_json(turns: DataFrame) -> DataFrame:
    """``account_id, project, report``: the usage report of each project as JSON text.

    An account and project together take the account's place in the report; a
    session that worked in several projects counts in each with its turns there.
    The estimate of extra tokens is worked in integers.
    """
    pair = F.to_json(F.struct("account_id", "project"))
    sessions = stored(session_summary(turns.withColumn("account_id", pair)), "project-sessions")
    extra = F.sum("misses").cast("decimal(19,0)") * F.sum("peak").cast("decimal(19,0)") * MISS_WASTE_PCT
    waste = sessions.groupBy("account_id").agg(
        exact_div(extra, F.count(F.lit(1)) * 100_000).alias("extra_tokens_from_misses_k")
    )
    report = usage_report_from_sessions(sessions).drop("extra_tokens_from_misses_k").join(waste, "account_id")
    key = F.from_json("account_id", "account_id string, project string")
    return report_json(report).select(key["account_id"].alias("account_id"), key["project"].alias("project"), F.col("report_json").alias("report"))


def no_files_report_json(accounts: DataFrame, days: int) -> DataFrame:
    """The error object for accounts with no qualifying log file."""
    msg = f"nothing to report: no log file changed within {days} days"
    return accounts.select(
        "account_id", F.to_json(F.struct(F.lit(msg).alias("error"))).alias("report_json")
    )


# Reference SQL (DuckDB) for the queries above; see tokenlake.functions.sql.
_SUMMARY = """, s AS (
  SELECT account_id, session_id, max(context) AS peak,
         first(project ORDER BY context DESC, file_path, seq, record_id) AS project,
         sum(total) AS total_tokens, count(*) AS turns, count(*) FILTER (WHERE is_miss) AS misses
  FROM turns GROUP BY ALL
),
acct AS (
  SELECT account_id, count(*) AS sessions, sum(peak) AS sum_peak, max(peak) AS max_peak,
         sum(turns) AS n, sum(misses) AS m,
         count(*) FILTER (WHERE peak > 200000) AS o200, count(*) FILTER (WHERE peak > 400000) AS o400
  FROM s GROUP BY ALL
),
tot AS (
  SELECT account_id, sum(input_tokens) AS si, sum(output_tokens) AS so,
         sum(cache_read_input_tokens) AS scr, sum(cache_creation_input_tokens) AS scc,
         min(CASE WHEN ts_text <> '' THEN substr(ts_text, 1, 10) END) AS d0,
         max(CASE WHEN ts_text <> '' THEN substr(ts_text, 1, 10) END) AS d1
  FROM turns GROUP BY ALL
),
top AS (
  SELECT account_id,
         row_number() OVER (PARTITION BY account_id ORDER BY peak DESC, session_id) AS rank,
         substr(session_id, 1, 8) AS session, project,
         (peak // 1000)::BIGINT AS max_context_k, (total_tokens // 1000)::BIGINT AS total_tokens_k
  FROM s WHERE peak > 0 QUALIFY rank <= 3
),
topj AS (
  SELECT account_id,
         to_json(list({'session': session, 'project': project, 'max_context_k': max_context_k,
                       'total_tokens_k': total_tokens_k} ORDER BY rank))::VARCHAR AS top_expensive
  FROM top GROUP BY ALL
)
"""
_WASTE = "floor(acct.m::DOUBLE * (acct.sum_peak::DOUBLE / 1000.0 / acct.sessions::DOUBLE) * 0.9)::BIGINT"
TOKEN_TOTALS_SQL = TURNS_CTE + """SELECT account_id, count(*) AS total_turns,
       (sum(input_tokens) // 1000)::BIGINT AS total_input_k,
       (sum(output_tokens) // 1000)::BIGINT AS total_output_k,
       (sum(cache_read_input_tokens) // 1000)::BIGINT AS total_cache_read_k,
       (sum(cache_creation_input_tokens) // 1000)::BIGINT AS total_cache_creation_k
FROM turns GROUP BY ALL"""
REPORT_PERIOD_SQL = TURNS_CTE + """SELECT account_id,
       coalesce(min(CASE WHEN ts_text <> '' THEN substr(ts_text, 1, 10) END), '') || ' ~ ' ||
       coalesce(max(CASE WHEN ts_text <> '' THEN substr(ts_text, 1, 10) END), '') AS period
FROM turns GROUP BY ALL"""
CACHE_HIT_RATE_SQL = TURNS_CTE + f"""SELECT account_id, count(*) FILTER (WHERE is_miss) AS cache_misses,
       {pct_sql("count(*) - count(*) FILTER (WHERE is_miss)", "count(*)")} AS cache_hit_rate_pct
FROM turns GROUP BY ALL"""
MISS_WASTE_SQL = TURNS_CTE + _SUMMARY + f"SELECT account_id, {_WASTE} AS extra_tokens_from_misses_k FROM acct"
_REPORT_SELECT = f"""SELECT acct.account_id,
       coalesce(tot.d0, '') || ' ~ ' || coalesce(tot.d1, '') AS period,
       acct.sessions AS sessions_analyzed, acct.n::BIGINT AS total_turns,
       (acct.sum_peak // (1000 * acct.sessions))::BIGINT AS avg_final_context_k,
       (acct.max_peak // 1000)::BIGINT AS max_context_k,
       acct.o200 AS sessions_over_200k, acct.o400 AS sessions_over_400k,
       {pct_sql("acct.n - acct.m", "acct.n")} AS cache_hit_rate_pct,
       acct.m::BIGINT AS cache_misses,
       (tot.si // 1000)::BIGINT AS total_input_k, (tot.so // 1000)::BIGINT AS total_output_k,
       (tot.scr // 1000)::BIGINT AS total_cache_read_k, (tot.scc // 1000)::BIGINT AS total_cache_creation_k,
       {_WASTE} AS extra_tokens_from_misses_k,
       coalesce(topj.top_expensive, '[]') AS top_expensive
FROM acct JOIN tot USING (account_id) LEFT JOIN topj USING (account_id)"""
USAGE_REPORT_SQL = TURNS_CTE + _SUMMARY + _REPORT_SELECT
