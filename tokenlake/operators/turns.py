"""Turn-level operators: sizes, cache-miss flags, time parsing, filters, order.

All of them read canonical turns (see :func:`tokenlake.sources.canonical_turns`)
and are narrow projections or filters, so they fuse into the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.functions.expressions import MIN_CONTEXT, local_day
from tokenlake.functions.sql import TURNS_CTE
from tokenlake.operators.ordering import global_row_number


def turn_sizes(turns: DataFrame) -> DataFrame:
    """Each turn's context (input-side tokens) and total (context plus output)."""
    return turns.select("record_id", "context", "total")


def flag_cache_misses(turns: DataFrame) -> DataFrame:
    """Each turn's context, cached share and miss flag."""
    return turns.select("record_id", "context", "hit_pct", "is_miss")


def parse_timestamps(turns: DataFrame, tz: str | None = None) -> DataFrame:
    """Each turn's time text, parsed instant and day (NULL when unparseable).

    The day is the UTC date, or the date in the IANA zone ``tz`` when given.
    """
    day = F.col("day") if tz is None else local_day("ts", F.lit(tz)).alias("day")
    return turns.select("record_id", "ts_text", "ts", day)


def significant_turns(turns: DataFrame, min_context: int = MIN_CONTEXT) -> DataFrame:
    """Turns whose context exceeds ``min_context``, the ones the series job charts."""
    return turns.where(F.col("context") > min_context)


def significant_turn_rows(turns: DataFrame, min_context: int = MIN_CONTEXT) -> DataFrame:
    """:func:`significant_turns` with the columns of the published table."""
    return significant_turns(turns, min_context).select(
        "record_id", "account_id", "session_id", "file_path", "seq", "context", "total", "is_miss"
    )


def timed_turns(turns: DataFrame) -> DataFrame:
    """Turns with a parsed time."""
    return turns.where(F.col("ts").isNotNull())


def cache_timeline(turns: DataFrame, min_context: int = MIN_CONTEXT) -> DataFrame:
    """One point per timed significant turn: time, context in K, ``hit``/``miss``."""
    return (
        significant_turns(timed_turns(turns), min_context)
        .select(
            "record_id",
            "account_id",
            "ts",
            (F.col("context") / 1000.0).alias("context_k"),
            F.when(F.col("is_miss"), "miss").otherwise("hit").alias("outcome"),
        )
    )


def turns_chronological(turns: DataFrame) -> DataFrame:
    """All turns numbered by time, untimed first, ties by account, file, seq, id.

    A distributed sort plus per-partition offsets; see
    :func:`tokenlake.operators.ordering.global_row_number`.
    """
    order = [
        F.col("ts").asc_nulls_first(),
        F.col("account_id").asc(),
        F.col("file_path").asc(),
        F.col("seq").asc(),
        F.col("record_id").asc(),
    ]
    slim = turns.select("record_id", "ts", "account_id", "file_path", "seq")
    return global_row_number(slim, order, "pos").select("pos", "record_id", "ts")


# Reference SQL (DuckDB) for the queries above; see tokenlake.functions.sql.
TURN_SIZES_SQL = TURNS_CTE + "SELECT record_id, context, total FROM turns"
FLAG_CACHE_MISSES_SQL = TURNS_CTE + "SELECT record_id, context, hit_pct, is_miss FROM turns"
PARSE_TIMESTAMPS_SQL = TURNS_CTE + "SELECT record_id, ts_text, ts, day FROM turns"
SIGNIFICANT_TURNS_SQL = TURNS_CTE + """SELECT record_id, account_id, session_id, file_path, seq, context, total, is_miss
FROM turns WHERE context > 5000"""
CACHE_TIMELINE_SQL = TURNS_CTE + """SELECT record_id, account_id, ts, context / 1000.0 AS context_k,
       CASE WHEN is_miss THEN 'miss' ELSE 'hit' END AS outcome
FROM turns WHERE ts IS NOT NULL AND context > 5000"""
TURNS_CHRONOLOGICAL_SQL = TURNS_CTE + """SELECT row_number() OVER (ORDER BY ts ASC NULLS FIRST, account_id, file_path, seq, record_id) AS pos,
       record_id, ts
FROM turns"""
LOAD_TURN_RECORDS_SQL = TURNS_CTE + """SELECT record_id, account_id, project, file_path, seq, session_id, ts_text, ts, day,
       input_tokens, output_tokens, cache_read_input_tokens, cache_creation_input_tokens,
       context, total, hit_pct, is_miss
FROM turns"""
