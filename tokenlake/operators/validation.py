"""Data-quality checks on the two inputs: the collector's turn table and the lake.

Each returns one row per account with counts of what was delivered and of each
kind of defect, so an operator can watch them over time.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenlake.functions.expressions import parse_iso_instant
from tokenlake.functions.sql import iso_ts
from tokenlake.sources.lake import is_usage_line
from tokenlake.sources.records import COUNTERS

# JSON white space (RFC 8259) is space, tab, line feed and carriage return;
# vertical tab and form feed also count as blank for an "empty" line.
_BLANK_PATTERN = "^[ \\t\\n\\r\\x0B\\f]*\\z"


def turn_records_validation(records: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per account: rows, records, copies, NULL session ids, untimed, NULL counters, late.

    A record is late when it is timed and arrived more than ``late_after_days``
    after its turn.  Copies are collapsed by an aggregate on ``record_id``
    first, so the per-account step sees one row per record.
    """
    any_null_counter = F.lit(False)
    for c in COUNTERS:
        any_null_counter = any_null_counter | F.col(c).isNull()
    # Copies are identical rows: the other columns are further grouping keys,
    # which keeps the aggregate hash-based.
    per_record = records.groupBy(
        "record_id",
        "account_id",
        F.col("session_id").isNull().alias("null_session"),
        "ts_text",
        any_null_counter.alias("null_counter"),
        "ingested_at",
    ).agg(F.count(F.lit(1)).alias("copies_seen")).withColumn("ts", parse_iso_instant("ts_text"))
    late = F.col("ts").isNotNull() & (
        F.col("ingested_at") > F.col("ts") + F.make_dt_interval(F.lit(late_after_days))
    )
    return per_record.groupBy("account_id").agg(
        F.sum("copies_seen").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies_seen") - F.count(F.lit(1))).alias("copies"),
        F.count_if("null_session").alias("null_session"),
        F.count_if(F.col("ts").isNull()).alias("untimed"),
        F.count_if("null_counter").alias("null_counter"),
        F.count_if(late).alias("late"),
    )


_JSON_TOKEN = re.compile(
    r"""[ \t\n\r]*(?:(?P<mark>[\[\]{}:,])
    |(?P<text>"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")
    |(?P<other>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))""",
    re.VERBOSE,
)


def _deep_json_ok(text: str) -> bool:
    """The check for texts nested too deeply for a recursive parser: a list of open brackets."""
    at, opened, expected = 0, [], "value"
    while token := _JSON_TOKEN.match(text, at):
        at, mark = token.end(), token["mark"]
        if mark in ("[", "{") and expected in ("value", "first value"):
            opened.append(mark)
            expected = "first value" if mark == "[" else "first key"
        elif token["text"] and expected in ("key", "first key"):
            expected = ":"
        elif mark is None and expected in ("value", "first value"):
            expected = "next"
        elif mark == ":" and expected == ":":
            expected = "value"
        elif mark == "," and expected == "next" and opened:
            expected = "value" if opened[-1] == "[" else "key"
        elif opened and (opened[-1], mark) in (("[", "]"), ("{", "}")) and expected in ("next", "first value", "first key"):
            opened.pop()
            expected = "next"
        else:
            return False
    return expected == "next" and not opened and not text[at:].strip(" \t\n\r")


def _strict_json_ok(text: str) -> bool:
    def reject(_):
        raise ValueError("not RFC 8259")

    try:
        # Numbers are checked but not converted: they may have any length.
        json.loads(text, parse_constant=reject, parse_int=str, parse_float=str)
    except RecursionError:
        return _deep_json_ok(text)
    except ValueError:
        return False
    return True


@F.pandas_udf(T.BooleanType())
def is_valid_json(lines: pd.Series) -> pd.Series:
    """True when the text is exactly one JSON value (RFC 8259), white space allowed around it.

    Spark's own parsers accept trailing text after the first value, so the
    strict check runs in Python, one Arrow batch at a time.  It only runs on
    lines that are not blank.
    """
    return lines.map(_strict_json_ok).astype(bool)


def log_lines_validation(lines: DataFrame) -> DataFrame:
    """Per account: rows, distinct lines, copies, empty lines, invalid JSON, usage lines."""
    blank = F.col("line").rlike(_BLANK_PATTERN)
    # Copies have equal flags, so the texts themselves are not shuffled.
    flagged = lines.select(
        "file_id",
        "line_no",
        "account_id",
        blank.alias("empty"),
        F.when(~blank, ~is_valid_json("line")).otherwise(F.lit(False)).alias("invalid_json"),
        is_usage_line("line").alias("usage"),
    )
    checked = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("copies_seen"))
    return checked.groupBy("account_id").agg(
        F.sum("copies_seen").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies_seen") - F.count(F.lit(1))).alias("copies"),
        F.count_if("empty").alias("empty"),
        F.count_if("invalid_json").alias("invalid_json"),
        F.count_if("usage").alias("usage"),
    )


# Reference SQL (DuckDB) for the checks above.
TURN_RECORDS_VALIDATION_SQL = f"""WITH r AS (
  SELECT record_id, count(*) AS copies_seen, first(account_id) AS account_id,
         first(session_id IS NULL) AS null_session, first(ts_text) AS ts_text,
         first(input_tokens IS NULL OR output_tokens IS NULL OR cache_read_input_tokens IS NULL
               OR cache_creation_input_tokens IS NULL) AS null_counter,
         first(ingested_at) AS ingested_at
  FROM turn_records GROUP BY record_id
),
t AS (SELECT *, {iso_ts('ts_text')} AS ts FROM r)
SELECT account_id, sum(copies_seen)::BIGINT AS rows, count(*) AS records,
       (sum(copies_seen) - count(*))::BIGINT AS copies,
       count(*) FILTER (WHERE null_session) AS null_session,
       count(*) FILTER (WHERE ts IS NULL) AS untimed,
       count(*) FILTER (WHERE null_counter) AS null_counter,
       count(*) FILTER (WHERE ts IS NOT NULL
                        AND make_timestamp(epoch_us(ingested_at)) > ts + INTERVAL 1 DAY) AS late
FROM t GROUP BY ALL"""
LOG_LINES_VALIDATION_SQL = """WITH l AS (
  SELECT file_id, line_no, count(*) AS copies_seen, first(account_id) AS account_id, first(line) AS line
  FROM log_lines GROUP BY file_id, line_no
),
c AS (
  SELECT account_id, copies_seen,
         regexp_full_match(line, '[ \t\n\r\x0B\f]*') AS empty,
         NOT regexp_full_match(line, '[ \t\n\r\x0B\f]*') AND NOT coalesce(json_valid(line), false) AS invalid_json,
         contains(line, '"assistant"') AND contains(line, '"input_tokens"') AS usage
  FROM l
)
SELECT account_id, sum(copies_seen)::BIGINT AS rows, count(*) AS lines,
       (sum(copies_seen) - count(*))::BIGINT AS copies,
       count(*) FILTER (WHERE empty) AS empty, count(*) FILTER (WHERE invalid_json) AS invalid_json,
       count(*) FILTER (WHERE usage) AS usage
FROM c GROUP BY ALL"""
