"""Hand-off sheets: what the next session has to know about an earlier one.

A session that is wrapped up goes on in a new one, which starts from the last
prompt and the files that were worked on.  Both stand in the log lines, as JSON.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenlake.functions.expressions import parse_iso_instant
from tokenlake.functions.sql import LINES_CTE, iso_ts
from tokenlake.sources.lake import exclude_subagents, jsonl_files

_FACTS = T.StructType([T.StructField(name, T.StringType()) for name in ("session_id", "ts_text", "prompt")]).add(
    "files", T.ArrayType(T.StringType())
)


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _text(value: object) -> str | None:
    """The value if it is text; halves of characters, which no file can hold, become question marks."""
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None


def facts_of_line(line: str) -> tuple[str | None, str | None, str | None, list[str]]:
    """Session, time text, prompt and files named by one log line; all empty where it belongs to no session."""
    nothing = (None, None, None, [])
    try:
        # Numbers play no part here, and may have any length.
        record = json.loads(line, parse_constant=_reject, parse_int=lambda _: None, parse_float=lambda _: None)
    except (ValueError, RecursionError):
        return nothing
    session = _text(record.get("sessionId")) if isinstance(record, dict) else None
    if not session:
        return nothing
    message = record.get("message")
    content = message.get("content") if isinstance(message, dict) else None
    prompt = _text(content) if record.get("type") == "user" else None
    parts = content if isinstance(content, list) else []
    inputs = [p.get("input") for p in parts if isinstance(p, dict) and p.get("type") == "tool_use"]
    paths = [_text(i.get("path")) for i in inputs if isinstance(i, dict)]
    return session, _text(record.get("timestamp")), prompt, [p for p in paths if p is not None]


@F.pandas_udf(_FACTS)
def _facts(lines: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([facts_of_line(line) for line in lines], columns=_FACTS.names)


def session_handoffs(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per session with a prompt or a file: its last prompt and the files that tools were given, one a line.

    Reads the ``.jsonl`` files outside ``subagents`` folders.  Only lines that are
    one complete JSON object with a session id count; those nested more deeply
    than Python's parser follows do not.  Prompts are ordered by time, untimed
    first, then by file and line.  A line that was delivered twice changes
    nothing, so copies are not removed; each task sends one prompt a session.
    """
    text = F.col("line")
    # Any of these names may also be written with escapes.
    named = text.contains("sessionId") & (text.contains("tool_use") | text.contains("user"))
    chosen = exclude_subagents(jsonl_files(files)).select("file_id", "file_path")
    parsed = lines.where(named | text.contains("\\u00")).select("file_id", "line_no", "account_id", _facts("line").alias("facts"))
    known = parsed.select("file_id", "line_no", "account_id", "facts.*").where(
        F.col("prompt").isNotNull() | (F.size("files") > 0)
    )
    place = F.struct(parse_iso_instant("ts_text").alias("ts"), "file_path", "line_no")
    facts = known.join(chosen, "file_id").select(
        "account_id", "session_id", "prompt", F.when(F.col("prompt").isNotNull(), place).alias("place"), F.explode_outer("files").alias("file")
    )
    return facts.groupBy("account_id", "session_id").agg(
        F.max_by("prompt", "place").alias("last_prompt"),
        F.array_join(F.array_sort(F.collect_set("file")), "\n").alias("key_files"),
    )


# Reference SQL (DuckDB); see tokenlake.functions.sql.
SESSION_HANDOFFS_SQL = f"""WITH {LINES_CTE}, j AS (
  SELECT account_id, file_path, line_no, CASE WHEN json_valid(line) THEN line::JSON END AS o
  FROM lines WHERE NOT regexp_matches(file_path, '(^|/)subagents/')
), r AS (
  SELECT *, o->>'$.sessionId' AS session_id, CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN o->>'$.timestamp' END AS ts_text,
         CASE WHEN json_type(o, '$.type') = 'VARCHAR' AND o->>'$.type' = 'user' AND json_type(o, '$.message.content') = 'VARCHAR'
              THEN o->>'$.message.content' END AS prompt
  FROM j WHERE json_type(o) = 'OBJECT' AND json_type(o, '$.sessionId') = 'VARCHAR' AND o->>'$.sessionId' <> ''
), p AS (
  SELECT account_id, session_id, last(prompt ORDER BY {iso_ts('ts_text')} ASC NULLS FIRST, file_path, line_no) AS last_prompt
  FROM r WHERE prompt IS NOT NULL GROUP BY ALL
), u AS (
  SELECT account_id, session_id, unnest((o->'$.message.content')::JSON[]) AS use
  FROM r WHERE json_type(o, '$.message.content') = 'ARRAY'
), f AS (
  SELECT account_id, session_id, string_agg(DISTINCT use->>'$.input.path', chr(10) ORDER BY use->>'$.input.path') AS key_files
  FROM u WHERE use->>'$.type' = 'tool_use' AND json_type(use, '$.input.path') = 'VARCHAR' GROUP BY ALL
)
SELECT account_id, session_id, last_prompt, coalesce(key_files, '') AS key_files
FROM p FULL JOIN f USING (account_id, session_id)"""
