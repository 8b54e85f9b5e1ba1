"""Reference SQL (DuckDB dialect) shared by the per-query reference queries.

Each operator module keeps, beside its code, a SQL text stating what its query
returns over the same tables registered as views (``turn_records``,
``log_files``, ``log_lines``, ``accounts``).  Tests run both and compare.
These fragments define the canonical turns and the parsed lake lines once.
"""

# ISO-8601 instant as accepted by the turn-time parser; the guards mirror the
# field ranges Spark's timestamp cast enforces (hour below 24, offset minutes
# below 60, offset at most 18 h).
ISO_TS_SQL = """CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
          AND substr({t}, 12, 2) <= '23'
          AND NOT regexp_matches({t}, '[+-](19|2[0-9]|[3-9][0-9]):[0-9]{{2}}$')
          AND NOT regexp_matches({t}, '[+-][0-9]{{2}}:[6-9][0-9]$')
          AND NOT regexp_matches({t}, '[+-]18:(0[1-9]|[1-5][0-9])$')
     THEN make_timestamp(epoch_us(try_cast(CASE WHEN regexp_matches({t}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {t} ELSE {t} || 'Z' END AS TIMESTAMPTZ)))
END"""


def iso_ts(expr: str) -> str:
    """SQL for the parsed UTC instant (naive TIMESTAMP) of a text column."""
    return ISO_TS_SQL.format(t=expr)


# Canonical turns: one row per record_id, NULL counters as 0, time parsed,
# sizes and the miss flag derived.  Ends inside a WITH list, so a query
# appends ``, more AS (...)`` or a final SELECT.
TURNS_CTE = f"""WITH rec AS (
  SELECT * FROM turn_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at) = 1
),
base AS (
  SELECT record_id, account_id, project, file_path, seq,
         coalesce(session_id, 'unknown') AS session_id, ts_text,
         coalesce(input_tokens, 0) AS input_tokens,
         coalesce(output_tokens, 0) AS output_tokens,
         coalesce(cache_read_input_tokens, 0) AS cache_read_input_tokens,
         coalesce(cache_creation_input_tokens, 0) AS cache_creation_input_tokens,
         {iso_ts('ts_text')} AS ts
  FROM rec
),
turns AS (
  SELECT *, CAST(ts AS DATE) AS day,
         input_tokens + cache_read_input_tokens + cache_creation_input_tokens AS context,
         input_tokens + cache_read_input_tokens + cache_creation_input_tokens + output_tokens AS total,
         CASE WHEN input_tokens + cache_read_input_tokens + cache_creation_input_tokens = 0 THEN NULL
              ELSE cache_read_input_tokens * 100.0
                   / (input_tokens + cache_read_input_tokens + cache_creation_input_tokens)::DOUBLE
         END AS hit_pct,
         (input_tokens + cache_read_input_tokens + cache_creation_input_tokens) > 5000
           AND cache_read_input_tokens * 100
               < (input_tokens + cache_read_input_tokens + cache_creation_input_tokens) * 20 AS is_miss
  FROM base
)
"""


def pct_sql(part: str, whole: str) -> str:
    """One-decimal percentage rounded half up, in integers; 0 when ``whole`` is 0."""
    return (
        f"CASE WHEN ({whole}) > 0 THEN ((2000 * ({part})::HUGEINT + ({whole})) // (2 * ({whole})))::DOUBLE / 10"
        f" ELSE 0.0 END"
    )


_WS = "[ \\t\\n\\r]*"


def counter_sql(key: str) -> str:
    return f"coalesce(try_cast(regexp_extract(line, '\"{key}\"{_WS}:{_WS}([0-9]+)', 1) AS BIGINT), 0)"


def quoted_sql(key: str) -> str:
    pat = f'"{key}"{_WS}:{_WS}"([^"]*)"'
    return f"CASE WHEN regexp_matches(line, '{pat}') THEN regexp_extract(line, '{pat}', 1) END"


PROJECT_SQL = "CASE WHEN len(string_split(file_path, '/')) >= 2 THEN string_split(file_path, '/')[-2] END"

# Distinct physical lines of .jsonl files, with path and project.
LINES_CTE = f"""lines AS (
  SELECT DISTINCT ON (l.file_id, l.line_no) l.file_id, l.line_no, l.account_id, l.line,
         f.file_path, f.modified_at, {PROJECT_SQL} AS project
  FROM log_lines l JOIN log_files f USING (file_id)
  WHERE f.file_path LIKE '%.jsonl'
)"""

# Usage lines parsed into turn rows (every .jsonl file).
LOG_TURNS_CTE = f"""WITH {LINES_CTE},
log_turns AS (
  SELECT account_id, file_id, line_no, file_path, project,
         coalesce(nullif({quoted_sql('sessionId')}, ''), 'unknown') AS session_id,
         {quoted_sql('timestamp')} AS ts_text,
         {counter_sql('input_tokens')} AS input_tokens,
         {counter_sql('output_tokens')} AS output_tokens,
         {counter_sql('cache_read_input_tokens')} AS cache_read_input_tokens,
         {counter_sql('cache_creation_input_tokens')} AS cache_creation_input_tokens,
         contains(line, '"type"') AS has_type
  FROM lines
  WHERE contains(line, '"assistant"') AND contains(line, '"input_tokens"')
),
log_turns_t AS (
  SELECT *, {iso_ts('ts_text')} AS ts FROM log_turns
)
"""

LOG_TURN_SELECT = """SELECT account_id, file_id, line_no, project, session_id, ts_text, ts,
       input_tokens, output_tokens, cache_read_input_tokens, cache_creation_input_tokens, has_type
FROM log_turns_t"""
