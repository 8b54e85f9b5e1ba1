"""Small builders shared by the tests."""

import json
from datetime import datetime, timezone

import duckdb

RECORD_DDL = (
    "record_id bigint, account_id string, project string, file_path string, seq bigint, "
    "session_id string, ts_text string, input_tokens bigint, output_tokens bigint, "
    "cache_read_input_tokens bigint, cache_creation_input_tokens bigint, ingested_at timestamp"
)
FILES_DDL = "file_id bigint, account_id string, file_path string, modified_at timestamp"
LINES_DDL = "file_id bigint, line_no bigint, account_id string, line string"

T0 = datetime(2026, 12, 1, tzinfo=timezone.utc)


def records_df(spark, rows):
    """rows: dicts with any of the record columns; the rest default."""
    out = []
    for i, r in enumerate(rows):
        out.append(
            (
                r.get("record_id", i + 1),
                r.get("account_id", "acct_a"),
                r.get("project", "proj"),
                r.get("file_path", "proj/s.jsonl"),
                r.get("seq", i + 1),
                r.get("session_id", "s1"),
                r.get("ts_text"),
                r.get("input_tokens"),
                r.get("output_tokens"),
                r.get("cache_read_input_tokens"),
                r.get("cache_creation_input_tokens"),
                r.get("ingested_at", T0),
            )
        )
    return spark.createDataFrame(out, RECORD_DDL)


def usage_line(session, ts, inp, out, cr, cc, kind="assistant"):
    """A log record with the usage nested under message.usage; None leaves a key out.

    The records are made up for the tests; they only mimic the shape of
    assistant turns in session logs.
    """
    usage = {}
    for k, v in (
        ("input_tokens", inp),
        ("output_tokens", out),
        ("cache_read_input_tokens", cr),
        ("cache_creation_input_tokens", cc),
    ):
        if v is not None:
            usage[k] = v
    rec = {"type": kind, "message": {"role": "assistant", "usage": usage}}
    if session is not None:
        rec["sessionId"] = session
    if ts is not None:
        rec["timestamp"] = ts
    return json.dumps(rec, separators=(",", ":"))


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def sort_rows(rows):
    return sorted(
        (tuple(norm(x) for x in r) for r in rows),
        key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r),
    )


def duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("accounts", "log_files", "log_lines", "turn_records"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


