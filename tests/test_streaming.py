"""Streams over several micro-batches and restarts equal the batch results.

The turn records and log lines here are made up for the tests.
"""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import FILES_DDL, LINES_DDL, T0, records_df, sort_rows, usage_line
from tokenlake.operators.breakdowns import daily_cache_hit_rate
from tokenlake.operators.diagnostics import usage_blocks
from tokenlake.operators.series import daily_tokens
from tokenlake.plans.ingest import read_turns_table
from tokenlake.sources.lake import extract_turns
from tokenlake.sources.records import canonical_turns
from tokenlake.streaming import streams


def _records(spark):
    rows = []
    rid = 0
    for day in range(4):
        for i in range(12):
            rid += 1
            ts = T0 + timedelta(days=day, hours=i * 2, minutes=i)
            rows.append(
                dict(
                    record_id=rid,
                    account_id="acct_a" if i % 3 else "acct_b",
                    session_id=None if i == 5 else f"s{day}-{i % 4}",
                    ts_text=None if i == 7 else ts.strftime("%Y-%m-%dT%H:%M:%SZ"),
                    input_tokens=10 * i,
                    output_tokens=None if i == 3 else 100,
                    cache_read_input_tokens=(i * 40000) if i % 2 else 0,
                    cache_creation_input_tokens=9000 + i * 1000,
                    ingested_at=T0 + timedelta(days=day, hours=i * 2 + 1),
                )
            )
    # A record that arrives ten days after its turn.
    rows.append(
        dict(record_id=999, account_id="acct_a", session_id="s0-1", ts_text="2026-12-01T01:30:00Z",
             input_tokens=1, output_tokens=1, cache_read_input_tokens=0, cache_creation_input_tokens=450000,
             ingested_at=T0 + timedelta(days=10))
    )
    return rows


def _land(spark, rows, folder, start, end):
    df = records_df(spark, rows[start:end])
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def landing(spark, tmp_path):
    rows = _records(spark)
    # Copies: some records delivered twice, in the same and in a later file.
    copies = [rows[3], rows[3], rows[20]]
    return rows, copies, str(tmp_path / "landing"), str(tmp_path)


def _run(spark, agg, keys, root):
    streams.run_update_stream(agg, f"{root}/changes", f"{root}/checkpoint", keys)
    return streams.latest_state(spark, f"{root}/changes", keys)


def test_stream_ingest_restarts_without_duplicates(spark, tmp_path):
    files = spark.createDataFrame(
        [(1, "acct", "p/a.jsonl", T0), (2, "acct", "p/b.jsonl.bak", T0)], FILES_DDL
    )
    line_rows = [
        (1, n, "acct", usage_line("s", f"2026-11-0{1 + n % 3}T10:00:00Z", n, 1, 0, 6000)) for n in range(1, 9)
    ] + [(1, 9, "acct", '{"type":"user"}'), (2, 1, "acct", usage_line("s", None, 1, 1, 1, 1))]
    folder = str(tmp_path / "lines")
    out, ckpt = str(tmp_path / "turns"), str(tmp_path / "ckpt")
    lines_df = spark.createDataFrame(line_rows, LINES_DDL)
    lines_df.limit(5).coalesce(1).write.mode("append").parquet(folder)
    stream = streams.stream_log_turns(streams.read_line_stream(spark, folder, 1))
    streams.run_append_stream(stream, out, ckpt)
    # A copy of an already written line, plus the rest of the lines.
    spark.createDataFrame(line_rows[2:], LINES_DDL).coalesce(1).write.mode("append").parquet(folder)
    stream = streams.stream_log_turns(streams.read_line_stream(spark, folder, 1))
    streams.run_append_stream(stream, out, ckpt)
    # Lines wait in the table until their file is listed.
    assert streams.listed_turns(read_turns_table(spark, out), files.where("file_id = 2")).isEmpty()
    got = streams.listed_turns(read_turns_table(spark, out), files)
    expected = extract_turns(files.where(F.col("file_path").endswith(".jsonl")), lines_df)
    assert sort_rows(got.collect()) == sort_rows(expected.collect())


def test_copies_a_year_late_count_once_without_state(spark, tmp_path):
    rows = _records(spark)
    folder, root = str(tmp_path / "landing"), str(tmp_path / "daily")
    later = [dict(r, record_id=5000 + i, ingested_at=T0 + timedelta(days=400 + i)) for i, r in enumerate(rows[:6])]
    for part in (rows[:30], rows[30:], later[:3] + rows[:5], rows[2:3] + later):
        _land(spark, part, folder, 0, len(part))
        query = streams.run_daily_tokens(streams.read_record_stream(spark, folder, 1), root)
        assert not query.lastProgress or not query.lastProgress["stateOperators"]
    expected = daily_tokens(canonical_turns(records_df(spark, rows + later)))
    assert sort_rows(streams.daily_tokens_so_far(spark, root).collect()) == sort_rows(expected.collect())
    # A batch that is run again after it was stopped replaces what it wrote.
    batch = records_df(spark, [dict(rows[1], record_id=9000)])
    assert [streams.unseen_records(batch, 99, f"{root}/seen").count() for _ in range(2)] == [1, 1]
    assert streams.unseen_records(batch, 100, f"{root}/seen").isEmpty()
