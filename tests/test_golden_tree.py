"""A small log tree whose rows sit on every threshold, through both readings.

Nine turns in one account: exactly 5,000 and 5,001 tokens of context,
exactly 20% read from cache, gaps of exactly 300 s and 5 h, exactly 200K
and one token above 400K, a text day that differs from the UTC day, an
all-zero session and a file two levels deep.  Two decoys (a sub-agent file
and a file last modified eight days earlier) must change nothing.  All
records are made up for the test.
"""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import FILES_DDL, LINES_DDL, T0, usage_line
from tokenlake.operators import diagnostics, rules, series
from tokenlake.operators.turns import cache_timeline
from tokenlake.plans import jobs
from tokenlake.sources.lake import extract_turns, log_turns_as_turns

ROWS = [
    ("alpha/a.jsonl", "aaaaaaaa-1", "2024-03-01T09:00:00Z", 1000, 200, 0, 4000),
    ("alpha/a.jsonl", "aaaaaaaa-1", "2024-03-01T09:01:00Z", 1, 300, 0, 5000),
    ("alpha/a.jsonl", "aaaaaaaa-1", "2024-03-01T09:06:00Z", 0, 500, 2000, 8000),
    ("alpha/a.jsonl", "aaaaaaaa-1", "2024-03-01T14:00:00Z", 1000, 1000, 9000, 190000),
    ("alpha/b.jsonl", "bbbbbbbb-2", "2024-03-01T23:59:59Z", 1, 2000, 390000, 10000),
    ("alpha/b.jsonl", "bbbbbbbb-2", "2024-03-02T00:00:01Z", 500, 700, 50000, None),
    ("beta/c.jsonl", "cccccccc-3", "2024-03-03T01:00:00+08:00", 1, 100, 200000, 0),
    ("beta/d.jsonl", "dddddddd-4", "2024-03-02T10:00:00Z", 0, 0, 0, 0),
    ("beta/deep/e.jsonl", "eeeeeeee-5", "2024-03-02T11:00:00Z", 100, 100, 6000, 0),
]
DECOYS = [
    ("alpha/a/subagents/x.jsonl", "xxxxxxxx-9", "2024-03-02T12:00:00Z", 900000, 0, 0, 0),
    ("beta/old.jsonl", "oooooooo-9", "2024-03-02T12:00:00Z", 900000, 0, 0, 0),
]


@pytest.fixture(scope="module")
def lake(spark):
    paths = sorted({r[0] for r in ROWS + DECOYS})
    file_ids = {p: i + 1 for i, p in enumerate(paths)}
    files = [
        (file_ids[p], "acct", p, T0 - (timedelta(days=8) if p == "beta/old.jsonl" else timedelta(hours=1)))
        for p in paths
    ]
    lines, counters = [], {}
    for path, sid, ts, inp, out, cr, cc in ROWS + DECOYS:
        n = counters.get(path, 0)
        lines.append((file_ids[path], n + 1, "acct", usage_line(sid, ts, inp, out, cr, cc)))
        lines.append((file_ids[path], n + 2, "acct", '{"type":"user"}'))
        counters[path] = n + 2
    return spark.createDataFrame(files, FILES_DDL), spark.createDataFrame(lines, LINES_DDL)


def test_report(lake):
    files, lines = lake
    row = jobs.account_reports(files, lines, 7, T0).first().asDict()
    top = json.loads(row.pop("top_expensive"))
    assert row == {
        "account_id": "acct",
        "period": "2024-03-01 ~ 2024-03-03",
        "sessions_analyzed": 5,
        "total_turns": 9,
        "avg_final_context_k": 161,
        "max_context_k": 400,
        "sessions_over_200k": 2,
        "sessions_over_400k": 1,
        "cache_hit_rate_pct": 77.8,
        "cache_misses": 2,
        "total_input_k": 2,
        "total_output_k": 4,
        "total_cache_read_k": 657,
        "total_cache_creation_k": 217,
        "extra_tokens_from_misses_k": 290,
    }
    assert top == [
        {"session": "bbbbbbbb", "project": "alpha", "max_context_k": 400, "total_tokens_k": 453},
        {"session": "cccccccc", "project": "beta", "max_context_k": 200, "total_tokens_k": 200},
        {"session": "aaaaaaaa", "project": "alpha", "max_context_k": 200, "total_tokens_k": 222},
    ]


def test_report_json_is_nested(spark, lake):
    files, lines = lake
    text = jobs.context_report_job(spark, files, lines, None, 7, T0).first()["report_json"]
    body = json.loads(text)
    assert body["top_expensive"][0]["session"] == "bbbbbbbb"
    assert body["cache_hit_rate_pct"] == 77.8


def test_no_files_gives_error_object(spark, lake):
    files, lines = lake
    later = T0 + timedelta(days=30)
    text = jobs.context_report_job(spark, files, lines, None, 7, later).first()["report_json"]
    assert "error" in json.loads(text)


def test_rules(lake):
    files, lines = lake
    fired = {r["rule"] for r in rules.recommendations(jobs.account_reports(files, lines, 7, T0)).collect() if r["fired"]}
    assert fired == {"oversized_sessions", "low_hit_rate", "frequent_misses", "verbose_output"}


def _report_turns(lake):
    files, lines = lake
    return jobs.report_turns(files, lines, 7, T0)


def test_idle_gaps(lake):
    rows = diagnostics.idle_gap_misses(_report_turns(lake)).collect()
    got = {r["gap_class"]: (r["turns"], r["eligible"], r["misses"]) for r in rows}
    assert got == {"first": (5, 3, 0), "short": (3, 3, 1), "long": (1, 1, 1)}


def test_wrapup_points(lake):
    rows = diagnostics.wrapup_points(_report_turns(lake)).collect()
    assert [(r["session_id"], r["turn_index"], r["turns_after"], r["tokens_after"]) for r in rows] == [
        ("bbbbbbbb-2", 0, 1, 51200)
    ]


def test_usage_blocks(lake):
    assert diagnostics.usage_blocks(_report_turns(lake)).count() == 5


def test_series(lake):
    files, lines = lake
    turns = jobs.series_turns(files, lines, 7, T0)
    counts = series.series_counts(turns).first()
    assert (counts["sessions"], counts["turns"]) == (3, 6)
    daily = {r["day"].isoformat(): r["total_tokens"] for r in series.daily_tokens(turns).collect()}
    assert daily == {"2024-03-01": 618802, "2024-03-02": 251301}
    hist = {r["bin"]: r["sessions"] for r in series.peak_histogram(series.file_rollup(turns)).collect()}
    assert hist == {b: (2 if b == 0 else 1 if b == 19 else 0) for b in range(20)}
    curves = series.top_growth_curves(turns).orderBy("rank", "turn_index").collect()
    by_file = {}
    for r in curves:
        by_file.setdefault(r["file_path"], []).append(r["context_k"])
    assert by_file == {"alpha/b.jsonl": [400.001, 50.5], "beta/c.jsonl": [200.001], "alpha/a.jsonl": [5.001, 10.0, 200.0]}
    outcomes = [r["outcome"] for r in cache_timeline(turns).collect()]
    assert sorted(outcomes) == ["hit"] * 4 + ["miss"] * 2


def test_series_reading_needs_no_type_key(spark, lake):
    files, lines = lake
    legacy = spark.createDataFrame(
        [(1, 99, "acct", '{"role":"assistant","sessionId":"z","input_tokens":9000}')], LINES_DDL
    )
    both = lines.unionByName(legacy)
    report = extract_turns(files, both).where("has_type").count()
    series_n = log_turns_as_turns(extract_turns(files, both), files).where(F.col("context") > 5000).count()
    assert report == extract_turns(files, lines).count()
    assert series_n == log_turns_as_turns(extract_turns(files, lines), files).where(F.col("context") > 5000).count() + 1
