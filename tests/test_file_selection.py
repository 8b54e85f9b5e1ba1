"""Which files each reading selects, on hand-made listings."""

from datetime import timedelta

from tests.helpers import FILES_DDL, LINES_DDL, T0
from tokenlake.sources.lake import (
    exclude_subagents,
    jsonl_files,
    project_files,
    recent_files,
    scan_log_lines,
)

PATHS = [
    "p/a.jsonl",
    "p/s/subagents/agent-1.jsonl",
    "p/subagents-old/b.jsonl",
    "p/Subagents/c.jsonl",
    "p/subagents",
    "p/archive/d.jsonl",
    "p/e.jsonl.bak",
    "my proj+1/f.jsonl",
    "_hidden/g.jsonl",
    ".dot/h.jsonl",
    "top.jsonl",
    "p/upper.JSONL",
]


def _files(spark):
    rows = [(i + 1, "acct", p, T0 - timedelta(days=i)) for i, p in enumerate(PATHS)]
    return spark.createDataFrame(rows, FILES_DDL)


def _paths(df):
    return sorted(r["file_path"] for r in df.collect())


def test_exclude_subagents_only_exact_directory(spark):
    kept = _paths(exclude_subagents(_files(spark)))
    assert "p/s/subagents/agent-1.jsonl" not in kept
    for p in ("p/subagents-old/b.jsonl", "p/Subagents/c.jsonl", "p/subagents"):
        assert p in kept


def test_jsonl_and_project_files(spark):
    files = _files(spark)
    jsonl = _paths(jsonl_files(files))
    assert "p/e.jsonl.bak" not in jsonl and "p/upper.JSONL" not in jsonl
    assert {"_hidden/g.jsonl", ".dot/h.jsonl", "top.jsonl", "p/archive/d.jsonl"} <= set(jsonl)
    assert _paths(project_files(files)) == sorted(
        ["p/a.jsonl", "my proj+1/f.jsonl", "_hidden/g.jsonl", ".dot/h.jsonl"]
    )


def test_recent_files_cutoff_is_inclusive(spark):
    files = _files(spark).unionByName(
        spark.createDataFrame([(99, "acct", "p/later.jsonl", T0 + timedelta(hours=1))], FILES_DDL)
    )
    kept = _paths(recent_files(files, 7, T0))
    # Index i was modified i days before T0: 0..7 stay (7 exactly on the cutoff).
    assert kept == sorted(PATHS[:8] + ["p/later.jsonl"])
    assert _paths(recent_files(files, 7, "2026-12-01T00:00:00Z")) == kept


def test_scan_keeps_project_names_whole(spark):
    files = _files(spark)
    lines = spark.createDataFrame(
        [(8, 1, "acct", "x"), (8, 1, "acct", "x"), (8, 2, "acct", ""), (9, 1, "acct", "y"), (11, 1, "acct", "z")],
        LINES_DDL,
    )
    rows = {(r["file_id"], r["line_no"]): r for r in scan_log_lines(files, lines).collect()}
    assert set(rows) == {(8, 1), (8, 2), (9, 1), (11, 1)}
    assert rows[(8, 1)]["project"] == "my proj+1"
    assert rows[(9, 1)]["project"] == "_hidden"
    assert rows[(11, 1)]["project"] is None
    assert rows[(8, 2)]["line"] == ""
