"""Readers: a tree of JSONL files, schema checks, missing roots."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.helpers import usage_line
from tokenlake.sources.lake import extract_turns, import_log_tree, read_log_files, read_log_tree
from tokenlake.sources.paths import MissingLogRoot
from tokenlake.sources.records import SchemaMismatch, read_turn_records


def test_log_tree_round_trip(spark, tmp_path):
    root = tmp_path / "logs"
    tree = {
        "_hidden proj/s9.jsonl": [usage_line("s9", "2026-11-02T10:00:00Z", 1, 1, 1, 6000)],
        "my proj+1/s1.jsonl": [usage_line("s1", "2026-11-01T10:00:00Z", 1, 2, 3, 6000), '{"type":"user"}',
                               usage_line("s1", "2026-11-01T10:01:00Z", 4, 5, 6, 7000)],
        "p/s2/subagents/agent-1.jsonl": [usage_line("s2", None, 1, 1, 1, 1)],
        "p/notes.txt": ["not a log"],
    }
    for rel, lines in tree.items():
        path = root / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
    files, lines = read_log_tree(spark, str(root), "acct")
    paths = sorted(r["file_path"] for r in files.collect())
    assert paths == ["_hidden proj/s9.jsonl", "my proj+1/s1.jsonl", "p/s2/subagents/agent-1.jsonl"]
    got = {(r["file_path"], r["line_no"]): r["line"] for r in lines.join(files, "file_id").collect()}
    for rel, expected in tree.items():
        if rel.endswith(".jsonl"):
            assert [got[(rel, n + 1)] for n in range(len(expected))] == expected
    turns = extract_turns(files, lines).join(files.select("file_id", "file_path"), "file_id")
    projects = sorted({r["project"] for r in turns.collect()})
    assert projects == ["_hidden proj", "my proj+1", "subagents"]


def test_missing_root_raises(spark, tmp_path):
    with pytest.raises(MissingLogRoot):
        read_log_tree(spark, str(tmp_path / "absent"), "acct")
    with pytest.raises(MissingLogRoot):
        read_log_files(spark, str(tmp_path / "absent.parquet"))


def test_turn_records_schema_is_checked(spark, tmp_path):
    bad = str(tmp_path / "bad.parquet")
    spark.range(3).select(F.col("id").alias("record_id"), F.lit(1).alias("seq")).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_turn_records(spark, bad)


def test_tables_read_with_declared_schema(spark, data_root):
    df = read_turn_records(spark, os.path.join(data_root, "sf0.001", "turn_records.parquet"))
    assert [f.name for f in df.schema.fields][:3] == ["record_id", "account_id", "project"]


def test_tree_round_trip_matches_tables(spark, data_root, tmp_path):
    """Write the smallest lake out as a tree of files, read it back, compare."""
    from tokenlake.plans import catalog
    from tokenlake.sources.lake import distinct_lines, read_log_lines

    d = f"{data_root}/sf0.001"
    files = read_log_files(spark, catalog.table_path(d, "log_files"))
    lines = distinct_lines(read_log_lines(spark, catalog.table_path(d, "log_lines")))
    one = files.select("account_id").orderBy("account_id").first()["account_id"]
    mine = files.where(F.col("account_id") == one).where(F.col("file_path").endswith(".jsonl"))
    root = tmp_path / "tree"
    by_file = {}
    for r in lines.join(mine.select("file_id", "file_path"), "file_id").collect():
        by_file.setdefault(r["file_path"], []).append((r["line_no"], r["line"]))
    for path, rows in by_file.items():
        target = root / path
        target.parent.mkdir(parents=True, exist_ok=True)
        rows.sort()
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        target.write_text("\n".join(t for _, t in rows) + "\n", encoding="utf-8")
    tree_files, tree_lines = read_log_tree(spark, str(root), one)
    a = extract_turns(tree_files, tree_lines).join(tree_files, "file_id").select(
        "file_path", "line_no", "session_id", "ts_text", "input_tokens", "output_tokens"
    )
    b = extract_turns(mine, lines).join(mine, "file_id").select(
        "file_path", "line_no", "session_id", "ts_text", "input_tokens", "output_tokens"
    )
    assert a.count() > 0
    assert sorted(a.collect()) == sorted(b.collect())


def test_log_tree_leaves_old_files_unread(spark, tmp_path):
    for name, age_days in (("new", 1), ("old", 30)):
        path = tmp_path / "logs" / "p" / f"{name}.jsonl"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("{}\n")
        when = datetime.now().timestamp() - age_days * 86400
        os.utime(path, (when, when))
    files, lines = read_log_tree(spark, str(tmp_path / "logs"), "a", datetime.now(timezone.utc) - timedelta(days=7))
    assert {r["file_path"] for r in files.collect()} == {"p/new.jsonl", "p/old.jsonl"}
    assert [r["file_path"] for r in lines.join(files, "file_id").collect()] == ["p/new.jsonl"]


def test_import_reads_names_that_spark_skips(spark, tmp_path):
    line = usage_line("s", "2026-11-01T10:00:00Z", 1, 2, 3, 4)
    names = ["_p/.deep/_s.jsonl", "p/.s.jsonl", "a b%20+/é.jsonl", "p/x/subagents/t.jsonl", "p/old.jsonl", "p/s.jsonl.bak"]
    for name in names:
        path = tmp_path / "acct" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"\r\n{line}\rstill the second line\n\n{line[:-1]}")
    os.utime(tmp_path / "acct" / "p" / "old.jsonl", (1e9, 1e9))
    rows = import_log_tree(spark, str(tmp_path)).collect()
    expected = [(name, n, name.split("/")[-2]) for name in names[:3] for n in (2, 4)]
    assert sorted((r["file_path"], r["line_no"], r["project"]) for r in rows) == sorted(expected)
    assert {r["account_id"] for r in rows} == {"acct"} and {r["cache_creation_input_tokens"] for r in rows} == {4}
    with pytest.raises(MissingLogRoot):
        import_log_tree(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("part_bytes", [1, 2, 3, 7, 1000])
@pytest.mark.parametrize("folder", ["a", "_a"])
def test_long_files_are_read_in_parts(spark, tmp_path, folder, part_bytes):
    texts = {f"{folder}/one.jsonl": "x\n\nlonger line\ny", f"{folder}/two.jsonl": "\n\n", f"{folder}/empty.jsonl": ""}
    (tmp_path / folder).mkdir()
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", f"{part_bytes}b")
    try:
        files, lines = read_log_tree(spark, str(tmp_path), "acct")
        got = lines.join(files, "file_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    expected = [("one", 1, "x"), ("one", 2, ""), ("one", 3, "longer line"), ("one", 4, "y"), ("two", 1, ""), ("two", 2, "")]
    assert sorted((r["file_path"], r["line_no"], r["line"]) for r in got) == [(f"{folder}/{name}.jsonl", n, line) for name, n, line in expected]
