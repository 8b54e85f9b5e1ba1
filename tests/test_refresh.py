"""The incremental refresh ends equal to a full parse of the current lake.

The small lakes here are made up for the tests.
"""

import shutil
from datetime import timedelta

from tests.helpers import FILES_DDL, LINES_DDL, T0, sort_rows, usage_line
from tokenlake.plans.ingest import ingest_log_turns, read_turns_table, refresh_log_turns


def _lake(spark, files, lines):
    return spark.createDataFrame(files, FILES_DDL), spark.createDataFrame(lines, LINES_DDL)


def _line(fid, n, day, ctx):
    return (fid, n, "acct", usage_line(f"s{fid}", f"2026-11-{day:02d}T10:00:00Z", 1, 1, 0, ctx))


def test_refresh_matches_full_parse(spark, tmp_path):
    table = str(tmp_path / "turns")
    old_files = [(1, "acct", "p/a.jsonl", T0), (2, "acct", "p/b.jsonl", T0), (3, "acct", "p/gone.jsonl", T0)]
    old_lines = [_line(1, 1, 1, 6000), _line(2, 1, 2, 7000), _line(3, 1, 3, 8000), (3, 2, "acct", "")]
    ingest_log_turns(spark, *_lake(spark, old_files, old_lines), table)

    # b changed (new time, a line added), gone vanished (its day empties), c is new.
    new_files = [(1, "acct", "p/a.jsonl", T0), (2, "acct", "p/b.jsonl", T0 + timedelta(hours=1)),
                 (4, "acct", "q/c.jsonl", T0 + timedelta(hours=2))]
    new_lines = [_line(1, 1, 1, 6000), _line(2, 1, 2, 7000), _line(2, 2, 4, 9000), _line(4, 1, 1, 5000),
                 (4, 2, "acct", usage_line(None, None, 1, 1, 1, 1))]
    files, lines = _lake(spark, new_files, new_lines)
    got = refresh_log_turns(spark, files, lines, table)
    full = ingest_log_turns(spark, files, lines, str(tmp_path / "full"))
    assert sort_rows(got.collect()) == sort_rows(full.collect())
    assert sorted(r["line_no"] for r in got.where("file_id = 4").collect()) == [1, 2]


def test_refresh_without_change_writes_nothing(spark, tmp_path):
    table = str(tmp_path / "turns")
    files, lines = _lake(spark, [(1, "acct", "p/a.jsonl", T0)], [_line(1, 1, 1, 6000), _line(1, 2, 2, 6500)])
    ingest_log_turns(spark, files, lines, table)
    before = sorted(p.name for p in (tmp_path / "turns").rglob("*.parquet"))
    refreshed = refresh_log_turns(spark, files, lines, table)
    after = sorted(p.name for p in (tmp_path / "turns").rglob("*.parquet"))
    assert before == after
    assert refreshed.count() == 2
    assert sort_rows(read_turns_table(spark, table).collect()) == sort_rows(refreshed.collect())


def test_refresh_touches_only_changed_days(spark, tmp_path):
    table = str(tmp_path / "turns")
    files = [(1, "acct", "p/a.jsonl", T0), (2, "acct", "p/b.jsonl", T0)]
    lines = [_line(1, 1, 1, 6000), _line(2, 1, 2, 7000)]
    ingest_log_turns(spark, *_lake(spark, files, lines), table)
    day1 = sorted(p.name for p in (tmp_path / "turns" / "day=2026-11-01").glob("*.parquet"))
    changed = [(1, "acct", "p/a.jsonl", T0), (2, "acct", "p/b.jsonl", T0 + timedelta(minutes=5))]
    refresh_log_turns(spark, *_lake(spark, changed, [_line(1, 1, 1, 6000), _line(2, 1, 2, 7500)]), table)
    assert sorted(p.name for p in (tmp_path / "turns" / "day=2026-11-01").glob("*.parquet")) == day1
    row = read_turns_table(spark, table).where("file_id = 2").first()
    assert row["cache_creation_input_tokens"] == 7500


def test_two_refreshes_in_a_row(spark, tmp_path):
    table = str(tmp_path / "turns")
    state = [(1, "acct", "p/a.jsonl", T0)]
    lines = [_line(1, 1, 1, 6000)]
    ingest_log_turns(spark, *_lake(spark, state, lines), table)
    state = state + [(2, "acct", "p/b.jsonl", T0)]
    lines = lines + [_line(2, 1, 3, 7000), _line(2, 2, 5, 8000)]
    refresh_log_turns(spark, *_lake(spark, state, lines), table)
    # b moves its rows off day 5 and a vanishes.
    state = [(2, "acct", "p/b.jsonl", T0 + timedelta(hours=3))]
    lines = [_line(2, 1, 3, 7000), _line(2, 2, 6, 8000)]
    files_df, lines_df = _lake(spark, state, lines)
    got = refresh_log_turns(spark, files_df, lines_df, table)
    full = ingest_log_turns(spark, files_df, lines_df, str(tmp_path / "full"))
    assert sort_rows(got.collect()) == sort_rows(full.collect())


def test_run_stopped_before_its_manifest(spark, tmp_path):
    """A refresh wrote the table but not its manifest; then the file it had added vanishes."""
    table, manifest = str(tmp_path / "turns"), tmp_path / "turns" / "_manifest"
    state, lines = [(1, "acct", "p/a.jsonl", T0)], [_line(1, 1, 1, 6000)]
    ingest_log_turns(spark, *_lake(spark, state, lines), table)
    shutil.copytree(manifest, tmp_path / "old")
    more = _lake(spark, [*state, (2, "acct", "p/b.jsonl", T0)], [*lines, _line(2, 1, 1, 7000), _line(2, 2, 5, 8000)])
    refresh_log_turns(spark, *more, table)
    manifest.rename(tmp_path / "new")
    shutil.copytree(tmp_path / "old", manifest)
    got = refresh_log_turns(spark, *_lake(spark, state, lines), table)
    assert [(r["file_id"], r["line_no"]) for r in got.collect()] == [(1, 1)]
