"""The store of log lines by day of modification; files and lines are made up for the test."""

from datetime import timedelta

from tests.helpers import FILES_DDL, LINES_DDL, T0, sort_rows, usage_line
from tokenlake.plans import jobs
from tokenlake.sources.line_store import read_recent_lines, read_stored_lines, store_log_lines


def _lake(spark, files, lines):
    return spark.createDataFrame(files, FILES_DDL), spark.createDataFrame(lines, LINES_DDL)


def test_files_move_to_their_new_day_and_nothing_is_stored_twice(spark, tmp_path):
    path, day = str(tmp_path / "store"), timedelta(days=1)
    files = [(i, "a", f"p/{i}.jsonl", T0 - i * day) for i in range(5)] + [(9, "a", "p/x.jsonl.bak", T0)]
    lines = [(i, n, "a", "" if n == 2 else f"{i} {n}") for i in (0, 1, 2, 3, 9) for n in range(1, 4)]
    summary = store_log_lines(spark, *_lake(spark, files, lines + lines[:5]), path)
    dates = [(T0 - i * day).date() for i in range(6)]
    assert sort_rows(summary.collect()) == sort_rows([(dates[i], 1, 3 if i < 4 else 0) for i in range(5)])

    written = lambda: {str(p): p.stat().st_mtime_ns for p in (tmp_path / "store").glob("day=*/*.parquet")}
    before = written()
    store_log_lines(spark, *_lake(spark, files, lines), path)
    assert written() == before, "a run without changes writes nothing"

    # File 3 is modified again with one more line, file 2 vanishes, the rest stays.
    files[3] = (3, "a", "p/3.jsonl", T0)
    lines.append((3, 4, "a", "new"))
    summary = store_log_lines(spark, *_lake(spark, [f for f in files if f[0] != 2], lines), path)
    assert sort_rows(summary.collect()) == sort_rows([(dates[0], 2, 7), (dates[1], 1, 3), (dates[4], 1, 0)])
    kept = {p for p in before if f"day={dates[1]}" in p or f"day={dates[0]}" in p}
    assert kept <= set(written())
    got = read_stored_lines(spark, path).select("file_id", "line_no", "account_id", "line").collect()
    assert sort_rows(got) == sort_rows([x for x in lines if x[0] in (0, 1, 3)])


def test_recent_days_are_read_alone_and_give_the_same_report(spark, tmp_path):
    path = str(tmp_path / "store")
    files = [(i, f"a{i % 3}", f"p/{i}.jsonl", T0 - timedelta(days=i, hours=3)) for i in range(20)]
    lines = [(i, n, f"a{i % 3}", usage_line(f"s{i}", "2026-11-20T10:00:00Z", n, 5, 0, 7000 * i)) for i in range(20) for n in range(1, 4)]
    files, lines = _lake(spark, files, lines)
    store_log_lines(spark, files, lines, path)
    recent = read_recent_lines(spark, path, 7, T0)
    assert {r.file_id for r in recent.collect()} == set(range(7))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and ">= 2026-11-24" in plan
    whole = jobs.context_report_job(spark, files, lines, None, 7, T0)
    assert sort_rows(jobs.context_report_job(spark, files, recent, None, 7, T0).collect()) == sort_rows(whole.collect())
