"""The report, series and advice jobs on the small data set."""

import json
import os

from pyspark.sql import functions as F

from tests.helpers import records_df
from tokenlake.operators.report import report_by_project_json, report_json, usage_report
from tokenlake.plans import catalog, jobs
from tokenlake.sources import lake
from tokenlake.sources.records import canonical_turns


def _lake(spark, data_root):
    d = f"{data_root}/sf0.001"
    return (
        lake.read_log_files(spark, catalog.table_path(d, "log_files")),
        lake.read_log_lines(spark, catalog.table_path(d, "log_lines")),
    )


def test_report_job_writes_one_json_per_account(spark, data_root, tmp_path):
    files, lines = _lake(spark, data_root)
    out = str(tmp_path / "reports")
    result = jobs.context_report_job(spark, files, lines, out, 7, catalog.DEFAULT_AS_OF)
    rows = {r["account_id"]: json.loads(r["report_json"]) for r in result.collect()}
    owners = {r["account_id"] for r in files.select("account_id").distinct().collect()}
    assert set(rows) == owners
    assert len([p for p in os.listdir(out) if p.endswith(".parquet")]) < len(owners) / 2
    one = sorted(owners)[3]
    assert json.loads(jobs.read_report(spark, out, one)) == rows[one] and jobs.read_report(spark, out, "nobody") is None
    for body in rows.values():
        assert ("error" in body) or ({"period", "top_expensive", "cache_hit_rate_pct"} <= set(body))


def test_advice_job_returns_only_fired_rules(spark, data_root):
    files, lines = _lake(spark, data_root)
    advice = jobs.context_advice_job(files, lines, 7, catalog.DEFAULT_AS_OF)
    assert "fired" not in advice.columns
    reports = jobs.account_reports(files, lines, 7, catalog.DEFAULT_AS_OF)
    from tokenlake.operators.rules import recommendations

    fired = recommendations(reports).where("fired").count()
    assert advice.count() == fired


def test_series_job_writes_every_dataset(spark, data_root, tmp_path):
    files, lines = _lake(spark, data_root)
    out = str(tmp_path / "series")
    summary = jobs.usage_series_job(spark, files, lines, out)
    names = {r["dataset"] for r in summary.collect()}
    assert names == {"growth_curves", "peak_histogram", "cache_timeline", "daily_tokens", "series_counts"}
    for name in names:
        assert spark.read.parquet(f"{out}/{name}").count() > 0


def test_project_reports_equal_reports_of_each_project_alone(spark):
    rows = [
        dict(record_id=i, account_id=f"a{i % 2}", project=[None, 'q"x', "p"][i % 3], file_path=f"{i % 3}/s.jsonl", session_id=f"s{i % 4}",
             ts_text=f"2026-11-{1 + i % 9:02}T10:00:00Z", input_tokens=1000 * i, output_tokens=i, cache_read_input_tokens=500 * (i % 5) * i,
             cache_creation_input_tokens=0)
        for i in range(60)
    ]
    turns = canonical_turns(records_df(spark, rows))
    got = {(r["project"], r["account_id"]): r["report"] for r in report_by_project_json(turns).collect()}
    alone = {
        (project, r["account_id"]): r["report_json"]
        for project in (None, 'q"x', "p")
        for r in report_json(usage_report(turns.where(F.col("project").eqNullSafe(F.lit(project))))).collect()
    }
    assert got == alone
