"""The three user-facing jobs: the usage report, the chart series and the advice.

Each reads the lake tables (``log_files``, ``log_lines``), selects files the
way its reading prescribes, parses usage lines once and derives everything
from the parsed turns.

* Report job: files modified in the last N days, outside ``subagents``
  folders, usage lines that also carry a ``"type"`` key; one JSON report per
  account, or an error object when no file of the account qualifies.
* Series job: files one directory deep, usage lines without the ``"type"``
  requirement, significant turns only; growth curves, peak histogram, cache
  timeline, daily totals and counts.
* Advice job: the report job followed by the six threshold rules.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.operators.report import (
    REPORT_COLUMNS,
    no_files_report_json,
    report_json,
    usage_report,
)
from tokenlake.operators.rules import fired_advice
from tokenlake.operators.series import (
    daily_tokens,
    file_rollup,
    peak_histogram,
    series_counts,
    top_growth_curves,
)
from tokenlake.operators.turns import cache_timeline
from tokenlake.sources.paths import stored
from tokenlake.sources.lake import (
    exclude_subagents,
    extract_turns,
    jsonl_files,
    log_turns_as_turns,
    project_files,
    recent_files,
)
from tokenlake.thresholds import REPORT_DAYS

# Values of the report's non-count fields for an account with no turns.
_ZERO_FIELDS = {"period": " ~ ", "top_expensive": "[]", "cache_hit_rate_pct": 0.0}


def report_files(files: DataFrame, days: int = REPORT_DAYS, as_of: datetime | str | None = None) -> DataFrame:
    """Files the report reads: recent ``.jsonl`` files outside sub-agent folders."""
    return exclude_subagents(recent_files(jsonl_files(files), days, as_of))


def report_turns(files: DataFrame, lines: DataFrame, days: int = REPORT_DAYS, as_of=None) -> DataFrame:
    """Canonical turns of the report reading (``"type"`` required on the line)."""
    chosen = report_files(files, days, as_of)
    parsed = extract_turns(chosen, lines, require_type=True, narrow_first=True)
    return log_turns_as_turns(parsed, chosen)


def account_reports(files: DataFrame, lines: DataFrame, days: int = REPORT_DAYS, as_of=None) -> DataFrame:
    """The usage report for every account that owns a qualifying file.

    An account whose qualifying files hold no usage line gets a zero report.
    """
    chosen = report_files(files, days, as_of)
    owners = chosen.select("account_id").distinct()
    report = usage_report(report_turns(files, lines, days, as_of))
    joined = owners.join(report, "account_id", "left")
    cols = []
    for c in REPORT_COLUMNS:
        if c == "account_id":
            cols.append(F.col(c))
        elif c in _ZERO_FIELDS:
            cols.append(F.coalesce(F.col(c), F.lit(_ZERO_FIELDS[c])).alias(c))
        else:
            cols.append(F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c))
    return joined.select(*cols)


def context_report_job(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    out_path: str | None = None,
    days: int = REPORT_DAYS,
    as_of=None,
) -> DataFrame:
    """One JSON report per account (error object when no file qualifies).

    With ``out_path`` the reports are written there, many accounts to a file and
    in the order of their ids; :func:`read_report` finds one of them.
    """
    reports = stored(report_json(account_reports(files, lines, days, as_of)), "report-json")
    all_owners = files.select("account_id").distinct()
    missing = all_owners.join(reports.select("account_id"), "account_id", "left_anti")
    result = reports.unionByName(no_files_report_json(missing, days))
    if out_path is not None:
        in_order = result.repartitionByRange("account_id").sortWithinPartitions("account_id")
        in_order.write.mode("overwrite").parquet(out_path)
        return spark.read.parquet(out_path)
    return result


def read_report(spark: SparkSession, out_path: str, account_id: str) -> str | None:
    """One account's report from those that :func:`context_report_job` wrote.

    The files are sorted, and each names the first and last account of its parts, so
    only the part that can hold the report is read.
    """
    row = spark.read.parquet(out_path).filter(F.col("account_id") == account_id).first()
    return row and row["report_json"]


def context_advice_job(files: DataFrame, lines: DataFrame, days: int = REPORT_DAYS, as_of=None) -> DataFrame:
    """The advice each account's 7-day report triggers: fired rules only."""
    return fired_advice(account_reports(files, lines, days, as_of))


def series_turns(files: DataFrame, lines: DataFrame, days: int | None = None, as_of=None) -> DataFrame:
    """Canonical turns of the series reading (no ``"type"`` requirement).

    With ``days`` only files modified in that look-back are read, as the
    dashboard does for its 7-day view; without it the whole lake is read.
    """
    chosen = project_files(files)
    if days is not None:
        chosen = recent_files(chosen, days, as_of)
    return log_turns_as_turns(extract_turns(chosen, lines, narrow_first=True), chosen)


def usage_series(turns: DataFrame) -> dict[str, DataFrame]:
    """The series datasets derived from turns."""
    return {
        "growth_curves": top_growth_curves(turns),
        "peak_histogram": peak_histogram(file_rollup(turns)),
        "cache_timeline": cache_timeline(turns),
        "daily_tokens": daily_tokens(turns),
        "series_counts": series_counts(turns),
    }


def usage_series_job(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    out_path: str,
    days: int | None = None,
    as_of=None,
) -> DataFrame:
    """Write every series dataset below ``out_path`` and return rows per dataset and account.

    The parsed turns are staged once as Parquet, so the five datasets do not
    parse the log text five times.
    """
    staged = f"{out_path}/_turns"
    series_turns(files, lines, days, as_of).write.mode("overwrite").parquet(staged)
    turns = spark.read.parquet(staged)
    summaries = []
    for name, df in usage_series(turns).items():
        df.write.mode("overwrite").parquet(f"{out_path}/{name}")
        written = spark.read.parquet(f"{out_path}/{name}")
        summaries.append(
            written.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("dataset"), "account_id", "rows"
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
