"""Command line: run the report, series, advice, ingest or refresh job on a log tree or lake tables.

    python -m tokenlake report --root ~/logs/projects [--days 7] [--out DIR]
    python -m tokenlake series --tables /lake [--days 7] --out DIR
    python -m tokenlake advice --root ~/logs/projects [--days 7]
    python -m tokenlake ingest --tables /lake --out /lake/turns
    python -m tokenlake refresh --tables /lake --out /lake/turns

``--root`` reads a tree of ``<project>/<session>.jsonl`` files for one
account (``--account``, default ``local``); ``--tables`` reads a folder with
``log_files.parquet`` and ``log_lines.parquet``.  Without ``--out`` the
report and the advice are printed as JSON lines (one per account or rule).
``ingest`` writes the turns table to ``--out``; ``refresh`` brings an
ingested table at ``--out`` up to date, parsing only changed files.
A missing root exits with status 1; no qualifying file gives an error object.
Run it with ``spark-submit`` on a cluster; ``spark.checkpoint.dir`` must name a
shared folder.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from tokenlake.plans import ingest, jobs
from tokenlake.sources import lake
from tokenlake.sources.paths import MissingLogRoot
from tokenlake.thresholds import REPORT_DAYS


def _lake(spark: SparkSession, args):
    if args.tables:
        base = args.tables.rstrip("/")
        return (
            lake.read_log_files(spark, f"{base}/log_files.parquet"),
            lake.read_log_lines(spark, f"{base}/log_lines.parquet"),
        )
    since = None
    if args.job in ("report", "series", "advice"):
        as_of = datetime.fromisoformat(args.as_of.replace("Z", "+00:00")) if args.as_of else datetime.now(timezone.utc)
        since = as_of - timedelta(days=args.days)
    return lake.read_log_tree(spark, args.root, args.account, since)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tokenlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=("report", "series", "advice", "ingest", "refresh"))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--root", help="folder of <project>/<session>.jsonl log files")
    source.add_argument("--tables", help="folder with log_files.parquet and log_lines.parquet")
    parser.add_argument("--account", default="local", help="account name for a --root tree")
    parser.add_argument("--days", type=int, default=REPORT_DAYS, help="look-back on file modification time")
    parser.add_argument("--as-of", default=None, help="instant the look-back ends at (ISO-8601; default now)")
    parser.add_argument("--out", default=None, help="folder to write the results to")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tokenlake-{args.job}").getOrCreate()
    try:
        files, lines = _lake(spark, args)
    except MissingLogRoot as err:
        print(json.dumps({"error": str(err)}), file=sys.stderr)
        return 1

    if args.job == "report":
        result = jobs.context_report_job(spark, files, lines, args.out, args.days, args.as_of)
        if args.out is None:
            for row in result.orderBy("account_id").toLocalIterator():
                print(row["report_json"])
    elif args.job == "advice":
        advice = jobs.context_advice_job(files, lines, args.days, args.as_of)
        if args.out is not None:
            advice.write.mode("overwrite").json(args.out)
        else:
            for row in advice.orderBy("account_id", "rule").toLocalIterator():
                print(json.dumps(row.asDict()))
    elif args.job in ("ingest", "refresh"):
        if args.out is None:
            parser.error(f"{args.job} needs --out")
        run = ingest.ingest_log_turns if args.job == "ingest" else ingest.refresh_log_turns
        table = run(spark, files, lines, args.out)
        counts = table.groupBy("account_id").count()
        for row in counts.orderBy("account_id").toLocalIterator():
            print(json.dumps({"account_id": row["account_id"], "turns": row["count"]}))
    else:
        if args.out is None:
            parser.error("series needs --out")
        summary = jobs.usage_series_job(spark, files, lines, args.out, args.days, args.as_of)
        for row in summary.orderBy("dataset", "account_id").toLocalIterator():
            print(json.dumps(row.asDict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
