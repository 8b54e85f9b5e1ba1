"""The log lake's lines, stored by the day on which their file was last modified.

The seven-day jobs want the lines of recent files.  In this store they read only the
folders of recent days, not all lines that were ever written.

The store is its own record of what it holds: each line carries the modification
time that its file had.  A file whose time has changed moves to its new day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.functions.expressions import utc_day
from tokenlake.sources.lake import distinct_lines, jsonl_files, modified_since
from tokenlake.sources.paths import path_exists, stored
from tokenlake.thresholds import REPORT_DAYS

_COLUMNS_DDL = "file_id bigint, account_id string, file_path string, modified_at timestamp, line_no bigint, line string"
STORED_LINES_DDL = f"{_COLUMNS_DDL}, day date"


def read_stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the store at ``path``; nothing when there is none yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_LINES_DDL)
    return spark.read.schema(STORED_LINES_DDL).parquet(path)


def read_recent_lines(spark: SparkSession, path: str, days: int = REPORT_DAYS, as_of: datetime | str | None = None) -> DataFrame:
    """The lines of files modified at or after ``as_of - days * 24h``; older days stay unread.

    The result has the columns of ``log_lines`` and more, so the jobs take it in place
    of that table.
    """
    since = modified_since(days, as_of)
    # The condition on the day follows from the one on the time; it picks the folders.
    return read_stored_lines(spark, path).filter((F.col("day") >= utc_day(since)) & (F.col("modified_at") >= since))


def store_log_lines(spark: SparkSession, files: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Bring the store at ``path`` up to date with the lake; returns ``day, files, lines``.

    Every physical line of every ``.jsonl`` file is stored once, whatever its text.
    Lines of new and modified files are added below their day; days that hold
    lines of modified or vanished files are written again without them, and all
    others are left alone.  Old lines go before new ones come, so a run that stops in
    between is completed by the next one and no line is ever there twice.

    ``files`` counts the files last modified on a day, with lines or without;
    ``lines`` those that the store holds.
    """
    listing = stored(
        jsonl_files(files).select("file_id", "account_id", "file_path", "modified_at").distinct().withColumn("day", utc_day("modified_at")),
        "listed-files",
    )
    version = ["file_id", "modified_at"]
    held = stored(read_stored_lines(spark, path).select(*version, "day").distinct(), "held-files")
    stale = stored(held.join(listing, version, "left_anti"), "stale-files")
    days = [r[0] for r in stale.select("day").distinct().collect()]
    if days:
        old = read_stored_lines(spark, path).filter(F.col("day").isin(days)).join(stale.select(*version), version, "left_anti")
        kept = stored(old.select(*spark.createDataFrame([], STORED_LINES_DDL).columns), "kept-lines")
        filled = {r[0] for r in kept.select("day").distinct().collect()}
        for day in set(days) - filled:
            spark.createDataFrame([], _COLUMNS_DDL).write.mode("overwrite").parquet(f"{path}/day={day}")
        _by_day(kept).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)

    missing = listing.join(held, version, "left_anti")
    found = distinct_lines(lines.join(missing.select("file_id"), "file_id", "left_semi")).drop("account_id").join(missing, "file_id")
    _by_day(found.select("file_id", "account_id", "file_path", "modified_at", "line_no", "line", "day")).mode("append").parquet(path)

    sizes = read_stored_lines(spark, path).groupBy("day").agg(F.count(F.lit(1)).alias("lines"))
    counts = listing.groupBy("day").agg(F.count(F.lit(1)).alias("files")).join(sizes, "day", "left")
    return counts.select("day", "files", F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"))


def _by_day(rows: DataFrame):
    """A writer into day folders; a day with many lines is dealt out over several tasks."""
    return rows.repartitionByRange("day", "file_id", "line_no").write.partitionBy("day")


# Reference SQL (DuckDB): what the store holds, computed from the lake.
STORE_LOG_LINES_SQL = """SELECT CAST(timezone('UTC', f.modified_at) AS DATE) AS day, count(DISTINCT f.file_id) AS files,
       count(DISTINCT (l.file_id, l.line_no)) FILTER (WHERE l.file_id IS NOT NULL) AS lines
FROM log_files f LEFT JOIN log_lines l USING (file_id)
WHERE f.file_path LIKE '%.jsonl'
GROUP BY ALL"""
