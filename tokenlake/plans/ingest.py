"""Jobs that build and maintain the ``turns`` tables.

* :func:`ingest_log_turns` parses the whole lake once into a turns table
  partitioned by UTC day, so later jobs read Parquet columns, not log text.
* :func:`refresh_log_turns` keeps that table current: it parses only files
  whose modification time changed since the last run and rewrites only the
  day partitions those files touch.
* :func:`load_turn_records` does the same for a collector's turn table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.functions.expressions import MIN_CONTEXT, utc_day
from tokenlake.functions.sql import LOG_TURNS_CTE
from tokenlake.sources.lake import (
    LOG_TURN_COLUMNS,
    exclude_subagents,
    extract_turns,
    jsonl_files,
    project_files,
)
from tokenlake.sources.paths import path_exists, scratch_dir
from tokenlake.sources.records import COUNTERS, TURN_COLUMNS, canonical_turns

MANIFEST_DIR = "_manifest"

# Schema of a turns table parsed from the lake, partition column last.
LOG_TURNS_TABLE_DDL = (
    "account_id string, file_id bigint, line_no bigint, project string, session_id string, "
    "ts_text string, ts timestamp, input_tokens bigint, output_tokens bigint, "
    "cache_read_input_tokens bigint, cache_creation_input_tokens bigint, has_type boolean, "
    "day date"
)


def log_turns_with_day(files: DataFrame, lines: DataFrame, narrow_first: bool = False) -> DataFrame:
    """Parsed usage lines of the ``.jsonl`` files plus their UTC ``day``.

    ``narrow_first`` semi-joins lines to the given files before the
    de-duplication shuffle; use it when the files are a small subset.
    """
    return extract_turns(jsonl_files(files), lines, narrow_first=narrow_first).withColumn("day", utc_day("ts"))


def write_turns_table(df: DataFrame, path: str, within_day: tuple[str, ...] = ("file_id", "line_no")) -> None:
    """Write (replacing) a turns table partitioned by ``day``; untimed rows get
    Spark's default partition.

    Rows are range-partitioned by ``day`` and then ``within_day`` first, so
    each task holds a contiguous slice of days: the number of files per day
    stays near (rows of that day / rows per task) instead of one file per day
    from every task, and a heavy day is split over several tasks.
    """
    df.repartitionByRange("day", *within_day).write.mode("overwrite").partitionBy("day").parquet(path)


def read_turns_table(
    spark: SparkSession, path: str, columns=LOG_TURN_COLUMNS, ddl: str = LOG_TURNS_TABLE_DDL
) -> DataFrame:
    """Read a turns table written by this module (declared schema, so the
    ``day`` partition keeps its type even when only untimed rows exist)."""
    return spark.read.schema(ddl).parquet(path).select(*columns)


def ingest_log_turns(spark: SparkSession, files: DataFrame, lines: DataFrame, out_path: str) -> DataFrame:
    """Parse the whole lake into a turns table at ``out_path`` and return it.

    A re-run replaces the table.  A manifest of the files read (with their
    modification time and the days their rows fall on) is stored beside the
    data, so :func:`refresh_log_turns` can continue from here.
    """
    write_turns_table(log_turns_with_day(files, lines), out_path)
    table = read_turns_table(spark, out_path, (*LOG_TURN_COLUMNS, "day"))
    _write_manifest(jsonl_files(files), table, f"{out_path}/{MANIFEST_DIR}")
    return table.select(*LOG_TURN_COLUMNS)


def _write_manifest(listing: DataFrame, rows: DataFrame, path: str) -> None:
    """One row per listed file: id, modification time, days holding its rows.

    A file's days are few (bounded by the days it was written on), so the set
    per file stays small however many lines the file has.
    """
    days = rows.groupBy("file_id").agg(
        F.collect_set("day").alias("days"), F.count_if(F.col("day").isNull()).alias("untimed")
    )
    listing.select("file_id", "modified_at").join(days, "file_id", "left").select(
        "file_id",
        "modified_at",
        F.coalesce("days", F.array().cast("array<date>")).alias("days"),
        (F.coalesce("untimed", F.lit(0)) > 0).alias("has_untimed"),
    ).write.mode("overwrite").parquet(path)


def _delete_own(spark: SparkSession, path: str) -> None:
    # Removes a staging folder this module created in the same run.
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _day_filter(days: list, with_untimed: bool):
    cond = F.col("day").isin(days) if days else F.lit(False)
    return cond | F.col("day").isNull() if with_untimed else cond


def refresh_log_turns(spark: SparkSession, files: DataFrame, lines: DataFrame, table_path: str) -> DataFrame:
    """Bring the turns table at ``table_path`` up to date with the lake.

    The manifest from the last run lists each file with the modification time
    it had then.  Files that are new or whose
    time changed are parsed again; files that vanished lose their rows; all
    other rows stay as they are.  Rows are merged per file (delete, then
    insert) and only the day partitions that gain or lose rows are read and
    rewritten; the list of those days (bounded by the calendar) is the only
    thing brought to the driver, to prune partitions.  They come from the table, of
    which two columns are read, so a run may stop at any step.  With no change nothing
    is written.  Without a manifest (a first run, or one that was stopped before
    it wrote one) the table is written anew from all files.
    """
    listing = jsonl_files(files).select("file_id", "file_path", "modified_at")
    manifest_path = f"{table_path}/{MANIFEST_DIR}"
    stage_root = scratch_dir(spark, "refresh")
    known = path_exists(spark, manifest_path)
    if known:
        # A snapshot: rewriting the whole table below also replaces its manifest folder.
        spark.read.parquet(manifest_path).write.parquet(f"{stage_root}/seen")
        seen = spark.read.parquet(f"{stage_root}/seen").select(
            "file_id", F.col("modified_at").alias("seen_at"), "days", "has_untimed"
        )
    else:
        seen = spark.createDataFrame([], "file_id bigint, seen_at timestamp, days array<date>, has_untimed boolean")
    # The changed set is written once so every later step sees the same files.
    if known and path_exists(spark, f"{table_path}/_SUCCESS"):
        existing = spark.read.schema(LOG_TURNS_TABLE_DDL).parquet(table_path)
    else:
        existing = spark.createDataFrame([], LOG_TURNS_TABLE_DDL)
    # Where rows lie is asked of the table itself: a run may have stopped before it wrote its manifest.
    existing.select("file_id", "day").distinct().write.parquet(f"{stage_root}/placed")
    placed = spark.read.schema("file_id bigint, day date").parquet(f"{stage_root}/placed")
    changed = listing.join(seen.select("file_id", "seen_at"), "file_id", "left").where(
        F.col("seen_at").isNull() | (F.col("seen_at") != F.col("modified_at"))
    ).select("file_id", "file_path", "modified_at")
    changed.write.parquet(f"{stage_root}/changed")
    changed = spark.read.parquet(f"{stage_root}/changed")
    vanished = seen.select("file_id").union(placed.select("file_id")).distinct().join(listing, "file_id", "left_anti")
    touched = changed.select("file_id").unionByName(vanished)
    touched.write.parquet(f"{stage_root}/touched")
    touched = spark.read.parquet(f"{stage_root}/touched")
    if touched.isEmpty():
        _delete_own(spark, stage_root)
        return read_turns_table(spark, table_path)

    fresh = log_turns_with_day(changed, lines, narrow_first=True)
    fresh.write.parquet(f"{stage_root}/fresh")
    fresh = spark.read.schema(LOG_TURNS_TABLE_DDL).parquet(f"{stage_root}/fresh")
    old_days = placed.join(touched, "file_id", "left_semi").select("day")
    day_rows = old_days.unionByName(fresh.select("day")).where(F.col("day").isNotNull()).distinct().collect()
    days = sorted(r["day"] for r in day_rows)
    untimed = not old_days.unionByName(fresh.select("day")).where(F.col("day").isNull()).isEmpty()
    kept = existing.where(_day_filter(days, untimed)).join(touched, "file_id", "left_anti")
    staged_path = f"{stage_root}/rows"
    kept.unionByName(fresh.select(*existing.columns)).repartitionByRange("day", "file_id", "line_no").write.partitionBy(
        "day"
    ).parquet(staged_path)
    staged = spark.read.schema(LOG_TURNS_TABLE_DDL).parquet(staged_path)
    staged_days = {r["day"] for r in staged.select("day").distinct().collect()}
    emptied = (set(days) | ({None} if untimed else set())) - staged_days
    if not known:
        write_turns_table(staged, table_path)
    elif not emptied:
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "day"
        ).parquet(table_path)
    else:
        # A day lost all its rows: rewrite the table as a whole from a staged copy.
        whole_path = f"{stage_root}/whole"
        untouched = existing.where(~_day_filter(days, untimed) | (F.col("day").isNull() & F.lit(not untimed)))
        untouched.unionByName(staged).write.partitionBy("day").parquet(whole_path)
        write_turns_table(spark.read.schema(LOG_TURNS_TABLE_DDL).parquet(whole_path), table_path)
    table = read_turns_table(spark, table_path, (*LOG_TURN_COLUMNS, "day"))
    changed_rows = table.where(_day_filter(days, untimed)).join(changed.select("file_id"), "file_id", "left_semi")
    _write_manifest(listing, changed_rows, f"{stage_root}/manifest_changed")
    kept_manifest = seen.join(listing.select("file_id"), "file_id", "left_semi").join(
        changed.select("file_id"), "file_id", "left_anti"
    ).select("file_id", F.col("seen_at").alias("modified_at"), "days", "has_untimed")
    new_manifest = spark.read.parquet(f"{stage_root}/manifest_changed").join(
        changed.select("file_id"), "file_id", "left_semi"
    )
    kept_manifest.unionByName(new_manifest).write.parquet(f"{stage_root}/manifest")
    spark.read.parquet(f"{stage_root}/manifest").write.mode("overwrite").parquet(manifest_path)
    _delete_own(spark, stage_root)
    return table.select(*LOG_TURN_COLUMNS)


def union_turn_sources(log_turns: DataFrame, file_paths: DataFrame, turns: DataFrame) -> DataFrame:
    """Bag union of lake turns (``source='logs'``) and collector turns (``'records'``).

    Duplicates stay: a turn seen by both sources appears twice.
    """
    cols = ("account_id", "file_path", "session_id", "ts_text", *COUNTERS)
    logs = log_turns.join(file_paths.select("file_id", "file_path"), "file_id").select(
        F.lit("logs").alias("source"), F.col("line_no").alias("row_id"), *cols
    )
    records = turns.select(F.lit("records").alias("source"), F.col("record_id").alias("row_id"), *cols)
    return logs.unionByName(records)


def report_turn_counts_from_logs(files: DataFrame, lines: DataFrame, min_context: int = MIN_CONTEXT) -> DataFrame:
    """Per account with files: turns the report reading and the series reading count.

    Report: usage lines with a quoted ``"type"`` in ``.jsonl`` files outside
    sub-agent folders.  Series: usage lines in one-level-deep files with a
    context above ``min_context``.  One parse serves both counts.
    """
    report_ids = exclude_subagents(jsonl_files(files)).select("file_id", F.lit(True).alias("in_report"))
    series_ids = project_files(files).select("file_id", F.lit(True).alias("in_series"))
    parsed = extract_turns(jsonl_files(files), lines)
    # Single counters may be as large as a long; their sum is taken as a decimal.
    sizes = [F.col(c).cast("decimal(20,0)") for c in ("input_tokens", "cache_read_input_tokens", "cache_creation_input_tokens")]
    ctx = sizes[0] + sizes[1] + sizes[2]
    flagged = (
        parsed.join(report_ids, "file_id", "left")
        .join(series_ids, "file_id", "left")
        .select(
            "account_id",
            (F.coalesce("in_report", F.lit(False)) & F.col("has_type")).alias("r"),
            (F.coalesce("in_series", F.lit(False)) & (ctx > min_context)).alias("s"),
        )
    )
    counts = flagged.groupBy("account_id").agg(
        F.count_if("r").alias("report_turns"), F.count_if("s").alias("series_turns")
    )
    owners = files.select("account_id").distinct()
    return owners.join(counts, "account_id", "left").select(
        "account_id",
        F.coalesce("report_turns", F.lit(0).cast("bigint")).alias("report_turns"),
        F.coalesce("series_turns", F.lit(0).cast("bigint")).alias("series_turns"),
    )


def load_turn_records(spark: SparkSession, records: DataFrame, out_path: str) -> DataFrame:
    """Canonical turns from a collector's table, written partitioned by ``day``."""
    turns = canonical_turns(records)
    write_turns_table(turns, out_path, ("record_id",))
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in turns.schema.fields if f.name != "day")
    return read_turns_table(spark, out_path, TURN_COLUMNS, ddl + ", day date")


# Reference SQL (DuckDB) for the jobs above; see tokenlake.functions.sql.
UNION_TURN_SOURCES_SQL = LOG_TURNS_CTE.replace("WITH ", "WITH ", 1) + """,
rec AS (
  SELECT * FROM turn_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at) = 1
)
SELECT 'logs' AS source, line_no AS row_id, account_id, file_path, session_id, ts_text,
       input_tokens, output_tokens, cache_read_input_tokens, cache_creation_input_tokens
FROM log_turns
UNION ALL
SELECT 'records', record_id, account_id, file_path, coalesce(session_id, 'unknown'), ts_text,
       coalesce(input_tokens, 0), coalesce(output_tokens, 0),
       coalesce(cache_read_input_tokens, 0), coalesce(cache_creation_input_tokens, 0)
FROM rec"""
REPORT_TURN_COUNTS_FROM_LOGS_SQL = LOG_TURNS_CTE + """,
owners AS (SELECT DISTINCT account_id FROM log_files),
c AS (
  SELECT account_id,
         count(*) FILTER (WHERE has_type AND NOT regexp_matches(file_path, '(^|/)subagents/')) AS report_turns,
         count(*) FILTER (WHERE len(string_split(file_path, '/')) = 2
                          AND input_tokens + cache_read_input_tokens + cache_creation_input_tokens > 5000) AS series_turns
  FROM log_turns GROUP BY ALL
)
SELECT o.account_id, coalesce(c.report_turns, 0) AS report_turns, coalesce(c.series_turns, 0) AS series_turns
FROM owners o LEFT JOIN c USING (account_id)"""
