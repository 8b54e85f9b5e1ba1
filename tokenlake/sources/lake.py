"""The log lake: a listing of log files and the physical lines of those files.

A log tree is ``<root>/<project>/<session>.jsonl`` per account, with sub-agent
transcripts further down.  At scale the tree is kept as two tables, written once
by the collector or by :func:`read_log_tree`:

* ``log_files``  (file_id, account_id, file_path, modified_at) - the listing;
* ``log_lines``  (file_id, line_no, account_id, line) - one row per delivered
  line.  Delivery is at-least-once, so a physical line may repeat.

The helpers here select files the way the report and series jobs do and turn
usage lines into turn rows with regular expressions, never a JSON parser: a
record's nesting is not fixed and cut-off lines still count.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenlake.functions.expressions import (
    extract_counter,
    extract_quoted,
    parse_iso_instant,
    project_of_path,
)
from tokenlake.functions.sql import LINES_CTE, LOG_TURN_SELECT, LOG_TURNS_CTE, counter_sql, quoted_sql
from tokenlake.sources import tree
from tokenlake.sources.paths import stored
from tokenlake.sources.records import (
    COUNTERS,
    TURN_COLUMNS,
    UNKNOWN_SESSION,
    read_checked_parquet,
    with_turn_measures,
)
from tokenlake.thresholds import REPORT_DAYS

LOG_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# Columns of a turn parsed from the log lake, in order.
LOG_TURN_COLUMNS = (
    "account_id",
    "file_id",
    "line_no",
    "project",
    "session_id",
    "ts_text",
    "ts",
    *COUNTERS,
    "has_type",
)

SUBAGENT_DIRS = ("subagents",)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """The file listing; fails when the lake is missing or the schema differs."""
    return read_checked_parquet(spark, path, LOG_FILES_SCHEMA, "log_files")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """The delivered lines; fails when the lake is missing or the schema differs."""
    return read_checked_parquet(spark, path, LOG_LINES_SCHEMA, "log_lines")


# ---------------------------------------------------------------- file selection


def jsonl_files(files: DataFrame) -> DataFrame:
    """Files whose path ends in ``.jsonl`` (case-sensitive), at any depth."""
    return files.where(F.col("file_path").endswith(".jsonl"))


def project_files(files: DataFrame) -> DataFrame:
    """Files exactly one directory deep: ``<project>/<name>.jsonl``."""
    path = F.col("file_path")
    one_slash = F.size(F.split(path, "/")) == 2
    return files.where(path.endswith(".jsonl") & one_slash)


def modified_since(days: int = REPORT_DAYS, as_of: datetime | str | None = None) -> Column:
    """The instant ``as_of - days * 24h``; ``as_of`` defaults to the current one."""
    if as_of is None:
        return F.current_timestamp() - F.make_dt_interval(F.lit(days))
    instant = as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of).replace("Z", "+00:00"))
    return F.lit(instant - timedelta(days=days)).cast("timestamp")


def recent_files(files: DataFrame, days: int = REPORT_DAYS, as_of: datetime | str | None = None) -> DataFrame:
    """Files modified at or after ``as_of - days * 24h``.

    The look-back is on the file's modification time, so old turns inside a
    recent file stay.  ``as_of`` defaults to the current instant; files modified
    after it are kept.  The lines of recent files alone are read from
    :mod:`tokenlake.sources.line_store`.
    """
    return files.where(F.col("modified_at") >= modified_since(days, as_of))


def exclude_subagents(files: DataFrame, dirs: tuple[str, ...] = SUBAGENT_DIRS) -> DataFrame:
    """Drop files below a directory with one of these exact names.

    Only directory segments count; a file itself named ``subagents`` stays, and
    ``subagents-old`` or ``Subagents`` do not exclude.
    """
    path = F.col("file_path")
    dir_segments = F.slice(F.split(path, "/"), 1, F.size(F.split(path, "/")) - 1)
    keep = F.lit(True)
    for d in dirs:
        keep = keep & ~F.array_contains(dir_segments, d)
    return files.where(keep)


# ---------------------------------------------------------------- lines


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each physical line ``(file_id, line_no)`` once, however often delivered.

    Copies are identical rows, so a plain ``distinct`` is an exact
    de-duplication; it plans as a hash aggregate (no sort of long line texts)
    keyed by the whole row, which spreads even a file holding a large share
    of all lines over every reducer.
    """
    return lines.select("file_id", "line_no", "account_id", "line").distinct()


def lines_of_files(files: DataFrame, lines: DataFrame, narrow_first: bool = False) -> DataFrame:
    """Distinct lines of the selected files, with the file's path and project.

    The listing is joined on ``file_id``; adaptive execution broadcasts it when
    its measured size allows and otherwise splits a skewed file's partition.
    With ``narrow_first`` (for selections such as the last 7 days), lines are
    first semi-joined to the chosen file ids, so lines of other files never
    reach the de-duplication shuffle.
    """
    f = files.select("file_id", "file_path", "modified_at")
    if narrow_first:
        lines = lines.join(files.select("file_id"), "file_id", "left_semi")
    return (
        distinct_lines(lines)
        .join(f, "file_id")
        .withColumn("project", project_of_path("file_path"))
    )


def scan_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of the given files: account, file, path, position, project, text."""
    return lines_of_files(files, lines).select(
        "account_id", "file_id", "file_path", "line_no", "project", "line"
    )


def scan_log_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of every ``.jsonl`` file at any depth, sub-agent files included."""
    return scan_lines(jsonl_files(files), lines)


def scan_project_logs(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of the ``<project>/<name>.jsonl`` files, as the series job reads."""
    return scan_lines(project_files(files), lines)


def is_usage_line(line: Column | str = "line", require_type: bool = False) -> Column:
    """Line carries token usage: quoted ``"assistant"`` and ``"input_tokens"``.

    The report reading also wants a quoted ``"type"``.  Substrings are matched
    with their quotes, byte for byte, so escaped forms (``\\"input_tokens\\"``)
    do not count, while cut-off or nested records do.
    """
    c = F.col(line) if isinstance(line, str) else line
    cond = c.contains('"assistant"') & c.contains('"input_tokens"')
    if require_type:
        cond = cond & c.contains('"type"')
    return cond


def usage_lines(lines: DataFrame, require_type: bool = True) -> DataFrame:
    """Distinct lines that carry usage (the report reading by default)."""
    return distinct_lines(lines.where(is_usage_line("line", require_type))).select(
        "file_id", "line_no", "account_id", "line"
    )


def with_extracted_turn(df: DataFrame) -> DataFrame:
    """Add the four counters, session id, raw time, parsed time and ``has_type``."""
    line = F.col("line")
    return df.select(
        "*",
        *[extract_counter(line, c).alias(c) for c in COUNTERS],
        F.coalesce(
            F.nullif(extract_quoted(line, "sessionId"), F.lit("")), F.lit(UNKNOWN_SESSION)
        ).alias("session_id"),
        extract_quoted(line, "timestamp").alias("ts_text"),
        line.contains('"type"').alias("has_type"),
    ).withColumn("ts", parse_iso_instant("ts_text"))


def extract_line_fields(lines: DataFrame, *fields: str) -> DataFrame:
    """The given fields of every distinct usage line (:func:`with_extracted_turn`), any file.

    Copies of a line parse to equal rows, so they are dropped after parsing; only the
    fields that are wanted are parsed and cross the network.
    """
    return with_extracted_turn(lines.where(is_usage_line("line"))).select("file_id", "line_no", *fields).distinct()


def parsed_lines(usage: DataFrame) -> DataFrame:
    """Parse usage lines, then drop repeated deliveries.

    Copies of a line parse to equal rows, so only the short parsed fields cross
    the network, not the text of the lines.
    """
    return with_extracted_turn(usage.select("file_id", "line_no", "account_id", "line")).drop("line").distinct()


def extract_turns(
    files: DataFrame, lines: DataFrame, require_type: bool = False, narrow_first: bool = False
) -> DataFrame:
    """Parse usage lines of the given files into turn rows (``LOG_TURN_COLUMNS``).

    Lines are filtered and parsed where they are read, and copies dropped
    afterwards (:func:`parsed_lines`).  ``require_type`` keeps only
    lines with a quoted ``"type"`` (the report reading); ``narrow_first`` see
    :func:`lines_of_files`.
    """
    candidates = lines.where(is_usage_line("line", require_type))
    if narrow_first:
        candidates = candidates.join(files.select("file_id"), "file_id", "left_semi")
    listing = files.select("file_id", "file_path", "modified_at")
    turns = parsed_lines(candidates).join(listing, "file_id")
    return turns.withColumn("project", project_of_path("file_path")).select(*LOG_TURN_COLUMNS)


def log_turns_as_turns(log_turns: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Shape parsed log turns like canonical turns for the report operators.

    ``seq`` is the line number and ``record_id`` the file id, so the order
    (file_path, seq, record_id) is the order of lines in the lake.
    """
    paths = file_paths.select("file_id", "file_path")
    shaped = log_turns.join(paths, "file_id").select(
        F.col("file_id").alias("record_id"),
        "account_id",
        "project",
        "file_path",
        F.col("line_no").alias("seq"),
        "session_id",
        "ts_text",
        *COUNTERS,
    )
    return with_turn_measures(shaped).select(*TURN_COLUMNS)


def union_logs(sources: dict) -> tuple[DataFrame, DataFrame]:
    """Bag union of several lakes, ``{account_id: (log_files, log_lines)}``.

    Each lake's rows are tagged with its account; duplicates stay.  File ids
    are made unique across lakes by hashing the account with the file id.
    """
    files_out, lines_out = None, None
    for account_id, (files, lines) in sources.items():
        fid = F.xxhash64(F.lit(account_id), F.col("file_id"))
        f = files.select(fid.alias("file_id"), F.lit(account_id).alias("account_id"), "file_path", "modified_at")
        ln = lines.select(fid.alias("file_id"), "line_no", F.lit(account_id).alias("account_id"), "line")
        files_out = f if files_out is None else files_out.unionByName(f)
        lines_out = ln if lines_out is None else lines_out.unionByName(ln)
    return files_out, lines_out


def read_lakes(spark: SparkSession, folders: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """:func:`union_logs` of stored lakes, ``{account_id: folder}``, with one scan for each table.

    Each folder holds ``log_files.parquet`` and ``log_lines.parquet``.  A row's account
    follows from the path of its file, so the plan is the same for two lakes and for
    thousands.
    """
    place = lambda path: F.regexp_replace(path, "^file:/+", "/")
    qualified = [(str(spark._jvm.org.apache.hadoop.fs.Path(folder).toUri()).rstrip("/"), account) for account, folder in folders.items()]
    owners = spark.createDataFrame(qualified, "folder string, account_id string").withColumn("folder", place("folder"))

    def table(name: str, schema: T.StructType) -> DataFrame:
        read = spark.read.schema(schema).parquet(*[f"{folder.rstrip('/')}/{name}.parquet" for folder in folders.values()])
        folder = place(F.substring_index(F.col("_metadata.file_path"), f"/{name}.parquet", 1))
        owned = read.drop("account_id").withColumn("folder", folder).join(owners, "folder")
        return owned.withColumn("file_id", F.xxhash64("account_id", "file_id")).select(*schema.names)

    return table("log_files", LOG_FILES_SCHEMA), table("log_lines", LOG_LINES_SCHEMA)


# ---------------------------------------------------------------- a tree of files


def read_log_tree(
    spark: SparkSession, root: str, account_id: str, modified_since: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read a tree of ``*.jsonl`` files into ``(log_files, log_lines)`` frames.

    Every file is listed, whatever its name and depth; with ``modified_since``
    the lines of files older than that are not read.  Paths are relative to
    ``root``.  A missing root raises
    :class:`~tokenlake.sources.paths.MissingLogRoot`.
    """
    logs = tree.list_logs(spark, root)
    named = {"account_id": F.lit(account_id), "file_path": F.col("path")}
    file_id = F.xxhash64("account_id", "file_path")
    files = logs.withColumns(named).select(file_id.alias("file_id"), "account_id", "file_path", "modified_at")
    recent = F.lit(True) if modified_since is None else F.col("modified_at") >= F.lit(modified_since)
    read = tree.read_lines(logs, root, lambda found: found.where(recent))
    lines = tree.number_lines(stored(read, "tree-lines")).withColumns(named)
    return files, lines.select(file_id.alias("file_id"), "line_no", "account_id", "line")


def import_log_tree(
    spark: SparkSession, root: str, days: int = REPORT_DAYS, as_of: datetime | str | None = None
) -> DataFrame:
    """Usage turns of the recent logs in a tree ``<root>/<account>/<project>/<session>.jsonl``.

    Reads the ``*.jsonl`` files at any depth that were modified at or after
    ``as_of - days * 24h`` and are not below a ``subagents`` folder; older files
    stay unread.  A line counts as the report reads it, whole JSON or not.
    Lines are parsed where they are read, so their text is neither stored nor
    shuffled; of other lines only the places are stored, to number the lines.
    A missing root raises :class:`~tokenlake.sources.paths.MissingLogRoot`.
    """
    inside = {"account_id": F.substring_index("path", "/", 1), "file_path": F.regexp_extract("path", "(?s)^[^/]*/(.*)$", 1)}

    def wanted(logs: DataFrame) -> DataFrame:
        return exclude_subagents(recent_files(logs.withColumns(inside).where("file_path != ''"), days, as_of))

    read = tree.read_lines(tree.list_logs(spark, root), root, wanted)
    usage = read.withColumn("line", F.when(is_usage_line("line", require_type=True), F.col("line")))
    parsed = with_extracted_turn(usage).withColumn("is_usage", F.col("line").isNotNull())
    turns = stored(parsed.select("path", "start", "place", "is_usage", "session_id", "ts_text", *COUNTERS), "tree-turns")
    placed = tree.number_lines(turns, F.col("is_usage")).withColumns(inside)
    return placed.select(
        "account_id", "file_path", "line_no", project_of_path(F.col("path")).alias("project"), "session_id", "ts_text", *COUNTERS
    )


# Reference SQL (DuckDB) for the lake readers; see tokenlake.functions.sql.
SCAN_LOG_LINES_SQL = "WITH " + LINES_CTE + """
SELECT account_id, file_id, file_path, line_no, project, line FROM lines"""
SCAN_PROJECT_LOGS_SQL = "WITH " + LINES_CTE + """
SELECT account_id, file_id, file_path, line_no, project, line FROM lines
WHERE len(string_split(file_path, '/')) = 2"""
RECENT_LOG_FILES_SQL = """SELECT file_id, account_id, file_path, make_timestamp(epoch_us(modified_at)) AS modified_at
FROM log_files
WHERE modified_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY"""
EXCLUDE_SUBAGENT_FILES_SQL = """SELECT file_id, account_id, file_path, make_timestamp(epoch_us(modified_at)) AS modified_at
FROM log_files
WHERE NOT regexp_matches(file_path, '(^|/)subagents/')"""
USAGE_LINES_SQL = """SELECT DISTINCT ON (file_id, line_no) file_id, line_no, account_id, line FROM log_lines
WHERE contains(line, '"assistant"') AND contains(line, '"input_tokens"') AND contains(line, '"type"')"""
_ANY_USAGE = """WITH u AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no, line FROM log_lines
  WHERE contains(line, '"assistant"') AND contains(line, '"input_tokens"')
)
"""
EXTRACT_TOKENS_SQL = _ANY_USAGE + f"""SELECT file_id, line_no,
       {counter_sql('input_tokens')} AS input_tokens, {counter_sql('output_tokens')} AS output_tokens,
       {counter_sql('cache_read_input_tokens')} AS cache_read_input_tokens,
       {counter_sql('cache_creation_input_tokens')} AS cache_creation_input_tokens
FROM u"""
EXTRACT_IDENTITY_SQL = _ANY_USAGE + f"""SELECT file_id, line_no,
       coalesce(nullif({quoted_sql('sessionId')}, ''), 'unknown') AS session_id,
       {quoted_sql('timestamp')} AS ts_text
FROM u"""
INGEST_LOG_TURNS_SQL = LOG_TURNS_CTE + LOG_TURN_SELECT
