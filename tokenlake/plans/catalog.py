"""Named queries over a folder of lake tables.

The folder holds ``accounts``, ``log_files``, ``log_lines`` and
``turn_records`` as Parquet (``<dir>/<table>.parquet``).  Every function here
takes ``(spark, data_dir)`` and returns a DataFrame; those that write a table
or run a stream do so below the cluster's checkpoint folder, in a new folder
per run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tokenlake.operators import (
    approx,
    breakdowns,
    context_use,
    diagnostics,
    handoffs,
    limits,
    report,
    rules,
    series,
    sessions,
    spending,
    turns,
    validation,
)
from tokenlake.plans import ingest, jobs
from tokenlake.sources import lake, line_store, records
from tokenlake.sources.paths import is_folder, scratch_dir
from tokenlake.streaming import streams
from tokenlake.thresholds import REPORT_DAYS

# The instant the file-age queries measure from when none is given.
DEFAULT_AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Text columns each family of queries needs from the turn records; the rest
# stay out of the scan and the de-duplication shuffle.
_ACCOUNT = ("account_id",)
#: Part files that a stream takes up in one batch.
FILES_PER_BATCH = 100

_SESSION = ("account_id", "session_id")
_TIMED = ("account_id", "ts_text")
_TIMED_SESSION = ("account_id", "session_id", "ts_text")
_FILE = ("account_id", "file_path")
_FILE_PROJECT = ("account_id", "file_path", "project")
_SESSION_PLACE = ("account_id", "session_id", "project", "file_path")
_SESSION_ORDER = ("account_id", "session_id", "file_path", "ts_text")


# Conditions on a record's own columns, applied before the de-duplication
# shuffle for queries that only look at significant or timed turns.
def _significant():
    return records.significant_records()


def _timed():
    return records.timed_records()


def _turns(spark: SparkSession, data_dir: str, keep=records.IDENTITY_COLUMNS, where=None) -> DataFrame:
    return records.load_turns(spark, table_path(data_dir, "turn_records"), keep, where)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.read_log_files(spark, table_path(data_dir, "log_files"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.read_log_lines(spark, table_path(data_dir, "log_lines"))


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.read_accounts(spark, table_path(data_dir, "accounts"))


# ---------------------------------------------------------------- turn level


def turn_sizes(spark, data_dir):
    """Each turn's context (input-side tokens) and total (context plus output)."""
    return turns.turn_sizes(_turns(spark, data_dir, ()))


def flag_cache_misses(spark, data_dir):
    """Each turn's context, cached share and whether it missed the prompt cache."""
    return turns.flag_cache_misses(_turns(spark, data_dir, ()))


def parse_timestamps(spark, data_dir):
    """Each turn's time text, parsed instant and UTC day; bad text leaves the turn untimed."""
    return turns.parse_timestamps(_turns(spark, data_dir, ("ts_text",)))


def significant_turns(spark, data_dir):
    """Turns with more than 5,000 tokens of context, the ones the charts show."""
    return turns.significant_turn_rows(_turns(spark, data_dir, ("account_id", "session_id", "file_path"), _significant()))


def cache_timeline(spark, data_dir):
    """One point per timed significant turn: time, context in K, hit or miss."""
    return turns.cache_timeline(_turns(spark, data_dir, _TIMED, _timed() & _significant()))


def turns_chronological(spark, data_dir):
    """Every turn numbered by time (untimed first) with a stable tie order."""
    return turns.turns_chronological(_turns(spark, data_dir, ("account_id", "file_path", "ts_text")))


def load_turn_records(spark, data_dir):
    """The collector's table as a canonical turns table, written partitioned by day."""
    raw = records.read_turn_records(spark, table_path(data_dir, "turn_records"))
    return ingest.load_turn_records(spark, raw, scratch_dir(spark, "turns"))


# ---------------------------------------------------------------- sessions and report


def session_rollup(spark, data_dir):
    """Per session: largest context, the project where it happened, total tokens."""
    return sessions.session_rollup(_turns(spark, data_dir, _SESSION_PLACE))


def session_stats(spark, data_dir):
    """Per account: sessions, truncated mean of session peaks, largest peak (K)."""
    return sessions.session_stats(sessions.session_peaks(_turns(spark, data_dir, _SESSION)))


def oversized_counts(spark, data_dir):
    """Per account: sessions whose peak passed 200K and 400K tokens."""
    return sessions.oversized_counts(sessions.session_peaks(_turns(spark, data_dir, _SESSION)))


def top_sessions(spark, data_dir):
    """Per account: the three sessions with the largest peak context."""
    return sessions.top_sessions(sessions.session_rollup(_turns(spark, data_dir, _SESSION_PLACE)))


def flag_sessions(spark, data_dir):
    """Sessions past 200K tokens of context, labelled warning or danger (past 400K)."""
    return sessions.flag_sessions(sessions.session_rollup(_turns(spark, data_dir, _SESSION_PLACE)))


def session_profile(spark, data_dir):
    """Per session: turns, mean and largest context, and the final context."""
    return sessions.session_profile(_turns(spark, data_dir, _SESSION_ORDER))


def token_totals(spark, data_dir):
    """Per account: turns and the four token counters in truncated K."""
    return report.token_totals(_turns(spark, data_dir, _ACCOUNT))


def report_period(spark, data_dir):
    """Per account: first and last day as written in the time texts."""
    return report.report_period(_turns(spark, data_dir, _TIMED))


def cache_hit_rate(spark, data_dir):
    """Per account: cache misses and the share of turns that hit."""
    return report.cache_hit_rate(_turns(spark, data_dir, _ACCOUNT))


def miss_waste(spark, data_dir):
    """Per account: estimated extra K tokens resent because of cache misses."""
    return report.miss_waste(_turns(spark, data_dir, _SESSION))


def usage_report(spark, data_dir):
    """The usage report, one row per account."""
    return report.usage_report(_turns(spark, data_dir))


def recommendations(spark, data_dir):
    """The six advice rules evaluated on each account's report."""
    return rules.recommendations(report.usage_report(_turns(spark, data_dir)))


# ---------------------------------------------------------------- series


def file_rollup(spark, data_dir):
    """Per log file: its largest significant context."""
    return series.file_rollup(_turns(spark, data_dir, _FILE_PROJECT, _significant()))


def context_growth(spark, data_dir):
    """Each file's significant turns numbered in line order with context in K."""
    return series.context_growth(_turns(spark, data_dir, _FILE, _significant()))


def top_growth_curves(spark, data_dir):
    """Per account: growth curves of the ten files with the highest peaks."""
    return series.top_growth_curves(_turns(spark, data_dir, _FILE, _significant()))


def peak_histogram(spark, data_dir):
    """Per account: file peaks in 20 equal-width bins, empty bins kept."""
    return series.peak_histogram(series.file_rollup(_turns(spark, data_dir, _FILE_PROJECT, _significant())))


def daily_tokens(spark, data_dir):
    """Per account and UTC day: tokens of timed significant turns."""
    return series.daily_tokens(_turns(spark, data_dir, _TIMED, _timed() & _significant()))


def series_counts(spark, data_dir):
    """Per account: files and significant turns behind the charts."""
    return series.series_counts(_turns(spark, data_dir, _FILE, _significant()))


# ---------------------------------------------------------------- breakdowns


def daily_usage_by_account(spark, data_dir):
    """Per account and UTC day: sessions, turns, tokens and misses."""
    return breakdowns.daily_usage_by_account(_turns(spark, data_dir, _TIMED_SESSION, _timed()))


def report_by_project_json(spark, data_dir):
    """The usage report of each account and project as JSON text."""
    return report.report_by_project_json(_turns(spark, data_dir, _SESSION_PLACE + ("ts_text",)))


def daily_cache_hit_rate(spark, data_dir):
    """Per account and UTC day: turns, misses and hit rate."""
    return breakdowns.daily_cache_hit_rate(_turns(spark, data_dir, _TIMED, _timed()))


def daily_tokens_local(spark, data_dir):
    """Daily tokens with days cut in each account's own time zone."""
    return breakdowns.daily_tokens_local(_turns(spark, data_dir, _TIMED, _timed() & _significant()), _accounts(spark, data_dir))


def project_usage(spark, data_dir):
    """Per account and project: sessions, turns, tokens, largest context, hit rate."""
    return breakdowns.project_usage(_turns(spark, data_dir, ("account_id", "project", "session_id")))


def oversized_sessions_by_plan(spark, data_dir):
    """Per subscription plan: sessions and oversized sessions."""
    return breakdowns.oversized_sessions_by_plan(_turns(spark, data_dir, _SESSION), _accounts(spark, data_dir))


def hourly_cache_misses(spark, data_dir):
    """Per account and UTC hour of day: turns, misses and hit rate."""
    return breakdowns.hourly_cache_misses(_turns(spark, data_dir, _TIMED, _timed()))


def cache_reuse(spark, data_dir):
    """Per account: cache reads per cache write and the uncached share of input."""
    return breakdowns.cache_reuse(_turns(spark, data_dir, _ACCOUNT))


# ---------------------------------------------------------------- diagnostics


def idle_gap_misses(spark, data_dir):
    """Per account and gap class since the previous turn: turns, eligible turns, misses."""
    return diagnostics.idle_gap_misses(_turns(spark, data_dir, _SESSION_ORDER, _timed()))


def wrapup_points(spark, data_dir):
    """Per session: where context first reached 40% of a 1M window, and what followed."""
    return diagnostics.wrapup_points(_turns(spark, data_dir, _SESSION_ORDER, _timed()))


def wrapup_points_by_window(spark, data_dir):
    """Wrap-up points using each account's own context window."""
    return diagnostics.wrapup_points_by_window(_turns(spark, data_dir, _SESSION_ORDER, _timed()), _accounts(spark, data_dir))


def usage_blocks(spark, data_dir):
    """Usage per five-hour rate-limit block."""
    return diagnostics.usage_blocks(_turns(spark, data_dir, _TIMED, _timed()))


def blocks_by_plan(spark, data_dir):
    """Per subscription plan: usage of its five-hour blocks, to compare limits."""
    return limits.blocks_by_plan(_turns(spark, data_dir, _TIMED, _timed()), _accounts(spark, data_dir))


def warmup_schedule_effect(spark, data_dir):
    """Each account's busiest five-hour block, with and without warm-up messages."""
    return limits.warmup_schedule_effect(_turns(spark, data_dir, _TIMED, _timed()), _accounts(spark, data_dir))


def model_usage(spark, data_dir):
    """Tokens per account and model, every reply counted once."""
    return spending.model_usage(_files(spark, data_dir), _lines(spark, data_dir))


def prompt_costs(spark, data_dir):
    """Model calls, largest context and tokens that each prompt set off."""
    return spending.prompt_costs(_files(spark, data_dir), _lines(spark, data_dir))


def tool_context_growth(spark, data_dir):
    """Per account and tool: uses, and how much the context grew by the next model call."""
    return context_use.tool_context_growth(_files(spark, data_dir), _lines(spark, data_dir))


def clear_context_savings(spark, data_dir):
    """Per account: context tokens as sent, and with every session cleared before 200K."""
    return context_use.clear_context_savings(_turns(spark, data_dir, _SESSION_ORDER, _timed()))


def session_handoffs(spark, data_dir):
    """Per session: its last prompt and the files it worked on, to start the next one from."""
    return handoffs.session_handoffs(_files(spark, data_dir), _lines(spark, data_dir))


# ---------------------------------------------------------------- approximate


def approx_daily_sessions(spark, data_dir):
    """Per UTC day: estimated distinct active sessions."""
    return approx.approx_daily_sessions(_turns(spark, data_dir, _TIMED_SESSION, _timed()))


def approx_peak_quantiles(spark, data_dir):
    """Per account: approximate median, 90th and 99th percentile of session peaks."""
    return approx.approx_peak_quantiles(sessions.session_peaks(_turns(spark, data_dir, _SESSION)))


def approx_heavy_sessions(spark, data_dir):
    """Sessions holding at least 0.1% of all tokens, with their totals."""
    return approx.heavy_sessions(_turns(spark, data_dir, _SESSION))


# ---------------------------------------------------------------- validation


def turn_records_validation(spark, data_dir):
    """Per account: delivered rows, copies and defects of the collector's table."""
    raw = records.read_turn_records(spark, table_path(data_dir, "turn_records"))
    return validation.turn_records_validation(raw)


def log_lines_validation(spark, data_dir):
    """Per account: delivered rows, copies, empty and invalid lines, usage lines."""
    return validation.log_lines_validation(_lines(spark, data_dir))


# ---------------------------------------------------------------- the lake


def scan_log_lines(spark, data_dir):
    """Every line of every .jsonl file, with file, position and project."""
    return lake.scan_log_lines(_files(spark, data_dir), _lines(spark, data_dir))


def scan_project_logs(spark, data_dir):
    """Every line of the one-level-deep .jsonl files."""
    return lake.scan_project_logs(_files(spark, data_dir), _lines(spark, data_dir))


def recent_log_files(spark, data_dir):
    """Log files modified within ``REPORT_DAYS`` days before ``DEFAULT_AS_OF``."""
    return lake.recent_files(_files(spark, data_dir), REPORT_DAYS, DEFAULT_AS_OF)


def exclude_subagent_files(spark, data_dir):
    """Log files outside any directory named subagents."""
    return lake.exclude_subagents(_files(spark, data_dir))


def usage_lines(spark, data_dir):
    """Lines carrying usage, chosen by quoted substrings as the report reads them."""
    return lake.usage_lines(_lines(spark, data_dir))


def extract_tokens(spark, data_dir):
    """The four token counters of each usage line."""
    return lake.extract_line_fields(_lines(spark, data_dir), *records.COUNTERS)


def extract_identity(spark, data_dir):
    """The session id and raw time text of each usage line."""
    return lake.extract_line_fields(_lines(spark, data_dir), "session_id", "ts_text")


def store_log_lines(spark, data_dir):
    """The lake's lines stored by the day their file was last modified: files and lines per day."""
    return line_store.store_log_lines(spark, _files(spark, data_dir), _lines(spark, data_dir), scratch_dir(spark, "line-store"))


def ingest_log_turns(spark, data_dir):
    """The whole lake parsed into a turns table partitioned by day."""
    return ingest.ingest_log_turns(
        spark, _files(spark, data_dir), _lines(spark, data_dir), scratch_dir(spark, "log-turns")
    )


def union_turn_sources(spark, data_dir):
    """Lake turns and collector turns in one bag, tagged by source."""
    files = _files(spark, data_dir)
    log_turns = lake.extract_turns(lake.jsonl_files(files), _lines(spark, data_dir))
    collected = _turns(spark, data_dir, ("account_id", "file_path", "session_id", "ts_text"))
    return ingest.union_turn_sources(log_turns, files, collected)


def report_turn_counts_from_logs(spark, data_dir):
    """Per account: turns counted by the report reading and by the series reading."""
    return ingest.report_turn_counts_from_logs(_files(spark, data_dir), _lines(spark, data_dir))


def context_report_job(spark, data_dir):
    """The 7-day report job: one JSON report per account, written to a few files."""
    return jobs.context_report_job(
        spark,
        _files(spark, data_dir),
        _lines(spark, data_dir),
        scratch_dir(spark, "reports"),
        REPORT_DAYS,
        DEFAULT_AS_OF,
    )


def report_json(spark, data_dir):
    """Each account's report as nested JSON, or an error object without files."""
    files, lines = _files(spark, data_dir), _lines(spark, data_dir)
    return jobs.context_report_job(spark, files, lines, None, REPORT_DAYS, DEFAULT_AS_OF)


def context_advice_job(spark, data_dir):
    """The advice each account's 7-day report triggers."""
    files, lines = _files(spark, data_dir), _lines(spark, data_dir)
    return jobs.context_advice_job(files, lines, REPORT_DAYS, DEFAULT_AS_OF)


def usage_series_job(spark, data_dir):
    """The series job: writes every chart dataset and returns rows per dataset."""
    return jobs.usage_series_job(
        spark, _files(spark, data_dir), _lines(spark, data_dir), scratch_dir(spark, "series")
    )


# ---------------------------------------------------------------- streams


def _stream_of(read, spark, data_dir, table):
    """Stream a table that is either one Parquet file or a folder of part files."""
    path = f"{data_dir}/{table}.parquet"
    if is_folder(spark, path):
        return read(spark, path, FILES_PER_BATCH)
    return read(spark, data_dir, FILES_PER_BATCH, f"{table}.parquet")


def _record_stream(spark, data_dir):
    return _stream_of(streams.read_record_stream, spark, data_dir, "turn_records")


def _run_update(spark, df, keys, name):
    root = scratch_dir(spark, name)
    streams.run_update_stream(df, f"{root}/changes", f"{root}/checkpoint", keys)
    return streams.latest_state(spark, f"{root}/changes", keys, df.schema)


def stream_daily_tokens(spark, data_dir):
    """Daily token totals kept by a stream over the turn records."""
    root = scratch_dir(spark, "stream-daily-tokens")
    streams.run_daily_tokens(_record_stream(spark, data_dir), root)
    return streams.daily_tokens_so_far(spark, root)


def stream_daily_cache_hit_rate(spark, data_dir):
    """Daily turns, misses and hit rate kept by a stream."""
    agg = streams.stream_daily_cache_hit_rate(streams.stream_turns(_record_stream(spark, data_dir)))
    state = _run_update(spark, agg, ["account_id", "day"], "stream-daily-hit-rate")
    return streams.daily_hit_rate_result(state)


def stream_session_alerts(spark, data_dir):
    """Session alerts from running session peaks kept by a stream."""
    agg = streams.stream_session_peaks(_record_stream(spark, data_dir))
    state = _run_update(spark, agg, ["account_id", "session_id"], "stream-session-alerts")
    return streams.session_alerts_result(state)


def stream_flag_sessions_with_project(spark, data_dir):
    """Session alerts kept by a stream, with the project of the turn that set the peak."""
    agg = streams.stream_session_peak_projects(_record_stream(spark, data_dir))
    state = _run_update(spark, agg, ["account_id", "session_id"], "stream-session-projects")
    return streams.session_project_alerts_result(state)


def stream_usage_blocks(spark, data_dir):
    """Five-hour usage blocks from per-instant totals kept by a stream."""
    agg = streams.stream_turn_times(streams.stream_turns(_record_stream(spark, data_dir)))
    state = _run_update(spark, agg, ["account_id", "us"], "stream-usage-blocks")
    return streams.usage_blocks_result(state)


def stream_ingest_log_turns(spark, data_dir):
    """The lake ingest as a stream over delivered log lines."""
    lines = _stream_of(streams.read_line_stream, spark, data_dir, "log_lines")
    root = scratch_dir(spark, "stream-log-turns")
    streams.run_append_stream(streams.stream_log_turns(lines), f"{root}/turns", f"{root}/checkpoint")
    return streams.listed_turns(ingest.read_turns_table(spark, f"{root}/turns"), _files(spark, data_dir))
