"""Readers for the log lake and the collector's turn table."""

from tokenlake.sources.lake import (
    LOG_FILES_SCHEMA,
    LOG_LINES_SCHEMA,
    LOG_TURN_COLUMNS,
    distinct_lines,
    exclude_subagents,
    extract_turns,
    import_log_tree,
    is_usage_line,
    jsonl_files,
    log_turns_as_turns,
    project_files,
    read_log_files,
    read_log_lines,
    read_log_tree,
    recent_files,
    scan_log_lines,
    scan_project_logs,
    usage_lines,
)
from tokenlake.sources.paths import MissingLogRoot, checkpoint_root, require_path, scratch_dir
from tokenlake.sources.records import (
    TURN_COLUMNS,
    TURN_RECORDS_SCHEMA,
    SchemaMismatch,
    canonical_turns,
    load_turns,
    read_turn_records,
)

__all__ = [
    "LOG_FILES_SCHEMA",
    "LOG_LINES_SCHEMA",
    "LOG_TURN_COLUMNS",
    "TURN_COLUMNS",
    "TURN_RECORDS_SCHEMA",
    "MissingLogRoot",
    "SchemaMismatch",
    "canonical_turns",
    "checkpoint_root",
    "distinct_lines",
    "exclude_subagents",
    "extract_turns",
    "is_usage_line",
    "jsonl_files",
    "load_turns",
    "log_turns_as_turns",
    "project_files",
    "read_log_files",
    "read_log_lines",
    "import_log_tree",
    "read_log_tree",
    "read_turn_records",
    "recent_files",
    "require_path",
    "scan_log_lines",
    "scan_project_logs",
    "scratch_dir",
    "usage_lines",
]
