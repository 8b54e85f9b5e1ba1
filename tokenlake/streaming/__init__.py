"""Structured Streaming queries over record and line streams."""

from tokenlake.streaming.streams import (
    daily_hit_rate_result,
    daily_tokens_result,
    daily_tokens_so_far,
    latest_state,
    read_line_stream,
    read_record_stream,
    run_append_stream,
    run_update_stream,
    session_alerts_result,
    stream_daily_cache_hit_rate,
    run_daily_tokens,
    listed_turns,
    stream_log_turns,
    stream_session_peaks,
    stream_turn_times,
    stream_turns,
    usage_blocks_result,
)

__all__ = [
    "daily_hit_rate_result",
    "daily_tokens_result",
    "daily_tokens_so_far",
    "latest_state",
    "read_line_stream",
    "read_record_stream",
    "run_append_stream",
    "run_update_stream",
    "session_alerts_result",
    "stream_daily_cache_hit_rate",
    "run_daily_tokens",
    "listed_turns",
    "stream_log_turns",
    "stream_session_peaks",
    "stream_turn_times",
    "stream_turns",
    "usage_blocks_result",
]
