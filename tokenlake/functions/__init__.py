"""Column expressions shared by all operators."""

from tokenlake.functions.expressions import (
    MIN_CONTEXT,
    MISS_PCT,
    cache_miss,
    context_size,
    exact_div,
    extract_counter,
    extract_quoted,
    floor_thousands,
    hit_pct,
    local_day,
    parse_iso_instant,
    pct_one_decimal,
    project_of_path,
    total_size,
    utc_day,
)

__all__ = [
    "MIN_CONTEXT",
    "MISS_PCT",
    "cache_miss",
    "context_size",
    "exact_div",
    "extract_counter",
    "extract_quoted",
    "floor_thousands",
    "hit_pct",
    "local_day",
    "parse_iso_instant",
    "pct_one_decimal",
    "project_of_path",
    "total_size",
    "utc_day",
]
