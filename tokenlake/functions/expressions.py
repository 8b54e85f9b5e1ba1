"""Column expressions for turn extraction and turn arithmetic.

Everything here returns a ``pyspark.sql.Column`` built from JVM-side built-ins,
so the expressions stay inside whole-stage code generation and no Python runs
per row.  ANSI mode is assumed on: casts and divisions use the ``try_`` forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokenlake.thresholds import MIN_CONTEXT, MISS_PCT

# JSON insignificant white space (RFC 8259): space, tab, line feed, return.
_WS = "[ \\t\\n\\r]*"

# ISO-8601 instants accepted as turn times: date, 'T' or space, time with
# optional fraction, then 'Z', a +hh:mm / -hh:mm offset, or nothing (UTC).
ISO_INSTANT_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    "(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\\z"
)
_HAS_ZONE_PATTERN = "(Z|[+-][0-9]{2}:[0-9]{2})\\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_div(value: Column | str, divisor: int | Column) -> Column:
    """``floor(value / divisor)`` for non-negative integers, without doubles.

    Sums of token counters can pass 2^53, where a double division would round.
    Taking the remainder off first leaves a division without a fraction, which
    decimals do exactly; a fraction would be rounded before the floor.
    """
    v = _col(value).cast("decimal(38,0)")
    d = (F.lit(divisor) if isinstance(divisor, int) else divisor).cast("decimal(38,0)")
    return ((v - v % d) / d).cast("bigint")


def extract_counter(line: Column | str, key: str) -> Column:
    """Digits after the first ``"key" : <digits>`` on the line, else 0.

    The key must be quoted, so ``"input_tokens"`` never matches inside
    ``"cache_read_input_tokens"``.  A fraction is cut at the point (``12.9``
    gives 12); ``null``, negative or quoted values do not match, so a later
    occurrence with digits wins.  Values above 2^63-1 give 0.
    """
    digits = F.regexp_extract(_col(line), f'"{key}"{_WS}:{_WS}([0-9]+)', 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def extract_quoted(line: Column | str, key: str) -> Column:
    """Text of the first ``"key" : "value"`` on the line; NULL when absent.

    The value is kept whole (spaces included) up to the next double quote.  An
    empty value gives the empty string, so callers can tell it from absence.
    """
    quoted = F.regexp_extract(_col(line), f'"{key}"{_WS}:{_WS}("[^"]*")', 1)
    return F.when(quoted != "", quoted.substr(F.lit(2), F.length(quoted) - 2))


def parse_iso_instant(text: Column | str) -> Column:
    """Instant of an ISO-8601 text, or NULL when the text is not one.

    Accepted: ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss``, an optional
    fraction, then ``Z``, ``+hh:mm``/``-hh:mm`` or nothing (read as UTC).
    Out-of-range fields (month 13, hour 24, second 60) and any surrounding
    white space give NULL.  The result does not depend on the session zone.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_HAS_ZONE_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_day(ts: Column | str, zone: Column | str) -> Column:
    """Calendar date of an instant in an IANA zone (daylight saving applied).

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant; the UTC date of the shifted value is the local date.
    """
    return utc_day(F.from_utc_timestamp(_col(ts), _col(zone)))


def context_size(inp: Column | str, cache_read: Column | str, cache_creation: Column | str) -> Column:
    """Input-side tokens of a turn: uncached input plus cache reads and writes."""
    return _col(inp) + _col(cache_read) + _col(cache_creation)


def total_size(context: Column | str, out: Column | str) -> Column:
    """Every token of a turn: its context plus its output."""
    return _col(context) + _col(out)


def cache_miss(
    context: Column | str,
    cache_read: Column | str,
    min_context: int = MIN_CONTEXT,
    miss_pct: int = MISS_PCT,
) -> Column:
    """A miss: context above ``min_context`` with under ``miss_pct``% read from cache.

    Cross-multiplied so the test is exact in integers: exactly 5,000 is never a
    miss and exactly 20% is a hit.
    """
    ctx = _col(context)
    return (ctx > min_context) & (_col(cache_read) * 100 < ctx * miss_pct)


def hit_pct(context: Column | str, cache_read: Column | str) -> Column:
    """Cached share of the context in percent; NULL when the context is 0."""
    return F.try_divide(_col(cache_read) * 100, _col(context).cast("double"))


def floor_thousands(value: Column | str) -> Column:
    """Thousands, truncated (values are non-negative)."""
    return exact_div(value, 1000)


def pct_one_decimal(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` rounded to one decimal, halves upward, exactly.

    Worked in integers as ``(2000 * part + whole) div (2 * whole) / 10`` so that
    ties round up (7/9 gives 77.8; 1/8 gives 12.5); 0.0 when ``whole`` is 0.
    """
    p = _col(part).cast("decimal(38,0)")
    w = _col(whole).cast("decimal(38,0)")
    tenths = exact_div(p * 2000 + w, w * 2)
    return F.when(w > 0, tenths.cast("double") / 10.0).otherwise(F.lit(0.0))


def project_of_path(path: Column | str) -> Column:
    """Directory name just before the file name, kept whole; NULL at the root."""
    parts = F.split(_col(path), "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))
