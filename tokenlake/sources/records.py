"""The collector's turn table and the canonical ``turns`` DataFrame built from it.

A collector may already export one row per assistant turn.  Delivery is
at-least-once, so a record can appear more than once as identical rows; every
operator reads the table through :func:`canonical_turns`, which keeps each
``record_id`` once, defaults missing counters to 0 and derives the turn sizes,
the cache-miss flag and the parsed time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenlake.functions.expressions import (
    MIN_CONTEXT,
    MISS_PCT,
    cache_miss,
    context_size,
    hit_pct,
    parse_iso_instant,
    total_size,
    utc_day,
)
from tokenlake.sources.paths import require_path

TURN_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("ts_text", T.StringType()),
        T.StructField("input_tokens", T.LongType()),
        T.StructField("output_tokens", T.LongType()),
        T.StructField("cache_read_input_tokens", T.LongType()),
        T.StructField("cache_creation_input_tokens", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

COUNTERS = (
    "input_tokens",
    "output_tokens",
    "cache_read_input_tokens",
    "cache_creation_input_tokens",
)

# Columns of the canonical turns table, in order.
TURN_COLUMNS = (
    "record_id",
    "account_id",
    "project",
    "file_path",
    "seq",
    "session_id",
    "ts_text",
    "ts",
    "day",
    *COUNTERS,
    "context",
    "total",
    "hit_pct",
    "is_miss",
)

UNKNOWN_SESSION = "unknown"


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with another type."""


def check_schema(found: T.StructType, required: T.StructType, table: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` has every required column and type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in required.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_checked_parquet(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read Parquet with a declared schema after checking the files against it.

    Only the footer is read for the check.  The scan then uses the declared
    schema, so nothing is inferred and extra columns are never read.
    """
    require_path(spark, path)
    check_schema(spark.read.parquet(path).schema, schema, table)
    return spark.read.schema(schema).parquet(path)


def read_turn_records(spark: SparkSession, path: str) -> DataFrame:
    """The collector's turn table, as delivered (copies included)."""
    return read_checked_parquet(spark, path, TURN_RECORDS_SCHEMA, "turn_records")


def with_turn_measures(
    df: DataFrame, min_context: int = MIN_CONTEXT, miss_pct: int = MISS_PCT
) -> DataFrame:
    """Add ``ts``, ``day``, ``context``, ``total``, ``hit_pct`` and ``is_miss``.

    Expects the four counters with NULLs already replaced by 0; ``ts`` and
    ``day`` are added when ``ts_text`` is present.
    """
    ctx = context_size("input_tokens", "cache_read_input_tokens", "cache_creation_input_tokens")
    if "ts_text" in df.columns:
        df = df.withColumn("ts", parse_iso_instant("ts_text")).withColumn("day", utc_day("ts"))
    return (
        df.withColumn("context", ctx)
        .withColumn("total", total_size("context", "output_tokens"))
        .withColumn("hit_pct", hit_pct("context", "cache_read_input_tokens"))
        .withColumn("is_miss", cache_miss("context", "cache_read_input_tokens", min_context, miss_pct))
    )


IDENTITY_COLUMNS = ("account_id", "project", "file_path", "session_id", "ts_text")


def raw_context() -> Column:
    """A record's context from its raw columns (NULL counters as 0)."""
    zero = F.lit(0).cast("bigint")
    return (
        F.coalesce("input_tokens", zero)
        + F.coalesce("cache_read_input_tokens", zero)
        + F.coalesce("cache_creation_input_tokens", zero)
    )


def significant_records(min_context: int = MIN_CONTEXT) -> Column:
    """Records whose context exceeds ``min_context``, testable before de-duplication."""
    return raw_context() > min_context


def timed_records() -> Column:
    """Records that can carry a time (the text is present); pushes into the scan."""
    return F.col("ts_text").isNotNull()


def canonical_turns(
    records: DataFrame,
    keep: tuple[str, ...] = IDENTITY_COLUMNS,
    min_context: int = MIN_CONTEXT,
    miss_pct: int = MISS_PCT,
    where: Column | None = None,
) -> DataFrame:
    """One row per ``record_id`` with defaults applied and measures derived.

    Copies of a record are identical rows, so grouping by ``record_id`` with
    the text columns as further keys and taking ``max`` of the numbers is an
    exact de-duplication.  It plans as a hash aggregate (fixed-width buffers)
    on uniformly spread keys.  ``keep`` names the text columns the caller
    needs; leaving the others out keeps them out of the scan and the shuffle.
    ``where`` is a condition on a record's own columns (see
    :func:`significant_records`, :func:`timed_records`); copies agree on it,
    so it is applied before the shuffle and can reach the Parquet scan.
    """
    if where is not None:
        records = records.where(where)
    keys = ["record_id", *keep]
    deduped = records.groupBy(*keys).agg(
        F.max("seq").alias("seq"), *[F.max(c).alias(c) for c in COUNTERS]
    )
    cols = []
    for c in ("record_id", "account_id", "project", "file_path", "seq", "session_id", "ts_text"):
        if c == "session_id" and c in keep:
            cols.append(F.coalesce("session_id", F.lit(UNKNOWN_SESSION)).alias("session_id"))
        elif c in keys or c == "seq":
            cols.append(F.col(c))
    defaulted = deduped.select(*cols, *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in COUNTERS])
    measured = with_turn_measures(defaulted, min_context, miss_pct)
    return measured.select(*[c for c in TURN_COLUMNS if c in measured.columns])


def load_turns(
    spark: SparkSession, path: str, keep: tuple[str, ...] = IDENTITY_COLUMNS, where: Column | None = None
) -> DataFrame:
    """Read the collector's table and return canonical turns (see :func:`canonical_turns`)."""
    return canonical_turns(read_turn_records(spark, path), keep, where=where)
