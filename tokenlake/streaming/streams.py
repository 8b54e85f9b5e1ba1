"""Structured Streaming versions of the daily series, session alerts, usage
blocks and the lake ingest.

Sources are folders of Parquet files that a collector appends to (new files
only; a file is read once).  Every query keeps its progress and state in a
checkpoint folder, so a stopped query resumes where it left off.

Turn records are delivered at least once, and a copy is an identical row.  They
count in any order of arrival, however late.  :func:`run_daily_tokens` keeps the
ids it has seen in a table by day of delivery, so it has no state that grows; the
other streams keep every ``record_id`` in state, see :func:`stream_turns`.

Aggregates run in update mode and each micro-batch's changed rows go to a
:class:`~tokenlake.sources.changelog.Changelog`, where old batches are folded into
a base table.  :func:`latest_state` reads the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.functions.expressions import pct_one_decimal, project_of_path, utc_day
from tokenlake.operators.diagnostics import BLOCK_HOURS, usage_blocks_from_times
from tokenlake.operators.series import daily_tokens
from tokenlake.operators.sessions import OVERSIZE_LIMITS
from tokenlake.sources.changelog import Changelog, latest, summed
from tokenlake.sources.lake import (
    LOG_LINES_SCHEMA,
    LOG_TURN_COLUMNS,
    is_usage_line,
    jsonl_files,
    with_extracted_turn,
)
from tokenlake.sources.paths import path_exists, stored
from tokenlake.sources.records import COUNTERS, TURN_RECORDS_SCHEMA, UNKNOWN_SESSION, canonical_turns, with_turn_measures

# ---------------------------------------------------------------- sources


def _parquet_stream(spark, schema, source_dir, max_files_per_trigger, glob):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source_dir)


def read_record_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Turn records appearing as Parquet files in ``source_dir`` (names matching ``glob``)."""
    return _parquet_stream(spark, TURN_RECORDS_SCHEMA, source_dir, max_files_per_trigger, glob)


def read_line_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Log lines appearing as Parquet files in ``source_dir`` (names matching ``glob``)."""
    return _parquet_stream(spark, LOG_LINES_SCHEMA, source_dir, max_files_per_trigger, glob)


def stream_turns(records: DataFrame, dedup_delay: str | None = None) -> DataFrame:
    """Canonical turns from a record stream, copies dropped.

    Records count in whatever order they arrive, so every ``record_id`` stays
    in the state.  Where the collector delivers in the order of
    ``ingested_at``, ``dedup_delay`` bounds the state: ids are then forgotten,
    and records dropped, once they are that much older than the newest one.
    """
    if dedup_delay is None:
        deduped = records.dropDuplicates(["record_id"])
    else:
        deduped = records.withWatermark("ingested_at", dedup_delay).dropDuplicatesWithinWatermark(["record_id"])
    defaulted = deduped.select(
        "record_id",
        "account_id",
        "project",
        "file_path",
        "seq",
        F.coalesce("session_id", F.lit(UNKNOWN_SESSION)).alias("session_id"),
        "ts_text",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in COUNTERS],
    )
    return with_turn_measures(defaulted)


# ---------------------------------------------------------------- queries


def stream_daily_cache_hit_rate(turns: DataFrame) -> DataFrame:
    """Running per-account, per-UTC-day turns and misses of timed turns."""
    return turns.where(F.col("ts").isNotNull()).groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("turns"), F.count_if("is_miss").alias("cache_misses")
    )


def stream_session_peaks(records: DataFrame) -> DataFrame:
    """Running peak per session: one state row per session, kept without expiry.

    A maximum is unchanged by copies, so this query needs no de-duplication.
    Sessions never close in the logs, so the state is not expired; with the
    RocksDB state store a row costs a few dozen bytes on local disk.
    """
    ctx = sum(F.coalesce(c, F.lit(0).cast("bigint")) for c in (
        "input_tokens", "cache_read_input_tokens", "cache_creation_input_tokens"
    ))
    return records.select(
        "account_id",
        F.coalesce("session_id", F.lit(UNKNOWN_SESSION)).alias("session_id"),
        ctx.alias("context"),
    ).groupBy("account_id", "session_id").agg(F.max("context").alias("peak"))


def stream_session_peak_projects(records: DataFrame) -> DataFrame:
    """Running peak per session with the turn that set it.

    Of turns with the same context the first by file, line and id counts, not
    the first to arrive.  Copies change nothing, so none are dropped.
    """
    context = sum(F.coalesce(c, F.lit(0).cast("bigint")) for c in (
        "input_tokens", "cache_read_input_tokens", "cache_creation_input_tokens"
    ))
    place = F.struct((-context).alias("below"), "file_path", "seq", "record_id", "project")
    return records.groupBy("account_id", F.coalesce("session_id", F.lit(UNKNOWN_SESSION)).alias("session_id")).agg(
        F.min(place).alias("top")
    )


def stream_turn_times(turns: DataFrame) -> DataFrame:
    """Running turns and tokens per account and distinct turn instant."""
    return turns.where(F.col("ts").isNotNull()).groupBy(
        "account_id", F.unix_micros("ts").alias("us")
    ).agg(F.count(F.lit(1)).alias("turns"), F.sum("total").alias("total"))


def stream_log_turns(lines: DataFrame) -> DataFrame:
    """Usage lines of a line stream parsed into turn rows, each physical line once.

    Copies of a line carry no arrival time, so the de-duplication keeps every
    usage line's key in state (a few bytes per line; use the RocksDB state
    store at scale).  Lines may arrive before their file is listed:
    :func:`listed_turns` adds the listing when the table is read.
    """
    usage = lines.where(is_usage_line("line")).dropDuplicates(["file_id", "line_no"])
    parsed = with_extracted_turn(usage.select("file_id", "line_no", "account_id", "line"))
    return parsed.drop("line").withColumn("day", utc_day("ts"))


def listed_turns(turns: DataFrame, files: DataFrame) -> DataFrame:
    """The streamed turns of all ``.jsonl`` files listed by now, with their project."""
    listing = jsonl_files(files).select("file_id", project_of_path("file_path").alias("project"))
    return turns.drop("project").join(listing, "file_id").select(*LOG_TURN_COLUMNS)


# ---------------------------------------------------------------- running


def _run(writer, once: bool):
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def run_update_stream(df: DataFrame, changelog_dir: str, checkpoint_dir: str, keys: list[str], once: bool = True):
    """Run an aggregating stream in update mode; its rows replace those with the same ``keys``.

    ``once`` processes what is available and stops; otherwise the query keeps
    running and is returned.
    """
    changes = Changelog(df.sparkSession, changelog_dir, latest(*keys))
    writer = df.writeStream.outputMode("update").foreachBatch(changes.write).option("checkpointLocation", checkpoint_dir)
    return _run(writer, once)


def unseen_records(batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """The records of a batch that no earlier batch had, each once; their ids are noted in ``seen_dir``.

    A copy is an identical row, so it names the same time of delivery as the first
    one.  Ids are stored by that day, and only the days in the batch are looked up,
    however long ago they were.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.to_date("ingested_at"), F.lit("1970-01-01").cast("date"))
    fresh = stored(batch.dropDuplicates(["record_id"]).withColumn("delivered", day), "delivered-records")
    if path_exists(spark, seen_dir):
        days = [r[0] for r in fresh.select("delivered").distinct().collect()]
        seen = spark.read.schema("record_id bigint, batch_id bigint, delivered date").parquet(seen_dir)
        # What this batch itself noted before it was stopped does not count.
        seen = seen.filter(F.col("delivered").isin(days) & (F.col("batch_id") != batch_id))
        fresh = stored(fresh.join(seen, ["delivered", "record_id"], "left_anti").select(*fresh.columns), "unseen-records")
    noted = fresh.select("record_id", "delivered", F.lit(batch_id).cast("bigint").alias("batch_id"))
    noted.repartition("delivered").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "delivered", "batch_id"
    ).parquet(seen_dir)
    return fresh.drop("delivered")


def run_daily_tokens(records: DataFrame, root: str, once: bool = True):
    """Keep :func:`daily_tokens` of a record stream below ``root``; read it with :func:`daily_tokens_so_far`.

    Each batch adds the tokens of the records that are new in it.  The stream needs
    no state store: what it has seen lies in tables.
    """
    totals = Changelog(records.sparkSession, f"{root}/totals", summed("account_id", "day"))

    def add(batch: DataFrame, batch_id: int) -> None:
        new = unseen_records(batch, batch_id, f"{root}/seen")
        totals.write(daily_tokens(canonical_turns(new)).drop("total_m"), batch_id)

    return _run(records.writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/checkpoint"), once)


def daily_tokens_so_far(spark: SparkSession, root: str) -> DataFrame:
    """The daily series as of the last finished batch of :func:`run_daily_tokens`."""
    totals = Changelog(spark, f"{root}/totals", summed("account_id", "day"))
    return daily_tokens_result(totals.read("account_id string, day date, total_tokens bigint").drop("batch_id"))


def run_append_stream(df: DataFrame, out_dir: str, checkpoint_dir: str, partition_by=("day",), once: bool = True):
    """Run a stream in append mode into a Parquet table (exactly-once file sink)."""
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy(*partition_by)
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, once)


def latest_state(spark: SparkSession, changelog_dir: str, keys: list[str], schema=None) -> DataFrame:
    """Current value per key: the row from the latest batch that changed it.

    ``schema`` (the aggregate's) gives an empty result when no batch has
    written anything yet.
    """
    return Changelog(spark, changelog_dir, latest(*keys)).read(schema).drop("batch_id")


def daily_tokens_result(state: DataFrame) -> DataFrame:
    """Shape the daily-token state like the batch series."""
    return state.withColumn("total_m", F.col("total_tokens") / 1_000_000.0)


def daily_hit_rate_result(state: DataFrame) -> DataFrame:
    """Shape the daily turns/misses state like the batch series."""
    return state.withColumn(
        "cache_hit_rate_pct", pct_one_decimal(F.col("turns") - F.col("cache_misses"), "turns")
    )


def session_alerts_result(state: DataFrame, limits: tuple[int, int] = OVERSIZE_LIMITS) -> DataFrame:
    """Alerts from the running peaks: ``warning`` above the lower limit, ``danger`` above the upper."""
    low, high = limits
    return state.where(F.col("peak") > low).select(
        "account_id",
        "session_id",
        "peak",
        F.when(F.col("peak") > high, "danger").otherwise("warning").alias("level"),
    )


def session_project_alerts_result(state: DataFrame, limits: tuple[int, int] = OVERSIZE_LIMITS) -> DataFrame:
    """:func:`session_alerts_result` with the project where the peak was reached."""
    peaks = state.select("account_id", "session_id", F.col("top.project").alias("project"), (-F.col("top.below")).alias("peak"))
    levels = session_alerts_result(peaks, limits)
    return peaks.join(levels, ["account_id", "session_id", "peak"]).select("account_id", "session_id", "project", "peak", "level")


def usage_blocks_result(state: DataFrame, hours: int = BLOCK_HOURS) -> DataFrame:
    """Blocks recomputed from the running per-instant state.

    A late record can open a block in a gap and shift every later block of
    its account, so the blocks are derived from the state, not kept in it.
    """
    return usage_blocks_from_times(state, hours)
