"""Rate-limit blocks compared across plans and against a warm-up schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.functions.expressions import local_day
from tokenlake.operators.breakdowns import UNKNOWN_PLAN
from tokenlake.operators.diagnostics import USAGE_BLOCKS_SQL, turn_times, usage_blocks, usage_blocks_from_times
from tokenlake.operators.ordering import global_row_number
from tokenlake.sources.paths import stored

#: Local hours at which a warm-up message opens a block before work does.
WARMUP_HOURS = (9, 14, 19)
_HOUR = 3_600_000_000


def blocks_by_plan(turns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per subscription plan: blocks, their mean, median, 95th percentile and largest usage.

    Percentiles are exact: blocks are numbered in a distributed sort by plan and
    usage, and each plan picks the two it needs by position.
    """
    plans = accounts.select("account_id", "plan")
    blocks = usage_blocks(turns).join(plans, "account_id", "left").select(
        F.coalesce("plan", F.lit(UNKNOWN_PLAN)).alias("plan"), "account_id", "block_start", "total_tokens"
    )
    order = [F.col(c) for c in ("plan", "total_tokens", "account_id", "block_start")]
    numbered = stored(global_row_number(blocks, order), "numbered-blocks")
    summary = stored(
        numbered.groupBy("plan").agg(
            F.count_distinct("account_id").alias("accounts"),
            F.count(F.lit(1)).alias("blocks"),
            F.sum("total_tokens").alias("total_tokens"),
            F.max("total_tokens").alias("max_block_tokens"),
            F.min("pos").alias("first"),
        ),
        "plan-blocks",
    )
    # The smallest usage that p % of the blocks do not exceed stands at place ceil(p % of the blocks).
    place = lambda p: F.expr(f"first + (blocks * {p} + 99) div 100 - 1")
    wanted = summary.select(F.explode(F.array(place(50), place(95))).alias("pos")).distinct()
    at = stored(numbered.join(wanted, "pos").select("pos", F.col("total_tokens").alias("usage")), "plan-percentiles")
    value = lambda p, name: at.select(F.col("pos").alias(f"at_{p}"), F.col("usage").alias(name))
    return (
        summary.join(value(50, "median_block_tokens"), place(50) == F.col("at_50"))
        .join(value(95, "p95_block_tokens"), place(95) == F.col("at_95"))
        .select(
            "plan",
            "accounts",
            "blocks",
            "total_tokens",
            (F.col("total_tokens") / F.col("blocks")).alias("avg_block_tokens"),
            "median_block_tokens",
            "p95_block_tokens",
            "max_block_tokens",
        )
    )


def warmup_schedule_effect(turns: DataFrame, accounts: DataFrame, hours: tuple[int, ...] = WARMUP_HOURS) -> DataFrame:
    """Each account's blocks and busiest block, with and without warm-up messages.

    A warm-up message costs nothing but opens a block when none is open.  It is
    sent at ``hours`` local time on every local date from the account's first
    turn to its last (UTC when the zone is unknown).  Blocks without turns do
    not count.
    """
    times = stored(turn_times(turns), "turn-times")
    zone = F.coalesce("tz", F.lit("UTC"))
    active = times.groupBy("account_id").agg(
        F.timestamp_micros(F.min("us")).alias("first"), F.timestamp_micros(F.max("us")).alias("last")
    ).join(accounts.select("account_id", "tz"), "account_id", "left")
    days = active.select(
        "account_id", zone.alias("zone"), F.explode(F.sequence(local_day("first", zone), local_day("last", zone))).alias("day")
    )
    clock = F.timestamp_micros(F.unix_date("day").cast("bigint") * 24 * _HOUR + F.col("hour") * _HOUR)
    nothing = F.lit(0).cast("bigint")
    warmups = days.withColumn("hour", F.explode(F.array(*[F.lit(h).cast("bigint") for h in hours]))).select(
        "account_id", F.unix_micros(F.to_utc_timestamp(clock, F.col("zone"))).alias("us"), nothing.alias("turns"), nothing.alias("total")
    )
    busiest = lambda blocks, prefix: blocks.where(F.col("turns") > 0).groupBy("account_id").agg(
        F.count(F.lit(1)).alias(f"{prefix}blocks"), F.max("total_tokens").alias(f"{prefix}max_block_tokens")
    )
    plain = busiest(usage_blocks_from_times(times), "")
    scheduled = busiest(usage_blocks_from_times(times.unionByName(warmups)), "scheduled_")
    return plain.join(scheduled, "account_id")


# Reference SQL (DuckDB); see tokenlake.functions.sql.
BLOCKS_BY_PLAN_SQL = f"""WITH blocks AS ({USAGE_BLOCKS_SQL})
SELECT coalesce(plan, 'unknown') AS plan, count(DISTINCT account_id) AS accounts, count(*) AS blocks,
       sum(total_tokens)::BIGINT AS total_tokens, sum(total_tokens)::DOUBLE / count(*) AS avg_block_tokens,
       quantile_disc(total_tokens, 0.5) AS median_block_tokens, quantile_disc(total_tokens, 0.95) AS p95_block_tokens,
       max(total_tokens) AS max_block_tokens
FROM blocks LEFT JOIN accounts USING (account_id) GROUP BY ALL"""
