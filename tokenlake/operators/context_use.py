"""What fills the context, and what clearing it in time would save."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenlake.functions.expressions import extract_counter, extract_quoted
from tokenlake.functions.sql import LINES_CTE, counter_sql, quoted_sql
from tokenlake.operators.turns import timed_turns
from tokenlake.sources.lake import exclude_subagents, is_usage_line, jsonl_files
from tokenlake.sources.paths import stored
from tokenlake.thresholds import OVERSIZE_LIMITS

#: A call that used no tool counts as one use of this.
NO_TOOL = "none"
#: A file's calls are put in order in stretches of this many lines.
STRETCH = 10_000
#: Seconds of a session whose turns are put in order by one task.
BUCKET_S = 300

_CONTEXT = ("input_tokens", "cache_read_input_tokens", "cache_creation_input_tokens")
_WS = "[ \\t\\n\\r]*"
_TOOL_USE = f'"type"{_WS}:{_WS}"tool_use"'
_NAME = f'"name"{_WS}:{_WS}"([^"]*)"'


def tool_context_growth(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per account and tool: its uses, and how much the context grew up to the next model call.

    Usage lines of a file with the same request are one call, which stands where
    the first of them does and has the largest of their contexts.  The growth to
    the file's next call is shared equally among the tools that a call used; a
    shrinking context and a file's last call count as 0.
    """
    context = sum(extract_counter("line", c).cast("decimal(20,0)") for c in _CONTEXT)
    # The name is looked for ahead of the match, so uses before one name all get it.
    tools = F.regexp_extract_all("line", F.lit(f"(?s){_TOOL_USE}(?=.*?{_NAME})"), F.lit(1))
    parsed = lines.where(is_usage_line("line", require_type=True)).select(
        "account_id", "file_id", "line_no", extract_quoted("line", "requestId").alias("request"), context.alias("context"), tools.alias("tools")
    )
    chosen = exclude_subagents(jsonl_files(files)).select("file_id")
    used = stored(parsed.where("request IS NOT NULL").join(chosen, "file_id", "left_semi").distinct(), "calls-and-tools")
    calls = stored(
        used.groupBy("account_id", "file_id", "request")
        .agg(F.min("line_no").alias("line_no"), F.max("context").alias("context"), F.sum(F.size("tools")).alias("n"))
        .withColumn("stretch", F.expr(f"line_no div {STRETCH}")),
        "model-calls",
    )
    by_stretch = Window.partitionBy("file_id").orderBy("stretch")
    first = calls.groupBy("file_id", "stretch").agg(F.min_by("context", "line_no").alias("first"))
    after = first.select("file_id", "stretch", F.lead("first").over(by_stretch).alias("after"))
    following = F.lead("context").over(Window.partitionBy("file_id", "stretch").orderBy("line_no"))
    grown = calls.withColumn("following", following).join(after, ["file_id", "stretch"]).select(
        "account_id", "file_id", "request", "n",
        F.greatest(F.coalesce("following", "after", "context") - F.col("context"), F.lit(0)).alias("growth"),
    )
    named = used.select("file_id", "request", F.explode("tools").alias("tool")).groupBy("file_id", "request", "tool").agg(
        F.count("*").alias("times")
    )
    shares = grown.join(named, ["file_id", "request"], "left").select(
        "account_id",
        F.coalesce("tool", F.lit(NO_TOOL)).alias("tool"),
        F.coalesce("times", F.lit(1)).alias("times"),
        F.greatest("n", F.lit(1)).alias("n"),
        "growth",
    )
    # Whole numbers are added first, so the order of rows hardly matters to the fractions.
    equal = shares.groupBy("account_id", "tool", "n").agg(
        F.sum("times").alias("times"), F.sum((F.col("growth") * F.col("times")).cast("decimal(38,0)")).alias("growth")
    )
    return equal.groupBy("account_id", "tool").agg(
        F.sum("times").alias("uses"), F.sum(F.col("growth").cast("double") / F.col("n")).alias("context_growth")
    )


def _replay(limit: int):
    """Clear the context where it would pass ``limit``; rows of a stretch without a drop follow one another."""

    def run(batches):
        key, removed = None, 0
        for batch in batches:
            saved: dict[str, list[int]] = {}
            columns = (batch.column(c).to_pylist() for c in ("account_id", "session_id", "drops", "context", "previous", "opening"))
            for account, session, drops, context, previous, opening in zip(*columns):
                if key != (account, session, drops):
                    key, removed = (account, session, drops), 0
                sums = saved.setdefault(account, [0, 0])
                if previous is not None and context - removed > limit:
                    removed = max(0, previous - opening)
                    sums[0] += 1
                sums[1] += removed
            clears, amounts = ([s[i] for s in saved.values()] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(saved), pa.string()), pa.array(clears, pa.int64()), pa.array(amounts, pa.decimal128(38, 0))],
                names=["account_id", "clears", "saved"],
            )

    return run


def clear_context_savings(turns: DataFrame, limit: int = OVERSIZE_LIMITS[0]) -> DataFrame:
    """Per account: context tokens as sent, and as they would be with each session cleared before ``limit``.

    Clearing takes the context back to that of the session's first turn, and what
    was removed stays away until the context drops by itself.  A drop thus starts
    afresh: turns are numbered by the drops before them, over short stretches of
    time that are joined through one row each.  Only turns above the limit can be
    affected, and only they are replayed, each stretch between two drops as a stream.
    """
    session = ["account_id", "session_id"]
    bucket = [*session, "bucket"]
    order = F.struct("ts", "file_path", "seq", "record_id")
    timed = stored(
        timed_turns(turns).select(*session, "context", order.alias("place"), F.expr(f"floor(unix_seconds(ts) / {BUCKET_S})").alias("bucket")),
        "timed-contexts",
    )
    by_time = Window.partitionBy(*session).orderBy("bucket")
    ends = timed.groupBy(*bucket).agg(F.min_by("context", "place").alias("first"), F.max_by("context", "place").alias("last"))
    joints = ends.select(*bucket, F.first("first").over(by_time).alias("opening"), F.lag("last").over(by_time).alias("before"))
    inside = Window.partitionBy(*bucket).orderBy("place")
    previous = F.coalesce(F.lag("context").over(inside), F.col("before"))
    dropped = F.when(F.col("context") < F.col("previous"), 1).otherwise(0)
    followed = stored(
        timed.join(joints, bucket).withColumn("previous", previous).withColumn("drops", F.sum(dropped).over(inside)), "followed-contexts"
    )
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    drops = followed.groupBy(*bucket).agg(F.max("drops").alias("n"))
    before = drops.select(*bucket, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("drops_before"))
    large = followed.where(F.col("context") > limit).join(before, bucket).select(
        *session, (F.col("drops") + F.col("drops_before")).alias("drops"), "place", "context", "previous", "opening"
    )
    stretches = large.repartition(*session, "drops").sortWithinPartitions(*session, "drops", "place").drop("place")
    replayed = stretches.mapInArrow(_replay(limit), "account_id string, clears long, saved decimal(38,0)")
    sent = timed.groupBy("account_id").agg(F.sum("context").alias("context_tokens"))
    saved = replayed.groupBy("account_id").agg(F.sum("clears").alias("clears"), F.sum("saved").alias("saved"))
    return sent.join(saved, "account_id", "left").select(
        "account_id",
        F.coalesce("clears", F.lit(0)).alias("clears"),
        "context_tokens",
        (F.col("context_tokens") - F.coalesce("saved", F.lit(0))).cast("bigint").alias("cleared_context_tokens"),
    )


# Reference SQL (DuckDB); see tokenlake.functions.sql.
TOOL_CONTEXT_GROWTH_SQL = f"""WITH {LINES_CTE}, u AS (
  SELECT account_id, file_id, line_no, {quoted_sql('requestId')} AS request,
         {' + '.join(f'{counter_sql(c)}::HUGEINT' for c in _CONTEXT)} AS context,
         string_split_regex(line, '{_TOOL_USE}')[2:] AS rest
  FROM lines
  WHERE contains(line, '"type"') AND contains(line, '"assistant"') AND contains(line, '"input_tokens"')
    AND NOT regexp_matches(file_path, '(^|/)subagents/')
), t AS (
  SELECT * EXCLUDE (rest), list_filter(
    [CASE WHEN regexp_matches(array_to_string(rest[i:], ' '), '{_NAME}')
          THEN regexp_extract(array_to_string(rest[i:], ' '), '{_NAME}', 1) END for i in range(1, len(rest) + 1)], lambda x: x IS NOT NULL) AS tools
  FROM u WHERE request IS NOT NULL
), c AS (
  SELECT account_id, file_id, request, min(line_no) AS line_no, max(context) AS context, flatten(list(tools)) AS tools FROM t GROUP BY ALL
), g AS (
  SELECT account_id, CASE WHEN len(tools) = 0 THEN ['none'] ELSE tools END AS tools,
         greatest(coalesce(lead(context) OVER (PARTITION BY file_id ORDER BY line_no) - context, 0), 0) AS growth
  FROM c
), s AS (SELECT account_id, unnest(tools) AS tool, growth::DOUBLE / len(tools) AS share FROM g)
SELECT account_id, tool, count(*) AS uses, sum(share) AS context_growth FROM s GROUP BY ALL"""
