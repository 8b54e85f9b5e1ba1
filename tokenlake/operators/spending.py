"""What was spent on each model and on each prompt, read from the log lines.

The logs repeat a reply's usage on several lines.  Lines with the same request
are therefore one reply, and each of its counters is the largest among them.
Lines are parsed where they are read; only the parsed fields are shuffled.
Totals are added as decimals and are NULL beyond the largest 64-bit number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlake.functions.expressions import extract_counter, extract_quoted
from tokenlake.functions.sql import LINES_CTE, counter_sql, quoted_sql
from tokenlake.sources.lake import exclude_subagents, is_usage_line, jsonl_files
from tokenlake.sources.paths import stored
from tokenlake.sources.records import COUNTERS

UNKNOWN_MODEL = "unknown"
#: Lines of a file are searched for their prompt in stretches of this many.
STRETCH = 10_000

_CONTEXT = ("input_tokens", "cache_read_input_tokens", "cache_creation_input_tokens")


def _own_line() -> list[Column]:
    """Grouping keys that keep a line without a request apart from all others."""
    alone = F.col("request").isNull()
    return [F.when(alone, F.col("file_id")).alias("own_file"), F.when(alone, F.col("line_no")).alias("own_line")]


def _counters() -> list[Column]:
    return [extract_counter("line", c).cast("decimal(20,0)").alias(c) for c in COUNTERS]


def model_usage(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Tokens per account and model over all log files, every reply counted once."""
    model = F.coalesce(extract_quoted("line", "model"), F.lit(UNKNOWN_MODEL))
    parsed = lines.where(is_usage_line("line")).select(
        "file_id", "line_no", "account_id", model.alias("model"), extract_quoted("line", "requestId").alias("request"), *_counters()
    ).distinct()
    replies = parsed.join(jsonl_files(files).select("file_id"), "file_id", "left_semi").groupBy(
        "account_id", "model", "request", *_own_line()
    ).agg(F.count(F.lit(1)).alias("lines"), *[F.max(c).alias(c) for c in COUNTERS])
    return replies.groupBy("account_id", "model").agg(
        F.sum("lines").alias("usage_lines"),
        F.count(F.lit(1)).alias("replies"),
        *[F.sum(c).try_cast("bigint").alias(c) for c in COUNTERS],
    )


def prompt_costs(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Model calls, largest context and tokens that each prompt set off.

    A usage line belongs to the nearest prompt above it in its file, or to
    ``prompt_line`` 0.  The prompt is searched within stretches of lines, and
    beyond them among one row per stretch, so a very long file is worked on by
    many tasks.
    """
    text = F.col("line")
    prompt = text.contains('"user"') & ~text.contains('"tool_result"') & ~text.contains('"assistant"')
    parsed = lines.where(prompt | is_usage_line("line", require_type=True)).select(
        "file_id", "line_no", "account_id", prompt.alias("prompt"), extract_quoted("line", "requestId").alias("request"), *_counters()
    ).distinct()
    chosen = exclude_subagents(jsonl_files(files)).select("file_id")
    placed = stored(
        parsed.join(chosen, "file_id", "left_semi").withColumn("stretch", F.expr(f"line_no div {STRETCH}")), "prompts-and-calls"
    )
    prompt_line = F.when(F.col("prompt"), F.col("line_no"))
    earlier = Window.partitionBy("file_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy("file_id", "stretch").agg(F.max(prompt_line).alias("last"))
    before = stored(stretches.select("file_id", "stretch", F.max("last").over(earlier).alias("before")), "earlier-prompts")
    above = Window.partitionBy("file_id", "stretch").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = placed.withColumn("inside", F.max(prompt_line).over(above)).join(before, ["file_id", "stretch"])
    owner = F.coalesce("inside", "before", F.lit(0).cast("bigint")).alias("prompt_line")
    calls = owned.groupBy("account_id", "file_id", owner, "prompt", "request", *_own_line()[1:]).agg(
        *[F.max(c).alias(c) for c in COUNTERS]
    )
    spent = lambda columns: F.when(F.col("prompt"), 0).otherwise(sum(F.col(c) for c in columns))
    return calls.groupBy("account_id", "file_id", "prompt_line").agg(
        F.count_if(~F.col("prompt")).alias("calls"),
        F.max(spent(_CONTEXT)).try_cast("bigint").alias("max_context"),
        F.sum(spent(COUNTERS)).try_cast("bigint").alias("total_tokens"),
    )


# Reference SQL (DuckDB); see tokenlake.functions.sql.
_FIELDS = f"""account_id, file_id, line_no, {quoted_sql('requestId')} AS request,
         {', '.join(f'{counter_sql(c)} AS {c}' for c in COUNTERS)}"""
_MAXIMA = ", ".join(f"max({c}) AS {c}" for c in COUNTERS)
_REPLY = "coalesce('r' || request, 'l' || file_id || ':' || line_no)"
MODEL_USAGE_SQL = f"""WITH {LINES_CTE}, u AS (
  SELECT {_FIELDS}, coalesce({quoted_sql('model')}, 'unknown') AS model
  FROM lines WHERE contains(line, '"assistant"') AND contains(line, '"input_tokens"')
), r AS (SELECT account_id, model, {_REPLY} AS reply, count(*) AS n, {_MAXIMA} FROM u GROUP BY ALL)
SELECT account_id, model, sum(n)::BIGINT AS usage_lines, count(*) AS replies,
       {', '.join(f'sum({c})::BIGINT AS {c}' for c in COUNTERS)}
FROM r GROUP BY ALL"""
PROMPT_COSTS_SQL = f"""WITH {LINES_CTE}, u AS (
  SELECT {_FIELDS}, contains(line, '"user"') AND NOT contains(line, '"tool_result"') AND NOT contains(line, '"assistant"') AS prompt,
         contains(line, '"type"') AND contains(line, '"assistant"') AND contains(line, '"input_tokens"') AS call
  FROM lines WHERE NOT regexp_matches(file_path, '(^|/)subagents/')
), o AS (
  SELECT *, coalesce(max(CASE WHEN prompt THEN line_no END) OVER (PARTITION BY file_id ORDER BY line_no), 0) AS prompt_line
  FROM u WHERE prompt OR call
), c AS (SELECT account_id, file_id, prompt_line, {_REPLY} AS reply, {_MAXIMA} FROM o WHERE call GROUP BY ALL),
s AS (
  SELECT account_id, file_id, prompt_line, count(*) AS calls,
         max(input_tokens + cache_read_input_tokens + cache_creation_input_tokens) AS max_context,
         sum(input_tokens + cache_read_input_tokens + cache_creation_input_tokens + output_tokens)::BIGINT AS total_tokens
  FROM c GROUP BY ALL
)
SELECT * FROM s UNION ALL
SELECT account_id, file_id, line_no, 0, 0, 0 FROM o
WHERE prompt AND NOT EXISTS (SELECT 1 FROM s WHERE s.file_id = o.file_id AND s.prompt_line = o.line_no)"""
