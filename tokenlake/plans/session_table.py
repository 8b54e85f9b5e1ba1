"""A stored table of sessions that is kept current record by record.

Summing all turns again for each look at the sessions costs more with every day.
Here each run reads only the records that were delivered since the last one, and
writes only the sessions that they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.functions.sql import TURNS_CTE
from tokenlake.operators.sessions import SESSION_KEY
from tokenlake.sources.changelog import Changelog, latest
from tokenlake.sources.paths import stored
from tokenlake.sources.records import canonical_turns

#: ``top`` is the first turn with the largest context; ``delivered`` the time up to which records are included.
STORED_SESSIONS_DDL = (
    "account_id string, session_id string, top struct<below: bigint, file_path: string, seq: bigint, record_id: bigint, project: string>, "
    "total_tokens bigint, previous_peak bigint, previous_total_tokens bigint, delivered timestamp"
)


def _table(spark: SparkSession, path: str) -> Changelog:
    return Changelog(spark, path, latest(*SESSION_KEY))


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The stored sessions: ``account_id, session_id, project, peak, total_tokens``."""
    rows = _table(spark, path).read(STORED_SESSIONS_DDL)
    return rows.select(*SESSION_KEY, F.col("top.project").alias("project"), (-F.col("top.below")).alias("peak"), "total_tokens")


def refresh_session_rollup(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Add the new turn records to the session table at ``path``; returns the sessions they touch.

    New are records delivered (``ingested_at``) after the latest one that the table
    includes; without a table all are.  One row per touched session: its project,
    peak and total tokens as of now, and ``previous_peak`` and
    ``previous_total_tokens``, which are NULL for a session that is new.  A run without
    new records writes nothing and returns no row.

    The table is a :class:`~tokenlake.sources.changelog.Changelog`: sessions without
    new records are not written, except when old changes are folded together.
    """
    table = _table(spark, path)
    before = table.read(STORED_SESSIONS_DDL)
    number, known = before.agg(F.max("batch_id"), F.max("delivered")).first()
    new = records if known is None else records.filter(F.col("ingested_at") > F.lit(known))
    until = new.agg(F.max("ingested_at")).first()[0]
    columns = [*SESSION_KEY, "project", "peak", "total_tokens", "previous_peak", "previous_total_tokens"]
    if until is None:
        empty = "account_id string, session_id string, project string, peak bigint, total_tokens bigint, previous_peak bigint, previous_total_tokens bigint"
        return spark.createDataFrame([], empty)

    place = F.struct((-F.col("context")).alias("below"), "file_path", "seq", "record_id", "project")
    turns = canonical_turns(new, ("account_id", "session_id", "project", "file_path"))
    added = turns.groupBy(*SESSION_KEY).agg(F.min(place).alias("new_top"), F.sum("total").alias("added"))
    old = before.select(*SESSION_KEY, "top", "total_tokens")
    merged = added.join(old, list(SESSION_KEY), "left").select(
        *SESSION_KEY,
        F.least("new_top", "top").alias("top"),
        (F.coalesce("total_tokens", F.lit(0)) + F.col("added")).alias("total_tokens"),
        (-F.col("top.below")).alias("previous_peak"),
        F.col("total_tokens").alias("previous_total_tokens"),
        F.lit(until).alias("delivered"),
    )
    changed = stored(merged, "changed-sessions")
    table.write(changed, 0 if known is None else number + 1)
    return changed.withColumns({"project": F.col("top.project"), "peak": -F.col("top.below")}).select(*columns)


# Reference SQL (DuckDB): sessions with records delivered since a day, now and before.
REFRESH_SESSION_ROLLUP_SQL = TURNS_CTE + """, d AS (SELECT record_id, min(ingested_at) >= TIMESTAMPTZ '2026-11-24 00:00:00+00' AS new FROM turn_records GROUP BY ALL)
SELECT account_id, session_id, first(project ORDER BY context DESC, file_path, seq, record_id) AS project,
       max(context) AS peak, sum(total)::BIGINT AS total_tokens,
       max(context) FILTER (WHERE NOT new) AS previous_peak, sum(total) FILTER (WHERE NOT new)::BIGINT AS previous_total_tokens
FROM turns JOIN d USING (record_id) GROUP BY ALL HAVING bool_or(new)"""
