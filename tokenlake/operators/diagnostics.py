"""Diagnostics that test the report's advice against the turn timeline.

* :func:`idle_gap_misses` - do pauses longer than the cache lifetime cause misses?
* :func:`wrapup_points` - where does a session pass 40% of its context window,
  and how much is spent after that point?
* :func:`usage_blocks` - usage per five-hour rate-limit block.

None of them sorts a session's or an account's turns in a single task.  All
three cut time into fixed buckets or spans, summarise each one separately, and
look only at the summaries to connect neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlake.functions.expressions import MIN_CONTEXT
from tokenlake.thresholds import BLOCK_HOURS, CACHE_TTL_S, WRAPUP_PCT, WRAPUP_WINDOW
from tokenlake.functions.sql import TURNS_CTE
from tokenlake.operators.turns import timed_turns
from tokenlake.sources.paths import stored

SESSION_KEY = ("account_id", "session_id")
_MICROS = 1_000_000

#: Width of the time buckets in which a session's turns are summed around its wrap-up point.
WRAPUP_BUCKET_S = 300


def _bucket(micros: Column, width: int) -> Column:
    """``floor(micros / width)`` in exact integer arithmetic."""
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("bigint")


def _turn_order() -> Column:
    return F.struct("ts", "file_path", "seq", "record_id")


# ---------------------------------------------------------------- idle gaps


def idle_gap_misses(turns: DataFrame, ttl_s: int = CACHE_TTL_S, min_context: int = MIN_CONTEXT) -> DataFrame:
    """Per account and gap class: turns, eligible turns (context above 5,000), misses.

    Within a session, timed turns are ordered by time, file, seq, id.  A turn is
    ``first`` in its session, ``short`` when the previous timed turn is at most
    ``ttl_s`` seconds earlier, else ``long``.

    Turns are grouped into ``ttl_s``-wide buckets.  Every turn after the first
    of its bucket follows a turn less than ``ttl_s`` earlier, so it is
    ``short``; only each bucket's first turn needs the previous bucket's latest
    time.  Only bucket summaries (bounded by the session's time span, not by
    its turn count) meet in a window.
    """
    width = ttl_s * _MICROS
    t = timed_turns(turns).select(
        *SESSION_KEY,
        "ts",
        "file_path",
        "seq",
        "record_id",
        (F.col("context") > min_context).alias("eligible"),
        "is_miss",
        F.unix_micros("ts").alias("us"),
    ).withColumn("b", _bucket(F.col("us"), width))
    first_turn = F.struct("us", "eligible", "is_miss")
    buckets = stored(
        t.groupBy(*SESSION_KEY, "b").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("eligible").alias("ne"),
            F.count_if("is_miss").alias("nm"),
            F.min_by(first_turn, _turn_order()).alias("first"),
            F.max("us").alias("max_us"),
        ),
        "gap-buckets",
    )
    w = Window.partitionBy(*SESSION_KEY).orderBy("b")
    prev_b = F.lag("b").over(w)
    prev_max = F.lag("max_us").over(w)
    cls = (
        F.when(prev_b.isNull(), "first")
        .when((prev_b == F.col("b") - 1) & (F.col("first.us") - prev_max <= width), "short")
        .otherwise("long")
    )
    firsts = buckets.select(
        "account_id",
        cls.alias("gap_class"),
        F.lit(1).cast("bigint").alias("turns"),
        F.col("first.eligible").cast("bigint").alias("eligible"),
        F.col("first.is_miss").cast("bigint").alias("misses"),
    )
    rest = buckets.where(F.col("n") > 1).select(
        "account_id",
        F.lit("short").alias("gap_class"),
        (F.col("n") - 1).alias("turns"),
        (F.col("ne") - F.col("first.eligible").cast("bigint")).alias("eligible"),
        (F.col("nm") - F.col("first.is_miss").cast("bigint")).alias("misses"),
    )
    return firsts.unionByName(rest).groupBy("account_id", "gap_class").agg(
        F.sum("turns").alias("turns"),
        F.sum("eligible").alias("eligible"),
        F.sum("misses").alias("misses"),
    )


# ---------------------------------------------------------------- wrap-up points


def _wrapup(timed: DataFrame, reached: Column) -> DataFrame:
    bucket = _bucket(F.unix_micros("ts"), WRAPUP_BUCKET_S * _MICROS)
    # The turns feed two branches, so they are stored once instead of being
    # read and de-duplicated twice.
    t = stored(
        timed.select(*SESSION_KEY, bucket.alias("b"), _turn_order().alias("o"), "total", reached.alias("reached")),
        "wrapup-turns",
    )
    buckets = stored(
        t.groupBy(*SESSION_KEY, "b").agg(
            F.count(F.lit(1)).alias("n"), F.sum("total").alias("total"), F.min(F.when(F.col("reached"), F.col("o"))).alias("co")
        ),
        "wrapup-buckets",
    )
    crossing = stored(
        buckets.where(F.col("co").isNotNull()).groupBy(*SESSION_KEY).agg(F.min("co").alias("co"), F.min("b").alias("cb")),
        "wrapup-crossings",
    )
    # Buckets before and after the crossing count as a whole; only the turns of
    # its own bucket are compared with it.
    count = lambda when, n: F.when(when, n).otherwise(F.lit(0).cast("bigint"))
    parts = lambda before, after, n: [
        *SESSION_KEY, "co", count(before, n).alias("before"), count(after, n).alias("after"), count(after, F.col("total")).alias("tokens"),
    ]
    whole = buckets.drop("co").join(crossing, list(SESSION_KEY)).select(
        *parts(F.col("b") < F.col("cb"), F.col("b") > F.col("cb"), F.col("n"))
    )
    own = t.join(crossing.withColumnRenamed("cb", "b"), [*SESSION_KEY, "b"]).select(
        *parts(F.col("o") < F.col("co"), F.col("o") > F.col("co"), F.lit(1).cast("bigint"))
    )
    return whole.unionByName(own).groupBy(*SESSION_KEY, F.col("co.ts").alias("ts")).agg(
        F.sum("before").alias("turn_index"), F.sum("after").alias("turns_after"), F.sum("tokens").alias("tokens_after")
    ).select(*SESSION_KEY, "turn_index", "ts", "turns_after", "tokens_after")


def wrapup_points(turns: DataFrame, window_tokens: int = WRAPUP_WINDOW, pct: int = WRAPUP_PCT) -> DataFrame:
    """Per session: first timed turn whose context reaches ``pct``% of the window.

    Gives that turn's index among the session's timed turns (from 0) and time,
    and how many timed turns and tokens followed it.  Turns are summed per time
    bucket first, so a session with a large share of all turns is spread over
    many tasks.
    """
    reached = F.col("context") * 100 >= F.lit(window_tokens * pct)
    return _wrapup(timed_turns(turns), reached)


def wrapup_points_by_window(
    turns: DataFrame, accounts: DataFrame, pct: int = WRAPUP_PCT, default_window: int = WRAPUP_WINDOW
) -> DataFrame:
    """:func:`wrapup_points` with each account's own context window."""
    windows = accounts.select("account_id", "context_window")
    timed = timed_turns(turns).join(windows, "account_id", "left").withColumn(
        "context_window", F.coalesce("context_window", F.lit(default_window).cast("bigint"))
    )
    reached = F.col("context") * 100 >= F.col("context_window") * pct
    return _wrapup(timed, reached)


# ---------------------------------------------------------------- usage blocks

#: A span is this many blocks long; one task holds one account's instants of a span at a time.
SPAN_BLOCKS = 24
_SPAN = ("account_id", "span")


def _whole_spans(batches):
    """Sorted batches, cut anew so that no account's span is divided."""
    held, key = [], None
    for batch in batches:
        if batch.empty:
            continue
        accounts, spans = (batch[c].to_numpy() for c in _SPAN)
        last = (accounts[-1], spans[-1])
        tail = int(((accounts == last[0]) & (spans == last[1])).argmax())
        if tail == 0 and key == last:
            held.append(batch)
            continue
        whole = [*held, batch.iloc[:tail]] if tail else held
        if whole:
            yield pd.concat(whole, ignore_index=True)
        held, key = [batch.iloc[tail:]], last
    if held:
        yield pd.concat(held, ignore_index=True)


def _followers(frame: pd.DataFrame, length: int, width: int):
    """For each instant: its account's span as a number, the time since the span
    began, and which row opens the next block if this one opens a block (itself
    when that row lies beyond the span)."""
    accounts, spans = (frame[c].to_numpy() for c in _SPAN)
    change = (accounts[1:] != accounts[:-1]) | (spans[1:] != spans[:-1])
    group = np.concatenate([[0], np.cumsum(change)])
    since = frame["us"].to_numpy() - spans * width
    place = group * (2 * width) + since
    after = np.searchsorted(place, place + length)
    own = np.arange(len(frame))
    inside = group[np.minimum(after, len(frame) - 1)] == group
    return group, since, np.where(inside & (after < len(frame)), after, own)


def _exits(length: int, width: int):
    """When the last block of a span ends, for every instant that may open its first one.

    A block from the span before ends within one block length, so only instants
    up to there, and the first one beyond, can be first.  Of neighbours with the
    same exit only the last is kept.
    """

    def run(batches):
        for frame in _whole_spans(batches):
            group, since, last = _followers(frame, length, width)
            while (last[last] != last).any():
                last = last[last]
            late = since >= length
            begins = np.concatenate([[True], group[1:] != group[:-1]])
            first = np.flatnonzero(~late | begins | ~np.concatenate([[False], late[:-1]]))
            frame = frame[[*_SPAN, "us"]].assign(leaves=frame["us"].to_numpy()[last] + length).iloc[first]
            exits, group = frame["leaves"].to_numpy(), group[first]
            yield frame[np.concatenate([(exits[1:] != exits[:-1]) | (group[1:] != group[:-1]), [True]])]

    return run


#: So many spans of an account are joined in one task.
SPANS_JOINED = 32
_NEVER = -(1 << 62)
_EXITS_DDL = "account_id string, span bigint, us bigint, leaves bigint"


def _pass(us: np.ndarray, leaves: np.ndarray, until: np.ndarray) -> np.ndarray:
    """When the last block of a span ends, given when the block carried into it ends.

    The first instant from ``until`` on opens the span's first own block.  When
    there is none, the carried block is still the last one.
    """
    at = np.searchsorted(us, until)
    return np.where(at < len(us), leaves[np.minimum(at, len(us) - 1)], until)


def _by_span(frame: pd.DataFrame) -> list[tuple[int, np.ndarray, np.ndarray]]:
    frame = frame.sort_values(["span", "us"])
    return [(span, part["us"].to_numpy(), part["leaves"].to_numpy()) for span, part in frame.groupby("span")]


def _join_exits(frame: pd.DataFrame) -> pd.DataFrame:
    """The exits of several spans in a row as those of one long span."""
    (_, us, leaves), *others = _by_span(frame)
    if others:
        # A block carried past the first span's instants meets the next span from its start.
        us, leaves = np.append(us, -_NEVER), np.append(leaves, _NEVER)
    for _, *span in others:
        leaves = _pass(*span, leaves)
    last = np.append(leaves[1:] != leaves[:-1], True)
    return pd.DataFrame(
        {"account_id": frame["account_id"].iloc[0], "span": frame["above"].iloc[0], "us": us[last], "leaves": leaves[last]}
    )


def _follow_exits(frame: pd.DataFrame) -> pd.DataFrame:
    """For each of several spans in a row, when the block open at its start ends."""
    until, rows = frame["until"].to_numpy()[:1], []
    for span, us, leaves in _by_span(frame):
        rows.append((frame["account_id"].iloc[0], span, int(until[0])))
        until = _pass(us, leaves, until)
    return pd.DataFrame(rows, columns=[*_SPAN, "until"])


def joined_exits(exits: DataFrame, spans_joined: int = SPANS_JOINED) -> list[DataFrame]:
    """Exits of spans, of groups of spans, of groups of groups and so on, up to one group per account.

    Each table has the column ``above``: the group that a span belongs to in the
    next one.  A table is smaller than the one before by about ``spans_joined``,
    and no task works on more spans of an account than that.
    """
    first, last = exits.agg(F.min("span"), F.max("span")).first()
    if first is None:
        return [exits.withColumn("above", F.col("span"))]
    above = F.floor((F.col("span") - first) / spans_joined).cast("bigint")
    levels, groups = [exits.withColumn("above", above)], (last - first) // spans_joined
    while groups:
        joined = stored(levels[-1].groupBy("account_id", "above").applyInPandas(_join_exits, _EXITS_DDL), "joined-exits")
        levels.append(joined.withColumn("above", F.floor(F.col("span") / spans_joined).cast("bigint")))
        groups //= spans_joined
    return levels


def carried_blocks(exits: DataFrame, spans_joined: int = SPANS_JOINED) -> DataFrame:
    """``account_id, span, until``: when the block that is open at each span's start ends.

    A span turns one end time into another: when the carried block ends into when
    its own last block does.  Neighbouring spans are joined into longer ones, level
    by level, and the end times are then handed down again.  So the spans of an
    account are never followed one by one in a single task.
    """
    until = None
    for level in reversed(joined_exits(exits, spans_joined)):
        if until is None:
            entered = level.withColumn("until", F.lit(_NEVER))
        else:
            entered = level.join(until.withColumnRenamed("span", "above"), ["account_id", "above"])
        until = entered.groupBy("account_id", "above").applyInPandas(_follow_exits, "account_id string, span bigint, until bigint")
    return until


def _block_sums(length: int, width: int):
    """Turns and tokens of each block within a span, given when the carried block ends."""

    def run(batches):
        for frame in _whole_spans(batches):
            group, _, after = _followers(frame, length, width)
            us, until = frame["us"].to_numpy(), frame["until"].to_numpy()
            own = us >= until
            begins = np.concatenate([[True], group[1:] != group[:-1]])
            at = np.flatnonzero(own & (begins | ~np.concatenate([[False], own[:-1]])))
            opens = np.zeros(len(frame), np.int64)
            while len(at):
                opens[at] = at
                at = after[at][after[at] != at]
            start = np.where(own, us[np.maximum.accumulate(opens)], until - length)
            edges = np.flatnonzero(begins | np.concatenate([[True], start[1:] != start[:-1]]))
            yield pd.DataFrame(
                {
                    "account_id": frame["account_id"].to_numpy()[edges],
                    "start": start[edges],
                    "turns": np.add.reduceat(frame["turns"].to_numpy(), edges),
                    "total": np.add.reduceat(frame["total"].to_numpy(), edges),
                }
            )

    return run


def usage_blocks_from_times(times: DataFrame, hours: int = BLOCK_HOURS, span_blocks: int = SPAN_BLOCKS) -> DataFrame:
    """Blocks from per-instant aggregates ``(account_id, us, turns, total)``.

    Where a block opens depends on all blocks before it.  Time is therefore cut
    into spans of ``span_blocks`` blocks, which are worked on separately, so an
    account that never pauses is spread over many tasks:

    1. Each span lists when its last block would end, for every instant that
       may open its first block.
    2. These short lists are joined in groups of spans, and groups of groups, which
       tells each span until when the block before it lasts (:func:`carried_blocks`).
    3. Each span then sums its blocks; one that crosses into the next span is
       added up from both.

    Instants without an account are left out.
    """
    length = hours * 3600 * _MICROS
    width = span_blocks * length
    placed = times.where(F.col("account_id").isNotNull()).select(
        "account_id", _bucket(F.col("us"), width).alias("span"), "us", "turns", "total"
    )
    placed = stored(placed, "block-times")
    in_order = lambda df: df.repartition(*_SPAN).sortWithinPartitions(*_SPAN, "us")
    exits = stored(in_order(placed.select(*_SPAN, "us")).mapInPandas(_exits(length, width), _EXITS_DDL), "block-exits")
    carried = stored(carried_blocks(exits), "carried-blocks")
    sums = in_order(placed.join(carried, list(_SPAN))).mapInPandas(
        _block_sums(length, width), "account_id string, start bigint, turns bigint, total bigint"
    )
    return sums.groupBy("account_id", F.timestamp_micros("start").alias("block_start")).agg(
        F.sum("turns").alias("turns"), F.sum("total").alias("total_tokens")
    )


def turn_times(turns: DataFrame) -> DataFrame:
    """Timed turns summed per account and instant: ``(account_id, us, turns, total)``."""
    return timed_turns(turns).groupBy("account_id", F.unix_micros("ts").alias("us")).agg(
        F.count(F.lit(1)).alias("turns"), F.sum("total").alias("total")
    )


def usage_blocks(turns: DataFrame, hours: int = BLOCK_HOURS, span_blocks: int = SPAN_BLOCKS) -> DataFrame:
    """Usage per fixed-length block: the first turn opens ``[start, start + hours)``;
    the first turn at or after a block's end opens the next.  A block does not
    extend with later activity (unlike a session window)."""
    return usage_blocks_from_times(turn_times(turns), hours, span_blocks)


# Reference SQL (DuckDB) for the queries above; see tokenlake.functions.sql.
IDLE_GAP_MISSES_SQL = TURNS_CTE + """, o AS (
  SELECT account_id, context, is_miss,
         ts - lag(ts) OVER (PARTITION BY account_id, session_id ORDER BY ts, file_path, seq, record_id) AS gap
  FROM turns WHERE ts IS NOT NULL
)
SELECT account_id,
       CASE WHEN gap IS NULL THEN 'first' WHEN gap <= INTERVAL 300 SECOND THEN 'short' ELSE 'long' END AS gap_class,
       count(*) AS turns, count(*) FILTER (WHERE context > 5000) AS eligible,
       count(*) FILTER (WHERE is_miss) AS misses
FROM o GROUP BY ALL"""
_WRAPUP = """, o AS (
  SELECT account_id, session_id, ts, total, context, th,
         row_number() OVER w - 1 AS turn_index,
         count(*) OVER (PARTITION BY account_id, session_id) AS n
  FROM tt WINDOW w AS (PARTITION BY account_id, session_id ORDER BY ts, file_path, seq, record_id)
),
c AS (
  SELECT account_id, session_id, min(turn_index) AS turn_index FROM o WHERE context >= th GROUP BY ALL
)
SELECT c.account_id, c.session_id, c.turn_index, first(o.ts) FILTER (WHERE o.turn_index = c.turn_index) AS ts,
       count(*) FILTER (WHERE o.turn_index > c.turn_index) AS turns_after,
       coalesce(sum(o.total) FILTER (WHERE o.turn_index > c.turn_index), 0)::BIGINT AS tokens_after
FROM c JOIN o USING (account_id, session_id) GROUP BY ALL"""
WRAPUP_POINTS_SQL = TURNS_CTE + ", tt AS (SELECT *, 400000 AS th FROM turns WHERE ts IS NOT NULL)" + _WRAPUP
WRAPUP_POINTS_BY_WINDOW_SQL = TURNS_CTE + """, tt AS (
  SELECT t.*, coalesce(a.context_window, 1000000) * 40 / 100.0 AS th
  FROM turns t LEFT JOIN accounts a USING (account_id) WHERE t.ts IS NOT NULL
)""" + _WRAPUP
USAGE_BLOCKS_SQL = TURNS_CTE.replace("WITH ", "WITH RECURSIVE ", 1) + """,
tt AS (SELECT account_id, ts, total FROM turns WHERE ts IS NOT NULL),
b(account_id, block_start) AS (
  SELECT account_id, min(ts) FROM tt GROUP BY account_id
  UNION ALL
  SELECT b.account_id,
         (SELECT min(x.ts) FROM tt x WHERE x.account_id = b.account_id AND x.ts >= b.block_start + INTERVAL 5 HOUR)
  FROM b WHERE b.block_start IS NOT NULL
)
SELECT b.account_id, b.block_start, count(*) AS turns, sum(t.total)::BIGINT AS total_tokens
FROM b JOIN tt t ON t.account_id = b.account_id AND t.ts >= b.block_start
                 AND t.ts < b.block_start + INTERVAL 5 HOUR
WHERE b.block_start IS NOT NULL
GROUP BY ALL"""
