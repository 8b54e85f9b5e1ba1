"""Distributed block chaining and numbering against plain Python versions."""

import random
from datetime import timedelta

import pytest

from pyspark.sql import functions as F

from tests.helpers import T0, records_df
from tokenlake.operators import diagnostics
from tokenlake.operators.diagnostics import idle_gap_misses, usage_blocks
from tokenlake.operators.limits import warmup_schedule_effect
from tokenlake.operators.ordering import global_row_number
from tokenlake.sources.records import canonical_turns

H5 = timedelta(hours=5)


def _brute_blocks(times):
    out = {}
    for acct, items in times.items():
        items = sorted(items)
        start = None
        for ts, total in items:
            if start is None or ts >= start + H5:
                start = ts
                out[(acct, start)] = [0, 0]
            out[(acct, start)][0] += 1
            out[(acct, start)][1] += total
    return out


@pytest.mark.parametrize("span_blocks", [1, 3, 24])
def test_usage_blocks_equal_brute_force(spark, span_blocks):
    rng = random.Random(7)
    rows, times = [], {}
    for i in range(400):
        acct = rng.choice(["a", "b", "c"])
        # Bursts with gaps shorter and longer than a block, equal times included.
        ts = T0 + timedelta(minutes=rng.choice([0, 1, 59, 299, 300, 301]) * rng.randint(0, 40))
        total = rng.randint(0, 9000)
        rows.append(dict(record_id=i, account_id=acct, ts_text=ts.strftime("%Y-%m-%dT%H:%M:%SZ"),
                         input_tokens=total, output_tokens=0, cache_read_input_tokens=0,
                         cache_creation_input_tokens=0))
        times.setdefault(acct, []).append((ts.replace(tzinfo=None), total))
    got = {
        (r["account_id"], r["block_start"]): [r["turns"], r["total_tokens"]]
        for r in usage_blocks(canonical_turns(records_df(spark, rows)), span_blocks=span_blocks).collect()
    }
    assert got == _brute_blocks(times)


def test_an_account_that_never_pauses_is_spread_over_many_tasks(spark, monkeypatch):
    """No group of spans that one task works on holds more than two of them, whatever the account's history."""
    levels = []
    whole = diagnostics.joined_exits

    def in_pairs(exits, _):
        levels[:] = whole(exits, 2)
        return levels

    monkeypatch.setattr(diagnostics, "joined_exits", in_pairs)
    rng = random.Random(3)
    minutes = sorted({m + rng.randint(0, 40) for m in range(0, 30000, 47)})
    rows = [dict(record_id=i, account_id="a", ts_text=(T0 + timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%SZ"), input_tokens=i)
            for i, m in enumerate(minutes)]
    times = {"a": [((T0 + timedelta(minutes=m)).replace(tzinfo=None), i) for i, m in enumerate(minutes)]}
    got = usage_blocks(canonical_turns(records_df(spark, rows)), span_blocks=2).collect()
    assert {(r["account_id"], r["block_start"]): [r["turns"], r["total_tokens"]] for r in got} == _brute_blocks(times)
    assert len(levels) > 5
    for level in levels:
        spans = level.groupBy("account_id", "above").agg(F.count_distinct("span").alias("n"))
        assert spans.agg(F.max("n")).first()[0] <= 2


def test_idle_gap_classes_equal_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        ts = T0 + timedelta(seconds=rng.choice([0, 120, 299, 300, 301, 900]) * rng.randint(0, 30))
        rows.append(dict(record_id=i, account_id="a", session_id=rng.choice(["s1", "s2", None]),
                         file_path=rng.choice(["p/x.jsonl", "p/y.jsonl"]), seq=rng.randint(0, 5),
                         ts_text=ts.strftime("%Y-%m-%dT%H:%M:%SZ") if i % 17 else None,
                         input_tokens=rng.choice([10, 6000]), output_tokens=1,
                         cache_read_input_tokens=rng.choice([0, 5000]), cache_creation_input_tokens=0))
    turns = canonical_turns(records_df(spark, rows))
    local = sorted(
        (r["session_id"], r["ts"], r["file_path"], r["seq"], r["record_id"], r["context"], r["is_miss"])
        for r in turns.where("ts is not null").collect()
    )
    expected, prev = {}, {}
    for sid, ts, _, _, _, ctx, miss in local:
        cls = "first" if sid not in prev else ("short" if ts - prev[sid] <= timedelta(seconds=300) else "long")
        prev[sid] = ts
        e = expected.setdefault(cls, [0, 0, 0])
        e[0] += 1
        e[1] += ctx > 5000
        e[2] += bool(miss)
    got = {r["gap_class"]: [r["turns"], r["eligible"], r["misses"]] for r in idle_gap_misses(turns).collect()}
    assert got == expected


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5003).alias("k"), "id")
    numbered = global_row_number(df.repartition(5), [F.col("k"), F.col("id")], "pos").collect()
    assert sorted(r["pos"] for r in numbered) == list(range(1, 5001))
    by_pos = [r["k"] for r in sorted(numbered, key=lambda r: r["pos"])]
    assert by_pos == sorted(by_pos)


def test_warmup_messages_shift_blocks_in_local_time(spark):
    # In UTC the 14:00 message opens a block that ends at 19:00, before the last turn.  In Tokyo all
    # turns fall between midnight and 05:00, when no message is sent.
    moments = [("2026-01-05T15:00:00Z", 10), ("2026-01-05T18:30:00Z", 20), ("2026-01-05T19:30:00Z", 40)]
    rows = [
        dict(record_id=i, account_id=a, ts_text=t, input_tokens=n, output_tokens=0, cache_read_input_tokens=0,
             cache_creation_input_tokens=0)
        for i, (a, (t, n)) in enumerate((a, m) for a in ("tokyo", "none") for m in moments)
    ]
    accounts = spark.createDataFrame([("tokyo", "Asia/Tokyo")], "account_id string, tz string")
    got = {r["account_id"]: tuple(r)[1:] for r in warmup_schedule_effect(canonical_turns(records_df(spark, rows)), accounts).collect()}
    assert got == {"tokyo": (1, 70, 1, 70), "none": (1, 70, 2, 40)}
