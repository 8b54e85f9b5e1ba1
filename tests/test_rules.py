"""Each advice rule on both sides of its threshold, and the multi-lake union."""

import pytest

from tests.helpers import FILES_DDL, LINES_DDL, T0
from tokenlake.operators.rules import recommendations
from tokenlake.sources.lake import union_logs

REPORT_DDL = (
    "account_id string, total_turns bigint, avg_final_context_k bigint, sessions_over_400k bigint, "
    "cache_hit_rate_pct double, cache_misses bigint, extra_tokens_from_misses_k bigint, "
    "total_input_k bigint, total_output_k bigint"
)
BASE = dict(total_turns=100, avg_final_context_k=100, sessions_over_400k=0, cache_hit_rate_pct=95.0,
            cache_misses=5, extra_tokens_from_misses_k=10, total_input_k=100, total_output_k=30)


@pytest.mark.parametrize(
    "rule, below, above",
    [
        ("large_context", dict(avg_final_context_k=200), dict(avg_final_context_k=201)),
        ("oversized_sessions", dict(sessions_over_400k=0), dict(sessions_over_400k=1)),
        ("low_hit_rate", dict(cache_hit_rate_pct=90.0), dict(cache_hit_rate_pct=89.9)),
        ("frequent_misses", dict(cache_misses=5), dict(cache_misses=6)),
        ("miss_waste", dict(extra_tokens_from_misses_k=1000), dict(extra_tokens_from_misses_k=1001)),
        ("verbose_output", dict(total_output_k=30), dict(total_output_k=31)),
    ],
)
def test_rule_threshold(spark, rule, below, above):
    rows = []
    for name, change in (("below", below), ("above", above)):
        r = {**BASE, **change, "account_id": name}
        rows.append(tuple(r[k] for k in ("account_id", "total_turns", "avg_final_context_k", "sessions_over_400k",
                                           "cache_hit_rate_pct", "cache_misses", "extra_tokens_from_misses_k",
                                           "total_input_k", "total_output_k")))
    got = {
        r["account_id"]: r["fired"]
        for r in recommendations(spark.createDataFrame(rows, REPORT_DDL)).where(f"rule = '{rule}'").collect()
    }
    assert got == {"below": False, "above": True}


def test_verbose_output_with_no_uncached_input(spark):
    row = {**BASE, "total_input_k": 0, "total_output_k": 1, "account_id": "a"}
    df = spark.createDataFrame([tuple(row[k] for k in REPORT_DDL.replace(" bigint", "").replace(" string", "")
                                      .replace(" double", "").split(", "))], REPORT_DDL)
    r = recommendations(df).where("rule = 'verbose_output'").first()
    assert r["fired"] is True and r["observed"] is None


def test_no_rule_fires_without_turns(spark):
    row = {**BASE, "total_turns": 0, "cache_hit_rate_pct": 0.0, "account_id": "a"}
    df = spark.createDataFrame([tuple(row[k] for k in ("account_id", "total_turns", "avg_final_context_k",
                                                       "sessions_over_400k", "cache_hit_rate_pct", "cache_misses",
                                                       "extra_tokens_from_misses_k", "total_input_k",
                                                       "total_output_k"))], REPORT_DDL)
    assert recommendations(df).where("fired").count() == 0


def test_union_logs_tags_accounts_and_keeps_copies(spark):
    f = spark.createDataFrame([(1, "x", "p/a.jsonl", T0)], FILES_DDL)
    ln = spark.createDataFrame([(1, 1, "x", '{"type":"assistant","input_tokens":1}')], LINES_DDL)
    files, lines = union_logs({"alice": (f, ln), "bob": (f, ln)})
    assert sorted(r["account_id"] for r in files.collect()) == ["alice", "bob"]
    assert files.select("file_id").distinct().count() == 2
    assert lines.count() == 2
