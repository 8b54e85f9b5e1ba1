"""Extraction of counters, identity and time from raw log lines.

Every line here is made up for the tests, including the malformed ones.
"""

import pytest
from pyspark.sql import functions as F

from tokenlake.functions.expressions import (
    extract_counter,
    extract_quoted,
    parse_iso_instant,
    pct_one_decimal,
    utc_day,
)
from tokenlake.sources.lake import is_usage_line


def _one(spark, text, expr):
    return spark.createDataFrame([(text,)], "line string").select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "fragment, expected",
    [
        ('"input_tokens" : 7', 7),
        ('"input_tokens":12.9', 12),
        ('"input_tokens":null', 0),
        ('"input_tokens":-5', 0),
        ('"input_tokens":"12"', 0),
        ('"input_tokens":3,"x":{"input_tokens":4}', 3),
        ('"input_tokens":null,"x":{"input_tokens":4}', 4),
        ('"input_tokens":99999999999999999999', 0),
        ('"input_tokens":9223372036854775807', 9223372036854775807),
        ('"cache_read_input_tokens":5', 0),
        ('"input_tokens"\t:\n 8', 8),
    ],
)
def test_input_counter(spark, fragment, expected):
    line = '{"type":"assistant",' + fragment + "}"
    assert _one(spark, line, extract_counter(F.col("line"), "input_tokens")) == expected


def test_counter_after_invalid_bytes(spark):
    # Made-up line: replacement characters stand where invalid UTF-8 was read.
    line = '\ufffd\ufffd{"type":"assistant","input_tokens":12}'
    assert _one(spark, line, extract_counter(F.col("line"), "input_tokens")) == 12


@pytest.mark.parametrize(
    "line, expected",
    [
        ('{"sessionId":"abc def"}', "abc def"),
        ('{"sessionId" : "x1","sessionId":"x2"}', "x1"),
        ('{"sessionId":""}', ""),
        ('{"sessionId":null,"a":{"sessionId":"later"}}', "later"),
        ('{"other":1}', None),
    ],
)
def test_quoted_value(spark, line, expected):
    assert _one(spark, line, extract_quoted(F.col("line"), "sessionId")) == expected


@pytest.mark.parametrize(
    "line, report, series",
    [
        ('{"type":"assistant","input_tokens":1}', True, True),
        ('{"role":"assistant","input_tokens":1}', False, True),
        ('{"type":"assistant","cache_read_input_tokens":1}', False, False),
        ('{"type":"user","text":"{\\"assistant\\":1,\\"input_tokens\\":2}"}', False, False),
        ('{"type":"assistant","usage":{"input_tokens":5,"out', True, True),
    ],
)
def test_usage_line_tests(spark, line, report, series):
    assert _one(spark, line, is_usage_line("line", require_type=True)) is report
    assert _one(spark, line, is_usage_line("line")) is series


@pytest.mark.parametrize(
    "text, iso",
    [
        ("2026-10-03T10:11:12.345Z", "2026-10-03T10:11:12.345000"),
        ("2026-10-03T18:11:12.345+08:00", "2026-10-03T10:11:12.345000"),
        ("2026-10-03T10:11:12", "2026-10-03T10:11:12"),
        ("2026-10-03 10:11:12-05:30", "2026-10-03T15:41:12"),
        ("2026-10-03T10:11:12.123456789Z", "2026-10-03T10:11:12.123456"),
        ("20261003T101112Z", None),
        ("1792000000", None),
        ("", None),
        ("2026-13-45T99:00:00Z", None),
        ("2026-10-03T24:00:00Z", None),
        (" 2026-10-03T10:11:12Z", None),
        ("2026-10-03T10:11:12Z ", None),
        ("2026-10-03T10:11:12Z\n", None),
        ("2026-10-03", None),
        ("2026-02-29T10:00:00Z", None),
        ("2024-02-29T10:00:00Z", "2024-02-29T10:00:00"),
        ("2026-10-03T10:11:12+05:60", None),
        ("2026-10-03T10:11:12+18:30", None),
        ("2026-10-03T10:11:12.Z", None),
        ("junk", None),
        (None, None),
    ],
)
def test_parse_iso_instant(spark, text, iso):
    got = _one(spark, text, parse_iso_instant(F.col("line")))
    assert (got.isoformat() if got else None) == iso


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-10-03T23:30:00-02:00",)], "line string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        day = df.select(utc_day(parse_iso_instant("line")).alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day.isoformat() == "2026-10-04"


@pytest.mark.parametrize(
    "part, whole, pct",
    [(7, 9, 77.8), (1, 8, 12.5), (1, 16, 6.3), (0, 5, 0.0), (5, 5, 100.0), (2, 3, 66.7), (0, 0, 0.0)],
)
def test_pct_one_decimal_rounds_half_up(spark, part, whole, pct):
    df = spark.createDataFrame([(part, whole)], "p bigint, w bigint")
    assert df.select(pct_one_decimal("p", "w").alias("v")).first()["v"] == pct


def test_days_in_a_fixed_zone(spark):
    from tests.helpers import records_df
    from tokenlake.operators.series import daily_tokens
    from tokenlake.operators.turns import parse_timestamps
    from tokenlake.sources.records import canonical_turns

    turns = canonical_turns(
        records_df(spark, [dict(ts_text="2026-11-01T23:30:00Z", input_tokens=6000, output_tokens=0)])
    )
    assert parse_timestamps(turns).first()["day"].isoformat() == "2026-11-01"
    assert parse_timestamps(turns, "Asia/Taipei").first()["day"].isoformat() == "2026-11-02"
    assert daily_tokens(turns, tz="America/New_York").first()["day"].isoformat() == "2026-11-01"
    assert daily_tokens(turns, tz="Asia/Taipei").first()["day"].isoformat() == "2026-11-02"
