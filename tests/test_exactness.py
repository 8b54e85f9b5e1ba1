"""Results that must not depend on rounding, delivery order or one odd line."""

import pytest
from pyspark.sql import functions as F
from tests.helpers import FILES_DDL, LINES_DDL, T0, records_df, usage_line

from tokenlake.functions.expressions import exact_div, pct_one_decimal
from tokenlake.operators import validation
from tokenlake.plans import catalog, ingest
from tokenlake.sources import lake
from tokenlake.sources.paths import scratch_dir


def test_division_does_not_round_before_the_floor(spark):
    got = spark.range(1).select(
        exact_div(F.lit(599_999_999), 3_000_000), exact_div(F.lit(2**62), 1), pct_one_decimal(F.lit(2_000), F.lit(4_000_001)),
        pct_one_decimal(F.lit(7), F.lit(9)), pct_one_decimal(F.lit(0), F.lit(0)),
    ).first()
    assert tuple(got) == (199, 2**62, 0.0, 77.8, 0.0)


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ("[" * 50_000 + "]" * 50_000, True),
        ("[" * 50_000 + "]" * 49_999, False),
        ('{"a":' * 20_000 + "1" + "}" * 20_000, True),
        ('{"a":' * 20_000 + "1," + "}" * 20_000, False),
        ("7" * 5_000, True),
        ("07", False),
        ("[1] 2", False),
        ("NaN", False),
    ],
)
def test_json_of_any_depth_and_length(spark, text, valid):
    lines = spark.createDataFrame([(1, 1, "a", text), (1, 1, "a", text), (1, 2, "a", " ")], LINES_DDL)
    row = validation.log_lines_validation(lines).first()
    assert (row.rows, row.lines, row.copies, row.empty, row.invalid_json) == (3, 2, 1, 1, int(not valid))


def test_counters_up_to_the_largest_long(spark):
    files = spark.createDataFrame([(1, "a", "p/s.jsonl", T0)], FILES_DDL)
    line = usage_line("s", None, 2**63 - 1, 0, 2**63 - 1, 2**63 - 1)
    got = ingest.report_turn_counts_from_logs(files, spark.createDataFrame([(1, 1, "a", line)], LINES_DDL)).first()
    assert tuple(got) == ("a", 1, 1)


def test_line_texts_are_not_shuffled(spark):
    files = spark.createDataFrame([(1, "a", "p/s.jsonl", T0)], FILES_DDL)
    lines = spark.createDataFrame([(1, 1, "a", usage_line("s", None, 1, 1, 1, 1))], LINES_DDL)
    for df in (lake.extract_line_fields(lines), lake.extract_turns(files, lines), validation.log_lines_validation(lines)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        top = plan[: plan.index("contains(line" if "contains(line" in plan else "line#")]
        aggregate = next(x for x in top.splitlines() if "Aggregate" in x)
        assert "line#" not in aggregate


def test_streams_over_a_folder_of_part_files_in_any_order(spark):
    days = [f"2026-11-{d:02}T10:00:00Z" for d in range(1, 13)]
    rows = [{"ts_text": t, "input_tokens": 6000, "output_tokens": 1, "record_id": i} for i, t in enumerate(days)]
    folder = scratch_dir(spark, "stream-source")
    records = records_df(spark, rows + rows[:3]).withColumn("ingested_at", F.to_timestamp("ts_text"))
    records.orderBy(F.desc("record_id")).repartition(4).write.parquet(f"{folder}/turn_records.parquet")
    streamed = {tuple(r) for r in catalog.stream_daily_tokens(spark, folder).collect()}
    assert streamed == {tuple(r) for r in catalog.daily_tokens(spark, folder).collect()} and len(streamed) == 12


def test_refresh_without_a_manifest_forgets_vanished_files(spark):
    line = lambda i: (i, 1, "a", usage_line("s", "2026-11-01T10:00:00Z", 1, 1, 1, 1))
    files = spark.createDataFrame([(i, "a", f"p/{i}.jsonl", T0) for i in (1, 2)], FILES_DDL)
    lines = spark.createDataFrame([line(1), line(2)], LINES_DDL)
    table = scratch_dir(spark, "refresh-test")
    # As if a run had stopped after writing the table and before its manifest.
    ingest.write_turns_table(ingest.log_turns_with_day(lake.jsonl_files(files), lines), table)
    got = ingest.refresh_log_turns(spark, files.where("file_id = 1"), lines, table)
    assert [r.file_id for r in got.collect()] == [1]
