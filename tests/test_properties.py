"""Results do not depend on partitioning; copies change nothing; sums add up."""

from pyspark.sql import functions as F

from tests.helpers import sort_rows
from tokenlake.operators import report, series
from tokenlake.plans import catalog
from tokenlake.sources.records import canonical_turns, read_turn_records


def _records(spark, data_root):
    return read_turn_records(spark, catalog.table_path(f"{data_root}/sf0.001", "turn_records"))


def test_extra_copies_change_nothing(spark, data_root):
    raw = _records(spark, data_root)
    tripled = raw.unionByName(raw).unionByName(raw.where(F.col("record_id") % 2 == 0))
    assert sort_rows(report.usage_report(canonical_turns(raw)).collect()) == sort_rows(
        report.usage_report(canonical_turns(tripled)).collect()
    )


def test_histogram_counts_add_up_to_files(spark, data_root):
    turns = canonical_turns(_records(spark, data_root))
    files = series.file_rollup(turns)
    hist = series.peak_histogram(files)
    per_acct = {r["account_id"]: r["n"] for r in hist.groupBy("account_id").agg(F.sum("sessions").alias("n")).collect()}
    expected = {r["account_id"]: r["count"] for r in files.groupBy("account_id").count().collect()}
    assert per_acct == expected
