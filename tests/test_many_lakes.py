"""Many lakes in one scan; files and lines are made up for the test."""

from tests.helpers import FILES_DDL, LINES_DDL, T0, sort_rows
from tokenlake.sources.lake import read_lakes, union_logs


def test_one_scan_equals_the_union_of_all(spark, tmp_path):
    folders, sources, sizes = {}, {}, []
    for i in range(6):
        folder = tmp_path / f"lake {i}"
        files = spark.createDataFrame([(1, "x", f"p/{i}.jsonl", T0)], FILES_DDL)
        lines = spark.createDataFrame([(1, n, "x", f"{i} {n}") for n in (1, 2, 2)], LINES_DDL)
        files.write.parquet(f"{folder}/log_files.parquet")
        lines.write.parquet(f"{folder}/log_lines.parquet")
        folders[f"acct_{i}"], sources[f"acct_{i}"] = str(folder), (files, lines)
        if i in (1, 5):
            plan = read_lakes(spark, folders)[1]._jdf.queryExecution().optimizedPlan().toString()
            sizes.append(len(plan.splitlines()))
    assert sizes[0] == sizes[1], "the plan does not grow with the number of lakes"
    for got, expected in zip(read_lakes(spark, folders), union_logs(sources)):
        assert sort_rows(got.collect()) == sort_rows(expected.collect())
