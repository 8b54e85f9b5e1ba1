"""A changelog stays small and right, also when a run stops while folding."""

import os

import pytest

from tokenlake.sources.changelog import Changelog, latest, summed


def batch(spark, n):
    return spark.createDataFrame([(k, n) for k in range(n % 3, 6)], "k int, v bigint")


def expected(n, add):
    out = {}
    for i in range(n):
        for k in range(i % 3, 6):
            out[k] = out.get(k, 0) + i if add else i
    return out


@pytest.mark.parametrize("fold", [latest, summed])
def test_folders_stay_few_and_rows_right(spark, tmp_path, fold):
    log = Changelog(spark, str(tmp_path / "log"), fold("k"), kept=3)
    assert log.read("k int, v bigint").isEmpty()
    for n in range(10):
        log.write(batch(spark, n), n)
        log.write(batch(spark, n), n)
        assert {r.k: r.v for r in log.read().collect()} == expected(n + 1, fold is summed)
    assert len(os.listdir(tmp_path / "log")) == 5


def test_stop_in_the_middle_of_folding(spark, tmp_path, monkeypatch):
    log = Changelog(spark, str(tmp_path / "log"), summed("k"), kept=3)
    for n in range(6):
        log.write(batch(spark, n), n)
    side = log._base()[0]
    # As if the run had stopped while it wrote the next base.
    spark.createDataFrame([(0, 10**6, 5, 5)], "k int, v bigint, batch_id bigint, through bigint").write.mode("overwrite").parquet(f"{log.path}/base-{1 - side}")
    os.rename(f"{log.path}/base-{1 - side}/_SUCCESS", tmp_path / "not-written")
    assert {r.k: r.v for r in log.read().collect()} == expected(6, True)
    for n in range(6, 9):
        log.write(batch(spark, n), n)
    assert {r.k: r.v for r in log.read().collect()} == expected(9, True)


def test_empty_batches(spark, tmp_path):
    log = Changelog(spark, str(tmp_path / "log"), summed("k"), kept=2)
    for n in range(5):
        log.write(batch(spark, n).limit(0), n)
    assert log.read().isEmpty()
    log.write(batch(spark, 5), 5)
    assert log.read().count() == 4
