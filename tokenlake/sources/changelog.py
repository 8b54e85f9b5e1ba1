"""A table kept as a base and its latest changes, for results that grow batch by batch.

Each batch of changes is written to one of a fixed number of folders.  Before a
folder is used again, what it holds is folded into the base, of which there are two
copies written in turn.  So the number of folders stays the same however many
batches arrive, and reading costs one base and a few batches.

Every row carries the number of the last batch that changed it, and a base also
the last batch it includes.  A batch that is run again replaces itself.  A run may
stop at any point: a base counts only once it is complete, and until then the old
one and the batches since are still there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.sources.paths import path_exists

#: Batches that are kept beside the base.
KEPT_BATCHES = 16


def latest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Fold changes that replace each other: the row of the latest batch counts."""

    def fold(rows: DataFrame) -> DataFrame:
        values = F.struct(*[c for c in rows.columns if c not in (*keys, "batch_id")])
        newest = rows.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("v"), F.max("batch_id").alias("batch_id"))
        return newest.select(*keys, "v.*", "batch_id")

    return fold


def summed(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Fold changes that add up."""

    def fold(rows: DataFrame) -> DataFrame:
        values = [F.sum(c).alias(c) for c in rows.columns if c not in (*keys, "batch_id")]
        return rows.groupBy(*keys).agg(*values, F.max("batch_id").alias("batch_id"))

    return fold


class Changelog:
    """The changes below ``path``, folded by ``fold`` (:func:`latest` or :func:`summed`)."""

    def __init__(self, spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame], kept: int = KEPT_BATCHES) -> None:
        self.spark, self.path, self.fold, self.kept = spark, path, fold, kept

    def _base(self) -> tuple[int, int]:
        """Which of the two bases is in use, and the last batch that it includes (-1: none)."""
        found = [(-1, 1)]
        for side in (0, 1):
            folder = f"{self.path}/base-{side}"
            if path_exists(self.spark, f"{folder}/_SUCCESS") and (row := self.spark.read.parquet(folder).select("through").first()):
                found.append((row[0], side))
        through, side = max(found)
        return side, through

    def _rows(self, before: int | None = None) -> DataFrame | None:
        """Everything that counts, not yet folded; with ``before`` only batches up to there."""
        side, through = self._base()
        parts = []
        if through >= 0:
            parts.append(self.spark.read.parquet(f"{self.path}/base-{side}").drop("through"))
        folders = [f"{self.path}/recent-{i}" for i in range(self.kept)]
        folders = [f for f in folders if path_exists(self.spark, f"{f}/_SUCCESS")]
        if folders:
            recent = self.spark.read.parquet(*folders).filter(F.col("batch_id") > through)
            parts.append(recent if before is None else recent.filter(F.col("batch_id") < before))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else None

    def write(self, changes: DataFrame, number: int) -> None:
        """Store batch ``number``; numbers ascend, and a batch that is run again keeps its own."""
        side, through = self._base()
        if number - self.kept > through:
            # The folder for this batch may hold one that the base lacks.
            rows = self._rows(before=number)
            if rows is not None:
                folded = self.fold(rows).withColumn("through", F.lit(number - 1).cast("bigint"))
                folded.write.mode("overwrite").parquet(f"{self.path}/base-{1 - side}")
        numbered = changes.withColumn("batch_id", F.lit(number).cast("bigint"))
        numbered.write.mode("overwrite").parquet(f"{self.path}/recent-{number % self.kept}")

    def read(self, schema=None) -> DataFrame:
        """The current table with the column ``batch_id``; ``schema`` is that of an empty one."""
        rows = self._rows()
        if rows is None:
            if schema is None:
                raise FileNotFoundError(f"no changes at {self.path}")
            return self.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("bigint"))
        return self.fold(rows)
