"""Positions over a total order, computed without funnelling rows into one task.

``row_number()`` over a window with no partition key moves every row into a
single task.  :func:`global_row_number` sorts with Spark's range partitioning
instead (sampled boundaries, so one hot key spreads over many tasks), counts the
rows of each sorted partition, and adds the running count of the preceding
partitions.  The offset table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlake.sources.paths import stored as stored_table

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order: list[Column], name: str = "pos", start: int = 1) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... following ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.  The sorted rows are written once, with their id, to
    the shared checkpoint folder: the partition boundaries of a range sort are
    sampled, so the counted partitions and the numbered ones must be the same
    stored data, also after an executor is lost.  The id carries the sorted
    partition's index and the row's place in it, so the stored table can be
    read back in any split.
    """
    sorted_df = df.orderBy(*order).withColumn("__tl_mid", F.monotonically_increasing_id())
    stored = stored_table(sorted_df, "ordered")
    part = F.shiftright("__tl_mid", 33)
    counts = stored.groupBy(part.alias("__tl_part")).agg(F.count(F.lit(1)).alias("__tl_n"))
    running = Window.orderBy("__tl_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__tl_part", F.coalesce(F.sum("__tl_n").over(running), F.lit(0)).alias("__tl_off")
    )
    numbered = stored.withColumn("__tl_part", part).join(F.broadcast(offsets), "__tl_part")
    pos = F.col("__tl_off") + F.col("__tl_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)
    return numbered.withColumn(name, pos.cast("bigint")).drop("__tl_part", "__tl_off", "__tl_mid")
