"""Send fixed-width records between tasks as packed arrays rather than rows.

A map task collects records in numpy arrays and emits one row per bucket; the
next task reads all buckets of its partition back into one array.  Millions of
small records then cost a few large rows in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKED_DDL = "bucket int, records binary"


def bucket_count(spark: SparkSession, per_partition: int = 8) -> int:
    """A few buckets per shuffle partition, so that hashing them deals the records out evenly."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def packed(records: np.ndarray, key: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows of :data:`PACKED_DDL`, one per bucket that ``key`` (evenly spread 64-bit values) falls in."""
    if not len(records):
        return
    bucket = (key % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    records, bucket = records[order], bucket[order]
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    parts = [records[a:b].tobytes() for a, b in zip(first, [*first[1:], len(records)])]
    yield pa.RecordBatch.from_arrays([pa.array(bucket[first], pa.int32()), pa.array(parts, pa.binary())], names=["bucket", "records"])


def unpacked(batches, dtype: np.dtype) -> np.ndarray:
    """All records of a partition."""
    parts = [value.as_buffer() for batch in batches for value in batch.column("records")]
    return np.concatenate([np.frombuffer(p, dtype) for p in parts]) if parts else np.zeros(0, dtype)


def dealt(rows: DataFrame) -> DataFrame:
    """Bring equal buckets together."""
    return rows.repartition("bucket")


def gathered(sent: DataFrame, dtype: np.dtype, ids: tuple[str, ...], ddl: str, combine) -> DataFrame:
    """Records sent by id, one result row per id.

    ``combine(records, first)`` gets a partition's records sorted by the fields
    ``ids`` and the place where each id begins, and returns the result columns.
    """

    def collect(batches):
        records = unpacked(batches, dtype)
        records = records[np.lexsort([records[c] for c in reversed(ids)])]
        new = np.zeros(len(records), bool)
        new[:1] = True
        for c in ids:
            new[1:] |= records[c][1:] != records[c][:-1]
        first = np.flatnonzero(new)
        if len(first):
            names = [c.split()[0] for c in ddl.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in combine(records, first)], names=names)

    return dealt(sent).mapInArrow(collect, ddl)
