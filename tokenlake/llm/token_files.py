"""Write token ids as plane-shuffled chunks, and read them back.

Ids are little-endian 32-bit numbers.  Each fixed-size block of ids is
transposed into four byte planes, and each plane is compressed on its own with
zstandard: the upper planes hardly vary, so they shrink to a few bytes.

A token table is a Parquet folder of chunks.  A chunk holds whole documents:
``shard, chunk`` (its place in the corpus order), ``n_ids``, ``doc_ids`` and
``lengths`` (the documents in it), ``plane_sizes`` (the chunk's index: the
compressed size of every plane of every block, so one block can be read
without the others) and ``payload``.
"""

from __future__ import annotations

import os
import re
import zlib
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenlake.llm.textbytes import slices

BLOCK = 1 << 16
CHUNK_DDL = (
    "shard int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, plane_sizes array<int>, payload binary"
)


def pack(ids: np.ndarray, block: int = BLOCK) -> tuple[list[int], bytes]:
    """Compressed planes of each block of ids: their sizes, and all of them in a row."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    planes = []
    for at in range(0, len(ids), block):
        part = ids[at : at + block].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [squeeze(part[:, k].tobytes()) for k in range(4)]
    return [len(p) for p in planes], b"".join(planes)


def unpack(sizes: list[int], payload: bytes) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    edges = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    planes = [np.frombuffer(expand(payload[a:b]), np.uint8) for a, b in zip(edges, edges[1:])]
    blocks = [np.stack(planes[k : k + 4], axis=1).ravel().view("<u4") for k in range(0, len(planes), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


class PieceEncoder:
    """Encode texts piece by piece, each distinct piece once.

    A byte-level tokenizer splits at white space before it merges anything, so
    a text may be cut where a single space or line break stands between two
    other characters.  Words repeat, and the ids of a piece are looked up the
    next time.  When more than ``limit`` pieces are known, the later half is
    forgotten: common pieces turn up early.
    """

    ODD = re.compile(r"\s[ \n]|[ \n]\s|\x00")
    CUT = re.compile(r"(?<=\S)(?=[ \n]\S)|(?<=\S\n)(?=\S)")

    #: Any text that ODD matches holds one of these; looking for them is faster.
    SIGNS = ("  ", " \n", "\n ", "\n\n", "\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"))

    class _Places(dict):
        def __missing__(self, piece: str) -> int:
            self[piece] = place = len(self)
            return place

    def __init__(self, path: str, limit: int = 600_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.places = self._Places()
        self.ids = np.zeros(0, np.uint32)
        self.edges = np.zeros(1, np.int64)

    def forget(self) -> None:
        kept = self.limit // 2
        self.places = self._Places(islice(self.places.items(), kept))
        self.edges = self.edges[: kept + 1]
        self.ids = self.ids[: self.edges[-1]]

    def pieces(self, text: str) -> list[str]:
        if any(map(text.__contains__, self.SIGNS)) and self.ODD.search(text):
            return self.CUT.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        if len(self.places) > self.limit:
            self.forget()
        known, find = len(self.places), self.places.__getitem__
        found = [np.fromiter(map(find, p), np.int64, len(p)) for p in map(self.pieces, texts)]
        if len(self.places) > known:
            new = list(islice(reversed(self.places), len(self.places) - known))[::-1]
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            sizes = np.fromiter(map(len, coded), np.int64, len(coded))
            flat = np.fromiter(chain.from_iterable(coded), np.uint32, int(sizes.sum()))
            self.ids = np.concatenate([self.ids, flat])
            self.edges = np.concatenate([self.edges, self.edges[-1] + np.cumsum(sizes)])
        places = np.concatenate(found) if found else np.zeros(0, np.int64)
        first, sizes = self.edges[places], self.edges[places + 1] - self.edges[places]
        ends = np.cumsum(sizes)
        at = np.repeat(first - (ends - sizes), sizes) + np.arange(int(sizes.sum()))
        edges = np.concatenate([[0], np.cumsum([len(f) for f in found], dtype=np.int64)])
        totals = np.concatenate([[0], ends])
        return self.ids[at], np.diff(totals[edges])


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The worker process's encoder for a tokenizer file, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def write_tokens(documents: DataFrame, tokenizer_path: str, end_id: int, path: str, chunk_ids: int = BLOCK) -> None:
    """Encode ``doc_id, text`` and write a token table in ascending order of ``doc_id``.

    Every document ends with ``end_id``; a NULL or empty text is that id
    alone.  Rows with the same id stay next to each other, ordered by text, and
    a NULL id comes first.  ``tokenizer_path`` must be readable on every
    worker.  An empty table writes a table without chunks.
    """

    def chunks(batches):
        shard, number = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer_path).encode
        held: list[np.ndarray] = []
        docs, sizes = [], []
        total = 0

        def chunk():
            nonlocal number, total
            ids = np.concatenate(held)
            plane_sizes, payload = pack(ids)
            row = [shard, number, len(ids), docs.copy(), sizes.copy(), plane_sizes, payload]
            number, total = number + 1, 0
            held.clear(), docs.clear(), sizes.clear()
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            names = [c.split()[0] for c in CHUNK_DDL.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

        for part in slices(batches, "text", 2 << 20):
            ids, lengths = encode([t or "" for t in part.column("text").to_pylist()])
            ends = np.cumsum(lengths)
            for doc, a, b in zip(part.column("doc_id").to_pylist(), ends - lengths, ends):
                held.append(np.append(ids[a:b], np.uint32(end_id)))
                docs.append(doc)
                sizes.append(int(b - a) + 1)
                total += sizes[-1]
                if total >= chunk_ids:
                    yield chunk()
        if docs:
            yield chunk()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(chunks, CHUNK_DDL).write.option("compression", "uncompressed").parquet(path)


def chunk_starts(spark: SparkSession, path: str) -> DataFrame:
    """``shard, chunk, chunk_start``: how many ids stand before each chunk, from the index alone."""
    index = spark.read.parquet(path).select("shard", "chunk", "n_ids")
    per_shard = index.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = lambda total, window: F.coalesce(F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = per_shard.select("shard", before("total", Window.orderBy("shard")).alias("shard_start"))
    inside = before("n_ids", Window.partitionBy("shard").orderBy("chunk"))
    return index.withColumn("inside", inside).join(shards, "shard").select(
        "shard", "chunk", (F.col("shard_start") + F.col("inside")).alias("chunk_start")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token table: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` is the number of ids before the document in the whole table and
    ``ids`` its ids as little-endian 32-bit numbers.
    """

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["plane_sizes"], row["payload"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                raw = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([row["shard"]] * len(raw), pa.int32()),
                        "chunk": pa.array([row["chunk"]] * len(raw), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "inside": pa.array(starts, pa.int64()),
                        "n_tokens": pa.array(row["lengths"], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(r) for r in raw], pa.int64()),
                        "ids": pa.array(raw, pa.binary()),
                    }
                )

    ddl = "shard int, chunk int, doc_id long, inside long, n_tokens long, ids_crc32 long, ids binary"
    read = spark.read.parquet(path).mapInArrow(documents, ddl)
    return read.join(chunk_starts(spark, path), ["shard", "chunk"]).select(
        "doc_id", (F.col("chunk_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )
