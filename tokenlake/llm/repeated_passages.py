"""Remove passages that already stand earlier in the corpus, by a distributed sort of suffixes.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
earlier.  Not every suffix has to be sorted for that: in each such string one
place is chosen by its contents (the smallest hash of ``ANCHOR`` bytes), so equal
strings choose the same place, and strings next to each other mostly share it.
The bytes around a chosen place form one *entry*, written from that place on.

1. Places whose ``ANCHOR`` bytes occur only once cannot repeat and drop out.
2. Each task sorts its entries and sends them on as front-coded runs, cut at
   range boundaries: what an entry shares with the one before is not sent.
3. Each range merges its runs with a loser tree.  The tree knows how many bytes
   each head shares with the last entry and compares only what comes after.
4. Equal entries meet in the merged order: all but the earliest are repeats.
   Entries that agree only around the place are compared string by string.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.packing import PACKED_DDL, bucket_count, dealt, gathered, packed, unpacked
from tokenlake.llm.textbytes import BASE, CODES, INVERSE, Texts, mixed, powers, slices, text_bytes
from tokenlake.sources.paths import stored

LENGTH = 100
ANCHOR = 64

PLACE = np.dtype([("key", "u8"), ("doc_id", "i8")])
SPAN = np.dtype([("doc_id", "i8"), ("start", "i8"), ("end", "i8")])
ENTRY = np.dtype([("shared", "u1"), ("rest", "u1"), ("left", "u1"), ("doc_id", "i8"), ("start", "i8")])


def chosen_places(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Entries of a batch: text number, first and last string start, chosen place and its hash."""
    n, width = len(texts.data), LENGTH - ANCHOR + 1
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(CODES[texts.data] * powers(BASE, n), out=sums[1:])
    hashes = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * powers(INVERSE, n)[: n - ANCHOR + 1])
    # The place is kept in the low bits, so that the minimum also says where it is.
    mask = np.uint64((1 << 28) - 1)
    least, reach = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    sizes = np.maximum(0, texts.ends - texts.starts - LENGTH + 1)
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + texts.starts[text]
    place = (least[starts] & mask).astype(np.int64)
    opens = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])])) if len(text) else np.zeros(0, int)
    closes = np.append(opens[1:], len(text)) - 1 if len(text) else opens
    return text[opens], starts[opens], starts[closes], place[opens], hashes[place[opens]]


def recurring_places(documents: DataFrame) -> DataFrame:
    """``id, keys``: per document, the packed hashes of its places that occur more than once anywhere."""
    buckets, partitions = bucket_count(documents.sparkSession), bucket_count(documents.sparkSession, 1)

    def send(batches):
        held, size = [], 0
        for part in slices(batches, "text"):
            text, _, _, _, hashes = chosen_places(text_bytes(part.column("text")))
            records = np.empty(len(hashes), PLACE)
            records["key"], records["doc_id"] = hashes, part.column("doc_id").to_numpy(zero_copy_only=False)[text]
            held.append(records)
            size += len(records)
            if size > 4_000_000:
                yield from packed(joined := np.concatenate(held), joined["key"], buckets)
                held, size = [], 0
        if held:
            yield from packed(joined := np.concatenate(held), joined["key"], buckets)

    def recur(batches):
        records = np.sort(unpacked(batches, PLACE), order="key")
        again = np.zeros(len(records) + 1, bool)
        again[1:-1] = records["key"][1:] == records["key"][:-1]
        records = records[again[1:] | again[:-1]]
        yield from packed(records, mixed(records["doc_id"].astype(np.uint64)), partitions)

    def keys(records, first):
        return records["doc_id"][first], [records["key"][a:b].tobytes() for a, b in zip(first, [*first[1:], len(records)])]

    found = dealt(documents.mapInArrow(send, PACKED_DDL)).mapInArrow(recur, PACKED_DDL)
    return gathered(found, PLACE, ("doc_id",), "id long, keys binary", keys)


def entries_of(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int, int, int]]:
    """``entry, left, doc_id, start`` of the places that recur.

    An entry is the text from its place to its end, followed by the ``left``
    bytes before the place.
    """
    texts = text_bytes(batch.column("text"))
    text, first, last, place, hashes = chosen_places(texts)
    data, ids = texts.data.tobytes(), batch.column("doc_id").to_pylist()
    edges = np.searchsorted(text, np.arange(len(batch) + 1))
    for i, keys in enumerate(batch.column("keys")):
        own = slice(edges[i], edges[i + 1])
        keep = np.isin(hashes[own], np.frombuffer(keys.as_buffer(), np.uint64))
        for a, b, p in zip(first[own][keep].tolist(), last[own][keep].tolist(), place[own][keep].tolist()):
            yield data[p : b + LENGTH] + data[a:p], p - a, ids[i], a - int(texts.starts[i])


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """How many bytes two entries have in common at the start, given that ``known`` agree."""
    end = min(len(a), len(b))
    while known < end and a[known : known + 16] == b[known : known + 16]:
        known += 16
    known = min(known, end)
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_coded(entries: list[tuple[bytes, int, int, int]]) -> bytes:
    """A sorted run: a table of fields, then the bytes that each entry doesn't share with the one before."""
    fields, rest, before = np.empty(len(entries), ENTRY), [], b""
    for i, (entry, left, doc, start) in enumerate(entries):
        shared = shared_length(before, entry, 0)
        fields[i] = shared, len(entry) - shared, left, doc, start
        rest.append(entry[shared:])
        before = entry
    return len(entries).to_bytes(8, "little") + fields.tobytes() + b"".join(rest)


def decoded(run: bytes) -> Iterator[tuple[int, bytes, int, int, int]]:
    """``shared, entry, left, doc_id, start`` of a front-coded run in order."""
    n = int.from_bytes(run[:8], "little")
    at, entry = 8 + n * ENTRY.itemsize, b""
    for shared, rest, left, doc, start in np.frombuffer(run, ENTRY, n, 8).tolist():
        entry = entry[:shared] + run[at : at + rest]
        at += rest
        yield shared, entry, left, doc, start


def merge(runs: list[Iterator[tuple[int, bytes, int, int, int]]]) -> Iterator[tuple[int, bytes, int, int, int]]:
    """Merge sorted runs with a loser tree; ``shared`` then counts from the entry before in the result.

    Every head in the tree carries the number of bytes it shares with the last
    entry given out.  Of two heads the one that shares more comes first, without
    looking at a byte; only equal numbers call for a comparison, which starts
    behind the known prefix and leaves the new number with the loser.
    """
    k = max(1, len(runs))
    over = (-1, b"", 0, 0, 0)
    losers: list[tuple] = [over] * k
    source = [0] * k

    def play(one: tuple, i: int, node: int) -> tuple[tuple, int]:
        """``one`` of run ``i`` meets the loser at ``node``; the winner goes on."""
        two, j = losers[node], source[node]
        shared = one[0]
        if two[0] > shared:
            losers[node], source[node] = one, i
            return two, j
        if two[0] == shared and shared >= 0:
            a, b = one[1], two[1]
            common = shared_length(a, b, shared)
            if (a[common : common + 1], len(a), one[2:]) < (b[common : common + 1], len(b), two[2:]):
                losers[node] = (common, *two[1:])
            else:
                losers[node], source[node] = (common, *one[1:]), i
                return two, j
        return one, i

    # Build the tree from the leaves: inner nodes 1 to k - 1, leaves k to 2 k - 1.
    winners: list[tuple[tuple, int]] = [(over, 0)] * (2 * k)
    for i, run in enumerate(runs):
        winners[k + i] = next(run, over), i
    for node in range(k - 1, 0, -1):
        losers[node], source[node] = winners[2 * node]
        winners[node] = play(*winners[2 * node + 1], node)
    head, i = winners[1]
    while head[0] >= 0:
        yield head
        head, node = next(runs[i], over), (i + k) // 2
        while node:
            head, i = play(head, i, node)
            node //= 2


def repeats(merged: Iterator[tuple[int, bytes, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """``doc_id, start, end`` of bytes that repeat, from entries in sorted order."""
    different: list[tuple[int, int, bytes, int]] = []
    last = None
    for shared, entry, left, doc, start in merged:
        if shared < ANCHOR:
            yield from partial_repeats(different)
            different, last = [], None
        if last == (entry, left):
            if (doc, start) != different[-1][:2]:
                yield doc, start, start + len(entry)
        else:
            different.append((doc, start, entry, left))
            last = entry, left
    yield from partial_repeats(different)


def partial_repeats(different: list[tuple[int, int, bytes, int]]) -> Iterator[tuple[int, int, int]]:
    """Strings that entries around the same anchor have in common, except where they stand first."""
    if len(different) < 2:
        return
    seen: set[bytes] = set()
    for doc, start, entry, left in sorted(different, key=lambda e: (e[0], e[1] + e[3])):
        text = entry[len(entry) - left :] + entry[: len(entry) - left]
        strings = [text[i : i + LENGTH] for i in range(len(text) - LENGTH + 1)]
        again = [i for i, s in enumerate(strings) if s in seen]
        seen.update(strings)
        for i in again:
            yield doc, start + i, start + i + LENGTH


def united(spans: np.ndarray) -> np.ndarray:
    """Sorted, disjoint and not touching: the union of ``start, end`` rows."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    opens = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.stack([spans[opens, 0], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(spans) - 1)]], axis=1)


def repeated_spans(flagged: DataFrame) -> DataFrame:
    """``id, spans``: packed, disjoint repeats of documents given with their recurring places."""
    partitions = bucket_count(flagged.sparkSession, 1)
    # Range boundaries come from the places of at most a hundred documents.
    sample = flagged.orderBy(F.xxhash64("doc_id")).limit(100).toArrow()
    anchors = sorted(e[0][:ANCHOR] for b in sample.to_batches() for e in entries_of(b))
    ranges = int(flagged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(anchors[len(anchors) // (4 * ranges) :: max(1, len(anchors) // (4 * ranges))]))

    def send(batches):
        held = []
        for part in slices(batches, "text"):
            held += entries_of(part)
            if len(held) > 400_000:
                yield from sorted_run(held)
                held = []
        yield from sorted_run(held)

    def sorted_run(held):
        held.sort(key=lambda e: (e[0], e[1:]))
        cuts = [0, *(bisect_left(held, b, key=lambda e: e[0]) for b in bounds), len(held)]
        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                columns = [pa.array([bucket], pa.int32()), pa.array([front_coded(held[a:b])], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "records"])

    def merge_ranges(batches):
        runs = defaultdict(list)
        for batch in batches:
            for bucket, run in zip(batch.column("bucket").to_pylist(), batch.column("records").to_pylist()):
                runs[bucket].append(run)
        for bucket in list(runs):
            found = list(repeats(merge([decoded(r) for r in runs.pop(bucket)])))
            spans = np.array(found, SPAN)
            yield from packed(spans, mixed(spans["doc_id"].astype(np.uint64)), partitions)

    def union(spans, first):
        places = np.stack([spans["start"], spans["end"]], axis=1)
        return spans["doc_id"][first], [united(places[a:b]).tobytes() for a, b in zip(first, [*first[1:], len(spans)])]

    found = dealt(flagged.mapInArrow(send, PACKED_DDL)).mapInArrow(merge_ranges, PACKED_DDL)
    return gathered(found, SPAN, ("doc_id",), "id long, spans binary", union)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Each document's ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` without repeated passages.

    ``kept`` holds the remaining bytes where something was removed, else NULL.
    Texts are UTF-8 bytes, NULL counts as empty, and repeats never cross
    documents.  Earlier means a smaller ``doc_id``, or the same document and an
    earlier start; rows that repeat a ``doc_id`` are taken for one document.
    Texts under ``LENGTH`` bytes keep everything.  Other columns are ignored.
    """
    read = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    places = recurring_places(read)
    flagged = stored(read.join(places, F.col("doc_id") == F.col("id")).select("doc_id", "text", "keys"), "recurring-texts")

    def cut(batches):
        for part in slices(batches, "text"):
            rows = []
            for doc, text, spans in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data = text.encode()
                gone = np.frombuffer(spans, np.int64).reshape(-1, 2)
                edges = [0, *gone.ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, len(data) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept))
            names = ["id", "removed", "spans", "sha256", "kept"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)

    schema = pa.schema([("id", pa.int64()), ("removed", pa.int64()), ("spans", pa.int64()), ("sha256", pa.string()), ("kept", pa.binary())])
    spans = repeated_spans(flagged)
    shorter = flagged.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("id")).select("doc_id", "text", "spans")
    cut_texts = shorter.mapInArrow(cut, "id long, removed long, spans long, sha256 string, kept binary").dropDuplicates(["id"])
    whole = read.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    none = F.lit(0).cast("long")
    return whole.join(cut_texts, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", none).alias("n_removed"),
        F.coalesce("spans", none).alias("n_spans"),
        F.coalesce("sha256", "whole").alias("kept_sha256"),
        "kept",
    )
