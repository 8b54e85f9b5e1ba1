"""Link documents whose sets of five-word shingles are at least 80 % alike.

The join is exact and depends on the size of the sets:

* *Small sets* enumerate the subsets that a partner must share in full: all
  ways to leave out as many shingles as the similarity allows.
* *Large sets* meet in inverted lists of single shingles.  Sets that are alike
  enough must share several of their first shingles in any fixed order, so only
  those are listed.  The order puts shingles last that many documents have, such
  as those of site templates, so the lists stay short.

The boundary is the largest size whose subsets cost no more than scanning its
lists.  Which shingles are common and how long lists are is measured on a sample
of the documents; it decides the cost, never the result.  Work then narrows in steps.  Equal sets count as one.  Sets whose keys
hardly recur anywhere drop out, and then those too few of whose shingles occur
in any other set that is left.  The rest first link to the set they share most
keys with, which joins large groups of near copies without comparing all their
members; after that, only pairs in different groups are compared whose
recurring shingles, inside and outside a set that both were compared with,
would suffice for a link.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.components import components
from tokenlake.llm.packing import PACKED_DDL, bucket_count, dealt, gathered, packed, unpacked
from tokenlake.llm.textbytes import ascii_lowered, find_words, mixed, shingles, slices, text_bytes
from tokenlake.sources.paths import stored

SHINGLE = 5

#: Documents from which common shingles are learned, and how many of those must hold one.
SAMPLE, LEAST_SHARED = 4096, 3
#: At most so many common shingles are kept, the most frequent ones (eight bytes each).
MOST_COMMON = 1 << 20
#: Size of the table that tells which texts are worth sending.
SLOTS = 1 << 26


def shared_at_least(n: np.ndarray | int) -> np.ndarray | int:
    """How many shingles a set of ``n`` shares with any partner: 80 %, rounded up."""
    return (4 * n + 4) // 5


def spare(n: np.ndarray | int) -> np.ndarray | int:
    """Further keys beyond the first certain one that a set of ``n`` lists, for a sharper filter."""
    return n // 20


def listed(n: int) -> int:
    """How many of its shingles a large set puts in the inverted lists."""
    return n - shared_at_least(n) + 1 + spare(n)


def size_boundary(list_length: float = 2.0) -> int:
    """The largest set size for which enumerating subsets costs no more than scanning lists."""
    n = 1
    while sum(comb(n + 1, k) for k in range(n + 2 - shared_at_least(n + 1))) <= list_length * listed(n + 1):
        n += 1
    return n


def document_sets(column: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; fewer words than a shingle are one together."""
    texts = text_bytes(column)
    words = find_words(texts, ascii_lowered(texts.data))
    runs = shingles(words.hashes, SHINGLE)
    sets = []
    for a, b in zip(words.first.tolist(), words.last.tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(runs[a : b - SHINGLE + 1]))
        else:
            sets.append(shingles(words.hashes[a:b], b - a) if b > a else runs[:0])
    return sets


def set_key(own: np.ndarray) -> int:
    """One number for a set's contents."""
    return int(mixed(own).sum(dtype=np.uint64) ^ np.uint64(len(own))) - (1 << 63) if len(own) else 0


def shingle_use(documents: DataFrame) -> tuple[np.ndarray, float]:
    """The common shingles in order, and how many sets a list of any other shingle holds on average."""
    one_in = max(1, documents.count() // SAMPLE)
    some = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("text")

    def listed_shingles(batches):
        for part in slices(batches, "text"):
            sets = document_sets(part.column("text"))
            found = np.concatenate([*sets, np.zeros(0, np.uint64)])
            # A row without a shingle carries the number of all.
            yield pa.RecordBatch.from_arrays(
                [pa.array([*found.view(np.int64), None], pa.int64()), pa.array([1] * len(found) + [len(found)], pa.int64())], names=["shingle", "n"]
            )

    counts = some.mapInArrow(listed_shingles, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    repeated = stored(counts.filter("n > 1 or shingle is null"), "repeated-shingles")
    every = repeated.filter("shingle is null").agg(F.sum("n")).first()[0] or 1
    pairs = repeated.filter(F.col("shingle").isNotNull() & (F.col("n") < LEAST_SHARED)).agg(F.sum(F.expr("n * (n - 1)"))).first()[0] or 0
    common = repeated.filter(F.col("shingle").isNotNull() & (F.col("n") >= LEAST_SHARED)).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON)
    return np.sort(common.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64)), 1 + one_in * pairs / every


def rare_first(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A set's shingles in the order in which they are listed."""
    if not len(common):
        return own
    often = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own
    return np.concatenate([own[~often], own[often]])


def keys(own: np.ndarray, boundary: int, common: np.ndarray = np.zeros(0, np.uint64)) -> np.ndarray:
    """The keys by which a set may meet its partners.

    Sets up to a quarter above the boundary also enumerate subsets, so that a
    small and a large set can meet.
    """
    n, out = len(own), []
    if n and 4 * n <= 5 * boundary:
        for left_out in range(n - shared_at_least(n) + 1):
            out += [mixed(np.array([own[list(c)].sum(dtype=np.uint64)]))[0] for c in combinations(range(n), n - left_out)]
        out = [np.array(out, np.uint64)]
    if n > boundary:
        out.append(rare_first(own, common)[: listed(n)])
    return np.concatenate(out) if out else own


TALLY = np.dtype([("set_key", "i8"), ("found", "i8")])
MET = np.dtype([("a", "i8"), ("b", "i8"), ("n", "i8")])
KEY = np.dtype([("key", "u8"), ("set_key", "i8")])
MEMBER = np.dtype([("key", "u8"), ("set_id", "i8"), ("n", "i4"), ("group", "i8"), ("recurring", "i4"), ("center", "i8"), ("common", "i4")])


def runs_of(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end of the last one."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])


def count_recurring(sent: DataFrame) -> DataFrame:
    """``recurring, found``: sets, and how many of their packed keys another set has too."""

    partitions = bucket_count(sent.sparkSession, 1)

    def recur(batches):
        records = unpacked(batches, KEY)
        records = records[np.lexsort((records["set_key"], records["key"]))]
        if len(records):
            records = records[np.concatenate([[True], records[1:] != records[:-1]])]
        sizes = np.diff(runs_of(records["key"]))
        found, n = np.unique(records["set_key"][np.repeat(sizes > 1, sizes)], return_counts=True)
        tally = np.empty(len(found), TALLY)
        tally["set_key"], tally["found"] = found, n
        yield from packed(tally, mixed(found.view(np.uint64)), partitions)

    total = lambda tally, first: (tally["set_key"][first], np.add.reduceat(tally["found"], first))
    counts = gathered(dealt(sent).mapInArrow(recur, PACKED_DDL), TALLY, ("set_key",), "recurring long, found long", total)
    return stored(counts, "recurring-sets")


def recurring_members(sets: DataFrame) -> DataFrame:
    """Count the shingles that each of ``set_id, members`` shares with any other of them."""
    buckets = bucket_count(sets.sparkSession)

    def send(batches):
        for batch in batches:
            members = [np.frombuffer(m.as_buffer(), np.uint64) for m in batch.column("members")]
            records = np.empty(sum(map(len, members)), KEY)
            records["key"] = np.concatenate(members)
            records["set_key"] = np.repeat(batch.column("set_id").to_numpy(), [len(m) for m in members])
            yield from packed(records, records["key"], buckets)

    return count_recurring(sets.select("set_id", "members").mapInArrow(send, PACKED_DDL))


def slot(doc_id: Column) -> Column:
    """A document's place in :func:`possible_slots`."""
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS))


def possible_slots(ids: DataFrame) -> np.ndarray:
    """One bit per slot, set where one of the given ``set_id`` falls.

    Eight megabytes at any size: with more documents more slots are taken and
    fewer texts are spared, but none that is wanted is left out.
    """
    place = slot(F.col("set_id")) + 1
    bits = ids.groupBy(F.bitmap_bucket_number(place).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    taken = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for bucket, some in bits.collect():
        taken[bucket - 1] = np.frombuffer(bytes(some), np.uint8)
    return taken.ravel()


def recurring_sets(documents: DataFrame, boundary: int, common) -> tuple[DataFrame, DataFrame]:
    """All documents' ``doc_id, n_shingles, set_key``, and the keys of sets that may have a partner.

    A set qualifies when enough of its keys also occur in a different set.
    Within a task equal keys are counted at once and sent on as one.
    """
    buckets = bucket_count(documents.sparkSession)

    def measure(batches):
        for part in slices(batches, "text"):
            sets = document_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array([set_key(x) for x in sets], pa.int64())],
                names=["doc_id", "n_shingles", "set_key"],
            )

    def send(batches):
        held, size = [], 0
        for part in slices(batches, "text"):
            for own in {set_key(x): x for x in document_sets(part.column("text"))}.values():
                records = np.empty(len(k := keys(own, boundary, common.value)), KEY)
                records["key"], records["set_key"] = k, set_key(own)
                held.append(records)
                size += len(k)
            if size > 4_000_000:
                yield from packed(joined := np.concatenate(held), joined["key"], buckets)
                held, size = [], 0
        if held:
            yield from packed(joined := np.concatenate(held), joined["key"], buckets)

    read = documents.select("doc_id", "text")
    measured = stored(read.mapInArrow(measure, "doc_id long, n_shingles long, set_key long"), "shingle-sets")
    return measured, count_recurring(read.mapInArrow(send, PACKED_DDL))


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with the exact number of shingles in ``common``, and whether they are ``linked``."""

    def check(batches):
        for batch in batches:
            common, linked = [], []
            for left, right in zip(batch.column("left"), batch.column("right")):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                common.append(len(np.intersect1d(one, two, assume_unique=True)))
                linked.append(100 * common[-1] >= 80 * (len(one) + len(two) - common[-1]))
            columns = [batch.column("a"), batch.column("b"), pa.array(common, pa.int32()), pa.array(linked, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "common", "linked"])

    left = sets.select(F.col("set_id").alias("a"), F.col("members").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("members").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(check, "a long, b long, common int, linked boolean")


def meet(sets: DataFrame, boundary: int, common_shingles, same_group: bool) -> DataFrame:
    """Pairs ``a, b`` of sets that share a key, with the number ``n`` of keys they share.

    With ``same_group`` each set meets only the first set of each list; otherwise
    it meets every set of another group with which a link is possible by their
    sizes and recurring shingles.
    """
    buckets, partitions = bucket_count(sets.sparkSession), bucket_count(sets.sparkSession, 1)

    def send(batches):
        for batch in batches:
            held = []
            for members, *fields in zip(*(batch.column(c) for c in ("members", *MEMBER.names[1:]))):
                own = keys(np.frombuffer(members.as_buffer(), np.uint64), boundary, common_shingles.value)
                records = np.empty(len(own), MEMBER)
                records["key"] = own
                for name, value in zip(MEMBER.names[1:], fields):
                    records[name] = value.as_py()
                held.append(records)
            if held:
                yield from packed(joined := np.concatenate(held), joined["key"], buckets)

    def pair(batches):
        records = unpacked(batches, MEMBER)
        records = records[np.lexsort((records["set_id"], records["n"], records["key"]))]
        edges = runs_of(records["key"])
        long = np.flatnonzero(np.diff(edges) > 1)
        held, size = [], 0
        for a, b in zip(edges[long].tolist(), edges[long + 1].tolist()):
            ids, n, group, recurring, center, common = (records[c][a:b] for c in MEMBER.names[1:])
            if same_group:
                first = ids.min()
                met = np.stack([np.full(b - a - 1, first), ids[ids != first]], axis=1)
                held.append(met)
                size += len(met)
            elif (group != group[0]).any():
                # A link needs four ninths of both sizes in common, and sizes ascend here.
                reach = np.searchsorted(4 * n, 9 * recurring - 4 * n, side="right")
                for i in np.flatnonzero(reach > np.arange(len(ids)) + 1).tolist():
                    after = slice(i + 1, reach[i])
                    beyond = np.minimum(recurring[after] - common[after], recurring[i] - common[i])
                    through = np.minimum(common[after], common[i]) + beyond
                    most = np.where(center[after] == center[i], through, recurring[after])
                    able = (group[after] != group[i]) & (9 * most >= 4 * (n[after] + n[i]))
                    others = np.flatnonzero(able) + i + 1
                    if len(others):
                        held.append(np.sort(np.stack([np.full(len(others), ids[i]), ids[others]], axis=1), axis=1))
                        size += len(others)
            if size > 2_000_000:
                yield from counted(held)
                held, size = [], 0
        if held:
            yield from counted(held)

    def counted(held):
        met, n = np.unique(np.concatenate(held), axis=0, return_counts=True)
        met = np.asfortranarray(met)
        records = np.empty(len(met), MET)
        records["a"], records["b"], records["n"] = met[:, 0], met[:, 1], n
        return packed(records, mixed(mixed(met[:, 0].view(np.uint64)) + met[:, 1].view(np.uint64)), partitions)

    total = lambda met, first: (met["a"][first], met["b"][first], np.add.reduceat(met["n"], first))
    found = dealt(sets.mapInArrow(send, PACKED_DDL)).mapInArrow(pair, PACKED_DDL)
    return gathered(found, MET, ("a", "b"), "a long, b long, n long", total)


def link_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  NULL texts and texts without words have an empty
    set and no links.  Repeated rows give repeated results; other columns are
    ignored.
    """
    common, list_length = shingle_use(documents)
    boundary, common = size_boundary(list_length), documents.sparkSession.sparkContext.broadcast(common)
    measured, recurring = recurring_sets(documents, boundary, common)
    classes = stored(measured.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("set_id")), "set-classes")
    n = F.col("n_shingles")
    # A partner may be a fifth smaller and then lists fewer spare keys.
    enough = F.when(4 * n <= 5 * boundary, 1).otherwise(F.expr("(4 * n_shingles + 4) div 5 div 20 + 1"))
    alive = stored(
        classes.filter("n_shingles > 0").join(recurring, F.col("set_key") == F.col("recurring")).filter(F.col("found") >= enough).select("set_id"),
        "possible-sets",
    )

    wanted = documents.sparkSession.sparkContext.broadcast(possible_slots(alive))

    def collect(batches):
        taken = wanted.value
        for part in slices(batches, "text"):
            place = part.column("slot").to_numpy()
            part = part.filter(pa.array((taken[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)))
            sets = document_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) for x in sets], pa.int32()), pa.array([x.tobytes() for x in sets], pa.binary())],
                names=["set_id", "n", "members"],
            )

    # Sets are dealt by id at every size, so the plan doesn't change as the data grow.
    read = documents.select("doc_id", "text", slot(F.col("doc_id")).alias("slot"))
    sent = read.mapInArrow(collect, "set_id long, n int, members binary")
    sets = stored(sent.join(alive.hint("merge"), "set_id").dropDuplicates(["set_id"]), "set-members")
    shared = recurring_members(sets).withColumnRenamed("recurring", "r")
    able = sets.join(shared, F.col("set_id") == F.col("r")).filter("9 * found >= 4 * (n + (4 * n + 4) div 5)")
    sets = stored(able.select("set_id", "n", "members", F.col("found").alias("recurring")), "matching-sets")

    alone = {"group": F.col("set_id"), "center": F.col("set_id"), "common": F.col("n")}
    nearest = meet(sets.withColumns(alone), boundary, common, same_group=True)
    nearest = nearest.groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a"))
    compared = stored(compare(nearest.select("a", "b"), sets), "nearest-sets")
    first_links = compared.filter("linked").select("a", "b")
    placed = sets.join(components(first_links), F.col("set_id") == F.col("node"), "left").join(
        compared.select("a", "b", "common"), F.col("set_id") == F.col("b"), "left"
    )
    grouped = placed.select(
        "set_id",
        "n",
        "members",
        "recurring",
        F.coalesce("component", "set_id").alias("group"),
        F.coalesce("a", "set_id").alias("center"),
        F.coalesce("common", "n").alias("common"),
    )
    sizes = lambda side: sets.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"))
    smaller = F.least("n_a", "n_b")
    across = stored(meet(grouped, boundary, common, same_group=False), "pairs-across-groups")
    needed = F.when(4 * smaller <= 5 * boundary, 1).otherwise(F.floor(smaller / 20) + 1)
    across = across.join(sizes("a"), "a").join(sizes("b"), "b").filter(F.col("n") >= needed).select("a", "b")
    more_links = stored(compare(across, sets).filter("linked").select("a", "b"), "more-links")
    linked = components(first_links.union(more_links))

    known = classes.join(linked, F.col("set_id") == F.col("node"), "left").select(
        F.col("set_key").alias("k"), F.col("n_shingles").alias("m"), F.coalesce("component", "set_id").alias("component_id")
    )
    same = (F.col("set_key") == F.col("k")) & (F.col("n_shingles") == F.col("m"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return measured.join(known, same).select("doc_id", "n_shingles", own.alias("component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents that represent their component: those with its smallest ``doc_id``."""
    kept = link_documents(documents).filter("doc_id = component_id").select(F.col("doc_id").alias("kept")).distinct()
    return documents.join(stored(kept, "kept-documents"), F.col("doc_id") == F.col("kept"), "left_semi")
