"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node stands for a sequence of turns with which at least one conversation
starts.  Conversations are sorted by their turns, so those under a node are
neighbours, and how many turns two neighbours share (their common prefix) tells
where their branches part.

Sorted conversations are worked on in chunks.  Within a chunk a union-find takes
the links between neighbours from the longest common prefix to the shortest; where
two components meet, a branching node arises, and the nodes on the way up to it
are complete.  Nodes that reach beyond a chunk are left open: each chunk adds only
what begins in it, so the parts of an open node are merged by adding them up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.expressions import word_count
from tokenlake.sources.paths import stored

#: Bytes that stand for one turn in a conversation's sorting key.
CODE = 16
#: Turns in a chunk, or a few more where the last conversation is long.
CHUNK_TURNS = 200_000

SORTED_DDL = "chunk string, side int, conv_id long, codes binary, words array<long>"
NODE_DDL = (
    "key binary, parent_key binary, open boolean, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends array<long>"
)


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, codes, words``: each conversation's turns as hashes in a row, and their word counts.

    Texts are hashed where they are read; 24 bytes a turn travel on.
    """
    empty = lambda c: F.coalesce(c, F.lit(""))
    # The length of the role keeps role and text apart.
    both = F.concat(F.length(empty("role")).cast("string"), F.lit(":"), empty("role"), empty("text"))
    turn = F.struct("turn", F.substring(F.unhex(F.sha2(both, 256)), 1, CODE).alias("code"), word_count(F.col("text")).alias("words"))
    listed = turns.filter("conv_id is not null").select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    if conversations is not None:
        listed = conversations.select("conv_id").filter("conv_id is not null").distinct().join(listed, "conv_id", "outer")
    listed = listed.withColumn("t", F.coalesce("t", F.array().cast(listed.schema["t"].dataType)))
    codes = F.unhex(F.array_join(F.transform("t", lambda t: F.hex(t["code"])), ""))
    return listed.select("conv_id", codes.alias("codes"), F.col("t.words").alias("words"))


def in_chunks(chunk_turns: int):
    """Cut a partition's sorted conversations into chunks, each with its neighbours on both sides."""

    def run(batches):
        task, number, size, before = TaskContext.get().partitionId(), 0, 0, None
        for batch in batches:
            out = []
            for conv_id, codes, words in batch.itertuples(index=False):
                if size >= chunk_turns:
                    out.append((f"{task}-{number}", 1, conv_id, codes, []))
                    number, size = number + 1, 0
                if not size and before is not None:
                    out.append((f"{task}-{number}", -1, 0, before, []))
                out.append((f"{task}-{number}", 0, conv_id, codes, words))
                size, before = size + len(words) + 1, codes
            yield pd.DataFrame(out, columns=["chunk", "side", "conv_id", "codes", "words"])

    return run


def common_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two conversations share at the start; -1 when there is no neighbour."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // CODE
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax()) // CODE


class Component:
    """Neighbouring conversations with a common prefix of ``depth`` turns: the node they have reached."""

    __slots__ = ("row", "last", "depth", "first_id", "n", "children", "extended", "leaves", "saved", "below", "ends")

    def __init__(self, row: int, depth: int, conv_id: int):
        self.row = self.last = row
        self.depth, self.first_id, self.n = depth, conv_id, 1
        self.children = self.leaves = self.saved = 0
        self.extended = False
        self.below: list[int] = []
        self.ends = [conv_id]

    def absorb(self, other: Component) -> None:
        """Take in the next neighbours, which stand at the same node."""
        self.last, self.first_id = other.last, min(self.first_id, other.first_id)
        for field in ("n", "children", "leaves", "saved"):
            setattr(self, field, getattr(self, field) + getattr(other, field))
        self.extended |= other.extended
        for field in ("below", "ends"):
            long, short = sorted((getattr(self, field), getattr(other, field)), key=len, reverse=True)
            long.extend(short)
            setattr(self, field, long)


def forest(edges: dict[int, list[bytes | None]], rows: pd.DataFrame) -> pd.DataFrame:
    """All trie nodes of one chunk, complete or open."""
    sides = rows["side"].to_numpy()
    task = int(rows["chunk"].iloc[0].split("-")[0])
    beside = [rows["codes"][sides == s].iloc[0] if (sides == s).any() else edges[task][s > 0] for s in (-1, 1)]
    rows = rows[sides == 0].sort_values(["codes", "conv_id"], ignore_index=True)
    codes, words, ids = rows["codes"].tolist(), rows["words"].tolist(), rows["conv_id"].tolist()
    end = len(rows) - 1
    into, out_of = common_turns(beside[0], codes[0]), common_turns(codes[-1], beside[1])
    nodes: list[list] = []

    def climb(c: Component, depth: int) -> None:
        """Complete the component's nodes below ``depth``."""
        while c.depth > depth:
            begun = c.row == 0 and c.depth <= into
            goes_on = c.last == end and c.depth <= out_of
            tokens = int(words[c.row][c.depth - 1]) if c.depth else 0
            c.saved += (c.n if begun else c.n - 1) * tokens
            c.leaves += not c.extended and not goes_on
            is_open = begun or goes_on
            if is_open:
                key, sha = hashlib.sha256(codes[c.row][: c.depth * CODE]).digest(), None
            else:
                key, sha = None, hashlib.sha256(",".join(map(str, sorted(c.ends))).encode()).hexdigest()
            for child in c.below:
                # The smallest conversation of an open node is known only after merging: its key stands for it.
                nodes[child][1], nodes[child][5] = key, c.first_id
            c.below = [len(nodes)]
            nodes.append([key, None, is_open, c.first_id, c.depth, None, c.n, c.children, c.leaves, c.saved, sha, c.ends if is_open else None])
            c.depth, c.children, c.extended, c.ends = c.depth - 1, int(not begun), True, []

    owner = list(range(len(rows)))
    parts = [Component(i, len(codes[i]) // CODE, ids[i]) for i in owner]

    def find(i: int) -> int:
        while owner[i] != i:
            owner[i] = owner[owner[i]]
            i = owner[i]
        return i

    shared = np.array([common_turns(a, b) for a, b in zip(codes, codes[1:])], np.int64)
    for i in np.argsort(-shared, kind="stable").tolist():
        left, right = find(i), find(i + 1)
        climb(parts[left], shared[i])
        climb(parts[right], shared[i])
        parts[left].absorb(parts[right])
        owner[right] = left
    climb(parts[find(0)], -1)
    return pd.DataFrame(nodes, columns=[c.split()[0] for c in NODE_DDL.split(", ")])


def hash_ends(batches):
    """``key, sha`` from rows sorted by key and id: the ids are hashed as they pass."""
    key, state = None, None
    for batch in batches:
        done = []
        for own, conv_id in batch.itertuples(index=False):
            if own != key:
                if state:
                    done.append((key, state.hexdigest()))
                key, state = own, hashlib.sha256(str(conv_id).encode())
            else:
                state.update(f",{conv_id}".encode())
        yield pd.DataFrame(done, columns=["key", "sha"])
    if state:
        yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "sha"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``).

    A node is a sequence of (role, text) with which a conversation starts; the root
    has none.  ``conv_id`` is its smallest conversation, ``parent_conv_id`` the
    parent's (NULL for the root), ``n_convs`` counts its conversations,
    ``n_children`` its children and ``n_leaves`` the childless nodes at and below it.
    ``saved_tokens`` is what storing each node's last text once saves at and below
    it, in words.  ``ends_sha256`` is the hash of the ids of the conversations that
    end there.

    Turns are ordered by ``turn``, NULL first; equal numbers by their contents.
    NULL roles and texts count as empty, repeated rows as further turns; rows without
    a ``conv_id`` are ignored, as are other columns.  ``conversations`` may list
    further ids, of conversations without turns.  Without conversations there is no node.  A
    conversation's hashes, 24 bytes a turn, have to fit in a task.
    """
    in_order = sequences(turns, conversations).repartitionByRange("codes", "conv_id").sortWithinPartitions("codes", "conv_id")
    chunks = stored(in_order.select("conv_id", "codes", "words").mapInPandas(in_chunks(chunk_turns), SORTED_DDL), "sorted-conversations")
    # The first and last conversation of each partition: what its neighbours are compared with.
    task = F.substring_index("chunk", "-", 1).cast("int")
    own = chunks.filter("side = 0").groupBy(task.alias("task"))
    ends = sorted((t, bytes(low), bytes(high)) for t, low, high in own.agg(F.min("codes"), F.max("codes")).collect())
    before, after = [None, *(high for _, _, high in ends)], [*(low for _, low, _ in ends[1:]), None]
    edges = {task: beside for (task, _, _), *beside in zip(ends, before, after)}
    nodes = stored(chunks.groupBy("chunk").applyInPandas(lambda rows: forest(edges, rows), NODE_DDL), "trie-nodes")

    parts = nodes.filter("open")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = parts.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    ids = parts.select("key", F.explode("ends").alias("id")).repartition("key").sortWithinPartitions("key", "id")
    hashes = ids.mapInPandas(hash_ends, "key binary, sha string")
    merged = stored(merged.join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("sha", F.sha2(F.lit(""), 256))), "open-nodes")
    above = merged.select(F.col("key").alias("k"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = nodes.filter("not open").unionByName(merged, allowMissingColumns=True)
    found = whole.join(above, F.col("parent_key") == F.col("k"), "left")
    return found.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(*columns)
