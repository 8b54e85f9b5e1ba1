"""The conversation trie against one built from all prefixes."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tokenlake.llm.conversation_trie import prefix_trie

DDL = "conv_id bigint, turn bigint, role string, text string, depth string, codes string, words int"


@pytest.fixture(scope="module")
def turns():
    """Made-up chat turns: few different texts, so that conversations share openings and repeat each other."""
    rng = random.Random(4)
    texts = [None, "", "a b", "a  b", "c\n", "one two three"]
    out = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            out.append((conv, turn, rng.choice(["user", None, "assistant"] if turn else ["user"]), rng.choice(texts[:5] if turn < 3 else texts)))
    out += [(500 + i, t, "user", "same") for i in range(40) for t in range(4)] + [(7, None, "user", "before"), (None, 1, "user", "nobody")]
    return out


def expected_nodes(turns, others=()):
    talks = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(talks):
        talks[conv] = tuple(t[2:] for t in sorted(talks[conv]))
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for prefix, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += prefix not in children
            saved[prefix[:depth]] += (len(convs) - 1) * words
    ends = lambda p, convs: hashlib.sha256(",".join(str(c) for c in convs if talks[c] == p).encode()).hexdigest()
    return Counter(
        (c[0], len(p), members[p[:-1]][0] if p else None, len(c), children[p], leaves[p], saved[p], ends(p, c)) for p, c in members.items()
    )


@pytest.mark.parametrize("chunk_turns", [1, 10, 100_000])
def test_nodes_equal_all_prefixes(spark, turns, chunk_turns):
    table = spark.createDataFrame([(*t, "x", "x", 0) for t in turns], DDL).repartition(5)
    others = spark.createDataFrame([(900,), (3,), (901,), (900,), (None,)], "conv_id bigint")
    got = prefix_trie(table, others, chunk_turns).collect()
    assert Counter(map(tuple, got)) == expected_nodes(turns, (900, 901))


def test_repeated_rows_are_further_turns(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")]
    got = prefix_trie(spark.createDataFrame([(*t, "x", "x", 0) for t in rows], DDL)).collect()
    assert Counter(map(tuple, got)) == expected_nodes(rows)


def test_without_conversations_there_is_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], DDL)).count() == 0
