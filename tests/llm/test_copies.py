"""Near copies and repeated passages against brute force."""

import hashlib
import random
import re
import string

import numpy as np

from tokenlake.llm import jaccard_join, repeated_passages

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_all_pairs(documents, texts):
    sets = [shingle_set(t) for t in texts]
    component = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * (len(sets[a] | sets[b])):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(documents).collect()}
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    kept = jaccard_join.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(component)


def test_documents_from_common_blocks_are_hardly_compared(spark, monkeypatch):
    """Made-up pages of one template: a common head and two of 60 common blocks, mostly no near copies."""
    rng = random.Random(5)
    block = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(40))
    head, blocks = block(), [block() for _ in range(60)]
    compared = []
    plain = jaccard_join.compare
    monkeypatch.setattr(jaccard_join, "compare", lambda pairs, sets: compared.append(pairs.count()) or plain(pairs, sets))
    numbers = []
    for n in (300, 600):
        pages = [" ".join([head, *rng.sample(blocks, 2), block()]) for _ in range(n)]
        pages[7] = pages[3]
        rows = spark.createDataFrame(list(enumerate(pages)), "doc_id bigint, text string")
        compared.clear()
        got = {r.doc_id: r.component_id for r in jaccard_join.link_documents(rows).collect()}
        assert got == {i: 3 if i == 7 else i for i in range(n)}
        numbers.append(sum(compared))
    assert numbers[1] < 3 * max(numbers[0], n), numbers


def test_small_and_large_sets_meet_at_the_boundary():
    boundary = jaccard_join.size_boundary()
    rng = np.random.default_rng(1)
    for n in range(1, 40):
        own = np.sort(rng.integers(1 << 63, size=n).astype(np.uint64))
        for other in {n, jaccard_join.shared_at_least(n)}:
            for common in (own[:0], own[::2], own):
                met = np.intersect1d(jaccard_join.keys(own, boundary, common), jaccard_join.keys(own[n - other :], boundary, common))
                assert len(met), (n, other)


def test_removed_bytes_equal_a_scan_of_all_strings(documents, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(data[at : at + 100])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    rows = repeated_passages.remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected
    assert sum(r.n_removed for r in rows) > 0


def test_loser_tree_merges_runs_of_any_number():
    rng = np.random.default_rng(2)
    for k in range(0, 9):
        runs = []
        for _ in range(k):
            entries = [(bytes(rng.integers(97, 99, rng.integers(0, 9)).tolist()), 0, int(rng.integers(5)), int(i)) for i in range(30)]
            runs.append(sorted(entries, key=lambda e: (e[0], e[1:])))
        merged = list(repeated_passages.merge([repeated_passages.decoded(repeated_passages.front_coded(r)) for r in runs]))
        assert [m[1] for m in merged] == sorted(e[0] for r in runs for e in r)
        for before, entry in zip(merged, merged[1:]):
            assert entry[0] == repeated_passages.shared_length(before[1], entry[1], 0)


def test_empty_tables(no_documents):
    assert jaccard_join.link_documents(no_documents).count() == 0
    assert repeated_passages.remove_repeats(no_documents).count() == 0
