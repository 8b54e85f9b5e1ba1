"""Periodic runs against a search of every period."""

import random

import numpy as np

from tokenlake.llm import periodic_runs

BLANKS = " \t\n\x0b\x0c\r"


def runs_by_period(words):
    """All runs, found by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_words(rng, size):
    words = []
    while len(words) < size:
        words += [str(rng.randint(0, 2)) for _ in range(rng.randint(1, 12))] * rng.randint(1, 9)
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(8)
    for _ in range(300):
        texts = [periodic_words(rng, rng.randint(0, 150)) for _ in range(rng.randint(1, 4))]
        symbols = np.array([int(w) for words in texts for w in words], np.int64)
        text = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        begins = np.cumsum([0, *map(len, texts)])
        expected = [(start + b, *rest) for words, b in zip(texts, begins) for start, *rest in runs_by_period(words)]
        assert sorted(map(tuple, periodic_runs.find_runs(symbols, text).tolist())) == sorted(expected)


def test_collapsed_texts(spark, documents, texts, no_documents):
    rng = random.Random(9)
    more = [rng.choice(BLANKS).join(periodic_words(rng, n)) for n in (30, 100, 400, 3000)] + ["a " * 24, "a " * 23, "É b " * 30, "a b " * 20000]
    rows = [(1000 + i, t, None, None, 0, 0, 0, "x") for i, t in enumerate(more)]
    given = documents.union(spark.createDataFrame(rows + rows[:1], documents.schema))
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(given).collect()}
    for doc_id, text in [*enumerate(texts), *((r[0], r[1]) for r in rows)]:
        words = (text or "").encode().split()
        if len(words) > 5000:
            expected = [] if len(set(words)) > 2 else [(0, len(words), 2)]
        else:
            expected = runs_by_period(words)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert got[doc_id] == (expected, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()), doc_id
    assert periodic_runs.collapse_runs(given).count() == len(texts) + len(rows) + 1
    assert periodic_runs.collapse_runs(no_documents).count() == 0
