"""Find stretches of a text that repeat the same words over and over.

A *run* is a stretch of words with a smallest period, as long as it can be.  The
search works on a suffix array with its inverse (ISA) and common-prefix lengths
(LCP), all as numpy arrays; no suffix tree is built:

1. Where two groups of neighbouring suffixes with ``depth`` words in common meet,
   the suffixes ``i`` of the smaller group are tested: if ``i + depth`` or
   ``i - depth`` lies in the other group, the same ``depth`` words stand twice in a
   row there and differ after that.  Every run ends with such a square.
2. The squares before it are its rotations: the run goes back for as long as each
   word equals the one a period later.
3. Squares that lead to the same stretch are one run with the smallest period.

The ranks from sorting suffixes by 1, 2, 4, ... words are kept: they compare any
two stretches of words at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tokenlake.llm.textbytes import find_words, mixed, shingles, slices, text_bytes

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def texts_with_repeats(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, window: int) -> np.ndarray:
    """The texts in which some ``window`` consecutive words stand twice; only they can have runs."""
    text = np.repeat(np.arange(len(first)), np.maximum(0, last - first - window + 1))
    place = np.arange(len(text)) - np.searchsorted(text, text) + first[text]
    seen = mixed(shingles(hashes, window)[place] + text.astype(np.uint64))
    order = np.argsort(seen)
    return np.unique(text[order[1:][seen[order[1:]] == seen[order[:-1]]]])


def ranks_by_length(symbols: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their text and first 1, 2, 4, ... words, until no two are equal."""
    n = len(symbols)
    ends = np.searchsorted(text, text, side="right")
    rank = np.unique(symbols, return_inverse=True)[1]
    rank = np.unique(text * (n + 1) + rank, return_inverse=True)[1]
    ranks, width = [rank], 1
    while rank.max(initial=-1) < n - 1:
        place = np.arange(n) + width
        # What lies behind the end of a text sorts first.
        following = np.where(place < ends, rank[np.minimum(place, n - 1)] + 1, 0)
        rank = np.unique(rank * (n + 1) + following, return_inverse=True)[1]
        ranks.append(rank)
        width *= 2
    return ranks


def common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes ``a`` and ``b`` of the same text have in common."""
    n, shared = len(ranks[0]), np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = np.maximum(x, y) < n
        same = inside & (ranks[level][np.minimum(x, n - 1)] == ranks[level][np.minimum(y, n - 1)])
        shared += same.astype(np.int64) << level
    return shared


def groups_beside(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbours in the suffix array, the range of suffixes that meet there.

    ``lcp[t]`` belongs to the border before suffix ``t``.  The range reaches back to
    the last border with at most as many words in common and on to the next one
    with fewer.
    """
    left, right, open_borders = [0] * len(lcp), [len(lcp)] * len(lcp), []
    for t, depth in enumerate(lcp.tolist()):
        while open_borders and open_borders[-1][1] > depth:
            right[open_borders.pop()[0]] = t
        left[t] = open_borders[-1][0] if open_borders else 0
        open_borders.append((t, depth))
    return np.array(left), np.array(right)


def branching_squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of all squares whose second half goes on differently from the first."""
    isa = ranks[-1]
    suffixes = np.argsort(isa)
    lcp = np.concatenate([[0], common_prefixes(ranks, suffixes[:-1], suffixes[1:])])
    left, right = groups_beside(lcp)
    border = np.flatnonzero(lcp)
    left, right, depth = left[border], right[border], lcp[border]
    smaller_left = border - left <= right - border
    low, high = np.where(smaller_left, left, border), np.where(smaller_left, border, right)
    other_low, other_high = np.where(smaller_left, border, left), np.where(smaller_left, right, border)
    sizes = high - low
    which = np.repeat(np.arange(len(border)), sizes)
    i = suffixes[np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which]]
    starts, periods = [], []
    for way in (1, -1):
        j = i + way * depth[which]
        place = isa[np.clip(j, 0, len(isa) - 1)]
        square = (j >= 0) & (j < len(isa)) & (place >= other_low[which]) & (place < other_high[which])
        starts.append(np.minimum(i, j)[square])
        periods.append(depth[which][square])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(symbols: np.ndarray, text: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """``start, length, period`` of all runs; ``text`` (ascending) says which text each word belongs to."""
    if not len(symbols):
        return np.zeros((0, 3), np.int64)
    ranks = ranks_by_length(symbols, text)
    start, period = branching_squares(ranks)
    end, begin = start + 2 * period, np.searchsorted(text, text[start])
    # Long enough: the words before the last period equal those a period later.
    size = np.maximum(least_words, least_periods * period) - period
    level = np.frexp(size.astype(np.float64))[1] - 1
    able = (end - period - size >= begin) & (level < len(ranks))
    start, period, end, begin, size, level = (x[able] for x in (start, period, end, begin, size, level))
    table = np.stack(ranks)
    equal = lambda at: table[level, at] == table[level, at + period]
    long = equal(end - period - size) & equal(end - period - (1 << level))
    start, period, end, begin = (x[long] for x in (start, period, end, begin))
    for step in range(len(ranks) - 1, -1, -1):
        back = start - (1 << step)
        same = (back >= begin) & (ranks[step][np.maximum(back, 0)] == ranks[step][np.maximum(back, 0) + period])
        start = np.where(same, back, start)
    order = np.lexsort((period, end, start))
    runs = np.stack([start, end - start, period], axis=1)[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def collapse(batches):
    """Runs and shortened text of every document."""
    for part in slices(batches, "text"):
        texts = text_bytes(part.column("text"))
        words = find_words(texts)
        window = min(LEAST_WORDS - p if LEAST_PERIODS * p < LEAST_WORDS else (LEAST_PERIODS - 1) * p for p in range(1, LEAST_WORDS + 1))
        some = texts_with_repeats(words.hashes, words.first, words.last, window)
        sizes = (words.last - words.first)[some]
        text = np.repeat(np.arange(len(some)), sizes)
        begins = np.cumsum(sizes) - sizes
        place = np.arange(len(text)) - begins[text] + words.first[some][text]
        runs = find_runs(words.hashes[place], text)
        edges = np.searchsorted(runs[:, 0], [*begins, len(text)])
        data = texts.data.tobytes()
        kept = [b" ".join(data[a:b].split()) for a, b in zip(texts.starts, texts.ends)]
        found = [[] for _ in kept]
        for k, doc in enumerate(some.tolist()):
            own = runs[edges[k] : edges[k + 1]] - [begins[k], 0, 0]
            if len(own):
                stays = np.zeros(sizes[k] + 1, np.int64)
                np.add.at(stays, own[:, 0] + own[:, 2], 1)
                np.add.at(stays, own[:, 0] + own[:, 1], -1)
                listed = kept[doc].split(b" ")
                kept[doc] = b" ".join([listed[i] for i in np.flatnonzero(np.cumsum(stays[:-1]) == 0)])
                found[doc] = [dict(zip(("start", "length", "period"), r)) for r in own.tolist()]
        columns = [part.column("doc_id"), pa.array(found, RUNS), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``documents``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of each
    stretch with at least 24 words and three periods, by start and period.
    ``collapsed`` is the text with only the first period of each run, its words joined
    by single spaces.  NULL, empty and blank texts have no runs and collapse to an
    empty text; repeated rows give repeated results.  Other columns are ignored.
    """
    ddl = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(collapse, ddl)
