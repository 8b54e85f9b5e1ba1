"""Quality classifier: learned subword embeddings, averaged per document, with a softmax on top.

Every word and every run of three and four bytes is hashed to a row of an
embedding table; a word that repeats one of the three before it also counts as
a row of its own, shared by all such words.  A document is the mean of its rows; two output weights turn
it into the probabilities of low and high quality.  Table and weights are
trained together by stochastic gradient descent in numpy, on a bounded sample
of labelled documents.  Scoring reads whole texts: since both the mean and the
output are linear, each row is first reduced to one number, and a document's
score is the sigmoid of the mean of those numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm.textbytes import Texts, find_words, segment_sums, slices, text_bytes
from tokenlake.sources.paths import stored

BITS = 17
GRAMS = (3, 4)
#: How far back a word is compared with those before it.
LAGS = (1, 2, 3)


def features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Table rows of a batch: for words and each gram size, the rows and each text's range in them."""
    words = find_words(texts)
    out = [((words.hashes >> np.uint64(64 - BITS)).astype(np.int32), words.first, words.last)]
    again = np.zeros(len(words.hashes), bool)
    for lag in LAGS:
        again[lag:] |= words.hashes[lag:] == words.hashes[:-lag]
    out.append((again.astype(np.int32), words.first, words.last))
    data = np.concatenate([texts.data, np.zeros(4, np.uint8)]).astype(np.uint32)
    n = len(texts.data)
    for size in GRAMS:
        code = np.full(n, size, np.uint32)
        for k in range(size):
            code = code * np.uint32(0x01000193) ^ data[k : k + n]
        rows = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int32)
        out.append((rows, texts.starts, np.maximum(texts.starts, texts.ends - size + 1)))
    return out


@dataclass
class Model:
    """One number per table row and a bias: all that scoring needs."""

    values: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of high quality; an empty text has the prior's."""
        texts = text_bytes(column)
        total, count = np.zeros(len(column)), np.zeros(len(column))
        for rows, first, last in features(texts):
            total += segment_sums(self.values[rows], first, last)
            count += np.maximum(0, last - first)
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def feature_counts(batches):
    """Each labelled document as its distinct table rows and their shares of the document."""
    for part in slices(batches, "text"):
        found = features(text_bytes(part.column("text")))
        rows, shares = [], []
        for i in range(len(part)):
            own, n = np.unique(np.concatenate([r[a[i] : b[i]] for r, a, b in found]), return_counts=True)
            rows.append(own)
            shares.append(n.astype(np.float32) / max(1, n.sum()))
        yield pa.RecordBatch.from_arrays(
            [part.column("place"), part.column("quality"), pa.array(rows, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            names=["place", "quality", "rows", "shares"],
        )


def descend(
    rows: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, width: int, epochs: int, rate: float, seed: int
) -> Model:
    """Train the embedding table and the softmax by mini-batch gradient descent."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / width, 1 / width, (1 << BITS, width))
    output, bias = rng.normal(0, 0.1, (width, 2)), np.zeros(2)
    # Both classes weigh the same in total, whatever their numbers.
    weight = len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2)))[labels]
    steps, step = max(1, epochs * len(labels) // 32), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 32):
            some = order[at : at + 32]
            sizes = np.array([len(rows[i]) for i in some])
            index, share = np.concatenate([rows[i] for i in some]), np.concatenate([shares[i] for i in some])
            first = np.cumsum(sizes) - sizes
            mean = np.stack([segment_sums(table[index, k] * share, first, first + sizes) for k in range(width)], axis=1)
            logits = mean @ output + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(some)), labels[some]] -= 1
            error *= weight[some, None] / len(some)
            pace = rate * (1 - step / steps)
            back = error @ output.T
            output -= pace * (mean.T @ error)
            bias -= pace * error.sum(axis=0)
            touched = np.repeat(np.arange(len(some)), sizes)
            for k in range(width):
                table[:, k] -= pace * len(some) * np.bincount(index, back[touched, k] * share, 1 << BITS)
            step += 1
    return Model(table @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def train(
    documents: DataFrame, labels: DataFrame, sample: int = 4000, width: int = 4, epochs: int = 8, rate: float = 2.0, seed: int = 7
) -> Model:
    """Fit a model to ``documents`` (``doc_id, text``) with ``labels`` (``doc_id, quality``: 0 or 1).

    At most ``sample`` labels are used, half of each quality, chosen by a hash
    of their ids, so a rerun trains on the same ones.  They are chosen before any
    text is read; the ids, ``sample`` at most, go to where the texts are.  Whole
    texts count; what reaches the driver is a sparse vector of at most ``2**17``
    entries for each.  NULL labels are ignored, and without labels the model
    scores everything one half.
    """
    known = labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    half = lambda label: (
        known.filter(F.col("quality") == label)
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample // 2)
    )
    chosen = stored(half(0).unionByName(half(1)), "labelled-sample")
    ddl = "place long, quality int, rows array<int>, shares array<float>"
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = texts.select(F.xxhash64("doc_id").alias("place"), "quality", "text").mapInArrow(feature_counts, ddl).toArrow()
    # In a fixed order, so that a rerun takes the same steps.
    table = table.sort_by([("place", "ascending"), ("quality", "ascending")])
    labels = table["quality"].to_numpy().astype(np.int64)
    if len(set(labels)) < 2:
        return Model(np.zeros(1 << BITS), 0.0)
    unpacked = [[np.asarray(x.values) for x in table[c]] for c in ("rows", "shares")]
    return descend(*unpacked, labels, width, epochs, rate, seed)


def scorer(spark: SparkSession, model: Model) -> Callable[[str], Column]:
    """A column function from text to score; the model, half a megabyte, is sent to the workers once."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        column = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
        parts = [shared.value.score(p.column("text")) for p in slices([column], "text")]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every row; NULL and empty texts get the score of no evidence."""
    return documents.select("doc_id", scorer(documents.sparkSession, model)("text").alias("score"))


def keep_good(documents: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with their columns unchanged."""
    return documents.filter(scorer(documents.sparkSession, model)("text") >= least)
