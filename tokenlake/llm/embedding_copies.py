"""Link embeddings whose cosine is at least 0.95, by rotated binary codes with error bounds.

Every vector is scaled to length one and turned by one random rotation.  Its
*code* keeps the signs of the turned coordinates (the binary code) and seven
bits of each magnitude, with two correction factors: how much the signs alone
shorten the vector, and how far the code lies from it.

1. Random directions cut space into cells.  A vector lives in the cell of the
   direction nearest to it and also visits those that are almost as near, so
   vectors that are alike meet in a cell.  Codes travel there, not vectors.
2. Within a cell the signs give an unbiased estimate of each cosine.  Pairs whose
   upper confidence bound stays below the limit are done.
3. For the others the whole code gives an estimate with a strict error bound.  It
   settles all pairs but those right at the limit; only their cosines are
   computed again from the stored vectors, in double precision.

So a reported link is always right; a pair is missed when its two vectors share
no cell, which happens to about one in fifty pairs with a cosine of just 0.95 and
to fewer the more alike they are.  The number of cells grows with the square root
of the rows, which balances finding cells against comparing within them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlake.llm.components import components
from tokenlake.sources.paths import stored

#: A vector visits every cell whose direction is at most this much farther than the nearest.
REACH = 0.9
#: Width of the first confidence bound in standard deviations of the estimate.
DEVIATIONS = 3.5
#: Cells with more rows are compared in parts of about this size, each pair of parts by itself.
PART_ROWS = 65_536
#: Rows from which the sizes of cells are estimated, to cut large ones.
SIZING_ROWS = 50_000
BLOCK = 1024

CODE_DDL = "cell int, low int, high int, part int, own boolean, id long, k1 long, k2 long, n long, length float, short float, off float, code binary"
MET_DDL = "k1 long, k2 long, id long, other long, n long, settled boolean"


def rotation(size: int, seed: int = 1) -> np.ndarray:
    """A random orthogonal matrix for vectors of ``size`` numbers, padded to at least 64."""
    turned = max(64, -(-size // 64) * 64)
    return np.linalg.qr(np.random.default_rng((seed, size)).normal(size=(turned, turned)))[0][:size]


def directions(size: int, cells: int, seed: int = 2) -> np.ndarray:
    return np.random.default_rng((seed, size, cells)).normal(size=(size, cells)).astype(np.float32)


def of_length_one(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision, however large or small their numbers are."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def encode(unit: np.ndarray, turn: np.ndarray) -> dict[str, np.ndarray]:
    """Codes and correction factors of vectors of length one."""
    turned = unit @ turn
    length = np.abs(turned).max(axis=1) / 127
    code = np.where(turned < 0, np.minimum(-1, np.rint(turned / length[:, None])), np.maximum(1, np.rint(turned / length[:, None])))
    off = np.linalg.norm(turned - code * length[:, None], axis=1)
    short = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    return {"length": length.astype(np.float32), "short": short.astype(np.float32), "off": off.astype(np.float32), "code": code.astype(np.int8)}


def coder(cells: int, parts: list[int] | None = None):
    """Tasks' side of the first step: each distinct vector of a batch once per cell it belongs to.

    ``parts`` says into how many parts each cell is cut; a vector is sent to each
    pair of parts that its own is in.  Without it only home cells are told.
    """

    def run(batches):
        known = {}
        for batch in batches:
            batch["size"] = batch["embedding"].map(len)
            for size, some in batch.groupby("size"):
                # Copies within the batch travel as one row.
                some = some.groupby(["k1", "k2"], as_index=False).agg(id=("vec_id", "min"), n=("vec_id", "size"), embedding=("embedding", "first"))
                if size not in known:
                    known[size] = rotation(size), directions(size, cells)
                turn, ways = known[size]
                step = max(16, (1 << 23) // cells)
                for at in range(0, len(some), step):
                    part = some.iloc[at : at + step]
                    unit = of_length_one(np.stack(part["embedding"].to_numpy()).astype(np.float64))
                    near = unit.astype(np.float32) @ ways
                    home = near.argmax(axis=1)
                    if parts is None:
                        yield pd.DataFrame({"cell": home.astype(np.int32), "n": 1})
                        continue
                    # Of two cells the vector in the higher one visits the lower one, so each pair meets once.
                    visits = near >= near[np.arange(len(part)), home][:, None] - REACH
                    row, cell = np.nonzero(visits & (np.arange(cells) <= home[:, None]))
                    # Copies fall into the same part, which meets every other part and itself.
                    cuts = np.array(parts)[cell]
                    own_part = part["k1"].to_numpy()[row] % cuts
                    other = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                    row, cell, own_part = (np.repeat(x, cuts) for x in (row, cell, own_part))
                    codes = encode(unit, turn)
                    raw = np.array([c.tobytes() for c in codes.pop("code")], object)
                    yield pd.DataFrame(
                        {
                            "cell": cell.astype(np.int32),
                            "low": np.minimum(own_part, other).astype(np.int32),
                            "high": np.maximum(own_part, other).astype(np.int32),
                            "part": own_part.astype(np.int32),
                            "own": cell == home[row],
                            **{c: part[c].to_numpy()[row] for c in ("id", "k1", "k2", "n")},
                            **{c: v[row] for c, v in codes.items()},
                            "code": raw[row],
                        }
                    )

    return run


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of rows ``a`` and ``b`` pair by pair; ``root`` names each row's group by its first row."""
    pairs = np.unique(np.stack([root[a], root[b]], axis=1), axis=0)
    for x, y in pairs[pairs[:, 0] != pairs[:, 1]].tolist():
        x, y = root[x], root[y]
        if x != y:
            root[root == max(x, y)] = min(x, y)
    return root


def compare_cell(limit: float):
    """All pairs of a cell, or of two parts of a large one: links counted, doubtful pairs listed."""

    def run(place: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = ["k1", "k2", "part"]
        rows = rows.groupby(keys, as_index=False).agg(
            **{c: (c, "first") for c in ("own", "length", "short", "off", "code")}, id=("id", "min"), n=("n", "sum")
        ).sort_values(["part", "id"], ignore_index=True)
        size, own, n, ids = len(rows), rows["own"].to_numpy(), rows["n"].to_numpy(), rows["id"].to_numpy()
        signs = np.frombuffer(b"".join(rows["code"]), np.int8).reshape(size, -1)
        width = signs.shape[1]
        whole = signs * rows["length"].to_numpy()[:, None]
        signs = np.where(signs < 0, np.float32(-1), np.float32(1)) / np.sqrt(np.float32(width))
        short, off = (rows[c].to_numpy() for c in ("short", "off"))
        doubt = DEVIATIONS * np.sqrt(np.maximum(0, 1 - short**2) / (width - 1)) / short
        links, root, open_pairs = np.zeros(size, np.int64), np.arange(size), []
        halves = place[1] != place[2]
        second = int((rows["part"] == place[1]).sum())
        for i in range(0, second if halves else size, BLOCK):
            a = slice(i, min(i + BLOCK, second))
            for j in range(second if halves else i, size, BLOCK):
                b = slice(j, j + BLOCK)
                guess = signs[a] @ whole[b].T / short[a, None]
                possible = (guess >= limit - doubt[a, None]) & (own[a, None] | own[b])
                if i == j:
                    possible &= np.arange(possible.shape[0])[:, None] < np.arange(possible.shape[1])
                if not possible.any():
                    continue
                cosine = whole[a] @ whole[b].T
                error = off[a, None] + (1 + off[a, None]) * off[b] + 1e-5
                sure = possible & (cosine - error >= limit)
                links[a] += sure @ n[b]
                links[b] += n[a] @ sure
                x, y = np.nonzero(sure)
                root = joined(root, x + i, y + j)
                x, y = np.nonzero(possible & ~sure & (cosine + error >= limit))
                open_pairs.append(np.stack([x + i, y + j], axis=1))
        found = np.flatnonzero(links)
        out = [pd.DataFrame({"k1": rows["k1"][found], "k2": rows["k2"][found], "id": ids[found], "other": ids[root[found]], "n": links[found], "settled": True})]
        if open_pairs:
            pairs = np.concatenate(open_pairs)
            for x, y in (pairs.T, pairs.T[::-1]):
                k1, k2 = (rows[c].to_numpy()[x] for c in ("k1", "k2"))
                out.append(pd.DataFrame({"k1": k1, "k2": k2, "id": ids[x], "other": ids[y], "n": n[y], "settled": False}))
        return pd.concat(out, ignore_index=True)

    return run


def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosine in double precision."""
    return pd.Series([float(of_length_one(x[None])[0] @ of_length_one(y[None])[0]) for x, y in zip(a, b)], dtype="float64")


def usable(embedding: Column) -> Column:
    """The vector has numbers, all of them finite and not all zero."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def parts_of_cells(vectors: DataFrame, rows: int, cells: int) -> list[int]:
    """Into how many parts each cell is cut, from the cells of at most ``SIZING_ROWS`` rows or so."""
    one_in = max(1, rows // SIZING_ROWS)
    some = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(one_in)) == 0)
    counts = some.mapInPandas(coder(cells), "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    parts = [1] * cells
    for cell, n in counts.collect():
        parts[cell] += n * one_in // PART_ROWS
    return parts


def link_vectors(embeddings: DataFrame, limit: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id, embedding``).

    ``n_links`` counts the other rows with a cosine of ``limit`` or more,
    ``component_id`` is the smallest ``vec_id`` that links lead to, the row's own
    included, and ``kept`` marks the rows that carry it.  Vectors that are NULL,
    empty, zero or hold NULL or infinite numbers have no links, nor have vectors
    of different lengths with each other.  Rows with equal vectors are linked;
    a row that repeats a ``vec_id`` counts as one more.  Other columns are ignored.
    """
    read = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    keys = {"k1": F.xxhash64("embedding"), "k2": F.xxhash64(F.lit(1), "embedding")}
    vectors = read.filter(usable(F.col("embedding"))).withColumns(keys)
    total = embeddings.count()
    cells = max(8, int(2 * total**0.5))
    coded = vectors.mapInPandas(coder(cells, parts_of_cells(vectors, total, cells)), CODE_DDL)
    met = stored(coded.groupBy("cell", "low", "high").applyInPandas(compare_cell(limit), MET_DDL), "embedding-links")

    vector = lambda id_, name: read.select(F.col("vec_id").alias(id_), F.col("embedding").alias(name)).dropDuplicates([id_])
    doubtful = met.filter("not settled").join(vector("id", "a"), "id").join(vector("other", "b"), "other")
    confirmed = stored(doubtful.filter(F.pandas_udf(cosine, "double")("a", "b") >= limit).select(*met.columns), "embedding-checks")
    links = met.filter("settled").unionByName(confirmed)

    classes = stored(vectors.groupBy("k1", "k2").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "embedding-classes")
    # A cell may know a class by another of its copies; that one is tied to the first.
    ties = links.join(classes, ["k1", "k2"]).filter("id <> first").select("id", "first")
    group = components(links.select(F.col("id").alias("a"), F.col("other").alias("b")).union(ties))
    counts = links.groupBy("k1", "k2").agg(F.sum("n").alias("links"))
    known = classes.join(counts, ["k1", "k2"], "left").join(group, F.col("first") == F.col("node"), "left").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    linked = vectors.select("vec_id", "k1", "k2").join(known, ["k1", "k2"]).select("vec_id", "n_links", "component_id")
    alone = read.filter(~usable(F.col("embedding"))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
