"""Vectorised work on the bytes of an Arrow text column.

The functions treat a whole batch at once: one array of bytes and the places
where each text starts and ends, with no Python object per text or word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multiplier of the rolling word hash, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@dataclass
class Texts:
    """The bytes of a batch of texts; text ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Bytes of a string column without copying its texts; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if data is None or not len(column):
        return Texts(np.zeros(0, np.uint8), *np.zeros((2, len(column)), np.int64))
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return Texts(np.frombuffer(data, np.uint8)[at[0] : at[-1]], at[:-1] - at[0], at[1:] - at[0])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; the longest row so far is kept."""
    if len(_powers.get(base, ())) < n:
        row = np.full(max(n, 1 << 16), base, np.uint64)
        row[0] = 1
        _powers[base] = np.multiply.accumulate(row)
    return _powers[base][:n]


def ascii_lowered(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased, other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


#: A fixed random 64-bit code for each byte value.
CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

#: By byte value: the ASCII white space that separates words.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Words:
    """Words of a batch in order: their hashes, byte ranges and, per text, first and end index."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_words(texts: Texts, data: np.ndarray | None = None) -> Words:
    """Split at white space; ``data`` may hold other bytes to hash (lower-cased, say)."""
    data = texts.data if data is None else data
    n = len(data)
    # One place more on each side, so that the first and last byte have neighbours.
    inside = np.zeros(n + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # Where one text ends and the next begins without white space, a word ends and another begins.
    edges = np.concatenate([texts.starts, texts.ends])
    opens[edges], closes[edges] = inside[1:][edges], inside[:-1][edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(CODES[data] * powers(BASE, n), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.starts), np.searchsorted(starts, texts.ends))


def segment_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:end]`` for each pair; 0 where the range is empty."""
    if not len(starts):
        return np.zeros(0, values.dtype)
    ends = np.maximum(ends, starts)
    edges = np.stack([starts, ends], axis=1).ravel()
    sums = np.add.reduceat(np.append(values, values.dtype.type(0)), edges)[::2]
    sums[ends == starts] = 0
    return sums


def slices(batches, column: str, limit: int = 1 << 20):
    """Cut record batches so that each part holds about ``limit`` bytes of text.

    A longer text stands alone, so memory follows the longest text rather than
    the number of rows that Arrow puts in a batch.
    """
    for batch in batches:
        sizes = text_bytes(batch.column(batch.schema.get_field_index(column)))
        part = sizes.ends // limit
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (the last ``size - 1`` places are left out)."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + hashes[k : k + n]
    return mixed(out)
