"""Find license notices in documents by MinHash over overlapping windows.

Notices and documents are reduced to lower-cased letters and digits, so that
punctuation and comment marks do not matter, and cut into five-word shingles.
Each document is covered by overlapping windows, in a few sizes that double, so
that every notice lies whole in some window at most three times its size.  A
window is compared with the notices of its size through MinHash bands of one
value each; with the default number of bands a notice that is 80 % present
meets its window with a probability above 99.9 %.  Every pair that meets is
then checked exactly: the share of the notice's shingles found in the window,
and whether the license's name and version stand where the notice has them.

Notices of fewer than five words have no shingles.  SPDX tags, and lines that
hold nothing but a license's title, are therefore searched for as they are.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tokenlake.llm.textbytes import SPACE, Texts, Words, find_words, shingles, slices, text_bytes

SHINGLE = 5


def granted(*names: str) -> list[str]:
    """The usual one-line notices under each name."""
    return [f"{how} under {name}" for name in names for how in ("Licensed", "Released", "Distributed", "Available", "Published")]


def gnu(name: str, short: str, version: str) -> list[str]:
    """Notices of one version of a GNU license."""
    return [
        f"This work is licensed under the [GNU {name}], version {version}.",
        f"the GNU {name}, version {version}",
        f"the GNU {name} v{version}",
        f"the terms of version {version} of the GNU {name}",
        *granted(f"the {short} version {version}", f"the {short} v{version}", f"the {short}v{version} license", f"{short} version {version}"),
        *[
            f"This {kind} is free software: you can redistribute it and/or modify it under the terms of the [GNU {name}] as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version."
            for kind in ("program", "library")
        ],
    ]


def creative_commons(code: str, names: list[str], version: str) -> list[str]:
    """Notices of one version of a Creative Commons license."""
    titles = [t for name in names for t in (f"{name} {version}", f"{name} License {version}")]
    return granted(f"CC {code} {version}", f"the CC {code} {version}") + [
        f"{article} Creative Commons {title}" for title in titles for article in ("a", "the", "under")
    ]


#: Names of the Creative Commons licenses by their codes.
COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}

#: License names and the notices that grant or name them.  Words in square
#: brackets and version numbers must be found exactly, whatever else differs.
NOTICES = {
    "MIT": [
        *granted("the MIT License", "an MIT License", "the terms of the MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "under the Apache License, Version 2.0",
        *granted("the Apache License 2.0", "the Apache 2.0 License", "Apache License 2.0"),
        "Licensed under the [Apache License], Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "GPL-2.0": gnu("General Public License", "GPL", "2"),
    "GPL-3.0": gnu("General Public License", "GPL", "3"),
    "LGPL-2.0": gnu("Library General Public License", "LGPL", "2"),
    "LGPL-2.1": gnu("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": gnu("Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": gnu("Affero General Public License", "AGPL", "3"),
    "MPL-1.1": ["the Mozilla Public License, Version 1.1", "the Mozilla Public License 1.1"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. 2.0.",
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
        *granted("the MPL 2.0", "MPL version 2.0"),
    ],
    "EPL-1.0": ["the Eclipse Public License v1.0", "the Eclipse Public License, Version 1.0", "the Eclipse Public License 1.0"],
    "EPL-2.0": ["the Eclipse Public License v2.0", "the Eclipse Public License, Version 2.0", "the Eclipse Public License 2.0"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        *granted("the BSD License", "a BSD-style license", *[f"{a} BSD {n}-Clause License" for a in ("the", "a") for n in (2, 3)]),
        *granted(*[f"the {n}-Clause BSD License" for n in (2, 3)]),
    ],
    "ISC": [
        *granted("the ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        *granted("the Unlicense license"),
    ],
    "CC0-1.0": [*granted("CC0 1.0 Universal", "the CC0 1.0"), "the Creative Commons CC0 1.0", "the Creative Commons Zero 1.0"],
} | {
    f"CC-{code}-{version}": creative_commons(code.replace("-", " "), names, version)
    for code, names in COMMONS.items()
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}

#: Titles that name a license when they have a line to themselves.
TITLES = {
    "MIT License": "MIT",
    "MIT License (MIT)": "MIT",
    "ISC License": "ISC",
    "Unlicense": "Unlicense",
    "BSD License": "BSD",
    **{f"{title} License": "BSD" for n in (2, 3) for title in (f"BSD {n}-Clause", f"{n}-Clause BSD")},
    "Apache License 2.0": "Apache-2.0",
    "Apache License, Version 2.0": "Apache-2.0",
    "Mozilla Public License 2.0": "MPL-2.0",
    "Mozilla Public License Version 2.0": "MPL-2.0",
}
TAG = r"SPDX-License-Identifier:[ \t]*([^\r\n]*)"
TITLE_LINE = r"^[^0-9A-Za-z\n]*(?:the )?(" + "|".join(map(re.escape, TITLES)) + r")[^0-9A-Za-z\n]*$"
SHORT = re.compile(f"(?im){TAG}|{TITLE_LINE}")

#: By byte value: letters in lower case, digits and parts of longer characters; a blank for all else.
PLAIN = np.array([ord(chr(b).lower()) if chr(b).isalnum() and b < 128 else b if b > 127 else 32 for b in range(256)], np.uint8)


def plain_words(texts: Texts) -> Words:
    """Words of letters and digits.  A version number is one word, and ``2.0`` is the same as ``2``."""
    raw, data = texts.data, PLAIN[texts.data]
    # Latin signs, general punctuation, and East Asian punctuation: two bytes, and three twice.
    for lead, second, size in ((0xC2, None, 2), (0xE2, (0x80, 0x81), 3), (0xE3, (0x80,), 3)):
        at = np.flatnonzero(raw == lead)
        at = at if second is None else at[np.isin(raw[at + 1], second)]
        for k in range(size):
            data[at + k] = 32
    dots = np.flatnonzero(raw == ord("."))
    text = np.searchsorted(texts.ends, dots, side="right")
    end = texts.ends[text]

    def digit(at: np.ndarray) -> np.ndarray:
        inside = (at >= texts.starts[text]) & (at < end)
        byte = raw[np.where(inside, at, 0)]
        return inside & (byte >= 48) & (byte <= 57)

    inner = digit(dots - 1) & digit(dots + 1)
    after = np.where(dots + 2 < end, raw[np.minimum(dots + 2, len(raw) - 1)], 32) if len(dots) else dots
    whole = inner & (raw[np.minimum(dots + 1, len(raw) - 1)] == 48) & ~digit(dots + 2) & ~((after == ord(".")) & digit(dots + 3))
    data[dots[inner & ~whole]] = ord(".")
    data[dots[whole] + 1] = 32
    return find_words(texts, data)


class Notices:
    """The notices of each window size: their shingles, fixed phrases and the MinHash value of every band."""

    def __init__(self, notices: dict[str, list[str]], bands: int) -> None:
        self.names = [(name, text) for name, texts in notices.items() for text in texts]
        texts = text_bytes(pa.array([text for _, text in self.names], pa.string()))
        words = plain_words(texts)
        hashes = shingles(words.hashes, SHINGLE)
        self.sizes = (words.last - words.first).tolist()
        self.sets = [np.unique(hashes[a : max(a, b - SHINGLE + 1)]) for a, b in zip(words.first, words.last)]
        self.fixed = [self.fixed_phrases(texts, words, i) for i in range(len(self.names))]
        self.keys = np.random.default_rng(1).integers(1 << 32, size=bands, dtype=np.uint32)
        by_step: dict[int, list[int]] = {}
        for i, own in enumerate(self.sets):
            if len(own):
                by_step.setdefault(1 << max(0, (len(own) - 1).bit_length() - 1), []).append(i)
        self.by_step = {step: (np.array(own), self.least_values(own)) for step, own in by_step.items()}

    @staticmethod
    def fixed_phrases(texts: Texts, words: Words, i: int) -> list[tuple[int, np.ndarray]]:
        """Place and words of each phrase in brackets and of each number with the word before it."""
        first, last, start = int(words.first[i]), int(words.last[i]), int(texts.starts[i])
        marked = re.finditer(rb"\[[^\]]*\]", texts.data[start : texts.ends[i]].tobytes())
        spans = [tuple(np.searchsorted(words.starts, [start + m.start(), start + m.end()]).tolist()) for m in marked]
        numbers = [k for k in range(first, last) if 48 <= texts.data[words.starts[k]] <= 57]
        spans += [(max(first, k - 1), k + 1) for k in numbers]
        return [(a - first, words.hashes[a:b]) for a, b in spans if b > a]

    def least_values(self, own: list[int]) -> np.ndarray:
        """A row per band with the least hash value of each notice."""
        low = [(self.sets[i] >> np.uint64(32)).astype(np.uint32) for i in own]
        return np.array([[one_of_family(values, key).min() for values in low] for key in self.keys], np.uint32)

    def meetings(self, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """Notice, step and window (in steps) of each pair that shares a band."""
        widest = max(self.by_step, default=1)
        padded = np.full(-(-len(hashes) // widest) * widest, 0, np.uint32)
        padded[: len(hashes)] = hashes >> np.uint64(32)
        met: set[tuple[int, int, int]] = set()
        top = np.full(2, np.iinfo(np.uint32).max)
        for band, key in enumerate(self.keys):
            least, step = one_of_family(padded, key), 1
            while step <= widest:
                if step in self.by_step:
                    ahead = np.concatenate([least, top]).astype(np.uint32)
                    window = np.minimum(np.minimum(ahead[:-2], ahead[1:-1]), ahead[2:])
                    own, values = self.by_step[step]
                    # The low bits rule out nearly all windows, however many notices there are.
                    likely = np.zeros(1 << 16, bool)
                    likely[values[band] & np.uint32(0xFFFF)] = True
                    near = np.flatnonzero(likely[window & np.uint32(0xFFFF)])
                    near = near[np.isin(window[near], values[band])]
                    for at in near.tolist():
                        met.update((i, step, at) for i in own[values[band] == window[at]].tolist())
                if step < widest:
                    least = np.minimum(least[::2], least[1::2])
                step *= 2
        return sorted(met)

    def places(self, i: int, words: np.ndarray) -> list[tuple[int, int]]:
        """Ranges of ``words`` that have the notice's fixed phrases about where the notice has them."""
        slack, begins = self.sizes[i] // 5, None
        for at, phrase in self.fixed[i]:
            n = max(0, len(words) - len(phrase) + 1)
            found = np.flatnonzero(np.logical_and.reduce([words[k : k + n] == h for k, h in enumerate(phrase)])) - at
            begins = found if begins is None else begins[(np.abs(begins[:, None] - found) <= slack).any(axis=1)]
        if begins is None:
            return [(0, len(words))]
        return [(max(0, b - slack), b + self.sizes[i] + slack) for b in begins.tolist()]


def one_of_family(hashes: np.ndarray, key: np.uint32) -> np.ndarray:
    """One of a family of 32-bit hash functions, chosen by ``key``."""
    h = (hashes ^ key) * np.uint32(0x9E3779B1)
    return h ^ (h >> np.uint32(15))


def tagged_licenses(expression: str) -> list[str]:
    """Names of the licenses in an SPDX expression such as ``(MIT OR GPL-2.0-or-later WITH exception)``."""
    known = {name.lower(): name for name in NOTICES}
    ids = re.findall(r"[0-9A-Za-z][0-9A-Za-z.+-]*", re.sub(r"(?i)\bwith\s+[0-9A-Za-z.-]+", " ", expression))
    # A tag may be followed by other text; only operators join licenses.
    names: list[str] = []
    for i, name in enumerate(ids[::2]):
        if i and ids[2 * i - 1].upper() not in ("AND", "OR"):
            break
        plain = re.sub(r"(?i)(-only|-or-later|\+)$", "", name).rstrip(".-")
        names.append("BSD" if plain.upper().startswith("BSD-") else known.get(plain.lower(), plain))
    return names


def short_notices(text: str) -> list[tuple[str, int]]:
    """License and place, in words between white space, of every SPDX tag and title line."""
    found = []
    for match in SHORT.finditer(text):
        names = [next(n for t, n in TITLES.items() if t.lower() == match[2].lower())] if match[2] else tagged_licenses(match[1])
        start = match.start(2) if match[2] else match.start()
        # The word that holds the first letter counts as the place.
        place = len(re.findall(r"[^\x20\x09-\x0D]+", text[: start + 1])) - 1
        found += [(name, place) for name in names]
    return found


def find_licenses(
    documents: DataFrame, notices: dict[str, list[str]] | None = None, containment: float = 0.8, bands: int = 28
) -> DataFrame:
    """``doc_id, licenses, containments, words``: the licenses named in each document.

    Per license the largest share of a notice that was found, and the word at
    which it begins; licenses are in alphabetical order.  NULL, empty and very
    short texts name none.  Every row gives one row; other columns are ignored.
    """

    def scan(batches):
        known = Notices(notices or NOTICES, bands)
        for part in slices(batches, "text"):
            texts = text_bytes(part.column("text"))
            words = plain_words(texts)
            hashes = shingles(words.hashes, SHINGLE)
            first, last = words.first, np.maximum(words.first, words.last - SHINGLE + 1)
            found: list[dict[str, tuple[float, int]]] = [{} for _ in range(len(part))]
            for i, step, window in known.meetings(hashes):
                name, own, at = known.names[i][0], known.sets[i], window * step
                # A window may begin in one text and end in the next.
                doc = int(np.searchsorted(last, at, side="right"))
                while doc < len(part) and first[doc] < at + 3 * step:
                    start, end = max(at, first[doc]), min(at + 3 * step, last[doc])
                    for a, b in known.places(i, words.hashes[start : end + SHINGLE - 1]) if start < end else ():
                        inside = np.isin(hashes[start + a : min(end, start + b)], own)
                        share = len(np.unique(hashes[start + a : min(end, start + b)][inside])) / len(own)
                        if share >= containment:
                            # The largest share counts, and the earliest place among equal ones.
                            best = (-share, int(start + a + inside.argmax()))
                            found[doc][name] = min(found[doc].get(name, best), best)
                    doc += 1
            for doc, names in enumerate(found):
                for name, (share, word) in names.items():
                    # Places count words between white space.
                    blank = SPACE[texts.data[texts.starts[doc] : words.starts[word] + 1]]
                    names[name] = (-share, int((~blank[1:] & blank[:-1]).sum() - blank[0]))
            # The tag and all titles have this word.
            short = pc.fill_null(pc.match_substring(part.column("text"), "license", ignore_case=True), False)
            for doc in np.flatnonzero(short.to_numpy(zero_copy_only=False)).tolist():
                for name, place in short_notices(part.column("text")[doc].as_py()):
                    found[doc][name] = min(found[doc].get(name, (1.0, place)), (1.0, place), key=lambda f: (-f[0], f[1]))
            rows = [sorted(f.items()) for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([[name for name, _ in r] for r in rows], pa.list_(pa.string())),
                    pa.array([[share for _, (share, _) in r] for r in rows], pa.list_(pa.float64())),
                    pa.array([[word for _, (_, word) in r] for r in rows], pa.list_(pa.int64())),
                ],
                names=["doc_id", "licenses", "containments", "words"],
            )

    ddl = "doc_id long, licenses array<string>, containments array<double>, words array<long>"
    return documents.select("doc_id", "text").mapInArrow(scan, ddl)
