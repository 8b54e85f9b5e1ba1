"""Find credentials with regular expressions, behind an inverted index of trigrams.

Every rule's expression is turned into a Boolean query: alternatives of
trigrams that each match must contain.  Within each part of the data an index
maps the trigrams that the rules ask for to the documents that hold them; a
rule's postings are intersected, and only documents that remain are searched
with the expression itself.  A rule without mandatory trigrams (a run of
hexadecimal digits, say) searches every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tokenlake.llm.textbytes import Texts, ascii_lowered, slices, text_bytes

#: At most so many alternatives are told apart before a part of a rule counts as unknown.
MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose group ``measured`` is shorter than ``shortest`` are dropped."""

    kind: str
    pattern: str
    shortest: int = 1
    measured: int = 0


#: The three base kinds come first and in this order.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)

#: Credentials with a published, recognisable form.
KNOWN_FORMS = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"[a-z]{2,12}://[^/\s:@]+:[^/\s:@]+@"),
)


def literal_forms(parsed) -> list[str]:
    """What a parsed expression can match, lower-cased, with ``\\0`` for anything unknown."""
    forms = [""]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            part = [chr(value).lower()]
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value) and len(value) <= 4:
            part = [chr(v).lower() for _, v in value]
        elif name == "SUBPATTERN":
            part = literal_forms(value[3])
        elif name == "BRANCH":
            part = [form for branch in value[1] for form in literal_forms(branch)]
        elif name == "MAX_REPEAT":
            least, most, inner = value
            once = literal_forms(inner)
            part = ["", *once] if (least, most) == (0, 1) else ["\0"] if not least else [f + "\0" * (most > 1) for f in once]
        else:
            part = ["\0"]
        if len(forms) * len(part) > MAX_ALTERNATIVES:
            part = ["\0"]
        forms = [a + b for a, b in product(forms, part)]
    return forms


def trigram_query(pattern: str) -> list[frozenset[bytes]]:
    """Alternatives of trigrams, one of which every match holds in full; empty when there are none.

    Both the query and the index are lower-cased (A-Z), which can only add
    candidates.
    """
    alternatives = []
    for form in literal_forms(re._parser.parse(pattern, re.ASCII)):
        runs = [run.encode() for run in form.split("\0")]
        alternatives.append(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    return alternatives if all(alternatives) else []


class TrigramIndex:
    """Which documents of a batch hold each of the wanted trigrams."""

    def __init__(self, wanted: list[bytes]) -> None:
        self.wanted = {t: i for i, t in enumerate(wanted)}
        self.places = np.full(1 << 24, -1, np.int16)
        for trigram, i in self.wanted.items():
            self.places[int.from_bytes(trigram, "little")] = i

    def postings(self, texts: Texts) -> np.ndarray:
        """A table of trigrams by documents, true where the document holds the trigram."""
        held = np.zeros((len(self.wanted), len(texts.starts)), bool)
        data = ascii_lowered(texts.data).astype(np.uint32)
        if len(data) > 2:
            found = self.places[data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)]
            at = np.flatnonzero(found >= 0)
            document = np.searchsorted(texts.ends, at, side="right")
            inside = at + 3 <= texts.ends[document]
            held[found[at[inside]], document[inside]] = True
        return held

    def candidates(self, query: list[frozenset[bytes]], held: np.ndarray) -> np.ndarray:
        """Documents that one alternative's postings have in common; all of them without a query."""
        if not query:
            return np.arange(held.shape[1])
        each = [np.logical_and.reduce([held[self.wanted[t]] for t in alternative]) for alternative in query]
        return np.flatnonzero(np.logical_or.reduce(each))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + KNOWN_FORMS) -> DataFrame:
    """``doc_id, kinds, starts, ends``: every match in each document, ordered by start, then by rule.

    Matches of one rule are leftmost and do not overlap.  Places count code
    points and ends are exclusive.  NULL and empty texts have no matches, every
    row gives one row, and other columns are ignored.
    """

    def search(batches):
        queries = [trigram_query(r.pattern) for r in rules]
        index = TrigramIndex(sorted({t for q in queries for a in q for t in a}))
        compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
        for part in slices(batches, "text"):
            held = index.postings(text_bytes(part.column("text")))
            texts = part.column("text").to_pylist()
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for k, (rule, query, expression) in enumerate(zip(rules, queries, compiled)):
                for i in index.candidates(query, held).tolist():
                    for m in expression.finditer(texts[i] or ""):
                        if m.end(rule.measured) - m.start(rule.measured) >= rule.shortest:
                            found[i].append((m.start(), k, m.end()))
            for spans in found:
                spans.sort()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([[rules[k].kind for _, k, _ in s] for s in found], pa.list_(pa.string())),
                    pa.array([[a for a, _, _ in s] for s in found], pa.list_(pa.int64())),
                    pa.array([[b for _, _, b in s] for s in found], pa.list_(pa.int64())),
                ],
                names=["doc_id", "kinds", "starts", "ends"],
            )

    ddl = "doc_id long, kinds array<string>, starts array<long>, ends array<long>"
    return documents.select("doc_id", "text").mapInArrow(search, ddl)
