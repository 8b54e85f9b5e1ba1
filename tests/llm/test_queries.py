"""Every query as a user runs it over a data folder, and the whole pipeline, against plain Python.

The folder holds NULLs, empty texts, ties and repeated rows; a second one holds
empty tables.  Texts, credentials and labels are made up for the test.
"""

import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tokenlake.llm import queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(11)
    return [(i, " ".join("".join(rng.choices("mnopqr", k=5)) for _ in range(n))) for i, n in enumerate([30, 13, 4, 0, 20])] + [(9, None)]


@pytest.fixture(scope="module")
def rows(items):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n)).capitalize() + "."
    junk = lambda n: " ".join(w.upper() + "!!" for w in rng.choices(vocabulary[:9], k=n))
    shared = prose(40)
    texts = [None, "", " \n\t", "one", prose(150)]
    texts += [texts[4], texts[4] + " more", "Ünï " + shared + "\n" + prose(60), prose(60) + "\n" + shared + "\n" + shared]
    texts += [prose(90) + " " + items[i][1].upper() + " " + prose(20) for i in (0, 1, 2, 4)] + [prose(400) + " " + items[1][1]]
    texts += [
        prose(50) + ' É Password = "hunter2-long" token:abc api_KEY: \'a.b/c=d\' ' + "AKIA" + "Z9" * 9 + " " + "0af" * 9 + "\n" + prose(9),
        "secret=" + "ab12" * 8 + " AKIASHORT deadbeef",
    ]
    texts += [prose(rng.randint(60, 120)) for _ in range(30)] + [junk(rng.randint(60, 120)) for _ in range(30)]
    good = lambda text: int(bool(text) and "!!" not in text)
    return [(3 * i + 1, t, "en" if i % 4 else None, (None, "a", "b", "é", "z")[i % 5], len(t or ""), good(t)) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rows, items):
    path = str(tmp_path_factory.mktemp("tables"))
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 8))
    vectors = np.concatenate([base, base[:9] + 0.02 * rng.normal(size=(9, 8)), base[:2]]).tolist() + [None, [0.0] * 8, [float("nan")] * 8]
    urls = ["http://A.Example.com/en/1?q", "x://www.example.com/en/2", "https://b.net/es/", "https://b.net/es", "https://b.net/de/x#f", "no scheme", None, "://"]
    tables = {
        "documents": ([r[:5] for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": ([(r[0], r[5], 0) for r in rows], "doc_id bigint, quality int, toxic int"),
        "benchmark": (items, "item_id bigint, text string"),
        "pages": (list(enumerate(urls)), "page_id bigint, url string"),
        "embeddings": (list(enumerate(vectors)), "vec_id bigint, embedding array<float>"),
    }
    for name, (data, ddl) in tables.items():
        spark.createDataFrame(data, ddl).write.parquet(f"{path}/full/{name}.parquet")
        spark.createDataFrame(data + data[5:], ddl).write.parquet(f"{path}/repeated/{name}.parquet")
        spark.createDataFrame([], ddl).write.parquet(f"{path}/empty/{name}.parquet")
    return path


def without_repeats(rows):
    """Per document: bytes, removed bytes, removed runs and hash of what remains."""
    seen, out = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), sha(kept)
    return out


def benchmark_hits(rows, items):
    windows = {}
    for item, text in items:
        found = terms(text)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[i : i + 13]), set()).add(str(item))
    out = {}
    for doc_id, text, *_ in rows:
        own, hit, named = terms(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if found := windows.get(tuple(own[i : i + n])):
                    hit.update(range(i, i + n))
                    named |= found
        out[doc_id] = len(own), len(hit), len(named), sha(",".join(sorted(named))), bool(hit) and 20 * len(hit) >= len(own)
    return out


def secret_places(rows):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    out = {}
    for doc_id, text, *_ in rows:
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        kinds = Counter(f[2] for f in found)
        out[doc_id] = kinds["assign"], kinds["access"], kinds["hex"], sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found)))
    return out


def text_counts(rows):
    out = {}
    for doc_id, text, *_ in rows:
        own, lines = words(text), [line for line in (text or "").split("\n") if words(line)]
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        out[doc_id] = len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated), failed
    return out


def targets(rows):
    """Words and target of every source: shares by weight, at most three times the source."""
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(words(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(sizes)))
    left, fixed = float(sum(sizes.values())), {}
    while True:
        share = left / sum(w for s, w in weights.items() if s not in fixed)
        full = {s: 3.0 * sizes[s] for s, w in weights.items() if s not in fixed and share * w > 3 * sizes[s]}
        if not full:
            return {s: (sizes[s], fixed.get(s, share * w)) for s, w in weights.items()}
        fixed |= full
        left -= sum(full.values())


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_row_by_row_queries(spark, folder, rows, items):
    expected = {
        queries.find_benchmark_passages: (benchmark_hits(rows, items), "n_words n_hit n_items items_sha256 contaminated"),
        queries.scan_secrets: (secret_places(rows), "n_assign n_access n_hex base_sha256"),
        queries.apply_quality_rules: (text_counts(rows), "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"),
    }
    for query, (values, columns) in expected.items():
        for size in ("full", "repeated"):
            got = query(spark, f"{folder}/{size}")
            assert by_id(got, "doc_id", *columns.split()) == values, query.__name__
            assert got.count() == len(rows) * (1 + (size == "repeated")) - 5 * (size == "repeated")
    assert not by_id(queries.apply_quality_rules(spark, f"{folder}/full").where("base_failed and kept"), "doc_id")


def test_repeated_passages(spark, folder, rows):
    got = by_id(queries.remove_repeated_passages(spark, f"{folder}/full"), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == without_repeats(rows)


def test_urls(spark, folder):
    got = by_id(queries.filter_urls(spark, f"{folder}/full"), "page_id", "host", "path", "rule", "verdict")
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/2", "www.example.com/en/", "allow")
    assert got[2] == ("b.net", "/es/", "net/es/", "block")
    assert [got[i][:3] for i in range(3, 8)] == [("b.net", "/es", None), ("b.net", "/de/x", None), *[("", "", None)] * 3]
    assert {v[3] for v in got.values()} == {"allow", "block"} and all(v[3] == RULES[v[2]] for v in got.values() if v[2])


def check_token_rows(got, texts):
    """Rows in order of id follow one another, and their ids are those of the tokenizer."""
    encoder, place = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0
    for r in sorted(got, key=lambda r: r.start):
        ids = np.array([*encoder.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (place, len(ids), zlib.crc32(ids.tobytes()))
        place += len(ids)


def test_token_files(spark, folder, rows):
    got = queries.write_token_ids(spark, f"{folder}/full").collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows] == [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    check_token_rows(got, {r[0]: r[1] for r in rows})


def test_quality_scores(spark, folder, rows):
    got = by_id(queries.score_quality(spark, f"{folder}/full"), "doc_id", "held_out", "score", "predicted")
    assert {i: v[0] for i, v in got.items()} == {r[0]: zlib.crc32(str(r[0]).encode()) % 3 == 1 for r in rows}
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in got.values())
    long = [r for r in rows if len(words(r[1])) > 50 and got[r[0]][0]]
    assert np.mean([got[r[0]][2] == r[5] for r in long]) > 0.9


def test_source_mix(spark, folder, rows):
    expected = targets(rows)
    got = by_id(queries.mix_sources(spark, f"{folder}/full"), "doc_id", "size", "source_size", "target", "taken")
    for doc_id, text, _, source, *_ in rows:
        size, source_size, target, taken = got[doc_id]
        assert (size, source_size) == (len(words(text)), expected[source][0]) and target == pytest.approx(expected[source][1])
        assert taken in (0, size, 2 * size, 3 * size)


def test_near_vectors(spark, folder):
    vectors = [r.embedding for r in spark.read.parquet(f"{folder}/full/embeddings.parquet").orderBy("vec_id").collect()]
    known = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors) if v and np.isfinite(v).all() and any(v)}
    links = {i: {j for j in known if i in known and i != j and known[i] @ known[j] >= 0.95} for i in range(len(vectors))}
    component = {i: min({i} | links[i]) for i in links}
    for _ in links:
        component = {i: min([component[i], *[component[j] for j in links[i]]]) for i in links}
    got = by_id(queries.link_near_vectors(spark, f"{folder}/full"), "vec_id", "n_links", "component_id", "kept")
    assert got == {i: (len(links[i]), component[i], component[i] == i) for i in links}


def test_pipeline(spark, folder, rows, items):
    got = corpus_pipeline.run(spark, f"{folder}/full").collect()
    check_token_rows(got, {r[0]: r[1] for r in rows})
    taken = {r.doc_id for r in got}
    dirty = {i for i, hits in benchmark_hits(rows, items).items() if hits[-1]}
    assert taken and not taken & dirty and len(taken & {rows[4][0], rows[5][0], rows[6][0]}) <= 1
    assert len(got) <= 3 * len(taken)


def test_stages_keep_the_columns_of_documents(spark, folder):
    docs = queries.table(spark, f"{folder}/repeated", "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{folder}/repeated")
        assert kept.columns == docs.columns and kept.count() > 0, name


@pytest.mark.parametrize("query", [
    queries.remove_repeated_passages, queries.filter_urls, queries.find_benchmark_passages, queries.write_token_ids, queries.score_quality,
    queries.link_near_copies, queries.scan_secrets, queries.scan_licenses, queries.mix_sources, queries.apply_quality_rules,
    queries.link_near_vectors, corpus_pipeline.run,
])
def test_empty_tables(spark, folder, query):
    assert query(spark, f"{folder}/empty").collect() == []
