"""URL templates, decontamination, quality rules and classifier, secrets and licenses."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokenlake.llm import decontamination, licenses, quality_classifier, quality_rules, secrets, url_templates


def test_stated_rules_and_learned_templates(spark):
    urls = ["HTTP://A.Shop.com/x/1?q", "http://ashop.com/x/1", "http://shop.com", None, "no scheme/x", "http://b.org/ads/1#x"]
    urls += [f"http://b.org/{kind}/{i}" for i in range(30) for kind in ("ads", "news")]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, verdict string")
    rules = [("allow", "shop.com/"), ("block", "shop.com/x/"), ("block", "b.org/ads/1")]
    got = {r.page_id: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("A.Shop.com".lower(), "/x/1", "shop.com/x/", "block")
    assert got[1].rule is None and got[1].verdict == "allow"
    assert (got[2].path, got[2].rule) == ("", None)
    assert (got[3].host, got[3].path, got[4].host, got[4].path) == ("", "", "", "")
    unseen = {r.verdict for i, r in got.items() if i > 5 and r.rule is None and "/ads/" in urls[i]}
    assert unseen == {"block"}, "most pages below /ads/ that a rule judges are blocked"
    assert {r.verdict for i, r in got.items() if i > 5 and "/news/" in urls[i]} == {"allow"}
    assert url_templates.judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("sections", [["about", "shop"], [f"part{chr(97 + i)}" for i in range(12)]])
def test_judged_sections_say_nothing_about_others(spark, sections):
    clean = ["2024/05", "2023/11", *[f"{name}/7" for name in sections]]
    urls = [f"http://site.net/{path}" for path in ["es/17", "fr/18", *clean]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = url_templates.judge_urls(pages, [("block", "net/es/"), ("block", "net/fr/")]).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {0, 1}


def test_sections_that_differ_far_down(spark):
    urls = [f"http://site.org/a/b/c/d/{kind}/{i}/x" for kind in ("ads", "news") for i in range(4)] + ["http://site.org/e/f/g/h/i"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: r for r in url_templates.judge_urls(pages, [("block", "site.org/a/b/c/d/ads/")]).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == {0, 1, 2, 3}
    assert got[8].template.endswith("/**") and got[8].template.count("**") == 1


def test_phrases_in_documents(spark, documents, no_documents, texts):
    passage = texts[9].split("\n")[0]
    items = spark.createDataFrame(
        [(1, passage.upper()), (6, "ΟΔΟΣ ΑΒΓ one two three"), (2, " ".join(passage.split()[:14])), (3, "never seen words"), (4, "one"), (5, None), (5, ""), (None, passage)],
        "item_id bigint, text string",
    )
    greek = spark.createDataFrame([(len(texts), "ΟΔΟΣ.ΑΒΓ ONE two three")], "doc_id bigint, text string")
    documents = documents.select("doc_id", "text").union(greek)
    texts = [*texts, "ΟΔΟΣ.ΑΒΓ ONE two three"]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    phrases = {}
    for r in items.collect():
        w = words(r.text)
        for i in range(max(1, len(w) - 12)) if w else ():
            phrases.setdefault(tuple(w[i : i + 13]), set()).add(r.item_id)
    expected = {}
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for size in {len(p) for p in phrases}:
            for a in range(len(w) - size + 1):
                if own := phrases.get(tuple(w[a : a + size])):
                    hit |= set(range(a, a + size))
                    found |= own
        expected[i] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    got = decontamination.find_contamination(documents, items).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got} == expected
    assert decontamination.find_contamination(no_documents, items).count() == 0
    assert {r.n_hit for r in decontamination.find_contamination(documents, items.limit(0)).collect()} == {0}


def test_repeated_words_and_lines(documents, texts):
    counts = {r.doc_id: r for r in quality_rules.text_counts(documents).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        often = Counter(zip(w, w[1:], w[2:]))
        inside = {i + k for i in range(len(w) - 2) if often[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        assert (counts[i].n_words, counts[i].n_repeat_words) == (len(w), len(inside))
        assert counts[i].n_dup_lines == len(lines) - len(set(lines))


@pytest.mark.parametrize(("k", "n", "p"), [(0, 10, 0.3), (3, 400, 0.02), (150, 20000, 0.01)])
def test_binomial_tail_is_exact(spark, k, n, p):
    exact = math.fsum(math.comb(n, i) * p**i * (1 - p) ** (n - i) if n < 1000 else math.exp(
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)) for i in range(k + 1))
    got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
    assert got == pytest.approx(exact, rel=1e-8)


def test_cutoffs_reject_few_good_documents(spark, documents, no_documents):
    rng = np.random.default_rng(5)
    line = lambda bad: " ".join(("%%%" if rng.random() < bad else "") + "".join(rng.choice(list("abcdefgh"), 6)) for _ in range(60))
    rows = [(i, line(0.01 if i % 4 else 0.9), "en") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 > 0, 1).otherwise(0).alias("quality"))
    kept = quality_rules.judge_quality(docs, labels).groupBy((F.col("doc_id") % 4 > 0).alias("good")).agg(F.avg(F.col("kept").cast("int")))
    shares = dict(kept.collect())
    assert shares[True] > 0.98 and shares[False] < 0.02
    assert quality_rules.judge_quality(documents, labels.limit(0)).filter("kept = base_failed").isEmpty()
    assert quality_rules.judge_quality(no_documents, labels).count() == 0


def test_cutoffs_from_few_good_documents(spark):
    line = lambda i, junk: " ".join(f"{'%%%' if junk else ''}w{i}x{k}" for k in range(60))
    rows = [(i, line(i, i >= 920), ("de", "en", "es", "fr")[i % 4]) for i in range(960)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = docs.selectExpr("doc_id", "int(doc_id < 920) as quality")
    judged = quality_rules.judge_quality(docs, labels)
    assert judged.filter("kept != (doc_id < 920)").isEmpty(), "230 good documents in each language prove cut-offs"


def test_classifier_on_held_out_documents(spark, documents, no_documents):
    rng = np.random.default_rng(6)
    word = lambda good: "".join(rng.choice(list("abcdefgh" if good else "efghijkl"), 5))
    rows = [(i, " ".join(word(i % 3) for _ in range(40)), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality_classifier.train(docs, docs.filter("doc_id < 400"))
    scored = quality_classifier.score(docs.filter("doc_id >= 400"), model).join(docs, "doc_id")
    assert scored.filter("(score >= 0.5) = (quality = 1)").count() >= 195
    every = quality_classifier.score(documents, model)
    assert every.count() == documents.count() and every.filter("score between 0 and 1").count() == documents.count()
    assert quality_classifier.keep_good(documents, model).columns == documents.columns
    unlabelled = quality_classifier.train(docs, docs.limit(0))
    assert {r.score for r in quality_classifier.score(documents, unlabelled).collect()} == {0.5}
    assert quality_classifier.score(no_documents, model).count() == 0


def test_secrets_equal_a_plain_search(spark):
    # Every credential here is made up for the test.
    texts = [
        "é PassWord = 'abc123' then token:short, api-key=abcdef api_key:\"abcdefg\"",
        "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15 + " " + "0af" * 8 + " " + "0af" * 7,
        "ghp_" + "a1" * 18 + " -----BEGIN RSA PRIVATE KEY-----",
        "ſecret=abcdefgh pasſword",
        None,
        "",
        "token token=" + "x" * 300_000,
        "eyJ" * 400_000,
        "a eyJ" + "k" * 9 + ".eyJ" + "p" * 9 + ".sig",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: list(zip(r.kinds, r.starts, r.ends)) for r in secrets.find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        found = []
        for k, rule in enumerate(secrets.BASE_RULES + secrets.KNOWN_FORMS):
            for m in re.finditer(rule.pattern, text or "", re.ASCII):
                if len(m[rule.measured]) >= rule.shortest:
                    found.append((m.start(), k, m.end(), rule.kind))
        assert got[i] == [(kind, a, b) for a, _, b, kind in sorted(found)]
    assert [k for k, _, _ in got[0]] == ["assign", "assign"] and [k for k, _, _ in got[1]] == ["access", "hex"]


def test_trigram_queries():
    assert secrets.trigram_query(r"[0-9a-f]+") == []
    with_line = frozenset([b"api", b"pi_", b"i_k", b"_ke", b"key"])
    without = frozenset([b"api", b"pik", b"ike", b"key"])
    assert set(secrets.trigram_query(r"(?i:API_?key)\s*=")) == {with_line, without}


def test_license_notices(spark, documents, no_documents):
    prose = "some plain words before the notice that say nothing about any terms at all "
    gpl = licenses.NOTICES["GPL-3.0"][1]
    texts = [prose * 9 + "released UNDER the mit license.", gpl + " " + prose, prose, None, "", "Licensed under", prose + gpl.replace("option", "choice")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()}
    assert got == {0: ["MIT"], 1: ["GPL-3.0"], 2: [], 3: [], 4: [], 5: [], 6: ["GPL-3.0"]}
    assert licenses.find_licenses(documents).count() == documents.count()
    assert licenses.find_licenses(no_documents).count() == 0


def test_common_licenses_in_any_punctuation(spark):
    apache = (
        "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in\n"
        "# compliance with the License."
    )
    header = lambda name, version: licenses.NOTICES["GPL-3.0"][-1].replace("General", name).replace("version 3", f"version {version}")
    expected = {
        "Released under the MIT License": ["MIT"],
        "It is “released under the MIT License”, as is": ["MIT"],
        apache: ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 4.": [],
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
        header("General", "2"): ["GPL-2.0"],
        header("General", "4"): [],
        header("Lesser General", "3"): ["LGPL-3.0"],
        header("General", "2") + " " + header("Lesser General", "3"): ["GPL-2.0", "LGPL-3.0"],
        "subject to the terms of the Mozilla Public\n * License, v. 2.0.": ["MPL-2.0"],
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC 3.0.": ["CC-BY-NC-3.0"],
        "under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id bigint, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()}
    assert got == dict(enumerate(expected.values()))
    placed = docs.selectExpr("doc_id", "'a - b\n# (licensed under the MIT license)' as text")
    assert {tuple(r.words) for r in licenses.find_licenses(placed).collect()} == {(4,)}


def test_tags_and_titles_of_licenses(spark):
    expected = {
        "// SPDX-License-Identifier: MIT\nint x;": [("MIT", 1)],
        "a b # spdx-license-identifier: (Apache-2.0 OR GPL-2.0-or-later WITH Classpath-exception-2.0) AND Zlib": [
            ("Apache-2.0", 3), ("GPL-2.0", 3), ("Zlib", 3),
        ],
        "SPDX-License-Identifier: BSD-3-Clause */ rest of it": [("BSD", 0)],
        "SPDX-License-Identifier:": [],
        "é\n# MIT License\n\nCopyright": [("MIT", 2)],
        "x\r\n  The BSD 3-Clause License.\r\ny": [("BSD", 2)],
        "We talked about the MIT License for long": [],
        "MIT License": [("MIT", 0)],
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: list(zip(r.licenses, r.words)) for r in licenses.find_licenses(docs).collect()}
    assert got == dict(enumerate(expected.values()))


def test_long_logins_in_urls(spark):
    # The user name and the token are made up for the test.
    url = "https://" + "u" * 70 + ":" + "t0" * 47 + "@host.example/x.git"
    docs = spark.createDataFrame([(1, f"clone {url} now")], "doc_id bigint, text string")
    found = secrets.find_secrets(docs).first()
    assert ("url_login", 6, 6 + url.index("@") + 1) in list(zip(found.kinds, found.starts, found.ends))
