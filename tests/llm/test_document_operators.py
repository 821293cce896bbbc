"""Document operators on small tables: brute force, odd rows and empty tables."""

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import html_text, license_templates, licenses, packing, quality_model, queries, shards, spot_signatures
from kerbside.llm.near_duplicates import BANDS, ROWS, _by_rare_shingles, near_duplicates, signature
from kerbside.llm.quality_rules import measured

# The last columns clash with names that operators use inside.
SCHEMA = "doc_id long, text string, source string, n_chars long, label string, score string, id string, bucket string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies at many distances, short, long, empty and null ones."""
    rng = random.Random(2)
    vocabulary = [f"w{k}" for k in range(300)] + ["the", "of", "is", "and"] * 20
    texts = [None, "", " \n ", "one", "one two", "one two", "A b C d e", "a B c d E", "q " * 50, "long " + "x" * 50_000]
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(30, 120))]
        for _ in range(6):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = "new"
    return [(k, t, f"s{k % 3}" if k % 7 else None, len(t or ""), "x", None, "y", None) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    w = [x.lower() for x in w]
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(docs, none, rows):
    sets, low = {r[0]: _set(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for _ in range(len(rows)):
        before = dict(low)
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    low[a] = min(low[a], low[b])
        if low == before:
            break
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(sets[k]), low[k], k == low[k]) for k in sets}
    assert near_duplicates(none).count() == 0


def test_small_sets_share_a_band():
    rng = np.random.default_rng(3)
    four = np.sort(rng.integers(0, 2**64, (6000, 4), np.uint64), axis=1)
    three = four[:, 1:]
    a, b = (signature(x.ravel(), np.arange(0, x.size + 1, x.shape[1])).reshape(-1, BANDS, ROWS) for x in (three, four))
    assert (~(a == b).all(axis=2).any(axis=1)).sum() <= 3


def test_rare_shingles_link_repeated_rows(spark):
    # 86 of 114 different shingles are shared.
    a, b = (" ".join(f"{own if k >= 90 else 'w'}{k}" for k in range(104)) for own in "ab")
    texts = spark.createDataFrame([(1, a), (1, a), (2, b), (2, "another text under the same id")], "doc_id long, text string")
    ids = spark.createDataFrame([(1, 1), (2, 2)], "id long, label long")
    assert [tuple(r) for r in _by_rare_shingles(texts, ids, 75).collect()] == [(1, 2)]


def test_rare_shingles_find_all_pairs_but_spare_template_pages(spark):
    rng = random.Random(8)
    # Sets of all sizes around the similarity, then many pages of one template with a little too much of their own.
    near = [" ".join(f"w{k}" if rng.random() < 0.98 else f"own{rng.random()}" for k in range(rng.randrange(5, 60))) for _ in range(150)]
    pages = [" ".join([*(f"t{k}" for k in range(150)), *(f"page{n}x{k}" for k in range(26))]) for n in range(400)]
    rows = list(enumerate([*near, *pages]))
    sets = {k: _set(x) for k, x in rows}
    alike = {(a, b) for a in range(150) for b in range(a + 1, 150) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert 0.7 < len(sets[150] & sets[151]) / len(sets[150] | sets[151]) < 0.75
    found = _by_rare_shingles(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(k, k) for k, _ in rows], "id long, label long"), 75)
    found = {tuple(r) for r in found.collect()}
    assert len(alike) > 50 and alike <= found
    assert not [p for p in found if p[0] >= 150]


def test_rules_equal_brute_force(docs, none, rows):
    def brute(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        often = Counter(windows)
        return len(w), len({k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(8)})

    got = {r.doc_id: (r.quality.n_words, r.quality.n_repeat_words) for r in measured(docs).where("quality.kept or not quality.kept").collect()}
    assert got == {r[0]: brute(r[1]) for r in rows}
    assert measured(none).count() == 0


def test_shards_are_even_and_gapless(docs, none, rows):
    got = shards.balanced_shards(docs, 4).collect()
    assert len(got) == len(rows) + 1 and {r.shard for r in got} <= set(range(4))
    for shard in {r.shard for r in got}:
        own = [r.slot for r in got if r.shard == shard]
        assert sorted(own) == list(range(len(own)))
    assert shards.balanced_shards(none, 4).count() == 0


def test_packing_keeps_everything_and_conflicts_apart(docs, none, rows):
    got = packing.pack(docs, room=64).collect()
    held = Counter()
    for r in got:
        held[r.doc_id] += r.units
    assert held == Counter({r[0]: (len((r[1] or "").split()) + 1) * (2 if r[0] == 3 else 1) for r in rows})
    bins = {}
    for r in got:
        bins.setdefault((r.lot, r.sequence), []).append(r)
    for b in bins.values():
        sources = [r.source for r in b if r.source]
        assert sum(r.units for r in b) <= 64 and len(sources) == len(set(sources))
    assert packing.pack(none).count() == 0


def test_packing_keeps_near_copies_apart(spark, tmp_path):
    text = " ".join(f"w{k}" for k in range(60))
    texts = [text, text.upper(), f"{text} more", text.replace("w59", "new"), text.replace(" ", "  "), "", "", "something else"]
    spark.createDataFrame([(k, t, f"s{k}") for k, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.packed_sequences(spark, str(tmp_path)).collect()
    place = {r.doc_id: (r.lot, r.sequence) for r in got}
    assert len(got) == len(texts) and len({place[k] for k in range(5)}) == 5 and place[5] != place[6]


def test_classifier_learns_and_scores_every_row(spark, docs, none):
    labels = spark.createDataFrame([(k, int(k % 2), None) for k in range(200)], "doc_id long, label int, text string")
    texts = spark.createDataFrame([(k, "good prose is here" if k % 2 else "BAD!! ### BAD", k) for k in range(200)], "doc_id long, text string, n_chars long")
    machine = quality_model.train(texts, labels.where("doc_id < 150"), ("n_chars",))
    scored = texts.select("doc_id", quality_model.scorer(texts, machine, ("n_chars",)).alias("s")).where("doc_id >= 150").collect()
    assert all((r.s > 0.5) == (r.doc_id % 2 == 1) for r in scored)
    assert docs.select(quality_model.scorer(docs, machine).alias("s")).where("s between 0 and 1").count() == docs.count()
    assert none.select(quality_model.scorer(none, quality_model.train(none, labels))).count() == 0


def test_fingerprints_match_by_brute_force(docs, none, rows):
    prints = docs.select("doc_id", spot_signatures.fingerprint(F.col("text")).alias("fingerprint")).distinct()
    sets = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert sets[4] == sets[5] and sets[0] == sets[1] == sets[2] == ""
    pairs = {(r.a, r.b): r.likeness for r in spot_signatures.matches(prints).collect()}
    a, b = (prints.select(F.col("doc_id").alias(x), F.col("fingerprint").alias(f"f{x}")) for x in "ab")
    first = {f: min(k for k in sets if sets[k] == f) for f in sets.values() if f}
    every = a.join(b, F.col("a") < F.col("b")).where("fa <> fb").select("a", "b", spot_signatures.likeness(F.col("fa"), F.col("fb")).alias("x")).where("x >= 0.75").collect()
    assert pairs == {(r.a, r.b): r.x for r in every if first[sets[r.a]] == r.a and first[sets[r.b]] == r.b}
    assert spot_signatures.matches(none.select("doc_id", F.col("text").alias("fingerprint"))).count() == 0


def test_license_notices_have_their_places(spark, none):
    notice = "Released under the MIT license"
    texts = [f"é some words.\n{notice}. More.", "Licensed under the old Apache License, Version 2.0!", "The license of this poet is MIT.", None]
    got = licenses.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(0, "MIT"), (1, "Apache-2.0")}
    assert [texts[0][r.begins : r.ends] for r in got if r.doc_id == 0] == [notice]
    assert licenses.find(none).count() == 0


def test_similar_licenses_are_told_apart(spark):
    free = "This is free software under the terms of the GNU {} General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    want = {
        "It is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        free.format(""): "GPL-3.0",
        free.format("Lesser"): "LGPL-3.0",
        free.format("Affero"): "AGPL-3.0",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    }
    want |= {f"Some words. {text} More words.": license for license, text, _ in license_templates.templates() if len(text) > 500}
    assert {"BSD-2-Clause", "CC0-1.0", "Unlicense", "LGPL-2.1", "AGPL-3.0"} <= set(want.values())
    got = licenses.find(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(want.values()))


def test_main_text_leaves_boilerplate():
    page = """<head><title>No</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, accept them.</div>
    <article><h1>Title &amp; more</h1><p>First   part<br>goes on.<p>Second.<div class=ad>Buy this now!</div><script>var t="</p>";</script><p>Last.</article>
    <section id="comments"><p>I liked this article a lot, thank you.</p></section><form>Name <input></form><footer>2020</footer>"""
    assert html_text.main_text(page) == "Title & more\nFirst part goes on.\nSecond.\nLast."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


@pytest.mark.parametrize("wrapper", ["<form action=/>", "<div class='site no-sidebar'>", "<div class=has-header>", "<div class=page-header-wrap>", "<body style='display:none'>"])
def test_wrapper_of_the_page_is_no_boilerplate(wrapper):
    # Made-up pages: the same text with and without an element that marks it as an article.
    text = "<h1>A title</h1><p>The first part of the text goes on for a while, as texts do.</p><p>The second part says a little more, and then it ends.</p>"
    beside = "<div id=comments><article><p>I liked this a lot, thank you.</p></article></div><aside><p>Other pages you may like.</p></aside><footer>2020</footer>"
    want = "A title\nThe first part of the text goes on for a while, as texts do.\nThe second part says a little more, and then it ends."
    close = f"</{wrapper[1:].split()[0].rstrip('>')}>"
    for page in (f"<article>{text}</article>", f"<main>{text}</main>", f"<div>{text}</div>"):
        assert html_text.main_text(f"{wrapper}<nav><a href=/>Home</a></nav>{page}{close}{beside}") == want
    assert html_text.main_text(f"{wrapper}<article>{text}</article>{beside}{close}") == want
    long = "<p>A comment that is longer than the text it is about, as they often are.</p>" * 20
    assert html_text.main_text(f"{wrapper}<article>{text}</article><div id=comments>{long}</div>{close}") == want


def test_article_sections_keep_their_names_and_titles():
    # Made-up pages whose parts are named like boilerplate.
    text = "A paragraph of the article that says what it has to say, at some length and in whole sentences."
    for heading in ('<h2 id="login">Login</h2>', '<h2 id="search-api">Search API</h2>', '<h2 id="related-work">Related work</h2>'):
        want = f"{text}\n{re.sub('<[^>]*>', '', heading)}\n{text}"
        assert html_text.main_text(f"<body><article><p>{text}</p>{heading}<p>{text}</p></article><footer>Imprint</footer>") == want
    assert html_text.main_text(f'<article><p>{text}</p><section id="discussion"><h2>Discussion</h2><p>{text}</p></section></article>') == f"{text}\nDiscussion\n{text}"
    assert html_text.main_text(f'<header><h1>Site</h1></header><article><header class="entry-header"><h1>The title</h1></header><p>{text}</p></article>') == f"The title\n{text}"
    assert html_text.main_text(f'<article><p>{text}</p><div id="comments"><p>{text} Me too.</p></div><div class="share">Share this</div></article>') == text


@pytest.mark.parametrize("piece", ["if a <b then ", "<a ", '<a ">', "<div>", "</div>", "<div></p>", "<head>", "<!-", "<p class='x>", "<article><b", "<li>x"])
def test_malformed_pages_take_time_in_proportion(piece):
    def seconds(size):
        start = time.process_time()
        html_text.main_text(piece * (size // len(piece)) + ("" if len(piece) % 2 else ">"))
        return time.process_time() - start

    seconds(1_000)
    assert seconds(400_000) < 3 * seconds(200_000) + 0.3


def test_minimum_cut_equals_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randrange(1, 8)
        lean = [rng.uniform(-2, 2) for _ in range(n)]
        ties = [(a, b, rng.random()) for a, b in ((rng.randrange(n), rng.randrange(n)) for _ in range(10)) if a != b]

        def cost(labels, lean=lean, ties=ties):
            return sum(max(-x, 0) if keep else max(x, 0) for x, keep in zip(lean, labels, strict=True)) + sum(w for a, b, w in ties if labels[a] != labels[b])

        best = min(cost([bool(m >> k & 1) for k in range(n)]) for m in range(1 << n))
        assert cost(html_text.minimum_cut(lean, ties)) == pytest.approx(best)
