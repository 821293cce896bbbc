"""Phrases against plain counting."""

import re
from collections import Counter

import numpy as np
import pytest

from kerbside.llm import phrases
from kerbside.llm.queries import phrase_collocations


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _plain(rows, least=10, top=2000, absorbed=50):
    """Count all phrases in a dictionary, and score them with Python's whole numbers."""
    found = {}
    for lang, text in rows:
        f = found.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text)):
            w = re.findall("[^ \t]+", piece)
            f[()] += len(w)
            f.update(tuple(w[k : k + n]) for n in (1, 2, 3) for k in range(len(w) - n + 1))
    out = []
    for lang, f in found.items():
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = {}
        for p, a in some.items():
            if len(p) == 3:
                for x in (p[:2], p[1:]):
                    around[x] = max(a, around.get(x, 0))
        kept = []
        for p, a in some.items():
            if 100 * around.get(p, -1) < absorbed * a:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n, p.decode(), -a, left, right, f[()], -s) for n, (s, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("n", [0, 1, 2, 5_000])
def test_equal_partitions(n):
    rng = np.random.default_rng(n)
    symbol = rng.integers(0, 40, n).astype(np.uint64)
    runs = np.array(sorted({0, *rng.integers(0, n, 20).tolist()}) if n > 1 else [0] * n, np.int64)
    order, begins = phrases.partition(symbol, runs)
    run = np.repeat(np.arange(len(runs)), np.diff(runs, append=n))
    want = sorted(zip(run.tolist(), symbol.tolist(), strict=True))
    assert list(zip(run.tolist(), symbol[order].tolist(), strict=True)) == want
    assert begins.tolist() == [k for k in range(n) if not k or want[k] != want[k - 1]]


def test_phrases_of_odd_rows_equal_plain_counts(spark):
    rng = np.random.default_rng(5)
    names = ["a", "B", "b", "é", "\u00a0", "x.y", "c,", "\t", "d\n", "ß"]
    rows = [(["en", None, "und", "de"][k % 4], " ".join(names[x] for x in rng.integers(0, len(names), k % 40))) for k in range(400)]
    rows += [("en", None), ("xx", ""), ("yy", "one"), (None, "to be or not to be " * 3_000), ("fr", "la la la la")] + rows[:9]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int")
    assert sorted(map(tuple, phrases.collocations(docs, least=3).collect())) == _plain(rows, least=3)
    assert sorted(map(tuple, phrases.collocations(docs, least=3, top=7).collect())) == _plain(rows, least=3, top=7)
    assert not phrases.collocations(docs.limit(0)).collect()


def test_phrases_of_documents_equal_plain_counts(spark, odd_dir):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, phrase_collocations(spark, odd_dir).collect())) == _plain(rows)
