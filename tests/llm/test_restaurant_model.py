"""The language model against plain counts, exact table numbers and the sum of all chances."""

import math
import re
from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from kerbside.llm import restaurant_model
from kerbside.llm.queries import language_model_scores


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_average_tables_equal_the_exact_mean():
    d = 0.7
    for customers, fresh in ((1, 0.5), (2, 0.3), (5, 2.0), (30, 0.4), (150, 3.0), (600, 0.5), (900, 20.0)):
        ways = {1: 1.0}  # total weight of all seatings, by number of tables
        for seated in range(1, customers):
            ways = {t: ways.get(t, 0) * (seated - d * t) + ways.get(t - 1, 0) * fresh for t in range(1, min(seated + 2, 100))}
            ways = {t: w / sum(ways.values()) for t, w in ways.items()}
        want = sum(t * w for t, w in ways.items()) / sum(ways.values())
        got = restaurant_model.mean_tables(np.full(40_000, customers), np.full(40_000, fresh), d, 1).mean()
        assert math.isclose(got, want, rel_tol=0.02)


def test_chances_of_all_texts_add_up_to_one(spark):
    known = [("a b",)] * 40 + [("a",)] * 30 + [("b a a",)] * 9 + [("",)] * 20 + [("b",)] * 5
    every = [" ".join(x) for n in range(8) for x in product("abz", repeat=n)]
    docs = spark.createDataFrame([(-1, x[0], True) for x in known] + [(k, x, False) for k, x in enumerate(every)], "doc_id long, text string, mine boolean")
    total = restaurant_model.score(docs, F.col("mine")).where("doc_id >= 0").agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    assert 0.98 < total < 1


def test_scores_of_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    learnt = [r for r in docs if crc32(str(r.doc_id).encode()) % 7 != 2]
    count = Counter(t for r in learnt for t in _tokens(r.text))
    total, kinds = sum(count.values()), len(count)
    got = sorted(language_model_scores(spark, odd_dir).collect(), key=lambda r: (r.doc_id, r.n_tokens, r.base_score))
    want = []
    for r in docs:
        t = _tokens(r.text)
        base = sum(math.log10((count[x] + 1) / (total + kinds + 1)) for x in t)
        want.append((r.doc_id, crc32(str(r.doc_id).encode()) % 7 == 2, len(t), sum(x in count for x in t), total, base))
    want.sort(key=lambda x: (x[0], x[2], x[5]))
    assert [tuple(r)[:5] for r in got] == [x[:5] for x in want]
    assert all(math.isclose(r.base_score, x[5], rel_tol=1e-9) for r, x in zip(got, want, strict=True))
    fresh = [r for r in got if r.held_out]
    assert sum(r.score for r in fresh) > 0.97 * sum(r.base_score for r in fresh)
    assert sum(r.score < r.base_score for r in fresh) < 0.1 * len(fresh)


def test_odd_rows(spark):
    rows = [(None, "a b"), (1, None), (1, None), (2, ""), (3, "A  b\n" * 30_000), (4, "x")]
    docs = spark.createDataFrame([(*r, 0, "y") for r in rows], "doc_id long, text string, slice int, word string")
    got = restaurant_model.score(docs, F.col("doc_id") < 4).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in got) == [(0, 3, 3), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 60_001, 60_001), (4, 2, 1)]
    assert not restaurant_model.score(docs.limit(0), F.lit(True)).collect()
    assert [r.score for r in restaurant_model.score(docs.where("doc_id = 4"), F.lit(False)).collect()] == [0.0]


def test_pairs_seen_once_count(spark):
    words = [f"w{k}" for k in range(60)]
    known = [(k, f"{a} {b}") for k, (a, b) in enumerate(zip(words[::2], words[1::2], strict=True))]
    docs = spark.createDataFrame([*known, (100, "w0 w1"), (101, "w0 w3")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in restaurant_model.score(docs, F.col("doc_id") < 100).collect()}
    # Each word occurs once, so that only the pair tells the two texts apart.
    assert got[100] > got[101] + 0.5
