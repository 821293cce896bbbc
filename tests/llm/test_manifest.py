"""Manifest proofs against a tree built plainly."""

import hashlib
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from kerbside.llm import manifest


def H(*x):
    return hashlib.sha256("".join(x).encode()).hexdigest()


def _leaf(row):
    return H(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def _climb(level, at):
    """The top over ``level``, and for each place in ``at`` the siblings on its way."""
    ways = {k: [] for k in at}
    while len(level) > 1:
        for k in at:
            j = k >> len(ways[k])
            ways[k].append(level[j ^ 1] if j ^ 1 < len(level) else "")
        level = [H(*level[k : k + 2]) for k in range(0, len(level), 2)]
    return level[0], ways


def _plain(rows):
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append(r)
    trees = [sorted(trees[x], key=lambda r: (r[0] is not None, r[0], _leaf(r))) for x in sorted(trees, key=lambda x: (x is not None, (x or "").encode()))]
    tops = [_climb([_leaf(r) for r in t], range(len(t))) for t in trees]
    root, upper = _climb([x for x, _ in tops], range(len(tops)))
    return [(r[0], _leaf(r), top, root, H(*ways[k], *upper[j])) for j, (t, (top, ways)) in enumerate(zip(trees, tops, strict=True)) for k, r in enumerate(t)]


@pytest.mark.parametrize("n", [0, 1, 2, 700])
def test_proofs_equal_a_plain_tree(spark, n):
    langs = ["en", "en", "en", "de", None, "é", "fr"]
    rows = [(k * 3 % 701, None if k % 5 else f"s{k}", langs[min(k % 9, 6)] if k % 9 < 7 else "en", None if k % 11 == 3 else k, None if k % 13 == 5 else "é" * (k % 4)) for k in range(n)]
    rows += rows[:n:50] + ([(None, None, None, None, None)] if n else [])
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, digest string, place int")
    changed = F.when(F.col("doc_id") % 7 == 0, manifest.leaf(n_chars=F.col("n_chars") + 1))
    got = manifest.proofs(docs, changed).withColumn("proof", manifest.proof_digest(F.col("path"))).collect()
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, r.proof) for r in got) == sorted((x[0] or -1, *x[1:]) for x in _plain(rows)) if n else not got
    changed_ids = {r[0] for r in rows if r[0] is not None and r[0] % 7 == 0 and r[3] is not None}
    assert all(r.verified == (r.doc_id not in changed_ids) == (r.folded_root == r.root) for r in got)
    assert all(a.root == b.root for a, b in pairwise(got))
