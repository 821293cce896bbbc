"""Fingerprints from chains of content words that follow common words, and their likeness.

Wherever a common word stands, the next content words form a chain, hashed
with it; a text's fingerprint is its set of chains.  Boilerplate rarely holds
such spots, so fingerprints follow the running text.  So that lists, tables
and very short texts have fingerprints too, the start of a text and one in
eight other words, picked by hash, anchor chains as well.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kerbside.llm.quality_rules import STOP_WORDS
from kerbside.llm.tables import staged
from kerbside.llm.text_arrays import mix, slices, words

CHAIN = 2
_STEP = np.uint64(0xA0761D6478BD642F)
_COMMON = np.sort(words(pa.array([" ".join(STOP_WORDS)])).hashes())


def signatures(text: pa.Array) -> list[np.ndarray]:
    """The set of 32-bit chain hashes of each text, ascending."""
    w = words(text)
    h, owner, n = w.hashes(), w.text, len(w.first) - 1
    if not len(h):
        return [np.zeros(0, "<u4")] * n
    common = _COMMON[np.minimum(np.searchsorted(_COMMON, h), len(_COMMON) - 1)] == h
    begins = w.first[:-1][w.counts > 0]
    anchor = common | (h % np.uint64(8) == 0)
    content = np.flatnonzero(~common)
    # Chains start behind their anchor; that of a text's start has no anchor word and starts with the first word.
    at = np.concatenate((begins, np.flatnonzero(anchor)))
    rank = np.searchsorted(content, at, "right")
    rank[: len(begins)] = np.searchsorted(content, begins, "left")
    chain = np.concatenate((np.zeros(len(begins), np.uint64), h[at[len(begins) :]]))
    for k in range(CHAIN):
        place = np.append(content, len(h))[np.minimum(rank + k, len(content))]
        inside = (place < len(h)) & (owner[np.minimum(place, len(h) - 1)] == owner[at])
        chain = mix(chain * _STEP + np.where(inside, h[np.minimum(place, len(h) - 1)], np.uint64(1)))
    key = np.unique((owner[at].astype(np.uint64) << np.uint64(32)) | (chain >> np.uint64(32)))
    cut = np.searchsorted(key, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))
    low = (key & np.uint64(0xFFFFFFFF)).astype("<u4")
    return [low[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)]


@F.arrow_udf(StringType())
def _fingerprint(text: pa.Array) -> pa.Array:
    batch = pa.record_batch([text], ["text"])
    return pa.array([encoded(s.tobytes()) for b in slices(iter([batch])) for s in signatures(b.column("text"))], pa.string())


def encoded(chains: bytes) -> str:
    """A fingerprint from its chain hashes, as they lie in memory."""
    return base64.b64encode(chains).decode()


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: its chain hashes in ascending order, as base64.

    Equal texts have equal fingerprints.  A null or wordless text has an empty one.
    """
    return _fingerprint(text.cast("string"))


def jaccard(a: bytes, b: bytes, least: float = 0.0) -> float:
    """Shared part of two fingerprints; 0 without looking where their sizes rule ``least`` out."""
    if a == b:
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not a or not b:
        return 0.0
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    if len(x) > len(y):
        x, y = y, x
    both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return both / (len(x) + len(y) - both)


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """The Jaccard similarity of two fingerprints, 0 to 1.

    Two empty fingerprints are alike, a null counts as empty.  Pairs whose
    sizes alone put them below ``least`` give 0.
    """

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        decoded = ((base64.b64decode(x.as_py() or "") for x in c) for c in (a, b))
        return pa.array([jaccard(x, y, least) for x, y in zip(*decoded, strict=True)], pa.float64())

    return alike(a, b)


def matches(prints: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs of different fingerprints with a likeness of ``least`` or more.

    ``prints`` needs ``doc_id`` and ``fingerprint``.  Returns ``a``, ``b`` (the
    smallest ids that have each fingerprint) and ``likeness``; documents of
    equal fingerprint are one class.  Empty fingerprints and null ids match
    nothing.

    Sets are partitioned by length, so that partners lie in the same or the
    next partition, and only meet where they share one of their rarest chains:
    a set of n has to share one of its n - ceil(least * n) + 1 rarest.
    """
    step = float(np.log(1 / least)) if least < 1 else 1.0
    chains = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda k: F.substring("raw", k * 4 + 1, F.lit(4)))
    one = staged(
        prints.where("fingerprint <> '' and doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
        .withColumn("raw", F.unbase64("fingerprint")).withColumn("n", (F.length("raw") / 4).cast("int"))
        .select("id", "fingerprint", "n", F.floor(F.log(F.col("n")) / step).alias("length"), chains.alias("chains"))
    )
    each = one.select("id", "n", "length", F.explode("chains").alias("chain"))
    held = each.groupBy("chain").agg(F.count("*").alias("df")).where("df > 1")
    rare = (
        each.join(held, "chain", "left").groupBy("id", "n", "length").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("df", F.lit(1)).alias("df"), "chain"))).alias("all"))
        .select("id", "n", "length", F.explode(F.expr(f"slice(all, 1, cast(n - ceil({least} * n) + 1 as int))")).alias("x"))
        .where("x.df > 1").select("id", "n", "length", "x.chain")
    )
    near = rare.withColumn("length", F.explode(F.array("length", F.col("length") + 1)))
    x, y = rare.alias("x"), near.alias("y")
    pairs = (
        x.join(y, (F.col("x.chain") == F.col("y.chain")) & (F.col("x.length") == F.col("y.length")) & (F.col("x.id") != F.col("y.id"))
               & (F.least("x.n", "y.n") >= least * F.greatest("x.n", "y.n")))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    )
    a, b = (one.select(F.col("id").alias(k), F.col("fingerprint").alias(f"print_{k}")) for k in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", likeness(F.col("print_a"), F.col("print_b"), least).alias("likeness")).where(F.col("likeness") >= least)
