"""Near-duplicate documents by one-permutation MinHash, banding and exact confirmation.

A document's set holds its distinct shingles of five lower-cased words (all
its words as one shingle when it has fewer).  Two documents are linked when
their sets' intersection is at least ``similarity`` of their union.

1. One pass hashes every shingle once.  The hash picks one of ``BINS`` bins
   and each bin keeps its smallest value; empty bins borrow from the first
   filled one in an order of their own, so they collide like filled ones.
2. Documents with equal sets form a class, and one document stands for it.
3. Bins are joined into bands.  In each bucket of equal bands every document
   is a candidate partner of one hub only, so a bucket of n gives n - 1 pairs.
4. Candidates are confirmed on the full shingle sets of their texts.  Buckets
   that still hold documents of several components get a new hub, from the
   component with the smallest id, for those outside of it.
5. After ``STARS`` such rounds few documents are unsettled.  Among these,
   pairs across components are found exactly, by the rarest shingles that
   they share, and confirmed as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.components import components
from kerbside.llm.tables import staged
from kerbside.llm.text_arrays import mix, slices, words

SHINGLE = 5
ROWS, BANDS = 5, 40
BINS = ROWS * BANDS
#: Rounds of comparing each bucket's documents with one hub, before pairs are compared.
STARS = 2
SKETCH_BITS = 192
_EMPTY = np.uint64(2**64 - 1)
_STEP = np.uint64(0xA0761D6478BD642F)

PROFILE = "doc_id long, n_shingles long, set_key binary, sketch array<long>, bands array<long>"


def shingle_hashes(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted by text, and where each text begins."""
    w = words(column)
    h, n = w.hashes(), len(w.first) - 1
    whole = np.minimum(w.counts, size)
    made = np.where(w.counts > 0, np.maximum(w.counts - size + 1, 1), 0)
    text = np.repeat(np.arange(n), made)
    at = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made) + w.first[text]
    out = whole[text].astype(np.uint64)
    for k in range(size):
        has = k < whole[text]
        out = np.where(has, mix(out * _STEP + h[np.minimum(at + k, max(len(h) - 1, 0))]), out) if len(h) else out
    bounds = np.concatenate(([0], np.cumsum(made)))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    out, text = out[new], text[new]
    return out, np.searchsorted(text, np.arange(n + 1))


#: For each bin, the order in which it asks all bins for a value when it is empty.
_ASK = mix(np.arange(BINS * BINS, dtype=np.uint64).reshape(BINS, BINS) * _STEP + np.uint64(7)).argsort(axis=1)
#: The same by the bin asked: its turn with each bin, times 256, plus its number.
_TURNS = (_ASK.argsort(axis=1).T * 256 + np.arange(BINS)[:, None]).astype(np.uint16)
#: With fewer filled bins, it is faster to compare their turns than to ask one by one.
_FEW = 16


def signature(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The densified one-permutation MinHash of each set: an array of sets × ``BINS``.

    ``hashes`` must ascend within a set: a bin is a range of hash values, so
    its smallest value is the first one in it.  A set without members has the
    same value in every bin.
    """
    n, bins = len(begins) - 1, BINS
    out = np.full(n * bins, _EMPTY)
    if len(hashes):
        text = np.repeat(np.arange(n), np.diff(begins))
        cell = text * bins + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        first = np.ones(len(cell), bool)
        first[1:] = cell[1:] != cell[:-1]
        out[cell[first]] = hashes[first]
    out = out.reshape(n, bins)
    filled = out != _EMPTY
    count = filled.sum(axis=1)
    few = np.flatnonzero((count > 0) & (count < _FEW))
    if len(few):
        row, donor = np.nonzero(filled[few])
        soonest = np.minimum.reduceat(_TURNS[donor], np.searchsorted(row, np.arange(len(few))), axis=0) & 255
        out[few] = np.where(filled[few], out[few], np.take_along_axis(out[few], soonest.astype(np.int64), axis=1))
    row, column = np.nonzero(~filled & (count >= _FEW)[:, None])
    for asked in _ASK.T:
        if not len(row):
            break
        donor = asked[column]
        ok = filled[row, donor]
        out[row[ok], column[ok]] = out[row[ok], donor[ok]]
        row, column = row[~ok], column[~ok]
    return out


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, begins = shingle_hashes(batch.column("text"))
        sizes = np.diff(begins)
        total = np.zeros((2, len(hashes) + 1), np.uint64)
        np.cumsum(hashes, out=total[0, 1:])
        np.cumsum(mix(hashes), out=total[1, 1:])
        key = np.stack([total[0][begins[1:]] - total[0][begins[:-1]], total[1][begins[1:]] - total[1][begins[:-1]], sizes.astype(np.uint64)], 1)
        band = np.full((len(sizes), BANDS), np.arange(BANDS, dtype=np.uint64))
        bins = signature(hashes, begins)
        rows = bins.reshape(-1, BANDS, ROWS)
        for k in range(ROWS):
            band = mix(band * _STEP + rows[:, :, k])
        bits = (mix(bins[:, :SKETCH_BITS]) & np.uint64(1)).astype(np.uint8)
        sketch = np.packbits(bits, axis=1).view(np.int64)
        yield pa.record_batch([
            batch.column("doc_id").cast(pa.int64()), pa.array(sizes),
            pa.array([x.tobytes() for x in key], pa.binary()),
            pa.FixedSizeListArray.from_arrays(pa.array(sketch.ravel()), SKETCH_BITS // 64).cast(pa.list_(pa.int64())),
            pa.FixedSizeListArray.from_arrays(pa.array(band.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
        ], ["doc_id", "n_shingles", "set_key", "sketch", "bands"])


def _exact_set(text: str | None) -> set[tuple[str, ...]]:
    parts = (text or "").encode().lower().split()
    if len(parts) < SHINGLE:
        return {tuple(parts)} if parts else set()
    return set(zip(*(parts[k:] for k in range(SHINGLE)), strict=False))


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub = None, set()
        for batch in batches:
            good = []
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            for k, (x, y) in enumerate(zip(a, b, strict=True)):
                if x != last:
                    last, hub = x, _exact_set(batch.column("text_a")[k].as_py())
                other = _exact_set(batch.column("text_b")[k].as_py())
                both = len(hub & other)
                if 100 * both >= percent * (len(hub) + len(other) - both):
                    good.append((x, y))
            yield pa.record_batch([pa.array([x for x, _ in good], pa.int64()), pa.array([y for _, y in good], pa.int64())], ["a", "b"])

    return confirm


def _may_link(n: tuple[Column, Column], sketch: tuple[Column, Column], percent: int) -> Column:
    """False only where two sets can't reach the similarity: by their sizes, or by sketches too far apart.

    Sets at the similarity differ in a binomial number of sketch bits; the
    bound lies five deviations above its mean.
    """
    share = (1 - percent / 100) / 2
    most = math.ceil(SKETCH_BITS * share + 5 * math.sqrt(SKETCH_BITS * share * (1 - share)))
    apart = sum((F.bit_count(sketch[0][k].bitwiseXOR(sketch[1][k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    return (100 * F.least(*n) >= percent * F.greatest(*n)) & (apart <= most)


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, begins = shingle_hashes(batch.column("text"))
        yield pa.record_batch([batch.column("id"), batch.column("label"), pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(hashes.view(np.int64)))], ["id", "label", "shingles"])


def _by_rare_shingles(texts: DataFrame, ids: DataFrame, percent: int) -> DataFrame:
    """All pairs among ``ids`` that may reach the similarity and have different labels.

    Shingles are ordered from rare to frequent.  Similar sets share one of
    their first few; where the first shared one stands bounds what they can
    have in common, so texts that share only a widespread passage don't pair.
    Of two similar sets the smaller one has the larger part in common, so it
    needs fewer of its first: pages of one template, which differ in a little
    more than the similarity allows, never meet on what the template gives.
    Repeated rows count once; different texts under one id are sets of their own.
    """
    sets = texts.withColumnRenamed("doc_id", "id").join(ids, "id").select("id", "label", "text").mapInArrow(_shingles, "id long, label long, shingles array<long>")
    sets = sets.withColumn("own", F.xxhash64("shingles")).dropDuplicates(["id", "own"])
    each = staged(sets.select("id", "label", "own", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    common = each.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    first = (
        each.join(common, "shingle", "left").groupBy("id", "label", "own", "n")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("texts", F.lit(1)).alias("texts"), "shingle"))).alias("all"))
        .select("id", "label", "n", F.posexplode(F.slice("all", 1, (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int"))).alias("at", "x"))
        .where("x.texts > 1").select("id", "label", "n", "at", "x.shingle")
    )
    first = staged(first)
    few = first.where(f"at < n - (2 * {percent} * n + {99 + percent}) div {100 + percent} + 1")
    x, y = few.alias("x"), first.alias("y")
    shared = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    return (
        x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.struct("x.n", "x.id") < F.struct("y.n", "y.id")) & (F.col("x.label") != F.col("y.label"))
               & ((100 + percent) * shared >= percent * (F.col("x.n") + F.col("y.n"))))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    )


def near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are not
    read.  Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept`` (it is that one).
    A null or wordless text has an empty set and stands alone.  A row without
    ``doc_id`` links others of its set to nothing and gets its component's id,
    or null.  Rows that share a ``doc_id`` share their fate.
    """
    percent = round(100 * similarity)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profile = staged(docs.mapInArrow(_profiles, PROFILE))
    texts = docs.where("doc_id is not null")

    classes = staged(
        profile.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands"))
    )
    rows = classes.select(F.explode("bands").alias("bucket"), "id")
    several = rows.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("bucket")
    buckets = staged(rows.join(several, "bucket"))
    about = classes.select("id", "n", "sketch")

    def linked(pairs: DataFrame) -> DataFrame:
        other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
        hub = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
        return staged(pairs.join(other, "b").join(hub, "a").select("a", "b", "text_a", "text_b").mapInArrow(_confirm(percent), "a long, b long"))

    def unsettled(labels: DataFrame | None, turn: int) -> DataFrame:
        """Buckets with documents of several components, and a hub from the first of these."""
        rest = buckets.withColumn("label", F.col("id")) if labels is None else buckets.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
        lot = F.xxhash64("id", F.lit(turn))
        hubs = rest.groupBy("bucket").agg(F.min(F.struct("label", lot.alias("lot"), "id")).alias("hub"), F.max("label").alias("high")).where("hub.label < high")
        return rest.join(hubs.select("bucket", "hub"), "bucket")

    a, b = (about.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    likely = _may_link((F.col("n_a"), F.col("n_b")), (F.col("sketch_a"), F.col("sketch_b")), percent)
    links = labels = None
    for turn in range(STARS):
        star = unsettled(labels, turn).where("label <> hub.label").select(F.col("hub.id").alias("a"), F.col("id").alias("b")).distinct()
        new = linked(star.join(b, "b").join(a, "a").where(likely).select("a", "b"))
        links = new if links is None else links.unionByName(new)
        labels = components(links)

    more = _by_rare_shingles(texts, unsettled(labels, STARS).select("id", "label").distinct(), percent)
    labels = components(links.unionByName(linked(more)))

    found = classes.join(labels, "id", "left").select("set_key", F.coalesce("label", "id").alias("component"))
    return (
        profile.join(found, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )
