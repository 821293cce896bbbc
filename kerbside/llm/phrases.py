"""Phrases whose words occur together far more often than each part would suggest.

Texts are cut into pieces at punctuation and line breaks.  Every word begins a
suffix of its piece, and a phrase occurs as often as suffixes begin with it.

1. Hashes of leading words are counted over all texts.  Those that occur often
   enough set bits in a filter of fixed size.
2. Each slice of text sorts pointers to its suffixes by a three-way quicksort,
   first by language, then word by word.  Equal partitions are phrases and
   their sizes counts.  Before each further word, suffixes go whose leading
   words are rare, so the sort soon handles only phrases that may be frequent.
3. Counts are summed over all slices, and the parts of each frequent phrase
   are looked up among them.

The filter only saves work: what it lets pass by chance is dropped in step 3.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.frequent_keys import frequent
from kerbside.llm.tables import staged
from kerbside.llm.text_arrays import IS_SPACE, LOWER, mix, slices, words

LONGEST = 3
#: Where a piece ends, besides the places where a word does.
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
#: Texts are sorted in slices of about this many bytes.
SLICE_BYTES = 8_000_000
LOTS = 64
UNKNOWN = "und"
_STEP = np.uint64(0xA0761D6478BD642F)




def partition(symbol: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by ``symbol`` within the runs that start at ``begins``: the order, and where equal partitions start.

    A three-way quicksort of all runs side by side.  Each step deals every
    open run into what lies below, at and above one of its symbols.  The
    middle part is finished, the other two are open runs of the next step.
    """
    order, edge = np.empty(len(symbol), np.int64), np.zeros(len(symbol), bool)
    at = item = np.arange(len(symbol))
    start = begins
    while len(at):
        size = np.diff(start, append=len(at))
        run = np.repeat(np.arange(len(start)), size)
        own = symbol[item]
        pivot = np.repeat(own[start + size // 2], size)
        part = (own >= pivot).astype(np.int8) + (own > pivot)
        inner = np.arange(len(at)) - np.repeat(start, size)
        slot = sum((inner >= np.repeat(np.add.reduceat(part <= k, start, dtype=np.int64), size)).astype(np.int8) for k in (0, 1))
        moved = np.empty_like(item)
        for k in range(3):
            moved[slot == k] = item[part == k]
        new = np.diff(3 * run + slot, prepend=-1) != 0
        edge[at[new]] = True
        middle = slot == 1
        order[at[middle]] = moved[middle]
        at, item, start = at[~middle], moved[~middle], np.flatnonzero(new[~middle])
    return order, np.flatnonzero(edge)


class Suffixes:
    """Pointers to all words in a slice of text, each the start of a suffix of its piece."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.words = w = words(batch.column("text"), IS_SPACE | BREAKS)
        lang = batch.column("lang").dictionary_encode()
        self.langs, self.lang = lang.dictionary, lang.indices.to_numpy()[w.text].astype(np.uint64)
        self.hash, n = w.hashes(), len(w.start)
        piece = np.append(0, np.cumsum(BREAKS[w.data]))[w.start]
        joined = (piece[1:] == piece[:-1]) & (w.text[1:] == w.text[:-1])
        #: How many words a suffix has, up to ``LONGEST``.
        self.length = np.ones(n, np.int8)
        for _ in range(LONGEST - 1):
            self.length[:-1] = np.where(joined, np.minimum(self.length[1:] + 1, LONGEST), 1)
        seed = np.array([zlib.crc32(x.encode()) for x in self.langs.to_pylist()] or [0], np.uint64)
        #: A hash of language and first word, of the first two words, and so on; it only counts where a suffix is that long.
        self.lead = [mix(seed[self.lang.astype(np.int64)] * _STEP + self.hash)]
        for k in range(1, LONGEST):
            self.lead.append(mix(self.lead[-1] * _STEP + np.roll(self.hash, -k)))

    def leads(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all phrases, and how often each occurs."""
        return np.unique(np.concatenate([x[self.length > k] for k, x in enumerate(self.lead)]), return_counts=True)

    def spelled(self, at: np.ndarray, n: int) -> pa.Array:
        """The first ``n`` words of each suffix in ``at``, A-Z lowered, a space between them."""
        if not n:
            return pa.array([""] * len(at), pa.string())
        w, inside = self.words, ~(IS_SPACE | BREAKS)[self.words.data]
        ends = np.append(0, np.cumsum(w.end - w.start)).astype(np.int32)
        each = pa.StringArray.from_buffers(len(w.start), pa.py_buffer(ends), pa.py_buffer(LOWER[w.data[inside]]))
        return pc.binary_join_element_wise(*(each.take(pa.array(at + k)) for k in range(n)), " ")

    def counts(self, may: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Phrases and their counts, and for each language the number of all words as that of an empty phrase.

        ``may`` tells of hashes whether their words may be frequent.
        """
        order, begins = partition(self.lang, np.zeros(min(1, len(self.lang)), np.int64))
        for n in range(LONGEST + 1):
            if n:
                kept = may(self.lead[n - 1][order]) & (self.length[order] >= n)
                run = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(order)))[kept]
                order = order[kept]
                inner, begins = partition(self.hash[order + n - 1], np.flatnonzero(np.diff(run, prepend=-1)))
                order = order[inner]
            some = order[begins]
            yield pa.record_batch([
                self.langs.take(pa.array(self.lang[some].astype(np.int64))), pa.array(np.full(len(some), n, np.int32)),
                self.spelled(some, n), pa.array(np.diff(begins, append=len(order))),
            ], ["lang", "words", "phrase", "n"])


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of all phrases of up to ``LONGEST`` words that occur ``least`` times.

    An empty phrase counts all words of its language.
    """
    may = frequent(docs, lambda batch: Suffixes(batch).leads(), least, SLICE_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            yield from Suffixes(batch).counts(may)

    counts = docs.mapInArrow(count, "lang string, words int, phrase string, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return staged(counts.where((F.col("n") >= least) | (F.col("words") == 0)))


def _cut(first: Column, n: Column) -> Column:
    """``n`` words of ``phrase`` from the ``first``, which counts from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, n), " ")


def _scored(counts: DataFrame) -> DataFrame:
    """Add the cut that explains each phrase best: ``score``, and the counts ``l`` and ``r`` of its parts."""
    left, right = (counts.where(f"words between 1 and {LONGEST - 1}").select("lang", F.col("phrase").alias(part), F.col("n").alias(n)) for part, n in (("head", "l"), ("tail", "r")))
    cuts = counts.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("head", _cut(F.lit(1), F.col("k"))).withColumn("tail", _cut(F.col("k") + 1, F.col("words") - F.col("k")))
    # Whole-number division of decimals is exact for counts of up to 16 digits.
    score = F.expr("cast(n as decimal(16,0)) * cast(n as decimal(16,0)) * 1000000BD div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))")
    cuts = cuts.join(left, ["lang", "head"]).join(right, ["lang", "tail"]).withColumn("cut", F.struct(score.alias("score"), "k", "l", "r"))
    return cuts.groupBy("lang", "words", "phrase", "n").agg(F.min("cut").alias("cut")).select("lang", "words", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")


def _around(counts: DataFrame) -> DataFrame:
    """``around``: how often the most frequent longer phrase around each phrase occurs."""
    size = F.explode(F.sequence(F.lit(2), F.col("words") - 1))
    inner = counts.where("words > 2").withColumn("size", size).withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    return inner.select("lang", _cut(F.col("first"), F.col("size")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, absorbed: int = 50) -> DataFrame:
    """The strongest phrases of two and three words of each language.

    ``docs`` needs ``text`` and ``lang``; other columns are not read.  A null
    text is empty, a null language is ``und``.  A phrase that occurs ``least``
    times is cut in two where this explains it best, and scores a million times
    ``a * a / (l * r)``: ``a``, ``l`` and ``r`` count the phrase, its first and
    its second part.  A phrase goes if one longer phrase around it makes up
    ``absorbed`` percent of its occurrences.

    Returns for each language the first ``top`` phrases by score, count and
    spelling: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = phrase_counts(docs, least)
    kept = _scored(counts).join(_around(counts), ["lang", "phrase"], "left").where(f"around is null or 100 * around < {absorbed} * a")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's first phrases are among the first of each of its lots, so no task ranks a whole language.
    lots = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(LOTS))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(lots)).where(F.col("rank") <= top)
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return first.join(counts.where("words = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
