"""Scores texts by a hierarchical Pitman-Yor language model of word pairs.

The word that precedes a token is its context.  Each context is a restaurant
whose customers are the words that follow it: customers of one word sit at one
or more tables, and each table sends a customer to the parent, which all
contexts share.  So a word's chance after a context mixes what was seen there
with how many different contexts the word follows.  Every pair is seated, once
seen ones included: these always have one table, so only their number matters
until chances are told.

Seating is sampled by Gibbs: a word's customers in a restaurant leave together
and are seated anew, given all others.  Chances depend on the number of their
tables alone, and are linear in it, so the average over the samples gives the
averaged chances.

The model is a table of words and pairs, as large as the texts make it.  To
score, each slice of text asks for its distinct words and pairs, with the rows
that hold them, and answers are summed by row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.tables import staged
from kerbside.llm.text_arrays import mix, slices, words

#: Discount and strength of the context restaurants, and of their parent.
DISCOUNT, STRENGTH = 0.7, 2.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 10.0
#: Times that counts go up and down between restaurants, and seatings drawn for each dish in the last of them.
ROUNDS, SAMPLES = 2, 8
#: Up to so many customers of a dish, all ways to seat them are weighed.
EXACT = 150
SLICE_BYTES = 8_000_000
#: Rows of a slice are numbered in 16 bits.
MOST_ROWS = 32_000
_END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0xA0761D6478BD642F)


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * _STEP + word)


class Tokens:
    """The words of all texts in a batch and an end after each, as hashes; ``row`` is a token's text."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        w = words(batch.column("text"))
        n = len(w.first) - 1
        self.row = np.repeat(np.arange(n), w.counts + 1)
        self.word = np.full(len(self.row), _END)
        self.word[np.arange(len(w.start)) + w.text] = w.hashes()
        #: Texts begin after an end.
        self.before = np.append(_END, self.word[:-1])
        self.pair = _pair_key(self.before, self.word)


def _grouped(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts equal keys together, stable, and where each key starts."""
    order = np.argsort(key, kind="stable")
    return order, np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]) != 0)


def _seen(docs: DataFrame) -> DataFrame:
    """How often each word (``before`` is null) and each pair occurs in the texts to learn from."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            t = Tokens(batch)
            word, n = np.unique(t.word, return_counts=True)
            yield pa.record_batch([pa.nulls(len(word), pa.int64()), pa.array(word.view(np.int64)), pa.array(n)], ["before", "word", "n"])
            order, begins = _grouped(t.pair)
            one = order[begins]
            yield pa.record_batch([pa.array(t.before[one].view(np.int64)), pa.array(t.word[one].view(np.int64)), pa.array(np.diff(begins, append=len(order)))], ["before", "word", "n"])

    return staged(docs.where("learn").mapInArrow(count, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n")))


@cache
def _ways(discount: float) -> np.ndarray:
    """Logs of the weights of all ways to seat up to ``EXACT`` customers (rows) at so many tables (columns)."""
    out = np.full((EXACT + 1, EXACT + 1), -np.inf)
    out[1, 1] = 0
    for n in range(1, EXACT):
        t = np.arange(1, n + 2)
        out[n + 1, 1 : n + 2] = np.logaddexp(out[n, 1 : n + 2] + np.log(np.maximum(n - discount * t, 1e-300)), out[n, : n + 1])
    return out


def mean_tables(customers: np.ndarray, fresh: np.ndarray, discount: float, seed: int) -> np.ndarray:
    """The average number of tables of each dish over ``SAMPLES`` draws, given all others.

    ``fresh`` is the weight of opening a table.  With many customers, the
    tables after the first follow a Poisson law, whatever their number.
    """
    rng = np.random.default_rng(seed)
    out = np.minimum(1 + rng.poisson(fresh / discount, (SAMPLES, len(fresh))), customers).mean(axis=0)
    for n in np.unique(customers[customers <= EXACT]):
        at, t = np.flatnonzero(customers == n), np.arange(1, n + 1)
        weight = _ways(discount)[n, 1 : n + 1] + t * np.log(fresh[at])[:, None]
        chance = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
        out[at] = 1 + sum((chance < u[:, None] * chance[:, -1:]).sum(axis=1) for u in rng.random((SAMPLES, len(at)))) / SAMPLES
    return out


def _seat(dishes: DataFrame, fresh: Column, discount: float) -> DataFrame:
    """Fill ``tables`` for rows with ``n`` customers each; ``fresh`` is the weight of opening a table."""
    plain = [c for c in dishes.columns if c not in ("tables", "fresh")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, new = (np.asarray(batch.column(c)) for c in ("n", "fresh"))
            yield pa.record_batch([*map(batch.column, plain), pa.array(mean_tables(n, new, discount, len(n)))], [*plain, "tables"])

    types = dict(dishes.dtypes)
    return dishes.select(*plain, fresh.alias("fresh")).mapInArrow(run, ", ".join(f"{c} {types[c]}" for c in plain) + ", tables double")


@dataclass
class Model:
    """``entries`` are words and pairs, by the same ``key`` as in ``Tokens``.

    ``gain`` is what an entry adds to the log of a text's chance: a word its
    own chance and what it leaves to the parent as a context, a pair what its
    context adds to that.  ``plain`` is a word's log chance by counts alone.
    """

    entries: DataFrame
    unknown_gain: float
    unknown_plain: float
    tokens: int


def learn(docs: DataFrame) -> Model:
    """The model of the texts where ``learn`` holds."""
    seen = _seen(docs)
    words, every = seen.where("before is null").select("word", F.col("n").alias("count")), seen.where("before is not null").withColumn("tables", F.lit(1.0))
    # A pair seen once has one table whatever the others do.
    pairs, once = every.where("n > 1"), every.where("n = 1")
    single = staged(once.groupBy("before").agg(F.sum("tables").alias("open")))
    total, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    root_tables, room = float(kinds), ROOT_STRENGTH

    def parent(pairs: DataFrame) -> DataFrame:
        """The chance of each word in the parent, seated with what the contexts send there."""
        nonlocal root_tables, room
        kept = pairs.groupBy("word").agg(F.sum(F.col("n") - F.col("tables")).alias("kept"))
        sent = words.join(kept, "word", "left").withColumn("n", F.greatest(F.lit(1), F.round(F.col("count") - F.coalesce("kept", F.lit(0.0)))).cast("long")).drop("kept")
        seated = staged(_seat(sent, F.lit((ROOT_STRENGTH + ROOT_DISCOUNT * root_tables) / (kinds + 1)), ROOT_DISCOUNT))
        customers, root_tables = seated.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("tables"), F.lit(0.0))).first()
        room = ROOT_STRENGTH + customers
        return seated.withColumn("chance", (F.col("n") - ROOT_DISCOUNT * F.col("tables") + new()) / room).select("word", "count", "chance")

    def new() -> float:
        """The weight in the parent of any one word, unknown ones as a whole included."""
        return (ROOT_STRENGTH + ROOT_DISCOUNT * root_tables) / (kinds + 1)

    def contexts(pairs: DataFrame) -> DataFrame:
        """``passed``: the weight of asking the parent."""
        opened = pairs.groupBy("before").agg(F.sum("tables").alias("open")).unionByName(single)
        held = opened.groupBy(F.col("before").alias("word")).agg(F.sum("open").alias("open")).join(words, "word")
        passed = STRENGTH + DISCOUNT * F.col("open")
        return held.select(F.col("word").alias("before"), passed.alias("passed"), (passed / (STRENGTH + F.col("count"))).alias("left"))

    for _ in range(ROUNDS):
        known = pairs.join(parent(pairs).select("word", "chance"), "word").join(contexts(pairs), "before")
        others = F.col("passed") - DISCOUNT * F.col("tables")
        pairs = staged(_seat(known.select("before", "word", "n", "tables", (others * F.col("chance")).alias("fresh")), F.col("fresh"), DISCOUNT))

    top, held = parent(pairs), contexts(pairs)
    left = F.coalesce(F.log10("left"), F.lit(0.0))
    alone = top.join(held.withColumnRenamed("before", "word"), "word", "left").select(
        F.col("word").alias("key"), (F.log10("chance") + left).alias("gain"), F.log10((F.col("count") + 1) / F.lit(float(total + kinds + 1))).alias("plain"))
    more = F.log10(1 + (F.col("n") - DISCOUNT * F.col("tables")) / (F.col("passed") * F.col("chance")))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, word = (np.asarray(batch.column(c)).view(np.uint64) for c in ("before", "word"))
            yield pa.record_batch([pa.array(_pair_key(before, word).view(np.int64)), batch.column("gain"), pa.nulls(len(batch), pa.float64())], ["key", "gain", "plain"])

    after = pairs.unionByName(once).join(top.select("word", "chance"), "word").join(held, "before").select("before", "word", more.alias("gain")).mapInArrow(keyed, "key long, gain double, plain double")
    return Model(alone.unionByName(after), math.log10(new() / room), -math.log10(total + kinds + 1), total)


def _asked(docs: DataFrame) -> DataFrame:
    """The distinct words and pairs of each slice of text, with the rows that hold them, once for each time.

    The entry for the end of texts, which every text has, also tells the ids
    of the slice's documents.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(x.slice(a, MOST_ROWS) for x in slices(batches, size=SLICE_BYTES) for a in range(0, len(x), MOST_ROWS)):
            t, part = Tokens(batch), (TaskContext.get().partitionId() << 32) + k
            for alone, key in ((True, t.word), (False, t.pair)):
                at, begins = _grouped(key)
                one = key[at[begins]]
                rows = pa.ListArray.from_arrays(pa.array(np.append(begins, len(at)).astype(np.int32)), pa.array(t.row[at].astype(np.int16)))
                ends = np.append(0, np.cumsum((one == _END) & alone)) * len(batch)
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), batch.column("doc_id").slice(0, ends[-1]))
                yield pa.record_batch([pa.array(np.full(len(one), part)), pa.array(np.full(len(one), alone)), pa.array(one.view(np.int64)), rows, ids], ["slice", "alone", "key", "rows", "ids"])

    return docs.mapInArrow(ask, "slice long, alone boolean, key long, rows array<short>, ids array<long>")


def score(docs: DataFrame, learns: Column) -> DataFrame:
    """The chance of every text under a model of those where ``learns`` holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Tokens
    are words parted by white space, A-Z lowered, and one end; a null text is
    empty and has only its end.  Where ``learns`` is null it does not hold.
    Returns a row for each document, repeated ones included: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that occur in the texts learned from),
    ``train_tokens``, ``base_score`` (log10 of the chance by counts alone) and
    ``score`` (log10 of the model's chance).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(learns, F.lit(False)).alias("learn"))
    model = learn(docs)
    found = _asked(docs).join(model.entries, "key", "left")
    alone = F.col("alone")
    found = found.select(
        "slice", F.posexplode("rows").alias("at", "row"), F.get("ids", F.col("at")).alias("doc_id"), alone.cast("long").alias("token"), (alone & F.col("gain").isNotNull()).cast("long").alias("known"),
        F.coalesce("gain", F.when(alone, model.unknown_gain).otherwise(0.0)).alias("gain"), F.coalesce("plain", F.when(alone, model.unknown_plain).otherwise(0.0)).alias("plain"))
    sums = found.groupBy("slice", "row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("token").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("plain").alias("base_score"), F.sum("gain").alias("score"))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
