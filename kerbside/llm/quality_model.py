"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

The score of a feature vector x with weights w and factors V is

    b + sum_i w_i x_i + 1/2 sum_f ((sum_i V_if x_i)^2 - sum_i V_if^2 x_i^2)

so all pairwise interactions cost no more than one pass over the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.text_arrays import slices, words

#: Word buckets; the numbers after them belong to statistics and metadata.
WORDS = 1 << 16
BINS = 16
STATISTICS = 9
METADATA = 8
SIZE = WORDS + (STATISTICS + METADATA) * BINS
FACTORS = 8

_UPPER, _LOWER, _SYMBOL, _LINE = (np.zeros(257, np.int64) for _ in range(4))
_UPPER[65:91] = 1
_LOWER[97:123] = 1
_SYMBOL[[k for k in range(33, 127) if not chr(k).isalnum() and chr(k) not in ".,'-"]] = 1
_LINE[10] = 1


def _per_text(marks: np.ndarray, begins: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(marks)))
    return total[begins[1:]] - total[begins[:-1]]


def _log_bin(x: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(x, 0) + 1), BINS - 1)


def features(text: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and where each text's features begin.

    Words weigh by the logarithm of their count and have unit length
    together.  A statistic is one of ``BINS`` bins; so is the size of each
    metadata number, with a bin of its own for null.
    """
    w = words(text)
    n, owner = len(w.first) - 1, w.text
    count = np.maximum(w.counts, 1)
    size = np.maximum(np.diff(w.offset), 1)
    plain = w.hashes(lower=False)
    bucket = (w.hashes() % np.uint64(WORDS)).astype(np.int64)
    key, times = np.unique(owner * WORDS + bucket, return_counts=True)
    key_text, key_bucket = key // WORDS, key % WORDS
    value = 1 + np.log(times)
    norm = np.sqrt(np.bincount(key_text, value**2, n))
    value = value / np.maximum(norm, 1e-9)[key_text]

    again = np.zeros(len(plain), np.int64)
    again[1:] = (plain[1:] == plain[:-1]) & (owner[1:] == owner[:-1])
    single = (w.end - w.start == 1) & (_SYMBOL[w.data[w.start]] == 1) if len(plain) else np.zeros(0, bool)
    upper, lower = (_per_text(m[w.data], w.offset) for m in (_UPPER, _LOWER))

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.minimum(part / np.maximum(whole, 1) * BINS, BINS - 1)

    symbols = _per_text(_SYMBOL[w.data], w.offset)
    bins = [
        _log_bin(w.counts), np.minimum(size / count, BINS - 1), share(upper, upper + lower), share(3 * symbols, size), share(_per_text(again, w.first), count),
        share(np.bincount(key_text, minlength=n), count), share(_per_text(single, w.first), count), _log_bin(_per_text(_LINE[w.data], w.offset)), share(20 * symbols, size),
    ]
    for m in metadata[:METADATA]:
        bins.append(np.where(pc.is_null(m).to_numpy(zero_copy_only=False), BINS - 1, np.minimum(_log_bin(m.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)), BINS - 2)))
    extra = np.stack([WORDS + BINS * k + b.astype(np.int64) for k, b in enumerate(bins)], 1)

    all_text = np.concatenate((key_text, np.repeat(np.arange(n), len(bins))))
    order = np.argsort(all_text, kind="stable")
    number = np.concatenate((key_bucket, extra.ravel()))[order]
    value = np.concatenate((value, np.full(extra.size, 0.5)))[order].astype(np.float32)
    return number, value, np.searchsorted(all_text[order], np.arange(n + 1))


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, number: np.ndarray, value: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each text.  Every text has features, so no run is empty."""
        if len(begins) < 2:
            return np.zeros(0)
        part = self.factors[number] * value[:, None]
        at = begins[:-1]
        both = np.add.reduceat(part, at) ** 2 - np.add.reduceat(part**2, at)
        z = self.bias + np.add.reduceat(self.weights[number] * value, at) + both.sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 12, rate: float = 0.05, decay: float = 1e-4, batch: int = 64) -> Machine:
    """Fit by adaptive gradient steps on the logistic loss; the same rows give the same machine."""
    rng = np.random.default_rng(11)
    m = Machine(0.0, np.zeros(SIZE, np.float32), rng.normal(0, 0.02, (SIZE, FACTORS)).astype(np.float32))
    seen_w, seen_v, seen_b = np.full(SIZE, 1e-6, np.float32), np.full((SIZE, FACTORS), 1e-6, np.float32), 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for k in range(0, len(order), batch):
            some = [rows[j] for j in order[k : k + batch]]
            number, value = (np.concatenate([r[c] for r in some]) for c in (0, 1))
            size = np.array([len(r[0]) for r in some])
            at = np.cumsum(size) - size
            off = m.score(number, value, np.append(at, len(number))) - np.array([r[2] for r in some])
            each = (np.repeat(off, size) * value / len(some)).astype(np.float32)
            part = m.factors[number] * value[:, None]
            rest = np.repeat(np.add.reduceat(part, at), size, axis=0) - part
            used, place = np.unique(number, return_inverse=True)
            step_w = np.bincount(place, each, len(used)) + decay * m.weights[used]
            step_v = np.stack([np.bincount(place, each * rest[:, f], len(used)) for f in range(FACTORS)], 1) + decay * m.factors[used]
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            seen_b += off.mean() ** 2
            m.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            m.factors[used] -= rate * step_v / np.sqrt(seen_v[used])
            m.bias -= rate * off.mean() / np.sqrt(seen_b)
    return m


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), most_rows: int = 6_000) -> Machine:
    """Fit a machine to ``labels`` (``doc_id``, ``label`` 0 or 1) of texts in ``docs``.

    At most ``most_rows`` labelled documents are used, picked by a hash of
    their id, so that what reaches the driver has a fixed bound.  Rows with a
    null id or label are left out.  Without any label the machine scores 0.5.
    """
    chosen = labels.where("doc_id is not null and label is not null").select(F.col("doc_id").alias("doc_id"), F.col("label").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            number, value, begins = features(batch.column("text"), [batch.column(c) for c in metadata])
            yield pa.record_batch([
                pa.array([number[a:b].astype("<u4").tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)], pa.binary()),
                pa.array([value[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)], pa.binary()), batch.column("label"),
            ], ["number", "value", "label"])

    picked = docs.select("doc_id", F.col("text").cast("string").alias("text"), *(F.col(c).cast("double").alias(c) for c in metadata)).join(F.broadcast(chosen), "doc_id")
    rows = picked.drop("doc_id").mapInArrow(run, "number binary, value binary, label int").collect()
    data = sorted((bytes(r.number), bytes(r.value), r.label) for r in rows)
    return fit([(np.frombuffer(a, "<u4").astype(np.int64), np.frombuffer(b, np.float32), y) for a, b, y in data])


def scorer(docs: DataFrame, machine: Machine, metadata: tuple[str, ...] = ()) -> Column:
    """A column with the score of each row of ``docs``, 0 to 1; a null text is an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(machine)  # its size is fixed: SIZE * (FACTORS + 1) numbers

    @F.arrow_udf("double")
    def score(text: pa.Array, *numbers: pa.Array) -> pa.Array:
        batch = pa.record_batch([text, *numbers], ["text", *metadata])
        found = [sent.value.score(*features(b.column("text"), [b.column(c) for c in metadata])) for b in slices(iter([batch]))]
        return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return score(F.col("text").cast("string"), *(F.col(c).cast("double") for c in metadata))
