"""A filter of fixed size that passes all 64-bit keys of a corpus that occur often enough, and few others.

Keys are cut to 32 bits and counted up to the limit asked for.  Slices send
theirs in order, two bytes each, to the task that counts their range; its
counters take the same memory however many keys arrive.  What the filter
passes by chance has to be dropped by an exact count later.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.llm.text_arrays import slices

#: Counters of a range take 16 MB; a task counts several ranges, one after the other.
RANGES, TASKS = 256, 64
#: The filter has two to the power of this many bits: 16 MB.
FILTER_BITS = 27
_HIGH = (1 << 16) // RANGES


def _sent(keys: np.ndarray, n: np.ndarray, least: int) -> pa.RecordBatch:
    """A row for each range: how many keys have each upper half, their lower halves, and their counts."""
    short, first = np.unique(keys >> np.uint64(32), return_index=True)
    n = np.minimum(np.add.reduceat(n, first), least).astype(np.uint8) if len(n) else n.astype(np.uint8)
    high = np.bincount((short >> np.uint64(16)).astype(np.int64), minlength=1 << 16).astype("<u4")
    low, cut = short.astype("<u2"), np.append(0, np.cumsum(high.reshape(RANGES, -1).sum(axis=1, dtype=np.int64)))
    parts = [[x[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)] for x in (low, n)]
    return pa.record_batch([pa.array(range(RANGES), pa.int32()), pa.array([x.tobytes() for x in high.reshape(RANGES, -1)]), *map(pa.array, parts)], ["range", "high", "low", "n"])


def frequent(docs: DataFrame, keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], least: int, size: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that tells of keys whether they may occur ``least`` times.

    ``keys`` gives the distinct keys of a batch in ascending order, and their
    counts; batches hold about ``size`` bytes of text.  ``least`` is 255 at most.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=size):
            yield _sent(*keys(batch), least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen = None, np.zeros(_HIGH << 16, np.uint8)

        def bits() -> pa.RecordBatch:
            cells = (seen >= least).reshape(-1, 1 << 32 - FILTER_BITS).any(axis=1)
            return pa.record_batch([pa.array([now], pa.int32()), pa.array([np.packbits(cells).tobytes()])], ["range", "bits"])

        for batch in batches:
            for k, *parts in zip(*(batch.column(c).to_pylist() for c in ("range", "high", "low", "n")), strict=True):
                if k != now:
                    if now is not None:
                        yield bits()
                    now = k
                    seen[:] = 0
                high, low, n = map(np.frombuffer, parts, ("<u4", "<u2", np.uint8))
                at = (np.repeat(np.arange(_HIGH), high) << 16) + low
                seen[at] = np.minimum(seen[at].astype(np.int16) + n, least)
        if now is not None:
            yield bits()

    sent = docs.mapInArrow(send, "range int, high binary, low binary, n binary")
    found = sent.repartition(TASKS, "range").sortWithinPartitions("range").mapInArrow(count, "range int, bits binary")
    held = np.zeros((RANGES, (1 << FILTER_BITS) // 8 // RANGES), np.uint8)
    for r in found.toArrow().to_pylist():
        held[r["range"]] = np.frombuffer(r["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(held.ravel())

    def may(key: np.ndarray) -> np.ndarray:
        at = (key >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return (shared.value[at >> 3] & (128 >> (at & 7)).astype(np.uint8)) > 0

    return may
