"""Best-fit packing of documents into sequences, keeping sources and copies apart.

A sequence holds at most one document of a source and one of a group of
copies.  Documents are dealt at random into lots of bounded size, and lots
are packed side by side.  Within a lot the longest come first, and each goes
to the fullest sequence that has room and no conflict: open sequences lie in
order of the room left, and the search walks up from the first that is large
enough.  What is longer than a sequence is cut into whole sequences and a rest.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_BITS = 1024
GROUP_BITS = 4096
PLACES = "lot int, doc_id long, piece int, first_unit long, units long, sequence int, at long, source string"


def best_fit(sizes: list[int], conflicts: list[int], room: int) -> list[tuple[int, int]]:
    """The bin and the place in it of each item, in the order given.

    ``conflicts`` are bitmaps; items that share a bit never share a bin.
    """
    bins, order, taken, out = 0, [], {}, []
    for size, bits in zip(sizes, conflicts, strict=True):
        k = bisect_left(order, (size, -1))
        while k < len(order) and taken[order[k][1]] & bits:
            k += 1
        if k < len(order):
            left, b = order.pop(k)
        else:
            left, b, bins = room, bins, bins + 1
            taken[b] = 0
        out.append((b, room - left))
        taken[b] |= bits
        if left > size:
            insort(order, (left - size, b))
    return out


def _bits(source: str | None, group: int) -> int:
    """One bit for the source and one for the group; two that share a bit by chance are kept apart as well."""
    own = 0 if source is None else 1 << crc32(source.encode()) % SOURCE_BITS
    return own | 1 << SOURCE_BITS + group % GROUP_BITS


def pack(docs: DataFrame, room: int = 2048, lot_rows: int = 8_000, clusters: DataFrame | None = None) -> DataFrame:
    """Where each piece of each document goes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Units are words parted
    by white space, and one more that ends a document.  Returns ``lot`` and
    ``sequence`` (together they name a sequence), ``doc_id``, ``piece``,
    ``first_unit`` and ``units`` (the part of the document), ``at`` (the place
    in the sequence) and ``source``.  Copies are documents with the same
    ``component_id`` in ``clusters``, which has a row for each ``doc_id``; those
    without one there are copies where their texts are equal.  A null text is empty and takes one unit; a null source conflicts with none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.xxhash64(text).alias("group"),
        (F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+", -1), "")) + 1).cast("long").alias("size"),
    )
    lots = max(1, -(-docs.count() // lot_rows))
    lot = F.pmod(F.xxhash64("doc_id", "group", F.monotonically_increasing_id()), F.lit(lots)).cast("int")
    sized = sized.withColumn("lot", lot)
    if clusters is not None:
        # Joined when texts are measured, so that they aren't shuffled.
        clusters = clusters.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("component_id").cast("long").alias("component_id"))
        sized = sized.join(clusters, "doc_id", "left").withColumn("group", F.coalesce("component_id", "group")).drop("component_id")

    def fill(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values(["doc_id", "size", "group"], kind="stable")
        items = []
        for r in lot.itertuples(index=False):
            k = None if pd.isna(r.doc_id) else int(r.doc_id)
            source = None if pd.isna(r.source) else r.source
            for piece, first in enumerate(range(0, r.size, room)):
                items.append((min(room, r.size - first), k, piece, first, source, r.group))
        items.sort(key=lambda x: -x[0])
        where = best_fit([x[0] for x in items], [_bits(x[4], x[5]) for x in items], room)
        return pd.DataFrame({
            "lot": lot["lot"].iloc[0], "doc_id": pd.array([x[1] for x in items], "Int64"), "piece": [x[2] for x in items], "first_unit": [x[3] for x in items],
            "units": [x[0] for x in items], "sequence": [b for b, _ in where], "at": [a for _, a in where], "source": [x[4] for x in items],
        })

    return sized.groupBy("lot").applyInPandas(fill, PLACES)
