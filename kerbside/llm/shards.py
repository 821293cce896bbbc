"""Dealing documents into shards of near equal bytes.

1. Keys are drawn with a chance that follows a document's size, and their
   quantiles split the key space into ranges of near equal bytes.
2. A range that still holds too much, because one text fills it, is divided
   again by document.
3. Ranges lie one after another; a document's place in bytes from the start
   decides its shard.

The key is a hash of the text, so equal texts stay in one shard unless they
alone would make shards uneven.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.tables import staged

#: Equal texts over this part of a shard are spread, since they would make shards uneven.
LARGEST_GROUP = 0.005
DRAWS_PER_RANGE = 40


def balanced_shards(docs: DataFrame, shards: int, rows_per_range: int = 500_000) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (its place in the shard) of each row.

    A document's size is its UTF-8 bytes plus one; a null text has none, like
    an empty one.  Repeated rows and rows without ``doc_id`` are placed like
    any other; which of fully equal rows gets which slot is arbitrary.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = staged(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        # 52 bits of the hash, which a double holds exactly.
        F.shiftrightunsigned(F.xxhash64(text), 12).cast("double").alias("key"),
    ))
    all_bytes, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = min(10_000, max(16 * shards, n // rows_per_range))
    chance = F.lit(float(ranges * DRAWS_PER_RANGE)) * F.col("size") / max(all_bytes, 1)
    lot = F.shiftrightunsigned(F.xxhash64("key", "doc_id", F.lit(1)), 12) / F.lit(float(2**52))
    drawn = sorted(r.key for r in rows.where(lot < chance).select("key").collect())
    cuts = sorted({drawn[len(drawn) * k // ranges] for k in range(1, ranges)}) if drawn else []
    splits = [-float("inf"), *cuts, float("inf")]
    if cuts:
        rows = Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(rows)
    else:
        rows = rows.withColumn("range", F.lit(0.0))

    # One text can fill a range: hot keys are divided by document, in as many parts as their size asks for.
    fair = max(all_bytes / shards, 1)
    hot = rows.groupBy("key").agg(F.sum("size").alias("held")).where(F.col("held") > LARGEST_GROUP * fair)
    parts = F.ceil(F.col("held") * ranges / max(all_bytes, 1))
    rows = (
        rows.join(F.broadcast(hot), "key", "left")  # at most shards / LARGEST_GROUP keys
        .withColumn("part", F.coalesce(1 + F.pmod(F.xxhash64("doc_id"), parts), F.lit(0)))
    )
    held = sorted((r.range, r.part, r.bytes, r.rows) for r in rows.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect())
    before, at, count = [], 0, 0
    for r, part, b, m in held:
        before.append((r, part, at, count))
        at, count = at + b, count + m
    before = rows.sparkSession.createDataFrame(before, "range double, part long, bytes_before long, rows_before long")

    lie = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    same = Window.partitionBy("range", "part", "key")
    placed = (
        rows.join(F.broadcast(before), ["range", "part"])  # a row for each range
        .withColumn("row", F.col("rows_before") + F.row_number().over(lie) - 1)
        .withColumn("at", F.col("bytes_before") + F.sum("size").over(lie.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"))
        .withColumn("at", F.when(F.col("part") == 0, F.min("at").over(same)).otherwise(F.col("at")))
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("at") / fair)).cast("int"))
    )
    placed = staged(placed.select("doc_id", "size", "text_crc32", "shard", "row"))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
