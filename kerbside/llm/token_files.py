"""Token ids of documents in compressed files, in document order, and back.

A folder of token files holds ``codebook`` (id, code length) and ``blocks``:
Parquet rows in document order, each a run of whole documents with their ids
packed by one prefix code that follows from the ids' counts over all
documents.  A block can be decoded alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.prefix_codes import Codebook, code_lengths
from kerbside.llm.ranges import ordered_ranges
from kerbside.llm.tables import staged
from kerbside.llm.text_arrays import binary_parts, slices
from kerbside.llm.word_tokens import encoder, id_width

#: A block closes once it has this many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 17
#: So much text is encoded at once: the more it is, the more words in it are met again.
TEXT_BYTES = 8_000_000
BLOCKS = "part int, block int, first_id long, doc_ids array<long>, lengths array<long>, packed binary"


def encode(docs: DataFrame, tokenizer: str, end_id: int, width: int = 4) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian numbers of ``width`` bytes) of every text, ``end_id`` last.

    A null text is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer, width), np.array([end_id], f"<u{width}").tobytes()
        for batch in slices(batches, size=TEXT_BYTES):
            ids = ids_of([x or "" for x in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), pa.array([x + end for x in ids], pa.binary())], ["doc_id", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, ids binary")


def _counts(width: int) -> Callable:
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            n = np.bincount(binary_parts(batch.column("ids"))[0].view(f"<u{width}"))
            if len(n) > len(total):
                total, n = n, total
            total[: len(n)] += n
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    return counts


def _pack(lengths: np.ndarray, before: list[int], width: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, held, size, part, block, first = Codebook(lengths), [], 0, None, 0, 0

        def close() -> pa.RecordBatch:
            ids = [np.frombuffer(x, f"<u{width}") for _, x in held]
            return pa.record_batch([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([first], pa.int64()),
                pa.array([[k for k, _ in held]], pa.list_(pa.int64())), pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                pa.array([book.pack(np.concatenate(ids))], pa.binary()),
            ], ["part", "block", "first_id", "doc_ids", "lengths", "packed"])

        for batch in batches:
            for p, k, x in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "ids")), strict=True):
                if held and (p != part or size >= BLOCK_IDS):
                    yield close()
                    block, first, held, size = block + 1, first + size, [], 0
                if p != part:
                    part, block, first = p, 0, before[p]
                held.append((k, x))
                size += len(x) // width
        if held:
            yield close()

    return pack


def write(tokens: DataFrame, path: str, width: int = 4) -> None:
    """Write ``doc_id``, ``ids`` (numbers of ``width`` bytes) as token files in ascending ``doc_id`` order, to a new folder.

    Rows without ``doc_id`` come first; rows that share one follow each other
    in the order of their ids' bytes.
    """
    ranges = ordered_ranges(tokens, "doc_id")
    tokens = ranges.number(tokens, "doc_id", "part")
    parts = tokens.groupBy("part").agg(F.sum(F.length("ids") / width).cast("long")).collect()
    before = np.concatenate(([0], np.cumsum([dict(parts).get(k, 0) for k in range(ranges.count)]))).tolist()
    counts = tokens.select("ids").mapInArrow(_counts(width), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(max((r.id for r in counts), default=0) + 1, np.int64)
    for r in counts:
        total[r.id] = r.n
    longest = max(16, int(np.count_nonzero(total) - 1).bit_length() + 2)
    lengths = code_lengths(total, longest)

    spark = tokens.sparkSession
    book = [(int(k), int(lengths[k])) for k in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "id long, bits int").coalesce(1).write.parquet(f"{path}/codebook")
    (
        tokens.repartition("part").sortWithinPartitions("part", F.col("doc_id").asc_nulls_first(), "ids")
        .mapInArrow(_pack(lengths, before, width), BLOCKS)
        .write.option("compression", "none").parquet(f"{path}/blocks")
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document in token files."""
    book = spark.read.parquet(f"{path}/codebook").collect()
    lengths = np.zeros(max((r.id for r in book), default=0) + 1, np.uint8)
    for r in book:
        lengths[r.id] = r.bits

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codebook(lengths)
        for batch in batches:
            for k in range(len(batch)):
                ids = codes.unpack(batch.column("packed")[k].as_py()).astype("<u4")
                n = np.array(batch.column("lengths")[k].as_py(), np.int64)
                end = np.cumsum(n)
                yield pa.record_batch([
                    pa.array(batch.column("doc_ids")[k].as_py(), pa.int64()), pa.array(end - n + batch.column("first_id")[k].as_py()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(end - n, end, strict=True)], pa.binary()),
                ], ["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    return blocks.mapInArrow(unpack, "doc_id long, start long, ids binary")


def digests(tokens: DataFrame) -> DataFrame:
    """``n_tokens`` and ``ids_crc32`` in place of the ids."""
    return tokens.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def stored_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> DataFrame:
    """Encode every text, write token files to ``path`` and read them back."""
    width = id_width(tokenizer, end_id)
    write(staged(encode(docs, tokenizer, end_id, width)), path, width)
    return read(docs.sparkSession, path)
