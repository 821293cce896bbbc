"""Shapefile sets held in binary columns, decoded a whole set at a time.

A set is a row with the contents of its ``.shp``, ``.shx`` and ``.dbf`` file.
``read_sets`` takes such rows from any folder that Spark can read, or they
come from a table.  Records are decoded by numpy over all records of a set at
once: offsets from the index give each record's counts of parts and points,
and one gather gives all coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.schemas import GEOMETRY

FILES = ("shp", "shx", "dbf")
HEADER_WORDS = 25
LINE_KINDS = pa.array(["LineString", "MultiLineString"])


def read_sets(spark: SparkSession, path: str) -> DataFrame:
    """The shapefile sets in a folder: ``name`` and the content of the three files; incomplete sets are left out."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{shp,shx,dbf}").load(path)
    parts = F.regexp_extract("path", r"^(.*)\.(\w+)$", 1), F.regexp_extract("path", r"^(.*)\.(\w+)$", 2)
    held = files.select(parts[0].alias("name"), parts[1].alias("kind"), "content")
    sets = held.groupBy("name").agg(*(F.max(F.when(F.col("kind") == k, F.col("content"))).alias(k) for k in FILES))
    return sets.dropna(subset=list(FILES))


def _table(dbf: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The records of a dBase file as a structured array of bytes, and which of them are deleted."""
    n, start, size = (int(np.frombuffer(dbf, kind, 1, at)[0]) for kind, at in (("<u4", 4), ("<u2", 8), ("<u2", 10)))
    fields = [("deleted", "S1")]
    for at in range(32, start - 1, 32):
        if dbf[at] == 0x0D:
            break
        # Text longer than 255 characters keeps the rest of its length where numbers have their decimals.
        width = dbf[at + 16] + (256 * dbf[at + 17] if dbf[at + 11 : at + 12] == b"C" else 0)
        fields.append((dbf[at : at + 11].split(b"\0")[0].decode("ascii"), f"S{width}"))
    rows = np.frombuffer(dbf, np.dtype({"names": [f[0] for f in fields], "formats": [f[1] for f in fields], "itemsize": size}), n, start)
    return rows, rows["deleted"] == b"*"


def _spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[k]`` numbers from ``first[k]`` on, for each k."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def _lines(shp: bytes, shx: bytes, srid: int, kept: np.ndarray) -> pa.StructArray:
    """The polylines of the records that are ``kept``; a null shape is null."""
    words = np.frombuffer(shp[: len(shp) // 4 * 4], "<i4")
    # Offsets count 16-bit words; a record's content follows two numbers.
    at = np.frombuffer(shx, ">i4", offset=4 * HEADER_WORDS)[::2].astype(np.int64)[kept] // 2 + 2
    kind = words[at]
    if not np.isin(kind, (0, 3)).all():
        raise ValueError(f"only polylines can be read, not shape type {kind[~np.isin(kind, (0, 3))][0]}")
    there = at[kind == 3]
    parts, points = (np.zeros(len(at), np.int64) for _ in range(2))
    parts[kind == 3], points[kind == 3] = words[there + 9], words[there + 10]
    first = words[_spread(at + 11, parts)] + np.repeat(np.cumsum(points) - points, parts)
    xy = np.ascontiguousarray(words[_spread(at + 11 + parts, 4 * points)]).view("<f8").reshape(-1, 2)
    vertices = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], ["x", "y"])
    ends = np.append(first, len(xy)).astype(np.int32)
    rings = pa.ListArray.from_arrays(pa.array(ends), vertices)
    every = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(parts)).astype(np.int32)), rings)
    fields = [LINE_KINDS.take(pa.array((parts > 1).astype(int))), pa.array(np.full(len(at), srid, np.int32)), every]
    return pa.StructArray.from_arrays(fields, ["kind", "srid", "parts"], mask=pa.array(kind == 0))


def street_records(sets: DataFrame, fields: list[str], srid: int = 2263) -> DataFrame:
    """The polylines in shapefile ``sets`` that aren't marked as deleted, a row each.

    Returns ``fields`` as text (blanks at the end removed, null where nothing is
    left; a field that a set lacks is null) and ``geometry``.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shp, shx, dbf in zip(*(batch.column(c) for c in FILES), strict=True):
                table, deleted = _table(dbf.as_py())
                kept = np.flatnonzero(~deleted)
                columns = []
                for name in fields:
                    text = np.char.decode(table[name][kept], "latin-1") if name in table.dtype.names else np.full(len(kept), "")
                    text = pc.utf8_rtrim(pa.array(text, pa.string()), " ")
                    columns.append(pc.if_else(pc.equal(text, ""), None, text))
                yield pa.record_batch([*columns, _lines(shp.as_py(), shx.as_py(), srid, kept)], [*fields, "geometry"])

    schema = ", ".join(f"`{f}` string" for f in fields)
    return sets.select(*FILES).mapInArrow(decode, f"{schema}, geometry {GEOMETRY.simpleString()}")
