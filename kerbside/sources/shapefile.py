"""Read ESRI shapefile sets (.shp, .shx, .dbf) as a Spark data source.

Planning reads only each set's ``.shx`` header to count records and cuts
the records into ranges, one input partition each.  Every partition is
decoded on an executor: it reads its slice of the ``.shx`` index, seeks
to its records in ``.shp`` and to the fixed-width rows of ``.dbf``, and
emits one row per record (deleted ``.dbf`` rows skipped) with the record
number as the row key, the chosen fields and a geometry struct.  An
optional envelope mask keeps only records whose bounding box meets it,
tested from the record header before the points are decoded.

Usage::

    spark.dataSource.register(ShapefileDataSource)
    spark.read.format("shapefile").option("fields", "LandUse").option("srid", "2263").load(folder)
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from kerbside.sources import files

NULL_SHAPE, POINT, POLYLINE, POLYGON = 0, 1, 3, 5
HEADER_BYTES = 100
DEFAULT_RECORDS_PER_PARTITION = 20000


def dbf_fields(path: str) -> list[tuple[str, str, int, int]]:
    """(name, type, length, decimals) of each field of a dBase file."""
    with files.opened(path) as f:
        head = f.read(32)
        header_len = struct.unpack("<H", head[8:10])[0]
        raw = f.read(header_len - 32)
    fields = []
    for i in range(0, len(raw) - 1, 32):
        d = raw[i:i + 32]
        if d[0] == 0x0D:
            break
        name = d[:11].split(b"\x00")[0].decode("ascii")
        # Text longer than 255 characters keeps the rest of its length where numbers have their decimals.
        kind = chr(d[11])
        fields.append((name, kind, d[16] + 256 * d[17], 0) if kind == "C" else (name, kind, d[16], d[17]))
    return fields


def _spark_type(ftype: str, decimals: int) -> str:
    if ftype in "NF":
        return "double" if (decimals > 0 or ftype == "F") else "bigint"
    if ftype == "L":
        return "boolean"
    return "string"


def _convert(text: bytes, ftype: str, decimals: int):
    if ftype not in "NFL":
        # Character fields are padded on the right only.
        return text.decode("latin-1").rstrip() or None
    s = text.decode("latin-1").strip()
    if ftype in "NF":
        if not s or s.startswith("*"):
            return None
        try:
            return float(s) if (decimals > 0 or ftype == "F") else int(float(s))
        except ValueError:
            return None
    if ftype == "L":
        return None if s in ("", "?") else s.upper() in ("T", "Y")
    return s or None


def _ring_is_clockwise(pts: list[tuple[float, float]]) -> bool:
    return sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(pts, pts[1:])) < 0


def decode_shape(content: bytes, srid: int):
    """A shape record's content to the geometry struct (as a tuple), or None for a null shape."""
    shape_type = struct.unpack("<i", content[:4])[0]
    if shape_type == NULL_SHAPE:
        return None
    if shape_type == POINT:
        x, y = struct.unpack("<2d", content[4:20])
        return ("Point", srid, [[(x, y)]])
    n_parts, n_points = struct.unpack("<2i", content[36:44])
    starts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
    at = 44 + 4 * n_parts
    flat = struct.unpack(f"<{2 * n_points}d", content[at:at + 16 * n_points])
    pts = list(zip(flat[0::2], flat[1::2]))
    parts = [pts[a:b] for a, b in zip(starts, starts[1:] + [n_points])]
    if shape_type == POLYLINE:
        kind = "LineString" if n_parts == 1 else "MultiLineString"
    elif shape_type == POLYGON:
        kind = "Polygon" if sum(_ring_is_clockwise(p) for p in parts) <= 1 else "MultiPolygon"
    else:
        raise ValueError(f"unsupported shape type {shape_type}")
    return (kind, srid, parts)


def set_paths(path: str) -> list[str]:
    """The sets in a folder, or the one that ``path`` names, without the endings of their files."""
    found = files.names(path, ".shp")
    return [f"{path.rstrip('/')}/{name[:-4]}" for name in found] or [path.removesuffix(".shp")]


class ShapefilePartition(InputPartition):
    def __init__(self, base: str, start: int, count: int):
        super().__init__((base, start, count))
        self.base, self.start, self.count = base, start, count


class ShapefileReader(DataSourceReader):
    def __init__(self, options, fields):
        self.options = options
        self.fields = fields

    def partitions(self):
        per = int(self.options.get("records_per_partition", DEFAULT_RECORDS_PER_PARTITION))
        out = []
        for base in set_paths(self.options["path"]):
            held, at = files.store(base + ".shx")
            n = (held.get_file_info(at).size - HEADER_BYTES) // 8
            out += [ShapefilePartition(base, s, min(per, n - s)) for s in range(0, n, per)]
        return out

    def read(self, partition: ShapefilePartition) -> Iterator[tuple]:
        srid = int(self.options.get("srid", "2263"))
        mask = self.options.get("mask")
        box = [float(v) for v in mask.split(",")] if mask else None
        all_fields = dbf_fields(partition.base + ".dbf")
        wanted = [f for f in all_fields if f[0] in self.fields]
        with files.opened(partition.base + ".shx") as shx, files.opened(partition.base + ".shp") as shp, \
                files.opened(partition.base + ".dbf") as dbf:
            shx.seek(HEADER_BYTES + 8 * partition.start)
            index = struct.unpack(f">{2 * partition.count}i", shx.read(8 * partition.count))
            head = dbf.read(32)
            header_len, record_len = struct.unpack("<HH", head[8:12])
            offsets, pos = {}, 1
            for name, ftype, length, dec in all_fields:
                offsets[name] = (pos, length, ftype, dec)
                pos += length
            for k in range(partition.count):
                rec = partition.start + k
                dbf.seek(header_len + rec * record_len)
                row = dbf.read(record_len)
                if row[:1] == b"*":
                    continue
                shp.seek(index[2 * k] * 2 + 8)
                content = shp.read(index[2 * k + 1] * 2)
                if box is not None:
                    stype = struct.unpack("<i", content[:4])[0]
                    if stype == NULL_SHAPE:
                        continue
                    if stype == POINT:
                        x, y = struct.unpack("<2d", content[4:20])
                        bb = (x, y, x, y)
                    else:
                        bb = struct.unpack("<4d", content[4:36])
                    if bb[0] > box[2] or bb[2] < box[0] or bb[1] > box[3] or bb[3] < box[1]:
                        continue
                values = [_convert(row[offsets[n][0]:offsets[n][0] + offsets[n][1]], t, d) for n, t, _, d in wanted]
                yield (rec, *values, decode_shape(content, srid))


class ShapefileDataSource(DataSource):
    """``format("shapefile")``: options path, fields (comma list), srid, mask (minx,miny,maxx,maxy),
    records_per_partition."""

    @classmethod
    def name(cls):
        return "shapefile"

    def _fields(self):
        fields = dbf_fields(set_paths(self.options["path"])[0] + ".dbf")
        chosen = self.options.get("fields")
        if chosen:
            keep = [c.strip() for c in chosen.split(",")]
            fields = [f for f in fields if f[0] in keep]
        return fields

    def schema(self):
        cols = ", ".join(f"`{n}` {_spark_type(t, d)}" for n, t, _, d in self._fields())
        geom = "geometry struct<kind: string, srid: int, parts: array<array<struct<x: double, y: double>>>>"
        return f"record_no bigint, {cols + ', ' if cols else ''}{geom}"

    def reader(self, schema):
        return ShapefileReader(self.options, [f[0] for f in self._fields()])
