"""Shapefile sets and the changes of a release, against decoding and comparing record by record."""

import math
import struct

import pytest

from kerbside.plans import streets as PS
from kerbside.sources import tables
from kerbside.sources.shapefile import decode_shape
from kerbside.sources.shapefile_sets import read_sets, street_records

FIELDS = ["Segment_ID", "Street", "StreetWidt", "Number_Tra", "SHAPE_Leng", "RW_TYPE", "FeatureTyp", "TrafDir", "Status"]


def _plain_records(shapes):
    """Each record that isn't deleted: its fields as text, and its parts."""
    for s in shapes:
        n, start, size = struct.unpack_from("<IHH", s.dbf, 4)
        spans, at = {}, 1
        for k in range(32, start - 1, 32):
            width = s.dbf[k + 16] + (256 * s.dbf[k + 17] if s.dbf[k + 11] == ord("C") else 0)
            spans[bytes(s.dbf[k : k + 11]).split(b"\0")[0].decode()] = (at, at + width)
            at += width
        for k in range(n):
            row = s.dbf[start + k * size : start + (k + 1) * size]
            if row[:1] != b"*":
                offset, length = struct.unpack_from(">2i", s.shx, 100 + 8 * k)
                shape = decode_shape(bytes(s.shp[2 * offset + 8 : 2 * (offset + length) + 8]), 2263)
                yield {f: row[a:b].decode("latin-1").rstrip(" ") or None for f, (a, b) in spans.items()}, shape and tuple(map(tuple, shape[2]))


def _parts(geometry):
    return geometry and tuple(tuple((v.x, v.y) for v in part) for part in geometry.parts)


def _number(x):
    try:
        x = float(x)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(x) else x


def _differ(one, other):
    def equal(a, b):
        return a[3:] == b[3:] and all(x is y is None or None not in (x, y) and abs(x - y) < 0.001 for x, y in zip(a[:3], b[:3], strict=True))

    return any(not any(equal(a, b) for b in other) for a in one) or any(not any(equal(a, b) for a in one) for b in other)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_changes_equal_a_plain_comparison(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    sets = tables.read_table(spark, path, "street_shapefiles")
    records = list(_plain_records(sets.collect()))
    got = street_records(sets, FIELDS).collect()
    assert sorted((str([r[f] for f in FIELDS]), str(_parts(r.geometry))) for r in got) == sorted((str([x[f] for f in FIELDS]), str(p)) for x, p in records)

    sides = {}
    for side, rows in enumerate(([(x, p) for x, p in records], [(r.asDict(), _parts(r.geometry)) for r in tables.streets(spark, path).collect()])):
        for x, parts in rows:
            if x["Segment_ID"] is not None and str(x["Segment_ID"]).strip():
                codes = [(x[c] or "").rstrip(" ") or None for c in FIELDS[5:]]
                held = sides.setdefault(int(x["Segment_ID"]), ([], [], set(), set()))
                held[side].append([*(_number(x[c]) for c in FIELDS[2:5]), *codes])
                held[2 + side].add(parts)
    want = {}
    for k, (new, old, new_parts, old_parts) in sides.items():
        flags = (_differ(new, old), new_parts != old_parts) if new and old else (None, None)
        want[k] = ("removed" if not new else "added" if not old else "changed" if any(flags) else "same", *flags)
    assert {r[0]: tuple(r)[1:] for r in PS.street_release_changes(spark, path).collect()} == want
    assert {x[0] for x in want.values()} == {"added", "removed", "changed", "same"}


def test_sets_are_read_from_a_folder(spark, small_dir, tmp_path):
    sets = tables.read_table(spark, small_dir, "street_shapefiles")
    for r in sets.collect():
        for kind in ("shp", "shx", "dbf"):
            (tmp_path / f"{r.name}.{kind}").write_bytes(r[kind])
    (tmp_path / "alone.shp").write_bytes(b"")
    (tmp_path / "notes.txt").write_text("not a part of any set")
    read = street_records(read_sets(spark, str(tmp_path)), ["Segment_ID", "NoSuchField"])
    assert sorted(map(str, read.collect())) == sorted(map(str, street_records(sets, ["Segment_ID", "NoSuchField"]).collect()))
    assert read.where("NoSuchField is not null").isEmpty()
