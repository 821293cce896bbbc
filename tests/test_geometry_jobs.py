"""Geometry jobs against plain-Python computations over whole tables."""

import math

import pytest

from kerbside.operators import streets as S
from kerbside.plans import scoring, streets
from kerbside.sources import tables
from tests import plain_geometry as RG


def _parse(text):
    try:
        return float(text.strip())
    except (AttributeError, ValueError):
        return None


def test_reproject_streets(spark, small_dir):
    got = {(r.record_no, r.part_index, r.vertex_index): (r.x, r.y) for r in streets.reproject_streets(spark, small_dir).collect()}
    want = {}
    for r in tables.streets(spark, small_dir).collect():
        if r.geometry is None:
            continue
        for pi, part in enumerate(r.geometry.parts):
            for vi, v in enumerate(part):
                want[(r.record_no, pi, vi)] = RG.to_3857(v.x, v.y)
    assert set(got) == set(want)
    assert all(abs(got[k][0] - want[k][0]) < 1e-4 and abs(got[k][1] - want[k][1]) < 1e-4 for k in want)


def test_request_points(spark, small_dir):
    got = {r.request_id: r for r in scoring.request_points(spark, small_dir).collect()}
    want = {}
    for r in tables.requests(spark, small_dir).collect():
        lon, lat = _parse(r.longitude), _parse(r.latitude)
        if lon is not None and lat is not None:
            want[r.request_id] = (lon, lat)
    assert set(got) == set(want)
    for k, (lon, lat) in want.items():
        x2, y2 = RG.lcc_forward(lon, lat)
        x3, y3 = RG.merc(lon, lat)
        g = got[k]
        assert (g.lon, g.lat) == (lon, lat)
        assert g.x_2263 == pytest.approx(x2, abs=1e-5) and g.y_2263 == pytest.approx(y2, abs=1e-5)
        assert g.x_3857 == pytest.approx(x3, abs=1e-5) and g.y_3857 == pytest.approx(y3, abs=1e-5)


def test_street_centroids(spark, small_dir):
    got = {r.record_no: (r.lon, r.lat) for r in streets.street_centroids(spark, small_dir).collect()}
    clean = S.clean_streets(tables.streets(spark, small_dir)).filter("geometry is not null").collect()
    assert set(got) == {r.record_no for r in clean}
    for r in clean:
        pts = [RG.to_3857(v.x, v.y) for p in r.geometry.parts for v in p]
        mx = sum(p[0] for p in pts) / len(pts)
        my = sum(p[1] for p in pts) / len(pts)
        lon = math.degrees(mx / RG.R)
        lat = math.degrees(2 * math.atan(math.exp(my / RG.R)) - math.pi / 2)
        assert got[r.record_no][0] == pytest.approx(lon, abs=1e-9)
        assert got[r.record_no][1] == pytest.approx(lat, abs=1e-9)


def _local_area_m2(parts):
    """Area on the sphere from a local tangent plane at the first vertex (holes subtract by orientation)."""
    lon0, lat0 = parts[0][0]
    k = math.cos(math.radians(lat0))
    total = 0.0
    for ring in parts:
        pts = [(math.radians(lon - lon0) * RG.R * k, math.radians(lat - lat0) * RG.R) for lon, lat in ring]
        total += 0.5 * sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    return abs(total)


def test_parcel_areas(spark, small_dir):
    got = {r.parcel_id: r.area_m2 for r in streets.parcel_areas(spark, small_dir).collect()}
    rows = tables.parcels(spark, small_dir).filter("geometry is not null").collect()
    assert set(got) == {r.parcel_id for r in rows}
    for r in rows:
        parts = [[RG.lcc_inverse(v.x, v.y) for v in p] for p in r.geometry.parts]
        assert got[r.parcel_id] == pytest.approx(_local_area_m2(parts), rel=1e-3)


def test_segment_by_id(spark, small_dir):
    got = {(r.request_id, r.record_no): r.distance_ft for r in scoring.segment_by_id(spark, small_dir).collect()}
    clean = S.clean_streets(tables.streets(spark, small_dir)).filter("geometry is not null").collect()
    by_id = {}
    for r in clean:
        by_id.setdefault(r.Segment_ID, []).append(r)
    want = {}
    seen = set()
    for q in tables.requests(spark, small_dir).collect():
        if q.request_id in seen:
            continue
        seen.add(q.request_id)
        seg, lon, lat = _parse(q.Segment_ID), _parse(q.streetSegmentCentroidLongitude), _parse(q.streetSegmentCentroidLatitude)
        if seg is None or lon is None or lat is None or seg != int(seg):
            continue
        px, py = RG.lcc_forward(lon, lat)
        for s in by_id.get(int(seg), []):
            d = RG.point_line(px, py, RG.parts_of(s.geometry.asDict(True)))
            if d <= 5.0:
                want[(q.request_id, s.record_no)] = d
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)
