"""Buffer areas, buffer outlines and clipped parcel areas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.functions import scanline
from kerbside.functions.segments import Shapes
from kerbside.operators import areas as A
from kerbside.operators import streets as S
from kerbside.plans import landuse as PL
from kerbside.schemas import PARCELS
from kerbside.sources import tables
from tests import plain_geometry as RG
from tests.test_hand_cases import LOTS, line, street_rows


def test_hand_clipped_areas(spark):
    st = street_rows(spark, [(1, 10, line([(0, 0), (100, 0)]))])
    pa = spark.createDataFrame([v for v in LOTS.values()], PARCELS)
    got = {r.parcel_id: r.clipped_area for r in A.clipped_parcel_areas(st, pa, 150.0, srid=2263).collect()}
    assert got[1] == pytest.approx(400.0, rel=1e-9)
    assert got[2] == pytest.approx(0.0, abs=1.0)
    assert got[5] == pytest.approx(30000 + 22500 * math.pi, rel=1e-3)
    assert sorted(got) == [1, 2, 4, 5]


def _signed(ring):
    return 0.5 * sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring, ring[1:]))


def test_buffer_area_and_outline(spark):
    """Straight, bent, folded and ring-shaped streets, and one of two far parts."""
    st = street_rows(spark, [
        (1, 10, line([(0, 0), (100, 0)])), (2, 11, line([(0, 0), (100, 0), (100, 300)])),
        (3, 12, line([(0, 0), (2000, 0), (2000, 50), (0, 50)])),
        (4, 13, line([(0, 0), (1000, 0), (1000, 900), (0, 900), (0, 0)])),
        (5, 14, line([(0, 0), (0, 0), (1, 1)])),
        (6, 15, line([(0, 0), (1000, 0), (1000, 1000), (0, 1000), (0, 250)])),
        (7, 16, {"kind": "MultiLineString", "srid": 2263, "parts": [
            [{"x": 0.0, "y": 0.0}, {"x": 9.0, "y": 0.0}], [{"x": 900.0, "y": 0.0}, {"x": 909.0, "y": 0.0}]]}),
    ])
    rows = {r.record_no: r for r in A.street_buffers(st, 150.0, srid=2263).collect()}
    assert rows[1].buffer_area == pytest.approx(2 * 150 * 100 + math.pi * 150 ** 2, rel=5e-3)
    rings = {k: [[(v.x, v.y) for v in part] for part in r.buffer.parts] for k, r in rows.items()}
    assert {k: [_signed(p) < 0 for p in v] for k, v in rings.items()} == {
        1: [True], 2: [True], 3: [True], 4: [True, False], 5: [True], 6: [True, False], 7: [True, True]}
    assert [rows[k].buffer.kind for k in (1, 4, 7)] == ["Polygon", "Polygon", "MultiPolygon"]
    for k, r in rows.items():
        parts = [[(v["x"], v["y"]) for v in p] for p in line_geom(st, k)]
        d = [RG.point_line(x, y, parts) for ring in rings[k] for x, y in ring]
        assert 0.99 * 150 <= min(d) and max(d) <= 150 * (1 + 1e-9)
        assert all(ring[0] == ring[-1] for ring in rings[k])
        assert -sum(map(_signed, rings[k])) == pytest.approx(r.buffer_area, rel=5e-3)


def test_every_cleaned_street_has_a_buffer(spark, small_dir):
    rows = PL.street_buffers(spark, small_dir).collect()
    assert len(rows) == S.clean_streets(tables.streets(spark, small_dir)).filter("geometry is not null").count()
    for r in rows:
        drawn = -sum(_signed([(v.x, v.y) for v in part]) for part in r.geometry.parts)
        assert drawn == pytest.approx(r.buffer_area, rel=5e-3)


def line_geom(st, record_no):
    return [[v.asDict() for v in p] for p in st.filter(F.col("record_no") == record_no).first().geometry.parts]


def _grid_area(lp, pp, r, n=600):
    xs = [x for p in pp for x, _ in p]
    ys = [y for p in pp for _, y in p]
    gx = np.linspace(min(xs), max(xs), n + 1)
    gy = np.linspace(min(ys), max(ys), n + 1)
    cx, cy = (gx[:-1] + gx[1:]) / 2, (gy[:-1] + gy[1:]) / 2
    X, Y = np.meshgrid(cx, cy)
    X, Y = X.ravel(), Y.ravel()
    inside = np.zeros(X.shape, bool)
    for ax, ay, bx, by in RG.edges(pp):
        straddle = (ay > Y) != (by > Y)
        with np.errstate(divide="ignore", invalid="ignore"):
            xa = ax + (Y - ay) * (bx - ax) / (by - ay)
        inside ^= straddle & (X < xa)
    d = np.full(X.shape, np.inf)
    for ax, ay, bx, by in RG.edges(lp):
        dx, dy = bx - ax, by - ay
        l2 = dx * dx + dy * dy
        t = np.clip(((X - ax) * dx + (Y - ay) * dy) / l2, 0, 1) if l2 > 0 else 0.0
        d = np.minimum(d, np.hypot(X - ax - t * dx, Y - ay - t * dy))
    cell = (gx[1] - gx[0]) * (gy[1] - gy[0])
    return float((inside & (d <= r)).sum() * cell)


def test_clipped_areas_match_a_fine_grid(spark, small_dir):
    got = PL.clipped_parcel_areas(spark, small_dir)
    polys = {r.parcel_id: RG.parts_of(r.geometry.asDict(True), RG.to_3857)
             for r in tables.parcels(spark, small_dir).filter("geometry is not null").collect()}
    lines = {r.record_no: RG.parts_of(r.geometry.asDict(True), RG.to_3857)
             for r in S.clean_streets(tables.streets(spark, small_dir)).filter("geometry is not null").collect()}
    rows = got.collect()
    partial = [r for r in rows if 0 < r.clipped_area < 0.999 * abs(_shoelace(polys[r.parcel_id]))]
    assert partial
    for r in sorted(partial, key=lambda r: (r.record_no, r.parcel_id))[:25]:
        want = _grid_area(lines[r.record_no], polys[r.parcel_id], 150.0)
        assert abs(r.clipped_area - want) <= max(0.01 * want, 1.0) + 0.02 * abs(_shoelace(polys[r.parcel_id])) / 60


def _shoelace(parts):
    return sum(0.5 * sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(p, p[1:])) for p in parts)


def test_area_shares_sum_to_one(spark, small_dir):
    shares = PL.landuse_area_shares(spark, small_dir)
    sums = shares.groupBy("Segment_ID").agg(F.sum("area_share").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    assert sums and all(r.n == 12 and (r.s is None or abs(r.s - 1) < 1e-9) for r in sums)


def test_areas_of_a_batch_equal_those_of_single_pairs(monkeypatch):
    rng = np.random.default_rng(3)
    lines = [np.cumsum(rng.normal(0, 80, (n + 1, 2)), axis=0) for n in rng.integers(0, 6, 60)]
    lines = [np.hstack([x[:-1], x[1:]]) for x in lines]
    rings = [rng.normal(0, 150, (n, 2)) for n in rng.integers(0, 9, 60)]
    rings = [np.hstack([x, np.roll(x, -1, axis=0)]) for x in rings]
    single = [scanline.covered_areas(Shapes.stack([a]), Shapes.stack([b]), 90.0, 64)[0] for a, b in zip(lines, rings, strict=True)]
    for most in (1, 3_000, 10**9):
        monkeypatch.setattr(scanline, "MAX_CUTS", most)
        assert np.allclose(scanline.covered_areas(Shapes.stack(lines), Shapes.stack(rings), 90.0, 64), single)
    assert not scanline.covered_areas(Shapes.stack([]), Shapes.stack([]), 90.0, 64).size
    # A part of the whole buffer, and all of it inside a square around everything.
    whole = scanline.covered_areas(Shapes.stack(lines), None, 90.0, 64)
    box = np.array([[-1e4, -1e4, -1e4, 1e4], [-1e4, 1e4, 1e4, 1e4], [1e4, 1e4, 1e4, -1e4], [1e4, -1e4, -1e4, -1e4]])
    assert np.allclose(scanline.covered_areas(Shapes.stack(lines), Shapes.stack([box] * 60), 90.0, 64), whole)
    assert (single <= whole * 1.02 + 1).all()


def test_edges_of_a_large_lot_meet_few_scanlines():
    turn = np.linspace(0, 2 * np.pi, 2001)
    ring = 50 * np.column_stack([np.cos(turn), np.sin(turn)])
    lot, street = (Shapes.stack([x]) for x in (np.hstack([ring[:-1], ring[1:]]), np.array([[-10.0, 0.0, 10.0, 0.0]])))
    low, step = scanline._scanlines(street, lot, 150.0, 256)
    assert scanline._crossed(lot, low, step, 256)[1].sum() < 4 * 2000
    assert scanline.covered_areas(street, lot, 150.0, 256) == pytest.approx([np.pi * 50 ** 2], rel=1e-3)


def test_the_circle_test_of_a_pair_runs_once(spark, small_dir):
    found = PL.landuse_pairs_intersects(spark, small_dir)
    plan = found._jdf.queryExecution().optimizedPlan().toString().split("\n")
    assert not any("_circle" in x for x in plan if "Join Inner" in x)
