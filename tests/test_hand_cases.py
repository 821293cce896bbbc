"""Small hand-worked cases with known answers."""

import pytest
from pyspark.sql import functions as F

from kerbside.functions import geometry as G
from kerbside.functions import projection as P
from kerbside.operators import landuse as L
from kerbside.operators import model as M
from kerbside.operators import nearest as N
from kerbside.operators import spatial as SP
from kerbside.operators import streets as S
from kerbside.operators import traffic as T
from kerbside.schemas import GEOMETRY, PARCELS, STREET_SEGMENTS, TRAFFIC_COUNTS


def line(coords, srid=2263):
    return {"kind": "LineString", "srid": srid, "parts": [[{"x": float(x), "y": float(y)} for x, y in coords]]}


def rect_ring(x0, y0, x1, y1, clockwise=True):
    ring = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    return [{"x": float(x), "y": float(y)} for x, y in (ring if clockwise else ring[::-1])]


def rect(x0, y0, x1, y1, hole=None, srid=2263):
    parts = [rect_ring(x0, y0, x1, y1)]
    if hole:
        parts.append(rect_ring(*hole, clockwise=False))
    return {"kind": "Polygon", "srid": srid, "parts": parts}


def street_rows(spark, rows):
    full = [(i, seg, None, 30.0, "2", 100.0, "1", "0", "T", "2", g) for i, seg, g in rows]
    return spark.createDataFrame(full, STREET_SEGMENTS)


# Lots around one street from (0, 0) to (100, 0), radius 150 (planar units).
LOTS = {
    "A": (1, "01", rect(40, 100, 60, 120)),
    "B": (2, "01", rect(40, 150, 60, 170)),
    "C": (3, "02", rect(40, 151, 60, 171)),
    "D": (4, None, rect(-500, 100, 600, 120)),
    "E": (5, "09", rect(-500, -500, 600, 500)),
    "F": (6, "10", rect(-500, -500, 600, 500, hole=(-300, -300, 400, 300))),
    "G": (7, "11", rect(210, 110, 230, 130)),
}


@pytest.fixture(scope="module")
def matching(spark):
    st = street_rows(spark, [(1, 10, line([(0, 0), (100, 0)]))])
    pa = spark.createDataFrame([v for v in LOTS.values()], PARCELS)
    return st, pa


@pytest.mark.parametrize("mode,expected", [
    ("intersects", {"A", "B", "D", "E"}),
    ("contains", {"E"}),
    ("vertex", {"A"}),
])
def test_match_modes(spark, matching, mode, expected):
    st, pa = matching
    got = {r.parcel_id for r in SP.street_parcel_pairs(st, pa, 150.0, mode, srid=2263).collect()}
    assert got == {LOTS[k][0] for k in expected}


@pytest.mark.parametrize("cell", [7.0, 50.0, 300.0, 5000.0])
def test_pairs_do_not_depend_on_cell_size(spark, matching, cell):
    st, pa = matching
    got = [r.parcel_id for r in SP.street_parcel_pairs(st, pa, 150.0, "intersects", srid=2263, cell=cell).collect()]
    assert sorted(got) == [1, 2, 4, 5]


def test_shares_by_mode(spark, matching):
    st, pa = matching
    inter = SP.street_parcel_pairs(st, pa, 150.0, "intersects", srid=2263)
    cont = SP.street_parcel_pairs(st, pa, 150.0, "contains", srid=2263)
    for pairs, want in [(inter, (0.5, 0.25, 0.25)), (cont.unionByName(inter), (0.4, 0.4, 0.2))]:
        row = L.landuse_shares(L.landuse_counts(pairs)).first()
        assert (row.LandUse_01, row.LandUse_09, row.LandUse_NULL) == pytest.approx(want)
        assert sum(row[c] for c in row.asDict() if c.startswith("LandUse_")) == pytest.approx(1.0)


def test_nearest_hand_cases(spark):
    lines = spark.createDataFrame(
        [(1, 1, line([(0, 0), (100, 0)])), (2, 2, line([(0, 100), (100, 100)]))],
        f"record_no bigint, Segment_ID bigint, _line {GEOMETRY.simpleString()}",
    )
    pts = spark.createDataFrame([(1, 50.0, 30.0), (2, 50.0, 50.0), (3, 130.0, 140.0)],
                                "point_id bigint, px double, py double")
    got = {r.point_id: (r.Segment_ID, round(r.distance, 6)) for r in N.nearest(pts, lines, close=1.0).collect()}
    assert got == {1: (1, 30.0), 2: (1, 50.0), 3: (2, 50.0)}
    within = {r.point_id: r.Segment_ID for r in N.nearest_within(pts, lines, 40.0).collect()}
    assert within == {1: 1}


def test_centroid_is_vertex_mean(spark):
    df = spark.createDataFrame([(line([(0, 0), (10, 0), (100, 0)]),)], f"g {GEOMETRY.simpleString()}")
    c = df.select(G.vertex_mean(F.col("g")).alias("c")).first().c
    assert c.x == pytest.approx(36.6666667) and c.y == 0


def test_length_skips_repeated_vertices_and_gaps_between_parts(spark):
    g = {"kind": "MultiLineString", "srid": 2263,
         "parts": [[{"x": 0.0, "y": 0.0}, {"x": 0.0, "y": 0.0}, {"x": 3.0, "y": 4.0}],
                   [{"x": 100.0, "y": 100.0}, {"x": 100.0, "y": 110.0}]]}
    df = spark.createDataFrame([(g,), (None,)], f"g {GEOMETRY.simpleString()}")
    got = [r.l for r in df.select(G.length(F.col("g")).alias("l")).collect()]
    assert got == [15.0, None]


@pytest.mark.parametrize("day,season,dow,weekend", [
    ((2024, 1, 5), 0, 5, 0), ((2024, 1, 7), 0, 7, 1), ((2024, 2, 29), 0, 4, 0),
    ((2024, 3, 1), 1, 5, 0), ((2024, 11, 30), 3, 6, 1), ((2024, 12, 2), 4, 1, 0),
    ((2023, 2, 30), 0, None, None), ((2023, 4, 31), 1, None, None),
])
def test_calendar(spark, day, season, dow, weekend):
    y, m, d = day
    row = (1, "B", y, m, d, 8, 0, 10, 5, None, None, None, None, "NB")
    df = spark.createDataFrame([row], TRAFFIC_COUNTS)
    r = T.calendar_features(df).first()
    assert (r.Season, r.DayOfWeek, r.IsWeekend) == (season, dow, weekend)


def test_volume_means(spark):
    rows = [(1, "B", 2024, 1, 5, 8, 0, 10, 5, None, None, None, None, "NB"),
            (1, "B", 2024, 1, 5, 8, 0, 30, 5, None, None, None, None, "SB"),
            (1, "B", 2024, 1, 5, 8, 15, 20, 5, None, None, None, None, "NB"),
            (1, "B", 2024, 1, 5, 9, 0, None, 5, None, None, None, None, "NB")]
    df = spark.createDataFrame(rows, TRAFFIC_COUNTS)
    a7 = {r.HH: r.Vol for r in T.volume_profile(df).collect()}
    a9 = {r.HH: r.Vol for r in T.volume_profile_summed(df).collect()}
    assert a7 == {8: 20.0, 9: None} and a9 == {8: 30.0, 9: None}


def test_volume_levels(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 9.0, 9.0, 9.0, 9.0, 99.0, None]], "Vol double")
    got = sorted((r.Vol if r.Vol is not None else -1, r.level or "") for r in M.volume_level(df).collect())
    assert [lv for _, lv in got] == ["", "Low", "Medium", "Medium", "Medium", "Medium", "High"]


def test_constant_volume_is_medium(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "Vol double")
    assert {r.level for r in M.volume_level(df).collect()} == {"Medium"}


VALID = (1, 10, None, 30.0, "2", 100.0, "1", "0", "T", "2", None)


@pytest.mark.parametrize("field,value,kept", [
    ("StreetWidt", 8.0, True), ("Number_Tra", "1", True), ("RW_TYPE", None, True),
    ("FeatureTyp", None, True), ("Status", None, True), ("Number_Tra", " 2 ", True),
    ("StreetWidt", 7.9, False), ("StreetWidt", None, False), ("StreetWidt", float("nan"), False),
    ("Number_Tra", "0", False), ("Number_Tra", None, False), ("Number_Tra", "", False),
    ("Number_Tra", "two", False), ("RW_TYPE", "6", False), ("FeatureTyp", "F", False),
    ("TrafDir", "P", False), ("TrafDir", None, False), ("Status", "5", False),
    ("Segment_ID", None, False), ("Status", "2 ", False),
])
def test_street_filter(spark, field, value, kept):
    names = [f.name for f in STREET_SEGMENTS.fields]
    row = list(VALID)
    row[names.index(field)] = value
    df = spark.createDataFrame([tuple(row)], STREET_SEGMENTS)
    assert (S.clean_streets(df).count() == 1) == kept


@pytest.mark.parametrize("lon,lat,srid,x,y", [
    (-74.0, 40 + 10 / 60, 2263, 984250.000, 0.000),
    (-74.006, 40.7128, 2263, 982586.634, 198968.820),
    (-74.006, 40.7128, 3857, -8238310.236, 4970071.579),
])
def test_projection_control_points(spark, lon, lat, srid, x, y):
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    fx, fy = P.from_lonlat(F.col("lon"), F.col("lat"), srid)
    r = df.select(fx.alias("x"), fy.alias("y")).first()
    assert r.x == pytest.approx(x, abs=1e-3) and r.y == pytest.approx(y, abs=1e-3)
    bx, by = P.to_lonlat(F.lit(r.x), F.lit(r.y), srid)
    b = df.select(bx.alias("lon"), by.alias("lat")).first()
    assert b.lon == pytest.approx(lon, abs=1e-9) and b.lat == pytest.approx(lat, abs=1e-9)


def test_percent_rounds_halves_up(spark):
    counts = spark.createDataFrame(
        [(1, 1, 7, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)],
        "Segment_ID bigint, " + ", ".join(f"{c} bigint" for c in L.SHARE_COLUMNS),
    )
    codes = spark.createDataFrame([(c, f"n{c}", "#000000") for c in L.CATEGORY_CODES], "code string, name string, color string")
    got = {r.code: (r.lots, r.percent) for r in L.landuse_summary(counts, codes).collect()}
    assert got["01"] == (1, 13) and got["02"] == (7, 88) and got["00"] == (0, 0) and len(got) == 12


def test_union_mode_counts_containing_pairs_twice(spark, matching):
    st, pa = matching
    got = sorted(r.parcel_id for r in SP.street_parcel_pairs(st, pa, 150.0, "union", srid=2263).collect())
    assert got == [1, 2, 4, 5, 5]


def test_point_geometry_and_wkt(spark):
    df = spark.createDataFrame([(-74.0, 40.5)], "lon double, lat double")
    g = G.make_point(F.col("lon"), F.col("lat"), 4326)
    r = df.select(g.alias("g"), G.to_wkt(g).alias("w"), G.vertex_count(g).alias("n")).first()
    assert (r.g.kind, r.g.srid, r.n, r.w) == ("Point", 4326, 1, "POINT (-74.0 40.5)")


def test_direct_state_plane_to_mercator_matches_the_two_step_path(spark):
    df = spark.createDataFrame([(984250.0, 0.0), (982586.634, 198968.82), (1067000.0, 250000.0)], "x double, y double")
    dx, dy = P.lcc_to_mercator(F.col("x"), F.col("y"))
    lon, lat = P.lcc_inverse(F.col("x"), F.col("y"))
    mx, my = P.mercator_forward(lon, lat)
    for r in df.select(dx.alias("a"), dy.alias("b"), mx.alias("c"), my.alias("d")).collect():
        assert r.a == pytest.approx(r.c, abs=1e-6) and r.b == pytest.approx(r.d, abs=1e-6)
