"""Grid joins and nearest search against brute force over every pair."""

import math

import pytest
from pyspark.sql import functions as F

from kerbside.operators import streets as S
from kerbside.plans import landuse as PL
from kerbside.plans import scoring as SC
from kerbside.sources import tables
from tests import plain_geometry as RG

RADIUS = 150.0


def _env(parts):
    xs = [x for p in parts for x, _ in p]
    ys = [y for p in parts for _, y in p]
    return min(xs), min(ys), max(xs), max(ys)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def geoms(spark, folder):
    clean = S.clean_streets(tables.streets(spark, folder)).filter("geometry is not null")
    lines = [(r.record_no, r.Segment_ID, RG.parts_of(r.geometry.asDict(True)))
             for r in clean.select("record_no", "Segment_ID", "geometry").collect()]
    parcels = [(r.parcel_id, RG.parts_of(r.geometry.asDict(True)))
               for r in tables.parcels(spark, folder).filter("geometry is not null").collect()]
    return lines, parcels


def test_pairs_equal_brute_force(spark, folder, geoms):
    lines, parcels = geoms
    l3 = [(rid, [[RG.to_3857(x, y) for x, y in p] for p in g]) for rid, _, g in lines]
    p3 = [(pid, [[RG.to_3857(x, y) for x, y in p] for p in g]) for pid, g in parcels]
    penv = [_env(g) for _, g in p3]
    want = {"intersects": set(), "contains": set(), "vertex": set()}
    borderline = set()
    for rid, lg in l3:
        le = _env(lg)
        for (pid, pg), pe in zip(p3, penv):
            if pe[0] > le[2] + RADIUS or pe[2] < le[0] - RADIUS or pe[1] > le[3] + RADIUS or pe[3] < le[1] - RADIUS:
                continue
            d = RG.line_polygon(lg, pg)
            if abs(d - RADIUS) < 0.01:
                borderline.add((rid, pid))
            if d <= RADIUS:
                want["intersects"].add((rid, pid))
            if RG.contains_buffer(lg, pg, RADIUS):
                want["contains"].add((rid, pid))
            if RG.vertex_within(lg, pg, RADIUS):
                want["vertex"].add((rid, pid))
    assert want["intersects"]
    got = {}
    for mode in want:
        rows = [(r.record_no, r.parcel_id) for r in PL.pairs(spark, folder, mode).collect()]
        assert len(rows) == len(set(rows)), "a pair appears twice"
        got[mode] = set(rows)
        assert (got[mode] ^ want[mode]) <= borderline
    assert got["contains"] <= got["intersects"] and got["vertex"] <= got["intersects"]


def test_near_and_nearest_equal_brute_force(spark, folder, geoms):
    lines, _ = geoms
    l3 = [(rid, seg, [[RG.to_3857(x, y) for x, y in p] for p in g]) for rid, seg, g in lines]
    pts = SC.request_points(spark, folder).collect()
    near_want, within_want, nearest_want = {}, {}, {}
    for p in pts:
        d2 = sorted((RG.point_line(p.x_2263, p.y_2263, g), seg, rid) for rid, seg, g in lines)
        d3 = sorted((RG.point_line(p.x_3857, p.y_3857, g), seg, rid) for rid, seg, g in l3)
        near_want.update({(p.request_id, rid): d for d, _, rid in d2 if d <= 500})
        within_want[p.request_id] = d2[0][2] if d2 and d2[0][0] <= 50 else None
        nearest_want[p.request_id] = d3[0][2] if d3 else None
    near = {(r.request_id, r.record_no): r.distance_ft for r in SC.streets_near_points(spark, folder).collect()}
    assert set(near) == set(near_want)
    assert all(abs(near[k] - near_want[k]) < 1e-6 for k in near)
    within = {r.request_id: r.record_no for r in SC.nearest_street_within(spark, folder).collect()}
    assert within == within_want
    nearest = {r.request_id: r.record_no for r in SC.nearest_street(spark, folder).collect()}
    assert nearest == nearest_want


def test_column_predicates_agree_with_the_numpy_kernel(spark, folder):
    """The JVM expression forms of the three match rules give the kernel's answers."""
    import numpy as np

    from kerbside.functions import geometry as G
    from kerbside.functions import segments
    from kerbside.functions import projection as P
    from kerbside.operators import spatial as SP

    streets = S.clean_streets(tables.streets(spark, folder)).filter("geometry is not null").limit(40)
    parcels = tables.parcels(spark, folder).filter("geometry is not null")
    lines = streets.select("record_no", G.reproject(F.col("geometry"), P.NY_LONG_ISLAND_FT, P.WEB_MERCATOR).alias("l"))
    polys = parcels.select("parcel_id", G.reproject(F.col("geometry"), P.NY_LONG_ISLAND_FT, P.WEB_MERCATOR).alias("p"))
    le, re = G.edges(F.col("l")), G.edges(F.col("p"))
    near = SP.grid_candidates(
        lines.withColumn("_lenv", SP.non_null_envelope(SP.pad_envelope(G.envelope(F.col("l")), 400.0))),
        polys.withColumn("_renv", SP.non_null_envelope(G.envelope(F.col("p")))), 800.0)
    rows = near.select(
        SP.flat_edges(le).alias("lf"), SP.flat_edges(re).alias("rf"),
        G.line_meets_polygon_within(F.col("l"), le, re, RADIUS).alias("i"),
        G.polygon_contains_buffer(F.col("l"), le, re, RADIUS).alias("c"),
        G.polygon_vertex_within(re, le, RADIUS).alias("v"),
    ).collect()
    assert rows
    lfs = [np.array(r.lf).reshape(-1, 4) for r in rows]
    rfs = [np.array(r.rf).reshape(-1, 4) for r in rows]
    for mode, col in (("intersects", "i"), ("contains", "c"), ("vertex", "v")):
        assert list(segments.match(segments.Shapes.stack(lfs), segments.Shapes.stack(rfs), RADIUS, mode)) == [r[col] for r in rows]


def test_union_pairs_are_contains_plus_intersects(spark, folder):
    from collections import Counter
    bag = Counter((r.record_no, r.parcel_id) for r in PL.union_pairs(spark, folder).collect())
    inter = {(r.record_no, r.parcel_id) for r in PL.pairs(spark, folder, "intersects").collect()}
    cont = {(r.record_no, r.parcel_id) for r in PL.pairs(spark, folder, "contains").collect()}
    assert bag == Counter(list(inter) + list(cont))


def test_far_points_meet_few_lines_and_keep_ties(spark):
    """64 times the streets give a far point no more than a few candidates."""
    from kerbside.operators import nearest as N

    def grid(side):
        ids = spark.range(side * side)
        x, y = f"id % {side} * {6400 / side}", f"floor(id / {side}) * {6400 / side}"
        return ids.selectExpr("id AS record_no", "10000 - id AS Segment_ID", f"""named_struct('kind', 'LineString', 'srid', 3857,
            'parts', array(array(named_struct('x', double({x}), 'y', double({y})),
                                 named_struct('x', double({x}) + 10, 'y', double({y}))))) AS _line""")

    # The last point lies as far from the street at the left as from the one at its right.
    pts = spark.createDataFrame([(1, -90000.0, 0.0), (2, 50000.0, 70000.0), (3, 105.0 / 2 + 2.5, 0.0)],
                                "point_id long, px double, py double")
    most = {}
    for side in (8, 64):
        flat = N._flat_lines(grid(side))
        most[side] = max(r["count"] for r in N.nearest_candidates(pts, flat).groupBy("point_id").count().collect())
    assert most[64] <= max(12, most[8])
    got = {r.point_id: (r.record_no, r.distance) for r in N.nearest(pts, grid(64), close=1.0).collect()}
    assert got[1] == (0, 90000.0)
    assert got[2][0] == 64 * 64 - 1
    assert got[3] == (1, 45.0)


def test_delivered_street_layer_equals_brute_force(spark, small_dir):
    from kerbside.operators.landuse import landuse_column
    from kerbside.plans.ingest import geojson_features

    def mercator(lon, lat):
        return 6378137.0 * math.radians(lon), 6378137.0 * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))

    lots = [(r.use, RG.parts_of(r.geometry.asDict(True), RG.to_3857)) for r in tables.parcels(spark, small_dir)
            .filter("geometry is not null").select("geometry", landuse_column(F.col("LandUse")).alias("use")).collect()]
    layer, _ = geojson_features(tables.read_table(spark, small_dir, "feature_lines"))
    lines = {r.line_id: RG.parts_of(r.geometry.asDict(True), mercator)
             for r in layer.filter("layer = 'streets' and kind like '%LineString'").collect()}
    got = {r.line_id: r for r in PL.describe_street_layer(spark, small_dir).collect()}
    assert lines and set(got) == set(lines)
    for k, g in lines.items():
        near = [(use, RG.line_polygon(g, lot)) for use, lot in lots]
        if any(abs(d - RADIUS) < 0.01 for _, d in near):
            continue
        uses = [use for use, d in near if d <= RADIUS]
        assert got[k].n_parcels == len(uses)
        assert got[k].LandUse_01 == (uses.count("LandUse_01") / len(uses) if uses else None)


def test_a_layer_in_another_coordinate_system_is_an_error(spark, small_dir):
    from kerbside.operators import spatial as SP

    streets = S.clean_streets(tables.streets(spark, small_dir))
    with pytest.raises(Exception, match="srid 2263, not 4326"):
        SP.street_parcel_pairs(streets, tables.parcels(spark, small_dir), street_srid=4326).count()
