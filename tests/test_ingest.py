"""Count CSV and GeoJSON ingest, and the GeoJSON map-layer round trip."""

import pytest
from pyspark.sql import functions as F

from kerbside.functions import projection as P
from kerbside.plans import ingest
from kerbside.sources import count_csv, tables

HEADER = count_csv.HEADER


def test_count_csv_lines(spark):
    # Made-up export lines covering the awkward cases.
    lines = [
        ("a.csv", 1, "﻿" + HEADER),
        ("a.csv", 2, '7,Queens,2020,2,30,8,15,12,55,POINT (1 2),"MAIN ST, NORTH"," Elm ","A ""B"" C",NB'),
        ("a.csv", 3, "8,Queens,2020,3,1,8,15,,,POINT (1 2),x,y,z,SB"),
        ("a.csv", 4, "9,Queens,2020,3,1,8,15,n/a,5,POINT (1 2),x,y,z,SB"),
        ("a.csv", 5, "10,Queens,2020,3,1,8"),
        ("a.csv", 6, "11,Queens,2020,3,1,8,15,4,5,POINT (1 2),x,y,z,SB,"),
        ("a.csv", 7, HEADER),
        ("a.csv", 8, "12,Queens,2021,3,1,8,30,4,5,POINT (1 2),x,y,z,"),
        ("a.csv", 9, ""),
        ("a.csv", 10, "   "),
        ("a.csv", 11, "\t \t"),
    ]
    df = spark.createDataFrame([(i, f, n, t) for i, (f, n, t) in enumerate(lines)],
                               "line_id bigint, file_name string, line_no int, line string")
    c = count_csv.parse_count_lines(df)
    valid = {r.line_no: r for r in count_csv.valid_rows(c).collect()}
    assert sorted(valid) == [2, 3, 8]
    r2 = valid[2]
    assert (r2.RequestID, r2.D, r2.Vol, r2.SegmentID) == (7, 30, 12, 55)
    assert (r2.street, r2.fromSt, r2.toSt) == ("MAIN ST, NORTH", " Elm ", 'A "B" C')
    assert valid[3].Vol is None and valid[3].SegmentID is None
    assert valid[8].Direction is None
    bad = {r.line_no: r.reason for r in count_csv.quarantine_rows(c).collect()}
    assert sorted(bad) == [4, 5, 6]


def test_count_csv_job_keeps_every_valid_line(spark, small_dir):
    got = ingest.ingest_count_csv(spark, small_dir)
    lines = tables.read_table(spark, small_dir, "count_csv_lines")
    classified = count_csv.parse_count_lines(lines)
    assert got.count() == classified.filter("status = 'valid'").count()
    skipped = lines.count() - classified.count()
    assert skipped >= lines.select("file_name").distinct().count()


def test_geojson_parse_and_quarantine(spark):
    # Made-up feature lines: one per geometry kind, plus broken ones.
    bodies = [
        '{"type":"Feature","properties":{"Segment_ID":5,"Number_Tra":"2"},"geometry":{"type":"LineString","coordinates":[[1,2],[3,4]]}}',
        '{"type": "Feature", "properties": {"Segment_ID": 6, "Number_Tra": 3.0}, "geometry": {"type": "MultiLineString", "coordinates": [[[1,2],[3,4]],[[5,6],[7,8],[9,9]]]}}',
        '{"type":"Feature","properties":{"parcel_id":7,"LandUse":"05 "},"geometry":{"type":"Polygon","coordinates":[[[0,0],[0,1],[1,1],[0,0]]]}}',
        '{"type":"Feature","properties":null,"geometry":{"type":"MultiPolygon","coordinates":[[[[0,0],[0,1],[1,1],[0,0]]],[[[5,5],[5,6],[6,6],[5,5]],[[5.1,5.1],[5.2,5.1],[5.1,5.2],[5.1,5.1]]]]}}',
        '{"type":"Feature","properties":{"parcel_id":9},"geometry":null}',
        '{"type":"Feature","properties":{"parcel_id":10},"geometry":{"type":"Poly',
    ]
    layer = ["streets", "streets", "parcels", "parcels", "parcels", "parcels"]
    df = spark.createDataFrame([(i, layer[i], b) for i, b in enumerate(bodies)], "line_id bigint, layer string, body string")
    out, q = ingest.geojson_features(df)
    rows = {r.line_id: r for r in out.collect()}
    assert sorted(rows) == [0, 1, 2, 3]
    assert [(rows[i].kind, rows[i].n_parts, rows[i].n_vertices) for i in range(4)] == [
        ("LineString", 1, 2), ("MultiLineString", 2, 5), ("Polygon", 1, 4), ("MultiPolygon", 3, 12)]
    assert (rows[0].feature_id, rows[0].Number_Tra, rows[1].Number_Tra) == (5, 2.0, 3.0)
    assert (rows[2].feature_id, rows[2].LandUse) == (7, "05 ")
    assert rows[3].feature_id is None
    assert {r.line_id: r.reason for r in q.collect()} == {4: "null_geometry", 5: "invalid_json"}


def test_geojson_bodies_of_the_feature_table(spark, data_root):
    lines = tables.read_table(spark, f"{data_root}/sf0.1", "feature_lines")
    out, q = ingest.geojson_features(lines)
    reasons = {r.reason for r in q.select("reason").distinct().collect()}
    assert reasons <= {"invalid_json", "null_geometry"}
    assert out.count() + q.count() == lines.count()


def test_wkt_keeps_rings_and_grouping(spark):
    from kerbside.functions import geometry as G
    from kerbside.schemas import GEOMETRY
    shell = [(0.0, 0.0), (0.0, 10.0), (10.0, 10.0), (10.0, 0.0), (0.0, 0.0)]
    hole = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 1.0)]
    far = [(20.0, 0.0), (20.0, 5.0), (25.0, 5.0), (20.0, 0.0)]
    ring = lambda pts: [{"x": x, "y": y} for x, y in pts]
    g = {"kind": "MultiPolygon", "srid": 2263, "parts": [ring(shell), ring(hole), ring(far)]}
    df = spark.createDataFrame([(g,), (None,)], f"g {GEOMETRY.simpleString()}")
    got = [r.w for r in df.select(G.to_wkt(F.col("g")).alias("w")).collect()]
    assert got[1] is None
    assert got[0] == ("MULTIPOLYGON (((0.0 0.0, 0.0 10.0, 10.0 10.0, 10.0 0.0, 0.0 0.0), "
                      "(1.0 1.0, 2.0 1.0, 2.0 2.0, 1.0 1.0)), ((20.0 0.0, 20.0 5.0, 25.0 5.0, 20.0 0.0)))")


def test_feature_collection_documents(spark):
    # Made-up documents: one over several lines, one empty, one that is no collection.
    texts = [
        """{ "type": "FeatureCollection", "name": "streets",
             "features": [
               {"type": "Feature", "id": 4, "properties": {"Segment_ID": 5, "Street": " Rue  d'\u00c9t\u00e9 ", "Number_Tra": "2", "StreetWidt": 30.5},
                "geometry": {"type": "LineString", "coordinates": [[1, 2], [3, 4]]}},
               {"type": "Feature", "id": 6, "properties": null, "geometry": {"type": "LineString", "coordinates": [[1, 2], [3, 4]]}},
               {"type": "Feature", "id": 7, "properties": {}, "geometry": null}]}""",
        '{"type": "FeatureCollection", "name": "parcels", "features": []}',
        '{"type": "Feature"}', "", None,
    ]
    rows = {r.line_id: r for r in ingest.feature_collections(spark.createDataFrame([(t,) for t in texts], "value string")).collect()}
    assert sorted(rows) == [4, 6]
    assert (rows[4].layer, rows[4].feature_id, rows[4].Street, rows[4].Number_Tra, rows[4].StreetWidt) == (
        "streets", 5, " Rue  d'\u00c9t\u00e9 ", 2.0, 30.5)
    assert rows[6].Street is None and rows[6].n_vertices == 2 and rows[6].geometry.srid == 4326
