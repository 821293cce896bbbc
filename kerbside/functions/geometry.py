"""Geometry expressions over the ``GEOMETRY`` struct column.

All functions build plain Spark column expressions (higher-order
functions over the ``parts`` arrays), so they run inside the JVM on every
executor with no Python round trip.  A geometry is
``struct<kind, srid, parts: array<array<struct<x, y>>>>``; polygons keep
one part per closed ring, so even-odd ray casting and signed areas handle
holes without knowing which ring is a hole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions import projection
from kerbside.functions.common import let

INF = float("inf")


def point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def make_point(x: Column, y: Column, srid: int) -> Column:
    """A one-vertex Point geometry."""
    return F.struct(
        F.lit("Point").alias("kind"),
        F.lit(srid).alias("srid"),
        F.array(F.array(point(x, y))).alias("parts"),
    )


def reproject(geom: Column, src: int, dst: int) -> Column:
    """Convert every vertex of a geometry from srid ``src`` to ``dst``; null stays null."""

    def convert(v: Column) -> Column:
        x, y = projection.project_xy(v["x"], v["y"], src, dst)
        return point(x, y)

    parts = F.transform(geom["parts"], lambda p: F.transform(p, convert))
    return F.when(
        geom.isNotNull(),
        F.struct(geom["kind"].alias("kind"), F.lit(dst).alias("srid"), parts.alias("parts")),
    )


def vertices(geom: Column) -> Column:
    """All vertices over all parts, in stored order."""
    return F.flatten(geom["parts"])


def vertex_count(geom: Column) -> Column:
    return F.coalesce(F.size(vertices(geom)), F.lit(0)).cast("int")


def edges(geom: Column) -> Column:
    """Consecutive vertex pairs of every part, ``array<struct<ax, ay, bx, by>>``.

    No edge joins two parts.  A one-vertex part gives one zero-length edge,
    so a point is handled like a degenerate line.
    """

    def part_edges(p: Column) -> Column:
        idx = F.sequence(F.lit(0), F.greatest(F.size(p) - 2, F.lit(0)))

        def edge(i: Column) -> Column:
            a = F.get(p, i)
            b = F.coalesce(F.get(p, i + 1), a)
            return F.struct(
                a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")
            )

        return F.transform(idx, edge)

    return F.filter(F.flatten(F.transform(geom["parts"], part_edges)), lambda e: e["ax"].isNotNull())


def envelope(geom: Column) -> Column:
    """Bounding box ``struct<minx, miny, maxx, maxy>`` of all vertices."""
    vs = vertices(geom)
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("minx"),
        F.array_min(ys).alias("miny"),
        F.array_max(xs).alias("maxx"),
        F.array_max(ys).alias("maxy"),
    )


def length(geom: Column) -> Column:
    """Planar length: sum of edge lengths in the geometry's own units; null for null."""
    return F.aggregate(
        edges(geom), F.lit(0.0), lambda acc, e: acc + F.hypot(e["bx"] - e["ax"], e["by"] - e["ay"])
    )


def vertex_mean(geom: Column) -> Column:
    """Plain mean of all vertices (every vertex counts once, not length weighted)."""
    vs = vertices(geom)
    n = F.size(vs)
    sx = F.aggregate(vs, F.lit(0.0), lambda acc, v: acc + v["x"])
    sy = F.aggregate(vs, F.lit(0.0), lambda acc, v: acc + v["y"])
    return F.when(n > 0, point(sx / n, sy / n))


def signed_ring_area_sum(geom: Column, fx=None, fy=None) -> Column:
    """Sum over rings of the signed shoelace area (counter-clockwise positive).

    ``fx``/``fy`` optionally map a vertex to the plane the area is taken in.
    Each ring is measured relative to its first vertex, which keeps the
    products small and the sum free of cancellation far from the origin.
    """
    fx = fx or (lambda v: v["x"])
    fy = fy or (lambda v: v["y"])

    def ring_area(p: Column) -> Column:
        idx = F.sequence(F.lit(0), F.greatest(F.size(p) - 2, F.lit(0)))
        first = F.get(p, 0)

        def measured(o: Column) -> Column:
            def term(acc: Column, i: Column) -> Column:
                a = F.get(p, i)
                b = F.coalesce(F.get(p, i + 1), a)
                ax, ay = fx(a) - o["x"], fy(a) - o["y"]
                bx, by = fx(b) - o["x"], fy(b) - o["y"]
                return acc + (ax * by - bx * ay)

            return F.aggregate(idx, F.lit(0.0), term) / 2

        return let(F.struct(fx(first).alias("x"), fy(first).alias("y")), measured)

    return F.aggregate(F.transform(geom["parts"], ring_area), F.lit(0.0), lambda acc, a: acc + a)


def spherical_area(geom: Column, src: int) -> Column:
    """Ground area in square metres on the web Mercator sphere.

    Vertices go to longitude and latitude, then to the equal-area cylindrical
    plane (R * lambda, R * sin(phi)), where the shoelace area equals the
    spherical area up to the shape of edges, negligible at parcel size.
    """
    r = projection.MERCATOR_RADIUS

    def lam(v: Column) -> Column:
        lon, _ = projection.to_lonlat(v["x"], v["y"], src)
        return F.radians(lon) * r

    def sin_phi(v: Column) -> Column:
        _, lat = projection.to_lonlat(v["x"], v["y"], src)
        return F.sin(F.radians(lat)) * r

    return F.abs(signed_ring_area_sum(geom, lam, sin_phi))


# --- distances -------------------------------------------------------------
#
# Distances are compared squared, and the point-segment case analysis avoids
# division, since higher-order functions evaluate their expression trees
# node by node and every node saved counts once per vertex pair.


def point_segment_distance2(px: Column, py: Column, e: Column) -> Column:
    """Squared distance from (px, py) to the segment ``e`` (struct ax, ay, bx, by)."""
    dx = e["bx"] - e["ax"]
    dy = e["by"] - e["ay"]
    wx = px - e["ax"]
    wy = py - e["ay"]
    c1 = wx * dx + wy * dy
    c2 = dx * dx + dy * dy
    to_a = wx * wx + wy * wy
    to_b = (px - e["bx"]) * (px - e["bx"]) + (py - e["by"]) * (py - e["by"])
    # Beyond either end the nearest point is that end; otherwise the foot of the perpendicular.
    inner = F.greatest(to_a - F.try_divide(c1 * c1, c2), F.lit(0.0))
    return F.when(c1 <= 0, to_a).when(c1 >= c2, to_b).otherwise(inner)


def point_line_distance(px: Column, py: Column, line_edges: Column) -> Column:
    """Least distance from a point to any edge; null when there are no edges."""
    return F.sqrt(F.array_min(F.transform(line_edges, lambda e: point_segment_distance2(px, py, e))))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def segments_cross(e: Column, f: Column) -> Column:
    """True when the two segments cross at a point interior to both."""
    o1 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["ax"], f["ay"])
    o2 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["bx"], f["by"])
    o3 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["ax"], e["ay"])
    o4 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["bx"], e["by"])
    return ((o1 * o2) < 0) & ((o3 * o4) < 0)


def point_in_rings(px: Column, py: Column, ring_edges: Column) -> Column:
    """Even-odd test over all ring edges: inside a shell and not inside a hole."""

    def crossing(e: Column) -> Column:
        straddles = (e["ay"] > py) != (e["by"] > py)
        x_at = e["ax"] + (py - e["ay"]) * F.try_divide(e["bx"] - e["ax"], e["by"] - e["ay"])
        return F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))

    n = F.aggregate(ring_edges, F.lit(0), lambda acc, e: acc + crossing(e))
    return (n % 2) == 1


def _ring_vertex_near(line_edges: Column, ring_edges: Column, r2: float, strict: bool) -> Column:
    # Rings are closed, so the edge starts are all ring vertices.
    def near(f):
        return F.exists(line_edges, lambda e: (point_segment_distance2(f["ax"], f["ay"], e) < r2) if strict
                        else (point_segment_distance2(f["ax"], f["ay"], e) <= r2))
    return F.exists(ring_edges, near)


def _line_vertex_near(line: Column, ring_edges: Column, r2: float, strict: bool) -> Column:
    def near(v):
        return F.exists(ring_edges, lambda f: (point_segment_distance2(v["x"], v["y"], f) < r2) if strict
                        else (point_segment_distance2(v["x"], v["y"], f) <= r2))
    return F.exists(vertices(line), near)


def _any_crossing(line_edges: Column, ring_edges: Column) -> Column:
    return F.exists(line_edges, lambda e: F.exists(ring_edges, lambda f: segments_cross(e, f)))


def line_meets_polygon_within(line: Column, line_edges: Column, ring_edges: Column, radius: float) -> Column:
    """True when the polyline comes within ``radius`` of the polygon region.

    The least distance between two segment sets is 0 at a crossing and
    otherwise taken at an endpoint of one of them, so the test is: a ring
    vertex near the line, a line vertex near a ring, a line vertex inside
    the region, or a crossing - cheapest and likeliest first, each stopping
    at the first hit.
    """
    r2 = radius * radius
    return (
        _ring_vertex_near(line_edges, ring_edges, r2, strict=False)
        | _line_vertex_near(line, ring_edges, r2, strict=False)
        | F.exists(vertices(line), lambda v: point_in_rings(v["x"], v["y"], ring_edges))
        | _any_crossing(line_edges, ring_edges)
    )


def polygon_contains_buffer(line: Column, line_edges: Column, ring_edges: Column, radius: float) -> Column:
    """True when the polygon region holds the whole ``radius`` buffer of the line.

    Every line vertex must be inside the region and no ring may come closer
    than ``radius`` to the line (which also rules out crossings).
    """
    r2 = radius * radius
    all_inside = F.forall(vertices(line), lambda v: point_in_rings(v["x"], v["y"], ring_edges))
    too_close = (
        _ring_vertex_near(line_edges, ring_edges, r2, strict=True)
        | _line_vertex_near(line, ring_edges, r2, strict=True)
        | _any_crossing(line_edges, ring_edges)
    )
    return all_inside & ~too_close


def polygon_vertex_within(ring_edges: Column, line_edges: Column, radius: float) -> Column:
    """True when some polygon vertex lies strictly closer than ``radius`` to the line."""
    return _ring_vertex_near(line_edges, ring_edges, radius * radius, strict=True)


def polygon_groups(parts: Column) -> Column:
    """Rings grouped into polygons: each clockwise ring (a shell) starts a new polygon,
    and the counter-clockwise rings after it are its holes."""
    n = F.size(parts)
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))

    def is_shell(i: Column) -> Column:
        return signed_ring_area_sum(F.struct(F.array(F.get(parts, i)).alias("parts"))) <= 0

    shells = F.filter(idx, is_shell)
    return F.transform(shells, lambda s, k: F.slice(parts, s + 1, F.coalesce(F.get(shells, k + 1), n) - s))


def to_wkt(geom: Column) -> Column:
    """Well-known text of a geometry, vertices in stored order; null for null."""

    def coords(p: Column) -> Column:
        return F.array_join(
            F.transform(p, lambda v: F.concat_ws(" ", v["x"].cast("string"), v["y"].cast("string"))), ", "
        )

    def rings(parts: Column) -> Column:
        return F.array_join(F.transform(parts, lambda p: F.concat(F.lit("("), coords(p), F.lit(")"))), ", ")

    kind = geom["kind"]
    parts = geom["parts"]
    body = (
        F.when(kind == "Point", F.concat(F.lit("POINT ("), coords(F.get(parts, 0)), F.lit(")")))
        .when(kind == "LineString", F.concat(F.lit("LINESTRING ("), coords(F.get(parts, 0)), F.lit(")")))
        .when(kind == "MultiLineString", F.concat(F.lit("MULTILINESTRING ("), rings(parts), F.lit(")")))
        .when(kind == "Polygon", F.concat(F.lit("POLYGON ("), rings(parts), F.lit(")")))
        .when(kind == "MultiPolygon", F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(
            polygon_groups(parts), lambda poly: F.concat(F.lit("("), rings(poly), F.lit(")"))), ", "), F.lit(")")))
    )
    return body

