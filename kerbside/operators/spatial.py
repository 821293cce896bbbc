"""Spatial joins on a uniform grid: street-parcel matching and point-street search.

Spark has no spatial index, and a bare distance predicate between two
tables plans as a nested loop.  Here both sides are exploded to the grid
cells their (padded) envelopes cover and joined on the cell key, an
ordinary shuffled or broadcast equi-join that Catalyst and AQE plan like
any other.  A candidate pair is kept only in the cell holding the
lower-left corner of the overlap of the two envelopes, so each pair is
emitted exactly once without a second shuffle to deduplicate.

Most street-parcel candidates are then settled by the parcel's bounding
circle with one point-to-line distance (a column expression); the rest
get the exact edge-by-edge test in a vectorised numpy kernel over Arrow
batches (``kerbside.functions.segments``); point-line search
(``kerbside.operators.nearest``) computes its exact distances the same way.

Large parcels span many cells and dense cells make uneven partitions;
adaptive query execution splits skewed join partitions at run time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import geometry as G
from kerbside.functions import projection as P
from kerbside.functions import segments
from kerbside.functions.common import let

DEFAULT_RADIUS = 150.0
MATCH_MODES = ("intersects", "contains", "vertex", "union")
#: From lines and regions, the area of each region near its line.
AreaOfPairs = Callable[[segments.Shapes, segments.Shapes], np.ndarray]


def _with_cells(df: DataFrame, env: str, cell: float, prefix: str) -> DataFrame:
    e = F.col(env)
    cx = F.explode(F.sequence(F.floor(e["minx"] / cell), F.floor(e["maxx"] / cell)))
    cy = F.explode(F.sequence(F.floor(e["miny"] / cell), F.floor(e["maxy"] / cell)))
    return df.withColumn(f"{prefix}cx", cx).withColumn(f"{prefix}cy", cy)


def grid_candidates(left: DataFrame, right: DataFrame, cell: float,
                    left_env: str = "_lenv", right_env: str = "_renv") -> DataFrame:
    """Pairs of rows whose envelopes overlap, each pair once.

    ``left`` and ``right`` must have disjoint column names and an envelope
    struct (minx, miny, maxx, maxy) each; pad an envelope beforehand to
    join by distance.
    """
    lc = _with_cells(left, left_env, cell, "_l")
    rc = _with_cells(right, right_env, cell, "_r")
    le, re = F.col(left_env), F.col(right_env)
    overlap = (
        (le["minx"] <= re["maxx"]) & (re["minx"] <= le["maxx"])
        & (le["miny"] <= re["maxy"]) & (re["miny"] <= le["maxy"])
    )
    owner = (
        (F.floor(F.greatest(le["minx"], re["minx"]) / cell) == F.col("_lcx"))
        & (F.floor(F.greatest(le["miny"], re["miny"]) / cell) == F.col("_lcy"))
    )
    joined = lc.join(rc, (F.col("_lcx") == F.col("_rcx")) & (F.col("_lcy") == F.col("_rcy")))
    return joined.filter(overlap & owner).drop("_lcx", "_lcy", "_rcx", "_rcy")


def non_null_envelope(env: Column, keys=("minx", "miny", "maxx", "maxy")) -> Column:
    """The struct with fields declared non-null (rows with a null geometry are filtered out
    beforehand).  Non-null fields stop the optimizer from inferring not-null filters on
    them and pushing copies of the whole geometry expression below the projection."""
    return F.struct(*[F.coalesce(env[k], F.lit(0.0)).alias(k) for k in keys])


def pad_envelope(env: Column, r: float) -> Column:
    return F.struct(
        (env["minx"] - r).alias("minx"), (env["miny"] - r).alias("miny"),
        (env["maxx"] + r).alias("maxx"), (env["maxy"] + r).alias("maxy"),
    )


def bounding_circle(geom: Column) -> Column:
    """Circle around all vertices: centre at the vertex mean, radius to the farthest vertex."""
    c = G.vertex_mean(geom)
    circle = let(c, lambda cc: F.struct(
        cc["x"].alias("cx"), cc["y"].alias("cy"),
        F.array_max(F.transform(G.vertices(geom), lambda v: F.hypot(v["x"] - cc["x"], v["y"] - cc["y"]))).alias("cr"),
    ))
    return non_null_envelope(circle, ("cx", "cy", "cr"))


def circle_decision(mode: str, le: Column, circle: Column, radius: float) -> Column:
    """True or False when the parcel's bounding circle settles the pair, else null.

    With d the distance from the circle centre to the line and rho the
    circle radius, every parcel point lies between d - rho and d + rho from
    the line, which settles most candidate pairs with one point-to-line
    distance.  A region holding a disk of the radius needs a bounding
    circle at least that big, which settles most pairs for ``contains``.
    """
    if mode == "contains":
        return F.when(circle["cr"] < radius, F.lit(False))
    if mode == "union":
        # Settled only when containing is impossible; the count is then the intersects answer.
        inter = circle_decision("intersects", le, circle, radius)
        return F.when(inter == F.lit(False), F.lit(0)).when(inter & (circle["cr"] < radius), F.lit(1))
    d = G.point_line_distance(circle["cx"], circle["cy"], le)

    def decide(dist: Column) -> Column:
        near_all = (dist + circle["cr"] <= radius) if mode == "intersects" else (dist + circle["cr"] < radius)
        return F.when(dist - circle["cr"] > radius, F.lit(False)).when(near_all, F.lit(True))

    return let(d, decide)


def flat_edges(edges: Column) -> Column:
    return F.flatten(F.transform(edges, lambda e: F.array(e["ax"], e["ay"], e["bx"], e["by"])))


def _exact_batches(radius: float, mode: str, columns: list[str], area: AreaOfPairs | None):
    """Settle the open pairs of each Arrow batch with the numpy kernel; keep matching rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decided = batch.column("_decided")
            unsettled = decided.is_null()
            copies = decided.cast(pa.int32()).fill_null(0).to_numpy().copy()
            lines, regions = (segments.Shapes.of(batch.column(c).filter(unsettled)) for c in ("_lf", "_rf"))
            at = np.flatnonzero(unsettled.to_numpy(zero_copy_only=False))
            copies[at] = segments.match(lines, regions, radius, mode)
            out = batch.select(columns)
            if area is not None:
                met = copies[at] > 0
                areas = batch.column("_area").fill_null(0.0).to_numpy().copy()
                areas[at[met]] = area(lines.where(met), regions.where(met))
                out = out.append_column("clipped_area", pa.array(areas))
            # A pair is emitted once per copy (twice for a containing pair in the union).
            yield out.take(pa.array(np.repeat(np.arange(len(batch)), copies)))
    return run


def located(df: DataFrame, srid: int) -> DataFrame:
    """Rows with a geometry; one that states another coordinate system than ``srid`` is an error."""
    told = F.col("geometry.srid")
    known = F.assert_true(
        told.isNull() | (told == srid), F.concat(F.lit("geometry in srid "), told.cast("string"), F.lit(f", not {srid}")))
    return df.filter(F.col("geometry").isNotNull()).filter(known.isNull())


def street_parcel_pairs(streets: DataFrame, parcels: DataFrame, radius: float = DEFAULT_RADIUS,
                        mode: str = "intersects", srid: int = P.WEB_MERCATOR,
                        cell: float | None = None, area: AreaOfPairs | None = None,
                        street_srid: int = P.NY_LONG_ISLAND_FT) -> DataFrame:
    """Pairs of street records and parcels matched within ``radius`` in srid ``srid``.

    ``streets`` carries record_no, Segment_ID and geometry (``street_srid``);
    ``parcels`` carries parcel_id, LandUse and geometry (srid 2263).  A
    geometry that states another srid stops the job.
    Modes: ``intersects`` - the parcel region comes within the radius of the
    line; ``contains`` - the region holds the line's whole buffer;
    ``vertex`` - some parcel vertex lies strictly within the radius;
    ``union`` - the bag union of ``contains`` and ``intersects`` pairs from
    one pass (a containing pair appears twice).
    Edges, envelopes and bounding circles are built once per row before the
    join, not once per candidate pair, and parcels travel as flat arrays.
    ``area`` adds ``clipped_area`` to ``intersects`` pairs: it measures those
    that the buffer's edge may cut, and others have the parcel's own area.
    """
    if mode not in MATCH_MODES:
        raise ValueError(f"mode must be one of {MATCH_MODES}")
    cell = cell or 2 * radius
    lines = located(streets, street_srid).select(
        F.col("record_no"), F.col("Segment_ID"),
        G.reproject(F.col("geometry"), street_srid, srid).alias("_line"),
    ).select(
        "record_no", "Segment_ID", G.edges(F.col("_line")).alias("_le"), flat_edges(G.edges(F.col("_line"))).alias("_lf"),
        non_null_envelope(pad_envelope(G.envelope(F.col("_line")), radius)).alias("_lenv"),
    )
    polys = located(parcels, P.NY_LONG_ISLAND_FT).select(
        F.col("parcel_id"), F.col("LandUse"),
        G.reproject(F.col("geometry"), P.NY_LONG_ISLAND_FT, srid).alias("_poly"),
    ).select(
        "parcel_id", "LandUse", flat_edges(G.edges(F.col("_poly"))).alias("_rf"),
        non_null_envelope(G.envelope(F.col("_poly"))).alias("_renv"), bounding_circle(F.col("_poly")).alias("_circle"),
    )
    if area is not None:
        polys = polys.withColumn("_area", ring_area_of_flat(F.col("_rf")))
    cand = grid_candidates(lines, polys, cell)
    decided = circle_decision(mode, F.col("_le"), F.col("_circle"), radius)
    # Pairs the circle cannot settle get the exact edge-by-edge test, vectorised in numpy over
    # Arrow batches; only their edges travel to Python.
    ids = ["record_no", "Segment_ID", "parcel_id", "LandUse"]
    schema = "record_no bigint, Segment_ID bigint, parcel_id bigint, LandUse string"
    # A filter on the decision would compute it again in the join; an array that may be empty holds it once.
    kept = F.filter(F.array(decided), lambda d: d.isNull() | (d.cast("int") > 0))
    staged = cand.select(*ids, F.explode(kept).alias("_decided"), "_lf", "_rf", *(["_area"] if area else []))
    staged = staged.withColumns({c: F.when(F.col("_decided").isNull(), F.col(c)) for c in ("_lf", "_rf")})
    if area is not None:
        schema += ", clipped_area double"
    return staged.mapInArrow(_exact_batches(radius, mode, ids, area), schema)


def ring_area_of_flat(flat: Column) -> Column:
    """Even-odd area (shells minus holes) from flat ring edges ax, ay, bx, by, ..."""
    idx = F.sequence(F.lit(0), F.greatest(F.size(flat) / 4 - 1, F.lit(0)).cast("int"))
    twice = F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + (
        F.get(flat, i * 4) * F.get(flat, i * 4 + 3) - F.get(flat, i * 4 + 2) * F.get(flat, i * 4 + 1)))
    return F.abs(twice) / 2
