"""Snap points to street lines: all lines within a radius, or the nearest one.

The nearest search with no distance limit first looks close by, which settles
most points.  The rest descend a tree of grid cells.  Each cell knows the box
around its lines and one vertex of them: the nearest of these vertices bounds
a point's distance, and only cells whose box lies within that bound stay
open.  So a far point meets a few lines, however many there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import geometry as G
from kerbside.functions import projection as P
from kerbside.functions import segments
from kerbside.operators.spatial import flat_edges, grid_candidates, located, non_null_envelope
from kerbside.session import ensure_checkpoint_dir

LINE_COLUMNS = ["record_no", "Segment_ID"]
#: Lines that the lowest cells of the search tree hold on average, at most.
LINES_PER_CELL = 4


def street_lines(streets: DataFrame, srid: int) -> DataFrame:
    """Street records with non-null geometry as ``_line`` in ``srid``."""
    return located(streets, P.NY_LONG_ISLAND_FT).select(
        *LINE_COLUMNS, G.reproject(F.col("geometry"), P.NY_LONG_ISLAND_FT, srid).alias("_line")
    )


PAIR_SCHEMA = "point_id bigint, record_no bigint, Segment_ID bigint, distance double"


def _distance_batches(radius: float):
    """Exact point-to-line distances of each Arrow batch of candidates, kept when within radius."""
    def run(batches):
        for df in batches:
            edges = [np.asarray(f, dtype=float).reshape(-1, 4) for f in df["_lf"]]
            d = segments.point_line_distances(df["px"].to_numpy(float), df["py"].to_numpy(float), edges)
            keep = d <= radius
            yield pd.DataFrame({"point_id": df["point_id"][keep], "record_no": df["record_no"][keep],
                                "Segment_ID": df["Segment_ID"][keep], "distance": d[keep]})
    return run


def _flat_lines(lines: DataFrame) -> DataFrame:
    """Lines with their envelope and flat edges, built once per line."""
    return lines.filter(F.col("_line").isNotNull()).select(
        *LINE_COLUMNS, non_null_envelope(G.envelope(F.col("_line"))).alias("_renv"),
        flat_edges(G.edges(F.col("_line"))).alias("_lf"),
    )


def _within(points: DataFrame, flat_lines: DataFrame, radius: float) -> DataFrame:
    """Pairs within ``radius``: candidates are lines whose envelope meets the point's padded box."""
    r = radius
    pts = points.select("point_id", "px", "py").withColumn(
        "_lenv",
        F.struct((F.col("px") - r).alias("minx"), (F.col("py") - r).alias("miny"),
                 (F.col("px") + r).alias("maxx"), (F.col("py") + r).alias("maxy")),
    )
    cand = grid_candidates(pts, flat_lines, max(r, 1.0)).select("point_id", "px", "py", *LINE_COLUMNS, "_lf")
    return cand.mapInPandas(_distance_batches(radius), PAIR_SCHEMA)


def lines_within(points: DataFrame, lines: DataFrame, radius: float) -> DataFrame:
    """All (point, line) pairs within ``radius``: point_id, record_no, Segment_ID, distance.

    Line edges are flattened once per line before the grid join; exact
    distances for a whole Arrow batch of candidates are computed together
    in numpy.
    """
    return _within(points, _flat_lines(lines), radius)


def _pick_nearest(pairs: DataFrame) -> DataFrame:
    """Nearest line per point; ties go to the lowest Segment_ID, then record_no."""
    order = F.struct("distance", "Segment_ID", "record_no")
    best = pairs.groupBy("point_id").agg(F.min_by(F.struct(*LINE_COLUMNS, "distance"), order).alias("b"))
    return best.select("point_id", "b.record_no", "b.Segment_ID", "b.distance")


def nearest_within(points: DataFrame, lines: DataFrame, max_distance: float) -> DataFrame:
    """Nearest line within ``max_distance`` per point; points with none are absent."""
    return _pick_nearest(lines_within(points, lines, max_distance))


def _may_hold_nearest(open_cells: DataFrame, boxes: DataFrame) -> DataFrame:
    """Boxes inside each point's open cells that may hold its nearest line.

    ``boxes`` name their cell (``_x``, ``_y``), an envelope ``_renv`` around
    their lines and ``_at``, a vertex of one of them.
    """
    e = F.col("_renv")
    gap_x = F.greatest(e["minx"] - F.col("px"), F.col("px") - e["maxx"], F.lit(0.0))
    gap_y = F.greatest(e["miny"] - F.col("py"), F.col("py") - e["maxy"], F.lit(0.0))
    reach = F.hypot(F.col("px") - F.col("_at.x"), F.col("py") - F.col("_at.y"))
    bound = F.min(reach).over(Window.partitionBy("point_id"))
    # The margin keeps lines at equal distance despite rounding.
    pairs = open_cells.join(boxes, ["_x", "_y"]).withColumn("_bound", bound * (1 + 1e-9) + 1e-6)
    return pairs.filter(F.hypot(gap_x, gap_y) <= F.col("_bound")).drop("_x", "_y", "_bound", "_at", "_renv")


def nearest_candidates(points: DataFrame, flat_lines: DataFrame) -> DataFrame:
    """Every (point, line) pair that may be the point's nearest, found from the top of a cell tree.

    A cell splits into 4 x 4; the number of levels follows from the number of
    lines, so the lowest cells hold a few each.  A line belongs to the cell
    of its first vertex alone, so no pair comes twice.
    """
    at = F.struct(F.get("_lf", 0).alias("x"), F.get("_lf", 1).alias("y"))
    lines = flat_lines.filter(F.size("_lf") > 0).withColumn("_at", at)
    n, x0, y0, x1, y1 = lines.agg(
        F.count(F.lit(1)), F.min("_at.x"), F.min("_at.y"), F.max("_at.x"), F.max("_at.y")).first()
    levels = max(0, math.ceil(math.log(max(n, 1) / LINES_PER_CELL, 16)))
    size = max(x1 - x0, y1 - y0, 1.0) / 4 ** levels if n else 1.0

    def cell(value, low):
        return F.least(F.floor((value - F.lit(low or 0.0)) / size), F.lit(4 ** levels - 1)).cast("bigint")

    lines = lines.withColumn("_x", cell(F.col("_at.x"), x0)).withColumn("_y", cell(F.col("_at.y"), y0))
    found = points.select("point_id", "px", "py", F.lit(0).cast("bigint").alias("_x"), F.lit(0).cast("bigint").alias("_y"))
    for level in range(1, levels + 1):
        up = 2 * (levels - level)
        cells = lines.groupBy(F.shiftright("_x", up).alias("_cx"), F.shiftright("_y", up).alias("_cy")).agg(
            F.struct(F.min("_renv.minx").alias("minx"), F.min("_renv.miny").alias("miny"),
                     F.max("_renv.maxx").alias("maxx"), F.max("_renv.maxy").alias("maxy")).alias("_renv"),
            F.min("_at").alias("_at"),
        ).withColumns({"_x": F.shiftright("_cx", 2), "_y": F.shiftright("_cy", 2)})
        found = _may_hold_nearest(found, cells).withColumnsRenamed({"_cx": "_x", "_cy": "_y"})
    return _may_hold_nearest(found, lines)


def nearest(points: DataFrame, lines: DataFrame, close: float = 500.0) -> DataFrame:
    """Nearest line per point with no distance limit (absent only when there are no lines).

    A line within ``close`` settles a point at once.
    """
    ensure_checkpoint_dir(points.sparkSession)
    flat = _flat_lines(lines).checkpoint()
    points = points.select("point_id", "px", "py").checkpoint()
    near = _pick_nearest(_within(points, flat, close)).checkpoint()
    far = points.join(near.select("point_id"), "point_id", "left_anti").checkpoint()
    pairs = nearest_candidates(far, flat).select("point_id", "px", "py", *LINE_COLUMNS, "_lf")
    return near.unionByName(_pick_nearest(pairs.mapInPandas(_distance_batches(math.inf), PAIR_SCHEMA)))
