"""Buffer areas and outlines, and the parcel area inside each street's buffer.

Spark has no polygon clipping.  Pairs whose parcel lies wholly inside the
buffer (bounding circle within the radius) take the parcel's exact
shoelace area as a column expression; only pairs straddling the buffer's
edge are integrated by scanline in numpy, a batch of pairs at a time with
``mapInArrow``.  Edges travel as flat ``array<double>`` columns, which
Arrow hands to numpy without per-vertex Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import geometry as G
from kerbside.functions import projection as P
from kerbside.functions.outlines import buffer_polygons
from kerbside.functions.scanline import covered_areas
from kerbside.functions.segments import Shapes
from kerbside.operators import spatial as SP
from kerbside.schemas import SHARE_COLUMNS
from kerbside.operators.landuse import CATEGORY_CODES, landuse_column

BUFFER_SCANLINES = 512
CLIP_SCANLINES = 256


def _buffer_batches(radius: float, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = Shapes.of(batch.column("_edges"))
            ends = np.cumsum(lines.counts)
            polygons = [buffer_polygons(lines.edges[a:b], radius) for a, b in zip(ends - lines.counts, ends, strict=True)]
            yield pa.record_batch([
                *map(batch.column, ("record_no", "Segment_ID")), pa.array(covered_areas(lines, None, radius, n)),
                pa.array([len(p) for p in polygons], pa.int32()),
                pa.array([[ring.ravel() for polygon in p for ring in polygon] for p in polygons], pa.list_(pa.list_(pa.float64()))),
            ], ["record_no", "Segment_ID", "buffer_area", "_polygons", "_rings"])
    return run


def street_buffers(streets: DataFrame, radius: float = SP.DEFAULT_RADIUS, srid: int = P.WEB_MERCATOR,
                   scanlines: int = BUFFER_SCANLINES) -> DataFrame:
    """Buffer area of each street with a geometry, and the buffer as a Polygon or MultiPolygon.

    Every vertex lies on the buffer's boundary.  A line without any edge has no buffer.
    """
    lines = streets.filter(F.col("geometry").isNotNull()).select(
        "record_no", "Segment_ID",
        SP.flat_edges(G.edges(G.reproject(F.col("geometry"), P.NY_LONG_ISLAND_FT, srid))).alias("_edges"),
    )
    out = lines.mapInArrow(
        _buffer_batches(radius, scanlines),
        "record_no bigint, Segment_ID bigint, buffer_area double, _polygons int, _rings array<array<double>>",
    )
    parts = F.transform("_rings", lambda ring: F.transform(
        F.sequence(F.lit(0), F.size(ring) - 2, F.lit(2)), lambda k: G.point(F.get(ring, k), F.get(ring, k + 1))))
    kind = F.when(F.col("_polygons") == 1, "Polygon").otherwise("MultiPolygon")
    buffer = F.when(F.col("_polygons") > 0, F.struct(kind.alias("kind"), F.lit(srid).alias("srid"), parts.alias("parts")))
    return out.select("record_no", "Segment_ID", "buffer_area", buffer.alias("buffer"))


def clipped_parcel_areas(streets: DataFrame, parcels: DataFrame, radius: float = SP.DEFAULT_RADIUS,
                         srid: int = P.WEB_MERCATOR, scanlines: int = CLIP_SCANLINES) -> DataFrame:
    """Each intersecting street-parcel pair with the parcel area inside the street's buffer."""
    return SP.street_parcel_pairs(streets, parcels, radius, "intersects", srid, area=lambda lines, regions: covered_areas(lines, regions, radius, scanlines))


def landuse_area_shares(clipped: DataFrame, key: str = "Segment_ID") -> DataFrame:
    """Twelve rows per key: clipped area per category and its share of the key's total."""
    cat = landuse_column(F.col("LandUse"))
    wide = clipped.groupBy(key).agg(*[
        F.sum(F.when(cat == name, F.col("clipped_area")).otherwise(F.lit(0.0))).alias(name) for name in SHARE_COLUMNS
    ])
    total = sum((F.col(c) for c in SHARE_COLUMNS), F.lit(0.0))
    pairs = [F.struct(F.lit(code).alias("code"), F.col(col).alias("area"))
             for code, col in zip(CATEGORY_CODES, SHARE_COLUMNS)]
    longf = wide.select(key, total.alias("_total"), F.inline(F.array(*pairs)))
    share = F.when(F.col("_total") > 0, F.try_divide(F.col("area"), F.col("_total")))
    return longf.select(key, "code", "area", share.alias("area_share"))
