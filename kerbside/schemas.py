"""Declared schemas of every input table and of the geometry value.

Every reader in the package applies one of these schemas instead of
inferring types, so a file with a drifting type fails at the scan rather
than deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

# A geometry: kind is LineString, MultiLineString, Polygon or MultiPolygon
# (Point for single points).  A line has one part per line, a polygon one
# part per closed ring, shells clockwise and holes counter-clockwise.
GEOMETRY = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(POINT))),
    ]
)


def _fields(*specs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in specs])


STREET_SEGMENTS = _fields(
    ("record_no", T.LongType()),
    ("Segment_ID", T.LongType()),
    ("Street", T.StringType()),
    ("StreetWidt", T.DoubleType()),
    ("Number_Tra", T.StringType()),
    ("SHAPE_Leng", T.DoubleType()),
    ("RW_TYPE", T.StringType()),
    ("FeatureTyp", T.StringType()),
    ("TrafDir", T.StringType()),
    ("Status", T.StringType()),
    ("geometry", GEOMETRY),
)

PARCELS = _fields(
    ("parcel_id", T.LongType()),
    ("LandUse", T.StringType()),
    ("geometry", GEOMETRY),
)

#: Lots as surveyors send them in, before any check.
PARCEL_DRAFTS = _fields(
    ("draft_id", T.LongType()),
    ("LandUse", T.StringType()),
    ("geometry", GEOMETRY),
)

COUNT_COLUMNS = [
    "RequestID", "Boro", "Yr", "M", "D", "HH", "MM", "Vol",
    "SegmentID", "WktGeom", "street", "fromSt", "toSt", "Direction",
]

TRAFFIC_COUNTS = _fields(
    ("RequestID", T.LongType()),
    ("Boro", T.StringType()),
    ("Yr", T.IntegerType()),
    ("M", T.IntegerType()),
    ("D", T.IntegerType()),
    ("HH", T.IntegerType()),
    ("MM", T.IntegerType()),
    ("Vol", T.IntegerType()),
    ("SegmentID", T.LongType()),
    ("WktGeom", T.StringType()),
    ("street", T.StringType()),
    ("fromSt", T.StringType()),
    ("toSt", T.StringType()),
    ("Direction", T.StringType()),
)

# The eleven land-use codes of the parcel file; anything else is unknown.
LANDUSE_CODES = ["01", "02", "03", "04", "05", "06", "07", "08", "09", "10", "11"]
UNKNOWN_CODE = "00"
# Share columns of the feature table, in model order; LandUse_NULL is the unknown category.
SHARE_COLUMNS = [f"LandUse_{c}" for c in LANDUSE_CODES] + ["LandUse_NULL"]

REQUESTS = _fields(
    ("request_id", T.LongType()),
    ("submitted_at", T.TimestampType()),
    ("Season", T.StringType()),
    ("Hour", T.StringType()),
    ("IsWeekend", T.StringType()),
    ("latitude", T.StringType()),
    ("longitude", T.StringType()),
    ("Segment_ID", T.StringType()),
    ("Number_Tra", T.StringType()),
    ("StreetWidt", T.StringType()),
    ("SHAPE_Leng", T.StringType()),
    *[(f"LandUse_{c}", T.StringType()) for c in [UNKNOWN_CODE] + LANDUSE_CODES],
    ("streetSegmentCentroidLongitude", T.StringType()),
    ("streetSegmentCentroidLatitude", T.StringType()),
)

LANDUSE_CODE_TABLE = _fields(
    ("code", T.StringType()),
    ("name", T.StringType()),
    ("color", T.StringType()),
)

FEATURE_LINES = _fields(
    ("line_id", T.LongType()),
    ("layer", T.StringType()),
    ("body", T.StringType()),
)

COUNT_CSV_LINES = _fields(
    ("line_id", T.LongType()),
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("line", T.StringType()),
)

#: Whole files of delivered shapefile sets.
STREET_SHAPEFILES = _fields(
    ("set_id", T.LongType()),
    ("name", T.StringType()),
    ("shp", T.BinaryType()),
    ("shx", T.BinaryType()),
    ("dbf", T.BinaryType()),
)

TABLES: dict[str, T.StructType] = {
    "street_segments": STREET_SEGMENTS,
    "parcels": PARCELS,
    "parcel_drafts": PARCEL_DRAFTS,
    "traffic_counts": TRAFFIC_COUNTS,
    "requests": REQUESTS,
    "landuse_codes": LANDUSE_CODE_TABLE,
    "feature_lines": FEATURE_LINES,
    "count_csv_lines": COUNT_CSV_LINES,
    "street_shapefiles": STREET_SHAPEFILES,
}
