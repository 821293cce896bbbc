"""Street centre-line cleaning and per-street measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import geometry as G
from kerbside.functions import projection as P
from kerbside.functions.text import nan_to_null, to_double

# Placeholder a missing road code becomes, so it can be kept or dropped by the lists below.
NULL_CODE = "NULL"
# Road codes of drivable streets: roadway types kept, feature types dropped,
# traffic directions dropped (pedestrian and unknown), statuses kept.
KEEP_RW_TYPE = ["1", "2", "3", "4", "9", "11", "13", NULL_CODE]
DROP_FEATURE_TYPE = ["F", "A", "W", "9", "8", "2", "5"]
DROP_TRAFFIC_DIRECTION = ["P", NULL_CODE]
KEEP_STATUS = ["2", NULL_CODE]
MIN_WIDTH_FT = 8.0
MIN_LANES = 1.0

CODE_COLUMNS = ["RW_TYPE", "FeatureTyp", "TrafDir", "Status"]
CLEAN_COLUMNS = [
    "record_no", "Segment_ID", "StreetWidt", "Number_Tra", "SHAPE_Leng",
    "RW_TYPE", "FeatureTyp", "TrafDir", "Status",
]

# Scoring defaults for a street with missing attributes.
DEFAULT_LANES = 2.0
DEFAULT_WIDTH_FT = 30.0


def type_street_columns(streets: DataFrame) -> DataFrame:
    """Width and lane count as doubles (NaN and unparseable text become null);
    missing road codes become the text ``NULL``."""
    out = streets.withColumn("StreetWidt", nan_to_null(F.col("StreetWidt").cast("double")))
    out = out.withColumn("Number_Tra", nan_to_null(to_double(F.col("Number_Tra"))))
    for c in CODE_COLUMNS:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit(NULL_CODE)))
    return out


def drivable(streets: DataFrame) -> DataFrame:
    """Keep records passing all seven drivable-street rules (codes compare as exact text)."""
    rule = (
        F.col("Segment_ID").isNotNull()
        & (F.col("StreetWidt") >= MIN_WIDTH_FT)
        & (F.col("Number_Tra") >= MIN_LANES)
        & F.col("RW_TYPE").isin(KEEP_RW_TYPE)
        & ~F.col("FeatureTyp").isin(DROP_FEATURE_TYPE)
        & ~F.col("TrafDir").isin(DROP_TRAFFIC_DIRECTION)
        & F.col("Status").isin(KEEP_STATUS)
    )
    return streets.filter(F.coalesce(rule, F.lit(False)))


def clean_streets(streets: DataFrame) -> DataFrame:
    """Typed, drivable street records; the geometry column is carried along."""
    return drivable(type_street_columns(streets)).select(*CLEAN_COLUMNS, "geometry")


def street_lengths(streets: DataFrame) -> DataFrame:
    """Planar length of each record in its stored units (feet) beside the stored length."""
    return streets.select(
        "record_no",
        G.length(F.col("geometry")).alias("length_ft"),
        F.col("SHAPE_Leng").cast("double").alias("SHAPE_Leng"),
    )


def segment_defaults(streets: DataFrame) -> DataFrame:
    """Fill missing lanes with 2, width with 30 ft, and stored length with the measured length."""
    lanes = nan_to_null(to_double(F.col("Number_Tra").cast("string")))
    width = nan_to_null(F.col("StreetWidt").cast("double"))
    return streets.select(
        "record_no",
        "Segment_ID",
        F.coalesce(lanes, F.lit(DEFAULT_LANES)).alias("Number_Tra"),
        F.coalesce(width, F.lit(DEFAULT_WIDTH_FT)).alias("StreetWidt"),
        F.coalesce(F.col("SHAPE_Leng").cast("double"), G.length(F.col("geometry"))).alias("SHAPE_Leng"),
    )


def street_vertices(streets: DataFrame, srid: int = P.WEB_MERCATOR) -> DataFrame:
    """One row per vertex of every non-null geometry, converted to ``srid``."""
    geom = G.reproject(F.col("geometry"), P.NY_LONG_ISLAND_FT, srid)
    parts = streets.select("record_no", geom.alias("g")).filter(F.col("g").isNotNull())
    parts = parts.select("record_no", F.posexplode(F.col("g.parts")).alias("part_index", "part"))
    verts = parts.select(
        "record_no", "part_index", F.posexplode(F.col("part")).alias("vertex_index", "v")
    )
    return verts.select(
        "record_no",
        F.col("part_index").cast("int"),
        F.col("vertex_index").cast("int"),
        F.col("v.x").alias("x"),
        F.col("v.y").alias("y"),
    )


def street_centroids(streets: DataFrame) -> DataFrame:
    """Plain vertex mean of each street in web Mercator, reported in longitude and latitude."""
    merc = G.reproject(F.col("geometry"), P.NY_LONG_ISLAND_FT, P.WEB_MERCATOR)
    c = streets.filter(F.col("geometry").isNotNull()).select(
        "record_no", G.vertex_mean(merc).alias("c")
    )
    lon, lat = P.mercator_inverse(F.col("c.x"), F.col("c.y"))
    return c.select("record_no", lon.alias("lon"), lat.alias("lat"))
