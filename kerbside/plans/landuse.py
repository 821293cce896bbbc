"""Land-use jobs: street-parcel pairs, per-street counts, shares and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import geometry as G
from kerbside.functions import projection as P
from kerbside.operators import areas as A
from kerbside.operators import landuse as L
from kerbside.operators import spatial as SP
from kerbside.operators import streets as S
from kerbside.operators.ring_checks import ring_checks
from kerbside.plans.ingest import geojson_features
from kerbside.schemas import SHARE_COLUMNS
from kerbside.sources import tables

RADIUS = SP.DEFAULT_RADIUS

# Equivalent SQL (DuckDB dialect, tables as views) for the category jobs.
_KNOWN_CODES_SQL = "('01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11')"

NORMALIZE_LANDUSE_SQL = f"""
SELECT parcel_id,
       CASE WHEN LandUse IN {_KNOWN_CODES_SQL} THEN 'LandUse_' || LandUse ELSE 'LandUse_NULL' END AS landuse_column
FROM parcels
"""

LABEL_LANDUSE_SQL = f"""
WITH coded AS (
  SELECT parcel_id, CASE WHEN LandUse IN {_KNOWN_CODES_SQL} THEN LandUse ELSE '00' END AS code FROM parcels)
SELECT coded.parcel_id, coded.code, c.name, c.color
FROM coded LEFT JOIN landuse_codes c ON c.code = coded.code
"""
PAIR_COLUMNS = ["record_no", "Segment_ID", "parcel_id", "LandUse"]


def pairs(spark: SparkSession, data_dir: str, mode: str = "intersects", streets: DataFrame | None = None) -> DataFrame:
    """Street-parcel pairs of the cleaned streets (or of ``streets``) under a match mode."""
    st = streets if streets is not None else S.clean_streets(tables.streets(spark, data_dir))
    return SP.street_parcel_pairs(st, tables.parcels(spark, data_dir), RADIUS, mode)


def landuse_pairs_intersects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned street paired with every parcel within 150 units (srid 3857)."""
    return pairs(spark, data_dir, "intersects")


def landuse_pairs_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs where the parcel holds the street's whole 150-unit buffer."""
    return pairs(spark, data_dir, "contains")


def landuse_pairs_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs where some parcel vertex lies strictly within 150 units of the street."""
    return pairs(spark, data_dir, "vertex")


def union_pairs(spark: SparkSession, data_dir: str, streets: DataFrame | None = None) -> DataFrame:
    """Bag union of containing and intersecting pairs: a containing parcel counts twice."""
    return pairs(spark, data_dir, "union", streets)


def landuse_pairs_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_pairs(spark, data_dir)


def masked_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels meeting the buffer of at least one cleaned street, once each (semi join)."""
    p = tables.parcels(spark, data_dir)
    hit = pairs(spark, data_dir).select("parcel_id")
    return p.join(hit, "parcel_id", "left_semi").select("parcel_id", "LandUse")


def parcel_geometry_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faulty rings among the parcels and the drafts of new ones, which areas and containment would misread."""
    def rows(name: str, key: str) -> DataFrame:
        return tables.read_table(spark, data_dir, name).select(F.lit(name).alias("source"), F.col(key).alias("parcel_id"), "geometry")

    return ring_checks(rows("parcels", "parcel_id").unionByName(rows("parcel_drafts", "draft_id")))


def normalize_landuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's share column: LandUse_01..LandUse_11 or LandUse_NULL."""
    return L.normalize_landuse(tables.parcels(spark, data_dir))


def label_landuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's category code, name and colour."""
    return L.label_landuse(tables.parcels(spark, data_dir), tables.landuse_codes(spark, data_dir))


def landuse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels per category around each cleaned Segment_ID, twelve columns."""
    return L.landuse_counts(pairs(spark, data_dir))


def landuse_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category shares around each cleaned Segment_ID."""
    return L.landuse_shares(L.landuse_counts(pairs(spark, data_dir)))


def landuse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve rows per Segment_ID: code, name, lots, share and whole percent."""
    counts = L.landuse_counts(pairs(spark, data_dir))
    return L.landuse_summary(counts, tables.landuse_codes(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str, streets: DataFrame | None = None,
             pair_rows: DataFrame | None = None) -> DataFrame:
    """Cleaned street records (with geometry) and the pooled shares of their Segment_ID."""
    st = streets if streets is not None else S.clean_streets(tables.streets(spark, data_dir))
    pr = pair_rows if pair_rows is not None else pairs(spark, data_dir, streets=st)
    shares = L.landuse_shares(L.landuse_counts(pr))
    return L.enrich_segments(st, shares)


def enrich_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned street records with width, lanes, length and land-use shares."""
    return enriched(spark, data_dir).select(
        "record_no", "Segment_ID", "StreetWidt", "Number_Tra", "SHAPE_Leng", *SHARE_COLUMNS
    )


def describe_street_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land use around each street of a delivered longitude/latitude layer: parcels within 150 units and their shares.

    Every line of the layer has its own row; shares are null where no parcel is near.
    """
    features, _ = geojson_features(tables.read_table(spark, data_dir, "feature_lines"))
    layer = features.where("layer = 'streets' and kind in ('LineString', 'MultiLineString')").select(
        F.col("line_id").alias("record_no"), F.col("feature_id").alias("Segment_ID"), "geometry")
    near = SP.street_parcel_pairs(layer, tables.parcels(spark, data_dir), RADIUS, street_srid=P.WGS84)
    counts = L.landuse_counts(near, "record_no")
    n_parcels = sum((F.coalesce(c, F.lit(0)) for c in SHARE_COLUMNS), F.lit(0)).cast("bigint").alias("n_parcels")
    found = counts.select("record_no", n_parcels).join(L.landuse_shares(counts, "record_no"), "record_no")
    return layer.drop("geometry").join(found, "record_no", "left").select(
        F.col("record_no").alias("line_id"), "Segment_ID", F.coalesce("n_parcels", F.lit(0)).alias("n_parcels"), *SHARE_COLUMNS)


def street_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 150-unit (srid 3857) buffer of each cleaned street with a geometry, and its area."""
    return A.street_buffers(S.clean_streets(tables.streets(spark, data_dir)), RADIUS).select(
        "record_no", "Segment_ID", "buffer_area", F.col("buffer").alias("geometry"))


def street_buffer_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer outline of each cleaned street (srid 3857) as WKT, with its vertex count and
    the buffer area."""
    b = A.street_buffers(S.clean_streets(tables.streets(spark, data_dir)), RADIUS)
    return b.select("record_no", "Segment_ID", "buffer_area",
                    G.vertex_count(F.col("buffer")).alias("n_vertices"), G.to_wkt(F.col("buffer")).alias("outline_wkt"))


def clipped_parcel_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area of each matched parcel inside each street's buffer (square srid 3857 units)."""
    clipped = A.clipped_parcel_areas(S.clean_streets(tables.streets(spark, data_dir)),
                                     tables.parcels(spark, data_dir), RADIUS)
    return clipped.select("record_no", "parcel_id", "LandUse", "clipped_area")


def landuse_area_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land-use mix around each Segment_ID weighted by parcel area inside the buffer."""
    clipped = A.clipped_parcel_areas(S.clean_streets(tables.streets(spark, data_dir)),
                                     tables.parcels(spark, data_dir), RADIUS)
    return A.landuse_area_shares(clipped)
