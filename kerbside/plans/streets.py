"""Street, parcel and table-level jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from kerbside.functions import geometry as G
from kerbside.functions import projection as P
from kerbside.functions.text import to_long
from kerbside.operators import streets as S
from kerbside.operators.releases import CODES, NUMBERS, release_changes
from kerbside.sources import tables
from kerbside.sources.shapefile_sets import street_records

# Equivalent SQL (DuckDB dialect, tables as views) for jobs whose result SQL states plainly.
CLEAN_STREETS_SQL = """
WITH typed AS (
  SELECT record_no, Segment_ID,
         CASE WHEN StreetWidt::VARCHAR ILIKE '%nan%' THEN NULL ELSE StreetWidt END AS StreetWidt,
         CASE WHEN TRY_CAST(trim(Number_Tra) AS DOUBLE)::VARCHAR ILIKE '%nan%' THEN NULL
              ELSE TRY_CAST(trim(Number_Tra) AS DOUBLE) END AS Number_Tra,
         SHAPE_Leng,
         coalesce(RW_TYPE, 'NULL') AS RW_TYPE, coalesce(FeatureTyp, 'NULL') AS FeatureTyp,
         coalesce(TrafDir, 'NULL') AS TrafDir, coalesce(Status, 'NULL') AS Status
  FROM street_segments)
SELECT * FROM typed
WHERE Segment_ID IS NOT NULL AND StreetWidt >= 8 AND Number_Tra >= 1
  AND RW_TYPE IN ('1', '2', '3', '4', '9', '11', '13', 'NULL')
  AND FeatureTyp NOT IN ('F', 'A', 'W', '9', '8', '2', '5')
  AND TrafDir NOT IN ('P', 'NULL')
  AND Status IN ('2', 'NULL')
"""

_LENGTH_SQL = """list_sum(list_transform(geometry.parts, lambda p: coalesce(list_sum(list_transform(
           range(1, len(p)), lambda i: sqrt((p[i + 1].x - p[i].x) ** 2 + (p[i + 1].y - p[i].y) ** 2))), 0.0)))"""

STREET_LENGTHS_SQL = f"""
SELECT record_no, {_LENGTH_SQL} AS length_ft, SHAPE_Leng
FROM street_segments
"""

SEGMENT_DEFAULTS_SQL = f"""
WITH typed AS (
  SELECT record_no, Segment_ID, TRY_CAST(trim(Number_Tra) AS DOUBLE) AS lanes, StreetWidt, SHAPE_Leng,
         {_LENGTH_SQL} AS measured
  FROM street_segments)
SELECT record_no, Segment_ID,
       coalesce(CASE WHEN lanes::VARCHAR ILIKE '%nan%' THEN NULL ELSE lanes END, 2.0) AS Number_Tra,
       coalesce(CASE WHEN StreetWidt::VARCHAR ILIKE '%nan%' THEN NULL ELSE StreetWidt END, 30.0) AS StreetWidt,
       coalesce(SHAPE_Leng, measured) AS SHAPE_Leng
FROM typed
"""

PARCEL_VERTICES_SQL = """
SELECT parcel_id, CAST(pi - 1 AS INTEGER) AS part_index, CAST(vi - 1 AS INTEGER) AS vertex_index,
       geometry.parts[pi][vi].x AS x, geometry.parts[pi][vi].y AS y
FROM parcels,
     UNNEST(generate_series(1, len(geometry.parts))) AS t(pi),
     UNNEST(generate_series(1, len(geometry.parts[pi]))) AS u(vi)
WHERE geometry IS NOT NULL
"""

_C = P.LCC_CONSTANTS
STREET_CENTROIDS_SQL = f"""
WITH clean AS ({CLEAN_STREETS_SQL}),
geo AS (
  SELECT s.record_no, s.geometry FROM street_segments s JOIN clean c ON c.record_no = s.record_no
  WHERE s.geometry IS NOT NULL),
v AS (SELECT record_no, unnest(flatten(geometry.parts)) AS p FROM geo),
d AS (
  SELECT record_no, p.x * {P.US_SURVEY_FOOT_M!r} - {P.LCC_FALSE_EASTING_M!r} AS dx,
         {_C["rho0"] + P.LCC_FALSE_NORTHING_M!r} - p.y * {P.US_SURVEY_FOOT_M!r} AS dy
  FROM v),
c AS (
  SELECT record_no, atan2(dx, dy) / {_C["n"]!r} + radians({P.LCC_CENTRAL_MERIDIAN!r}) AS lam,
         pi() / 2 - 2 * atan(pow(sqrt(dx * dx + dy * dy) / {_C["aF"]!r}, {1 / _C["n"]!r})) AS chi
  FROM d),
m AS (
  SELECT record_no, {P.MERCATOR_RADIUS!r} * lam AS mx,
         {P.MERCATOR_RADIUS!r} * ln(tan(pi() / 4 + (chi + {_C["c2"]!r} * sin(2 * chi) + {_C["c4"]!r} * sin(4 * chi)
             + {_C["c6"]!r} * sin(6 * chi) + {_C["c8"]!r} * sin(8 * chi)) / 2)) AS my
  FROM c)
SELECT record_no, degrees(avg(mx) / {P.MERCATOR_RADIUS!r}) AS lon,
       degrees(2 * atan(exp(avg(my) / {P.MERCATOR_RADIUS!r})) - pi() / 2) AS lat
FROM m GROUP BY record_no
"""

REPROJECT_STREETS_SQL = f"""
WITH v AS (
  SELECT record_no, CAST(pi - 1 AS INTEGER) AS part_index, CAST(vi - 1 AS INTEGER) AS vertex_index,
         geometry.parts[pi][vi].x * {P.US_SURVEY_FOOT_M!r} - {P.LCC_FALSE_EASTING_M!r} AS dx,
         {_C["rho0"] + P.LCC_FALSE_NORTHING_M!r} - geometry.parts[pi][vi].y * {P.US_SURVEY_FOOT_M!r} AS dy
  FROM street_segments,
       UNNEST(generate_series(1, len(geometry.parts))) AS t(pi),
       UNNEST(generate_series(1, len(geometry.parts[pi]))) AS u(vi)
  WHERE geometry IS NOT NULL),
c AS (
  SELECT record_no, part_index, vertex_index,
         atan2(dx, dy) / {_C["n"]!r} + radians({P.LCC_CENTRAL_MERIDIAN!r}) AS lam,
         pi() / 2 - 2 * atan(pow(sqrt(dx * dx + dy * dy) / {_C["aF"]!r}, {1 / _C["n"]!r})) AS chi
  FROM v)
SELECT record_no, part_index, vertex_index, {P.MERCATOR_RADIUS!r} * lam AS x,
       {P.MERCATOR_RADIUS!r} * ln(tan(pi() / 4 + (chi + {_C["c2"]!r} * sin(2 * chi) + {_C["c4"]!r} * sin(4 * chi)
           + {_C["c6"]!r} * sin(6 * chi) + {_C["c8"]!r} * sin(8 * chi)) / 2)) AS y
FROM c
"""

PARCEL_AREAS_SQL = f"""
WITH v AS (
  SELECT parcel_id, pi, vi,
         geometry.parts[pi][vi].x * {P.US_SURVEY_FOOT_M!r} - {P.LCC_FALSE_EASTING_M!r} AS dx,
         {_C["rho0"] + P.LCC_FALSE_NORTHING_M!r} - geometry.parts[pi][vi].y * {P.US_SURVEY_FOOT_M!r} AS dy
  FROM parcels,
       UNNEST(generate_series(1, len(geometry.parts))) AS t(pi),
       UNNEST(generate_series(1, len(geometry.parts[pi]))) AS u(vi)
  WHERE geometry IS NOT NULL),
c AS (
  SELECT parcel_id, pi, vi,
         atan2(dx, dy) / {_C["n"]!r} + radians({P.LCC_CENTRAL_MERIDIAN!r}) AS lam,
         pi() / 2 - 2 * atan(pow(sqrt(dx * dx + dy * dy) / {_C["aF"]!r}, {1 / _C["n"]!r})) AS chi
  FROM v),
e AS (
  SELECT parcel_id, pi, vi, {P.MERCATOR_RADIUS!r} * lam AS ex,
         {P.MERCATOR_RADIUS!r} * sin(chi + {_C["c2"]!r} * sin(2 * chi) + {_C["c4"]!r} * sin(4 * chi)
             + {_C["c6"]!r} * sin(6 * chi) + {_C["c8"]!r} * sin(8 * chi)) AS ey
  FROM c),
o AS (
  SELECT parcel_id, pi, vi, ex - first_value(ex) OVER w AS ox, ey - first_value(ey) OVER w AS oy
  FROM e WINDOW w AS (PARTITION BY parcel_id, pi ORDER BY vi)),
s AS (
  SELECT parcel_id, ox * lead(oy) OVER w - lead(ox) OVER w * oy AS cross_term
  FROM o WINDOW w AS (PARTITION BY parcel_id, pi ORDER BY vi))
SELECT parcel_id, abs(sum(coalesce(cross_term, 0))) / 2 AS area_m2
FROM s GROUP BY parcel_id
"""

PREVIEW_ROWS_SQL = """
SELECT record_no, Segment_ID, StreetWidt, Number_Tra FROM street_segments ORDER BY record_no LIMIT 3
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'street_segments' AS table_name, count(*) AS row_count FROM street_segments
UNION ALL SELECT 'parcels', count(*) FROM parcels
UNION ALL SELECT 'traffic_counts', count(*) FROM traffic_counts
UNION ALL SELECT 'requests', count(*) FROM requests
UNION ALL SELECT 'feature_lines', count(*) FROM feature_lines
UNION ALL SELECT 'count_csv_lines', count(*) FROM count_csv_lines
UNION ALL SELECT 'landuse_codes', count(*) FROM landuse_codes
"""

LOADED_TABLES = [
    "street_segments", "parcels", "traffic_counts", "requests",
    "feature_lines", "count_csv_lines", "landuse_codes",
]


def clean_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivable street records with typed width and lanes and filled road codes."""
    return S.clean_streets(tables.streets(spark, data_dir)).select(*S.CLEAN_COLUMNS)


def street_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured planar length in feet of every street record beside the stored one."""
    return S.street_lengths(tables.streets(spark, data_dir))


def segment_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street attributes with the scoring defaults filled in."""
    return S.segment_defaults(tables.streets(spark, data_dir))


def reproject_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every street vertex in web Mercator."""
    return S.street_vertices(tables.streets(spark, data_dir), P.WEB_MERCATOR)


def street_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex-mean centre of each cleaned street, in longitude and latitude."""
    return S.street_centroids(S.clean_streets(tables.streets(spark, data_dir)))


def parcel_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vertex of every parcel ring, coordinates as stored."""
    p = tables.parcels(spark, data_dir).filter(F.col("geometry").isNotNull())
    rings = p.select("parcel_id", F.posexplode("geometry.parts").alias("part_index", "ring"))
    v = rings.select("parcel_id", "part_index", F.posexplode("ring").alias("vertex_index", "v"))
    return v.select(
        "parcel_id", F.col("part_index").cast("int"), F.col("vertex_index").cast("int"),
        F.col("v.x").alias("x"), F.col("v.y").alias("y"),
    )


def parcel_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground area of each parcel in square metres (shells minus holes)."""
    p = tables.parcels(spark, data_dir).filter(F.col("geometry").isNotNull())
    return p.select("parcel_id", G.spherical_area(F.col("geometry"), P.NY_LONG_ISLAND_FT).alias("area_m2"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3,
                 columns: tuple[str, ...] = ("record_no", "Segment_ID", "StreetWidt", "Number_Tra")) -> DataFrame:
    """The first ``n`` street records by record_no, chosen columns exactly as stored (a top-n)."""
    return tables.streets(spark, data_dir).select(*columns).orderBy("record_no").limit(n)


def table_row_counts(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Row count of each input table present in ``data_dir``, computed in one job."""
    counts = []
    for name in names or LOADED_TABLES:
        try:
            df = tables.read_table(spark, data_dir, name)
            df.schema  # resolves the path; an absent table raises here
        except AnalysisException:
            continue
        # Without grouping, an empty table still gives a row.
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    if not counts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, counts)


def street_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the delivered shapefile release changes for each segment, so that only those are rebuilt."""
    release = street_records(tables.read_table(spark, data_dir, "street_shapefiles"), ["Segment_ID", *NUMBERS, *CODES])
    return release_changes(release.withColumn("Segment_ID", to_long(F.col("Segment_ID"))), tables.streets(spark, data_dir))
