"""Ingest jobs: raw count CSV lines and newline-delimited GeoJSON features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.text import to_double, to_long
from kerbside.schemas import COUNT_COLUMNS, TRAFFIC_COUNTS
from kerbside.session import run_dir
from kerbside.sources import count_csv, geojson, tables


def ingest_count_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse count CSV lines, store valid rows as Parquet by year, and return them as stored."""
    paths = count_csv.ingest(tables.read_table(spark, data_dir, "count_csv_lines"), run_dir(spark, data_dir, "ingest_count_csv"))
    stored = spark.read.parquet(paths["valid"])
    types = {f.name: f.dataType for f in TRAFFIC_COUNTS.fields}
    return stored.select("file_name", F.col("line_no").cast("int"),
                         *[F.col(c).cast(types[c]).alias(c) for c in COUNT_COLUMNS])


FEATURE_COLUMNS = ["line_id", "layer", "kind", "n_parts", "n_vertices", "feature_id", "LandUse", "Number_Tra"]


def geojson_features(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable features (with geometry, srid 4326) and the quarantine (line_id, reason)."""
    parsed = geojson.parse_features(lines).cache()
    rows = geojson.feature_rows(parsed)
    p = F.col("properties")
    feature_id = F.when(F.col("layer") == "streets", to_long(p["Segment_ID"])).otherwise(to_long(p["parcel_id"]))
    out = rows.select(
        "line_id", "layer", "kind", "n_parts", "n_vertices", feature_id.alias("feature_id"),
        p["LandUse"].alias("LandUse"), to_double(p["Number_Tra"]).alias("Number_Tra"), "geometry",
    )
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("line_id", "reason")
    return out, quarantine


def feature_collections(documents: DataFrame, text: str = "value") -> DataFrame:
    """Rows of the usable features in FeatureCollection documents of streets or parcels.

    ``line_id`` is the feature's id.
    """
    rows = geojson.feature_rows(geojson.parse_features(geojson.collection_features(documents, text)))
    p = F.col("properties")
    feature_id = F.when(F.col("layer") == "streets", to_long(p["Segment_ID"])).otherwise(to_long(p["parcel_id"]))
    return rows.select(
        to_long(F.col("id")).alias("line_id"), "layer", "kind", "n_parts", "n_vertices", feature_id.alias("feature_id"),
        p["Street"].alias("Street"), *[to_double(p[c]).alias(c) for c in ("StreetWidt", "Number_Tra", "SHAPE_Leng")],
        p["LandUse"].alias("LandUse"), "geometry",
    )


def ingest_geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse GeoJSON feature lines into rows with a geometry column; quarantine unusable lines."""
    out, quarantine = geojson_features(tables.read_table(spark, data_dir, "feature_lines"))
    base = run_dir(spark, data_dir, "ingest_geojson")
    quarantine.write.parquet(f"{base}/quarantine")
    out.write.parquet(f"{base}/features")
    return spark.read.parquet(f"{base}/features").select(*FEATURE_COLUMNS)
