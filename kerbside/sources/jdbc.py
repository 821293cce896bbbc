"""Relational database loads and exports through Spark's JDBC source and sink.

* ``load_counts`` drops and re-creates the counts table with declared
  column types and inserts in batches, one connection per partition.
* ``replace_layer`` replaces a feature table, geometry stored as WKT.
* ``export_table_csv`` reads a table in parallel key ranges (bounds found
  by one aggregate query pushed to the database) and writes CSV with a
  header.

The functions take a JDBC URL and connection properties; the driver jar
for the database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import geometry as G
from kerbside.sources import csv_files

LOAD_BATCH_ROWS = 100_000

# Declared column types of the counts table.
COUNT_COLUMN_TYPES = (
    "RequestID BIGINT, Boro VARCHAR(64), Yr INTEGER, M INTEGER, D INTEGER, HH INTEGER, MM INTEGER, "
    "Vol INTEGER, SegmentID BIGINT, WktGeom VARCHAR(256), street VARCHAR(256), fromSt VARCHAR(256), "
    "toSt VARCHAR(256), Direction VARCHAR(8)"
)


def load_counts(counts: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_rows: int = LOAD_BATCH_ROWS) -> int:
    """Replace ``table`` with the counts (drop, create with declared types, batched inserts);
    returns the row count read back from the database."""
    (counts.write.mode("overwrite").option("truncate", "false")
     .option("createTableColumnTypes", COUNT_COLUMN_TYPES).option("batchsize", batch_rows)
     .jdbc(url, table, properties=properties))
    spark = counts.sparkSession
    return spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) c", properties=properties).first()[0]


def layer_rows(features: DataFrame, key: str, srid: int) -> DataFrame:
    """Key, attributes, srid and WKT text of a feature table with a ``geometry`` column."""
    attrs = [c for c in features.columns if c not in (key, "geometry")]
    return features.select(key, *attrs, F.lit(srid).alias("srid"), G.to_wkt(F.col("geometry")).alias("wkt"))


def replace_layer(features: DataFrame, url: str, table: str, properties: dict[str, str], key: str,
                  srid: int) -> None:
    layer_rows(features, key, srid).write.mode("overwrite").option("truncate", "false").jdbc(
        url, table, properties=properties)


def export_table_csv(spark: SparkSession, url: str, table: str, properties: dict[str, str], key: str,
                     out: str, partitions: int = 64, mode: str = "errorifexists") -> None:
    """Copy ``table`` to CSV with a header, reading ``partitions`` key ranges in parallel;
    by default an existing ``out`` is an error."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds["lo"] is None:
        reader = spark.read.jdbc(url, table, properties=properties)
    else:
        reader = spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                                 upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                                 properties=properties)
    csv_files.write(reader, out, mode)
