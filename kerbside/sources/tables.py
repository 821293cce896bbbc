"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """An input table as the source of a stream, be it one file or a folder of files.

    A plain path must be a folder there; a pattern may name either.
    """
    return f"{data_dir.rstrip('/')}/{name}.[p]arquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table as Parquet under its declared schema.

    Column pruning and filter pushdown reach the Parquet scan, since the
    schema is declared rather than inferred.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def state(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Text that changes whenever one of the named tables is written anew."""
    told = [data_dir.rstrip("/")]
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        told.append(f"{name} {files.getFileStatus(path).getModificationTime()} {files.getContentSummary(path).getLength()}")
    return "\n".join(told)


def streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "street_segments")


def parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcels")


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_counts")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def landuse_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landuse_codes")
