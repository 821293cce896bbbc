"""The feature build: raw streets, parcels and counts to the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from kerbside.operators import landuse as L
from kerbside.operators import streets as S
from kerbside.operators import traffic as T
from kerbside.plans import landuse as PL
from kerbside.schemas import SHARE_COLUMNS
from kerbside.session import run_dir
from kerbside.sources import csv_files, tables

TRAINING_COLUMNS = [
    "SegmentID", "Season", "IsWeekend", "HH", "Vol",
    "Segment_ID", "StreetWidt", "Number_Tra", "SHAPE_Leng", *SHARE_COLUMNS,
]

TRAINING_SCHEMA = T_.StructType(
    [T_.StructField("SegmentID", T_.LongType()), T_.StructField("Season", T_.IntegerType()),
     T_.StructField("IsWeekend", T_.IntegerType()), T_.StructField("HH", T_.IntegerType()),
     T_.StructField("Vol", T_.DoubleType()), T_.StructField("Segment_ID", T_.LongType())]
    + [T_.StructField(c, T_.DoubleType()) for c in ["StreetWidt", "Number_Tra", "SHAPE_Leng", *SHARE_COLUMNS]]
)


def join_profile(profile: DataFrame, enriched: DataFrame) -> DataFrame:
    """Profile rows with every street record of their segment; unmatched rows keep null street columns."""
    e = enriched.select("Segment_ID", "StreetWidt", "Number_Tra", "SHAPE_Leng", *SHARE_COLUMNS)
    return profile.join(e, profile["SegmentID"] == e["Segment_ID"], "left").select(*TRAINING_COLUMNS)


def build_training_table(spark: SparkSession, data_dir: str, summed: bool = False) -> DataFrame:
    """The training table as a lazy plan.

    Streets are cleaned and first restricted to counted segments (a semi
    join), so the spatial join only runs for streets the table can use; the
    rows are the same as without the restriction.
    """
    counts = tables.counts(spark, data_dir)
    streets = T.prune_uncounted(S.clean_streets(tables.streets(spark, data_dir)), counts)
    if summed:
        profile = T.volume_profile_summed(counts)
        pair_rows = PL.union_pairs(spark, data_dir, streets)
    else:
        profile = T.volume_profile(counts)
        pair_rows = PL.pairs(spark, data_dir, streets=streets)
    return join_profile(profile, PL.enriched(spark, data_dir, streets, pair_rows))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with a header row; by default an existing ``path`` is an error."""
    csv_files.write(df, path, mode)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRAINING_SCHEMA).option("header", True).csv(path)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, write it as CSV with a header, and return what was written."""
    path = run_dir(spark, data_dir, "training_table.csv")
    write_csv(build_training_table(spark, data_dir), path)
    return read_training_csv(spark, path)


def training_table_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The direction-summed, double-counting variant, each stage kept as a named table."""
    from kerbside.plans.stages import build_stages

    stages = build_stages(spark, data_dir, summed=True, database="kerbside_summed")
    path = run_dir(spark, data_dir, "training_table_summed.csv")
    write_csv(spark.table(stages["training_table"]), path)
    return read_training_csv(spark, path)
