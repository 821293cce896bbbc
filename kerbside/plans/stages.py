"""The feature build with every stage kept as a named table.

Each stage is written with ``saveAsTable`` (replacing the earlier version)
and the next stage reads it back by name, so a stage can be rerun on its
own and each stage's lineage starts at a table scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import landuse as L
from kerbside.operators import spatial as SP
from kerbside.operators import streets as S
from kerbside.operators import traffic as T
from kerbside.plans import landuse as PL
from kerbside.plans.features import join_profile
from kerbside.schemas import SHARE_COLUMNS
from kerbside.session import output_dir, work_dir
from kerbside.sources import tables

STAGES = [
    "cleaned_streets", "counted_streets", "landuse_pairs", "landuse_shares",
    "enriched_segments", "volume_profile", "training_table",
]


def _save(df: DataFrame, name: str) -> str:
    df.write.mode("overwrite").saveAsTable(name)
    return name


def stage_database(spark: SparkSession, data_dir: str, prefix: str = "kerbside_stages") -> str:
    """Database name for this application's stage tables of one data folder, so no other tables are replaced."""
    folder = output_dir(spark, data_dir, prefix).rpartition("/")[2]
    app = "".join(ch if ch.isalnum() else "_" for ch in spark.sparkContext.applicationId)
    return f"{prefix}_{app}_{folder}".lower()


def build_stages(spark: SparkSession, data_dir: str, summed: bool = False,
                 database: str = "kerbside_stages") -> dict[str, str]:
    """Write the seven stage tables into this application's ``database``; returns stage -> table name."""
    database = stage_database(spark, data_dir, database)
    location = f"{work_dir(spark)}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    name = {s: f"{database}.{s}" for s in STAGES}
    counts = tables.counts(spark, data_dir)

    _save(S.clean_streets(tables.streets(spark, data_dir)), name["cleaned_streets"])
    cleaned = spark.table(name["cleaned_streets"])
    _save(T.prune_uncounted(cleaned, counts), name["counted_streets"])
    parcels = tables.parcels(spark, data_dir)
    pair_rows = SP.street_parcel_pairs(cleaned, parcels, PL.RADIUS, "union" if summed else "intersects")
    _save(pair_rows, name["landuse_pairs"])
    _save(L.landuse_shares(L.landuse_counts(spark.table(name["landuse_pairs"]))), name["landuse_shares"])
    enriched = L.enrich_segments(spark.table(name["cleaned_streets"]), spark.table(name["landuse_shares"]))
    _save(enriched.select("record_no", "Segment_ID", "StreetWidt", "Number_Tra", "SHAPE_Leng", *SHARE_COLUMNS),
          name["enriched_segments"])
    profile = T.volume_profile_summed(counts) if summed else T.volume_profile(counts)
    _save(profile, name["volume_profile"])
    _save(join_profile(spark.table(name["volume_profile"]), spark.table(name["enriched_segments"])),
          name["training_table"])
    return name


def stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the named stage tables and report each one's row count."""
    name = build_stages(spark, data_dir)
    rows = [(s, spark.table(name[s]).count()) for s in STAGES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
