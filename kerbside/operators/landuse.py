"""Land-use categories, per-street counts, shares and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.schemas import LANDUSE_CODES, SHARE_COLUMNS, UNKNOWN_CODE

# Codes of the twelve categories in share-column order: 01..11, then 00 for unknown.
CATEGORY_CODES = LANDUSE_CODES + [UNKNOWN_CODE]


def landuse_code(c: F.Column) -> F.Column:
    """The code when it is exactly one of 01..11, else 00 (unknown)."""
    return F.when(c.isin(LANDUSE_CODES), c).otherwise(F.lit(UNKNOWN_CODE))


def landuse_column(c: F.Column) -> F.Column:
    """Share column name of a raw code: ``LandUse_01``..``LandUse_11`` or ``LandUse_NULL``."""
    return F.when(c.isin(LANDUSE_CODES), F.concat(F.lit("LandUse_"), c)).otherwise(F.lit("LandUse_NULL"))


def normalize_landuse(parcels: DataFrame) -> DataFrame:
    return parcels.select("parcel_id", landuse_column(F.col("LandUse")).alias("landuse_column"))


def label_landuse(parcels: DataFrame, codes: DataFrame) -> DataFrame:
    """Each parcel with its category code, name and colour (codes is a 12-row dimension)."""
    coded = parcels.select("parcel_id", landuse_code(F.col("LandUse")).alias("code"))
    return coded.join(codes.select("code", "name", "color"), "code", "left").select(
        "parcel_id", "code", "name", "color"
    )


def landuse_counts(pairs: DataFrame, key: str = "Segment_ID") -> DataFrame:
    """Pairs per key and category in wide form; every category column is present, 0 when absent.

    One hash aggregate with twelve conditional counts (a fixed domain, so
    the schema never depends on the data as a pivot's would).
    """
    cat = landuse_column(F.col("LandUse"))
    aggs = [F.count_if(cat == F.lit(name)).alias(name) for name in SHARE_COLUMNS]
    return pairs.groupBy(key).agg(*aggs)


def landuse_shares(counts: DataFrame, key: str = "Segment_ID") -> DataFrame:
    """Each category count over the row total, as doubles summing to 1."""
    total = sum((F.col(c) for c in SHARE_COLUMNS), F.lit(0))
    return counts.select(
        key, *[F.try_divide(F.col(c).cast("double"), total.cast("double")).alias(c) for c in SHARE_COLUMNS]
    )


def landuse_summary(counts: DataFrame, codes: DataFrame, key: str = "Segment_ID") -> DataFrame:
    """Long form per key: code, name, lots, share and whole percent (halves round up)."""
    total = sum((F.col(c) for c in SHARE_COLUMNS), F.lit(0)).alias("_total")
    wide = counts.select(key, *SHARE_COLUMNS, total)
    pairs = [F.struct(F.lit(code).alias("code"), F.col(col).alias("lots"))
             for code, col in zip(CATEGORY_CODES, SHARE_COLUMNS)]
    longf = wide.select(key, "_total", F.inline(F.array(*pairs)))
    # Round half up of 100 * lots / total in exact integer arithmetic.
    percent = F.expr("(lots * 200 + _total) div (_total * 2)")
    out = longf.select(
        key,
        "code",
        F.col("lots").cast("bigint").alias("lots"),
        F.try_divide(F.col("lots").cast("double"), F.col("_total").cast("double")).alias("share"),
        F.when(F.col("_total") > 0, percent).cast("int").alias("percent"),
    )
    return out.join(codes.select("code", "name"), "code", "left").select(
        key, "code", "name", "lots", "share", "percent"
    )


def enrich_segments(streets: DataFrame, shares: DataFrame) -> DataFrame:
    """Street records with the pooled shares of their Segment_ID; null shares when it has no pair."""
    return streets.join(shares, "Segment_ID", "left")
