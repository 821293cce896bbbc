"""What a new release of the street file changes for the segments in use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.text import nan_to_null, to_double

NUMBERS = ("StreetWidt", "Number_Tra", "SHAPE_Leng")
CODES = ("RW_TYPE", "FeatureTyp", "TrafDir", "Status")
#: Numbers count as equal when they are closer than this.
TOLERANCE = 0.001


def _records(streets: DataFrame) -> DataFrame:
    """Segment, attributes and geometry of each record in the form that is compared."""
    numbers = [nan_to_null(to_double(F.col(c).cast("string"))).alias(c) for c in NUMBERS]
    codes = [F.when(F.trim(c) != "", F.rtrim(F.col(c))).alias(c) for c in CODES]
    return streets.where("Segment_ID is not null").select(F.col("Segment_ID").cast("bigint").alias("Segment_ID"), *numbers, *codes, F.col("geometry.parts").alias("parts"))


def _without_equal(one: DataFrame, other: DataFrame) -> DataFrame:
    """Segments where a record of ``one`` has attributes that no record of ``other`` has."""
    a, b = one.alias("a"), other.alias("b")

    def close(c: str) -> Column:
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        return F.coalesce(F.abs(x - y) < TOLERANCE, x.isNull() & y.isNull())

    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("Segment_ID", *CODES)]
    return a.join(b, reduce(Column.__and__, [*same, *map(close, NUMBERS)]), "left_anti").select("Segment_ID").distinct()


def release_changes(release: DataFrame, in_use: DataFrame) -> DataFrame:
    """Each segment of either side, with what changed.

    Both sides have ``Segment_ID``, the attributes in ``NUMBERS`` and ``CODES``
    and ``geometry``.  ``change`` is added, removed, changed or same.  Records
    of a segment are compared as sets, so repeated ones don't matter; the two
    flags are null for a segment that only one side has.
    """
    new, old = _records(release), _records(in_use)
    attributes = [x.select("Segment_ID", *NUMBERS, *CODES).distinct() for x in (new, old)]
    differ = _without_equal(*attributes).unionByName(_without_equal(*reversed(attributes))).distinct().withColumn("other", F.lit(True))
    # One row for each geometry of a segment, and the sides that have it.
    sides = new.select("Segment_ID", "parts", F.lit(True).alias("is_new")).unionByName(old.select("Segment_ID", "parts", F.lit(False).alias("is_new")))
    shapes = sides.groupBy("Segment_ID", "parts").agg(F.bool_or("is_new").alias("new"), F.bool_or(~F.col("is_new")).alias("old"))
    segments = shapes.groupBy("Segment_ID").agg(F.bool_or("new").alias("new"), F.bool_or("old").alias("old"), F.bool_or(F.col("new") != F.col("old")).alias("moved"))
    both = F.col("new") & F.col("old")
    found = segments.join(differ, "Segment_ID", "left").select(
        "Segment_ID", "new", "old", F.when(both, F.coalesce("other", F.lit(False))).alias("attributes_differ"), F.when(both, F.col("moved")).alias("geometry_differ"))
    change = F.when(~F.col("old"), "added").when(~F.col("new"), "removed").when(F.col("attributes_differ") | F.col("geometry_differ"), "changed").otherwise("same")
    return found.select("Segment_ID", change.alias("change"), "attributes_differ", "geometry_differ")
