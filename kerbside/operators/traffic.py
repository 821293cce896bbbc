"""Traffic count cleaning and volume profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_KEYS = ["SegmentID", "Season", "IsWeekend", "HH"]
INTERVAL_KEYS = ["SegmentID", "Yr", "M", "D", "HH", "MM"]
#: How a month becomes a season: the stored profiles' way, and the calendar quarters of the request form.
SEASON = "M div 3"
QUARTER = "(M - 1) div 3"


def count_date(yr: F.Column, m: F.Column, d: F.Column) -> F.Column:
    """Date of the count, null when the parts name no real day (February 30)."""
    possible = yr.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    date = F.date_add(F.make_date(yr, m, F.lit(1)), d - 1)
    return F.when(possible & (F.month(date) == m), date)


def with_calendar(df: DataFrame, season: str = SEASON) -> DataFrame:
    """Add Season, ISO DayOfWeek (Monday 1) and IsWeekend (Saturday, Sunday)."""
    dow = F.weekday(count_date(F.col("Yr"), F.col("M"), F.col("D"))) + 1
    return (
        df.withColumn("Season", F.expr(season).cast("int"))
        .withColumn("DayOfWeek", dow.cast("int"))
        .withColumn("IsWeekend", (F.col("DayOfWeek") >= 6).cast("int"))
    )


def volume_by_hour(counts: DataFrame, streets: DataFrame) -> DataFrame:
    """Mean volume of each street's segment by hour, every count weighing the same.

    ``streets`` are cleaned street records; those that share a Segment_ID
    give one row per hour together.
    """
    hours = counts.groupBy("SegmentID", "HH").agg(F.avg("Vol").alias("Vol"))
    kept = streets.select("Segment_ID").where("Segment_ID is not null").distinct()
    return hours.join(kept, F.col("SegmentID") == F.col("Segment_ID")).select("Segment_ID", "HH", "Vol")


def quarterly_trend(counts: DataFrame) -> DataFrame:
    """Mean volume by segment, year and calendar quarter (0 to 3), beside that of the year before."""
    means = (
        counts.where("SegmentID is not null and M between 1 and 12")
        .groupBy("SegmentID", "Yr", F.expr(QUARTER).cast("int").alias("Season")).agg(F.avg("Vol").alias("Vol"))
    )
    year = Window.partitionBy("SegmentID", "Season").orderBy("Yr").rangeBetween(-1, -1)
    means = means.withColumn("Vol_before", F.first("Vol").over(year))
    return means.withColumn("change", F.try_divide(F.col("Vol"), F.col("Vol_before")) - 1)


def study_audit(counts: DataFrame) -> DataFrame:
    """Repeated rows, impossible times, missing volumes and missing quarter hours of each count study.

    Equal rows are folded first, which also spreads a large study over many tasks.
    """
    rows = counts.groupBy(*counts.columns).agg(F.count(F.lit(1)).alias("n"))
    day = F.datediff(count_date(F.col("Yr"), F.col("M"), F.col("D")), F.lit("1970-01-01").cast("date"))
    quarter = F.when(F.col("HH").between(0, 23) & F.col("MM").between(0, 59), day * 96 + F.col("HH") * 4 + F.expr("MM div 15"))
    rows = rows.select("RequestID", "n", "Vol", quarter.alias("quarter"))

    def rows_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    # Each quarter hour once, so that none is counted twice over directions.
    quarters = rows.groupBy("RequestID", "quarter").agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("n_repeated"), rows_where(F.col("Vol").isNull()).alias("n_null"))
    span = F.max("quarter") - F.min("quarter") + 1 - F.count("quarter")
    return quarters.groupBy("RequestID").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_repeated").alias("n_repeated"),
        F.sum(F.when(F.col("quarter").isNull(), F.col("n_rows")).otherwise(0)).alias("n_impossible"),
        F.sum("n_null").alias("n_null"), F.coalesce(span, F.lit(0)).cast("bigint").alias("n_missing"))


def calendar_features(counts: DataFrame, season: str = SEASON) -> DataFrame:
    """Counts with a segment, with calendar columns; repeated rows stay."""
    kept = counts.filter(F.col("SegmentID").isNotNull()).select(
        "RequestID", "SegmentID", "Yr", "M", "D", "HH", "MM", "Vol", "Direction"
    )
    return with_calendar(kept, season)


def volume_profile(counts: DataFrame, season: str = SEASON) -> DataFrame:
    """Mean volume by segment, season, weekend flag and hour.

    A plain hash aggregate: partial averages are combined map-side, so a
    segment holding a large share of all counts costs one partial row per
    task rather than a hot reducer.
    """
    return (
        calendar_features(counts, season)
        .groupBy(*PROFILE_KEYS)
        .agg(F.avg("Vol").alias("Vol"))
    )


def volume_all_directions(counts: DataFrame) -> DataFrame:
    """Total volume over directions and studies per segment and 15-minute interval."""
    return (
        counts.filter(F.col("SegmentID").isNotNull())
        .groupBy(*INTERVAL_KEYS)
        .agg(F.sum("Vol").cast("bigint").alias("Vol"))
    )


def volume_profile_summed(counts: DataFrame) -> DataFrame:
    """Mean of direction-summed interval volumes by segment, season, weekend flag and hour."""
    return (
        with_calendar(volume_all_directions(counts))
        .groupBy(*PROFILE_KEYS)
        .agg(F.avg("Vol").alias("Vol"))
    )


def counted_segments(counts: DataFrame) -> DataFrame:
    """Distinct non-null segment ids that have at least one count."""
    return counts.select("SegmentID").filter(F.col("SegmentID").isNotNull()).distinct()


def prune_uncounted(streets: DataFrame, counts: DataFrame) -> DataFrame:
    """Street records whose Segment_ID has counts, each once (a semi join)."""
    seg = counted_segments(counts)
    return streets.join(seg, streets["Segment_ID"] == seg["SegmentID"], "left_semi")
