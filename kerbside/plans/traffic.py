"""Traffic-count jobs: calendar columns, volume profiles, counted segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import streets as S
from kerbside.operators import traffic as T
from kerbside.plans.streets import CLEAN_STREETS_SQL
from kerbside.sources import tables

# Equivalent SQL (DuckDB dialect, tables as views) for the count jobs.
CALENDAR_FEATURES_SQL = """
SELECT RequestID, SegmentID, Yr, M, D, HH, MM, Vol, Direction,
       CAST(M // 3 AS INTEGER) AS Season,
       CAST(isodow(TRY_CAST(printf('%04d-%02d-%02d', Yr, M, D) AS DATE)) AS INTEGER) AS DayOfWeek,
       CAST(isodow(TRY_CAST(printf('%04d-%02d-%02d', Yr, M, D) AS DATE)) >= 6 AS INTEGER) AS IsWeekend
FROM traffic_counts
WHERE SegmentID IS NOT NULL
"""

VOLUME_PROFILE_SQL = f"""
WITH cal AS ({CALENDAR_FEATURES_SQL})
SELECT SegmentID, Season, IsWeekend, HH, avg(Vol) AS Vol
FROM cal GROUP BY SegmentID, Season, IsWeekend, HH
"""

VOLUME_ALL_DIRECTIONS_SQL = """
SELECT SegmentID, Yr, M, D, HH, MM, CAST(sum(Vol) AS BIGINT) AS Vol
FROM traffic_counts WHERE SegmentID IS NOT NULL
GROUP BY SegmentID, Yr, M, D, HH, MM
"""

VOLUME_PROFILE_SUMMED_SQL = f"""
WITH summed AS ({VOLUME_ALL_DIRECTIONS_SQL}),
cal AS (
  SELECT *, CAST(M // 3 AS INTEGER) AS Season,
         CAST(isodow(TRY_CAST(printf('%04d-%02d-%02d', Yr, M, D) AS DATE)) >= 6 AS INTEGER) AS IsWeekend
  FROM summed)
SELECT SegmentID, Season, IsWeekend, HH, avg(Vol) AS Vol
FROM cal GROUP BY SegmentID, Season, IsWeekend, HH
"""

COUNTED_SEGMENTS_SQL = """
SELECT DISTINCT SegmentID FROM traffic_counts WHERE SegmentID IS NOT NULL
"""

PRUNE_UNCOUNTED_STREETS_SQL = f"""
WITH clean AS ({CLEAN_STREETS_SQL})
SELECT * FROM clean WHERE Segment_ID IN (SELECT SegmentID FROM traffic_counts WHERE SegmentID IS NOT NULL)
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts with a segment, plus Season, ISO DayOfWeek and IsWeekend."""
    return T.calendar_features(tables.counts(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean volume per segment, season, weekend flag and hour."""
    return T.volume_profile(tables.counts(spark, data_dir))


def volume_all_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume summed over directions per segment and 15-minute interval."""
    return T.volume_all_directions(tables.counts(spark, data_dir))


def volume_profile_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of direction-summed volumes per segment, season, weekend flag and hour."""
    return T.volume_profile_summed(tables.counts(spark, data_dir))


def counted_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct segment ids with at least one count."""
    return T.counted_segments(tables.counts(spark, data_dir))


def prune_uncounted_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned street records whose segment has counts."""
    clean = S.clean_streets(tables.streets(spark, data_dir))
    return T.prune_uncounted(clean, tables.counts(spark, data_dir)).select(*S.CLEAN_COLUMNS)


SEGMENT_VOLUME_BY_HOUR_SQL = f"""
SELECT SegmentID AS Segment_ID, HH, avg(Vol) AS Vol
FROM traffic_counts WHERE SegmentID IN (SELECT Segment_ID FROM ({CLEAN_STREETS_SQL}) WHERE Segment_ID IS NOT NULL)
GROUP BY SegmentID, HH
"""

QUARTERLY_TRAFFIC_TREND_SQL = """
WITH q AS (
  SELECT SegmentID, Yr, CAST((M - 1) // 3 AS INTEGER) AS Season, avg(Vol) AS Vol
  FROM traffic_counts WHERE SegmentID IS NOT NULL AND M BETWEEN 1 AND 12
  GROUP BY ALL)
SELECT q.SegmentID, q.Yr, q.Season, q.Vol, b.Vol AS Vol_before, q.Vol / nullif(b.Vol, 0) - 1 AS change
FROM q LEFT JOIN q b ON b.SegmentID = q.SegmentID AND b.Season = q.Season AND b.Yr = q.Yr - 1
"""


def segment_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean volume of each cleaned street's segment by hour, across all seasons."""
    return T.volume_by_hour(tables.counts(spark, data_dir), S.clean_streets(tables.streets(spark, data_dir)))


def quarterly_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each counted segment's volume changed from the same calendar quarter a year before."""
    return T.quarterly_trend(tables.counts(spark, data_dir))


COUNT_STUDY_AUDIT_SQL = """
WITH t AS (
  SELECT *, CASE WHEN HH BETWEEN 0 AND 23 AND MM BETWEEN 0 AND 59
                 THEN (TRY_CAST(printf('%04d-%02d-%02d', Yr, M, D) AS DATE) - DATE '1970-01-01') * 96 + HH * 4 + MM // 15 END AS quarter
  FROM traffic_counts),
d AS (SELECT RequestID, count(*) AS n FROM (SELECT DISTINCT * FROM traffic_counts) GROUP BY RequestID)
SELECT t.RequestID, count(*) AS n_rows, count(*) - any_value(d.n) AS n_repeated,
       count(*) - count(quarter) AS n_impossible, count(*) - count(Vol) AS n_null,
       coalesce(max(quarter) - min(quarter) + 1 - count(DISTINCT quarter), 0) AS n_missing
FROM t JOIN d ON d.RequestID = t.RequestID
GROUP BY t.RequestID
"""


def count_study_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults of each traffic count study, to find those that should not train a model."""
    return T.study_audit(tables.counts(spark, data_dir))
