"""Volume profile kept up to date: from a stream of counts, or by merging deliveries of them.

Both keep per group the sum of volumes and the number of counted volumes
rather than the mean, so merging stays exact: the mean is always
``vol_sum / n_counts`` of everything merged so far.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.traffic import PROFILE_KEYS, calendar_features, with_calendar
from kerbside.schemas import TRAFFIC_COUNTS

PROFILE_SCHEMA = "SegmentID bigint, Season int, IsWeekend int, HH int, vol_sum bigint, n_counts bigint"
#: A row of counts that has been merged: two hashes of all its columns, and how many copies there were.
MARKS = "SegmentID bigint, Season int, IsWeekend int, HH int, Vol int, mark_0 bigint, mark_1 bigint, copies bigint, Yr int, merge string"


def partial_profile(counts: DataFrame) -> DataFrame:
    """Per profile group: sum and number of non-null volumes (a group of only null volumes
    has vol_sum null and n_counts 0)."""
    return calendar_features(counts).groupBy(*PROFILE_KEYS).agg(
        F.sum("Vol").cast("bigint").alias("vol_sum"), F.count("Vol").alias("n_counts"))


def with_mean(profile: DataFrame) -> DataFrame:
    return profile.withColumn("Vol", F.try_divide(F.col("vol_sum").cast("double"), F.col("n_counts").cast("double")))


def _finished(spark: SparkSession, path: str) -> list[str]:
    """Names ``<number>-<id>`` of the profiles under ``path`` whose write came to its end, in order."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted((f.getPath().getParent().getName() for f in found), key=lambda name: int(name.split("-")[0]))


def _delete(spark: SparkSession, path: str) -> None:
    old = spark._jvm.org.apache.hadoop.fs.Path(path)
    old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)


def merge_counts(spark: SparkSession, counts: DataFrame, path: str) -> None:
    """Merge a delivery of counts into the profile at ``path``; rows merged before change nothing.

    A delivery may be new rows alone, or a whole table that has grown, late
    rows of past years included.  Each merge keeps a mark of every row that it
    added, by year, and later ones leave marked rows out: as many copies of a
    row count as the largest delivery held.  Then it writes the merged profile,
    a row per group.  A merge that failed on the way has no finished profile,
    and is not read.
    """
    before = _finished(spark, f"{path}/profile")
    marks = [F.xxhash64(F.lit(k), *TRAFFIC_COUNTS.fieldNames()).alias(f"mark_{k}") for k in (0, 1)]
    known = ["Yr", "mark_0", "mark_1"]
    rows = with_calendar(counts.where("SegmentID is not null").select("SegmentID", "Yr", "M", "D", "HH", "Vol", *marks))
    rows = rows.groupBy(*PROFILE_KEYS, "Vol", *known).agg(F.count(F.lit(1)).alias("copies"))
    if before:
        years = [r[0] for r in counts.select("Yr").distinct().collect()]
        merged = spark.read.schema(MARKS).parquet(f"{path}/rows").where(F.col("merge").isin(before) & F.col("Yr").isin(years))
        merged = merged.groupBy(*known).agg(F.sum("copies").alias("merged"))
        rows = rows.join(merged, known, "left").withColumn("copies", F.col("copies") - F.coalesce("merged", F.lit(0))).where("copies > 0").drop("merged")
    new = f"{len(before)}-{uuid.uuid4().hex}"
    rows.write.partitionBy("Yr").parquet(f"{path}/rows/merge={new}")
    added = spark.read.schema(MARKS).parquet(f"{path}/rows/merge={new}")
    if before and added.isEmpty():
        _delete(spark, f"{path}/rows/merge={new}")
        return
    sums = added.groupBy(*PROFILE_KEYS).agg(F.sum(F.col("Vol") * F.col("copies")).alias("vol_sum"), F.sum(F.when(F.col("Vol").isNotNull(), F.col("copies")).otherwise(0)).alias("n_counts"))
    if before:
        sums = sums.unionByName(spark.read.schema(PROFILE_SCHEMA).parquet(f"{path}/profile/{before[-1]}"))
        sums = sums.groupBy(*PROFILE_KEYS).agg(F.sum("vol_sum").alias("vol_sum"), F.sum("n_counts").alias("n_counts"))
    sums.write.parquet(f"{path}/profile/{new}")


def merged_profile(spark: SparkSession, path: str) -> DataFrame:
    """The profile over all merged counts, one row per group."""
    return streamed_profile(spark, f"{path}/profile")


def profile_stream(spark: SparkSession, source_dir: str, path: str, checkpoint: str,
                   glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Start a stream of count files that keeps the profile at ``path`` current.

    The streaming aggregate holds each group's running sum and count in the
    checkpointed state, so late rows update their group whenever they come.
    Every micro-batch writes the whole profile, which has a row per group
    and not per count, to a new folder; a batch that a restart repeats
    writes the same profile again.
    """
    reader = spark.readStream.schema(TRAFFIC_COUNTS).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    written: list[str] = []

    def store(profile: DataFrame, batch_id: int) -> None:
        written.append(f"{path}/{batch_id}-{uuid.uuid4().hex}")
        profile.write.parquet(written[-1])
        # Readers may still be on the profile before this one; older ones of this run can go.
        while len(written) > 2:
            _delete(spark, written.pop(0))

    writer = (partial_profile(reader.parquet(source_dir)).writeStream.outputMode("complete")
              .foreachBatch(store).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def streamed_profile(spark: SparkSession, path: str) -> DataFrame:
    """The profile as of the last finished micro-batch."""
    written = _finished(spark, path)
    return with_mean(spark.read.schema(PROFILE_SCHEMA).parquet(f"{path}/{written[-1]}") if written else spark.createDataFrame([], PROFILE_SCHEMA))
