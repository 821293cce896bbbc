"""Streaming and incremental jobs over a data folder, run until the input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.plans.model import saved_model
from kerbside.session import output_dir
from kerbside.sources import tables
from kerbside.streaming import scoring as SS
from kerbside.streaming import volume as SV


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests table as a stream (checkpointed, exactly-once sink) and return the sink."""
    base = output_dir(spark, data_dir, "score_stream")
    query = SS.score_stream(spark, tables.stream_path(data_dir, "requests"), saved_model(spark, data_dir), f"{base}/scored",
                            f"{base}/checkpoint", glob="*")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/scored").select("request_id", "submitted_at", "level")


def volume_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the volume profile current from a stream of counts; return the stored profile."""
    base = output_dir(spark, data_dir, "volume_profile_stream")
    query = SV.profile_stream(spark, tables.stream_path(data_dir, "traffic_counts"), f"{base}/profile", f"{base}/checkpoint",
                              glob="*")
    query.awaitTermination()
    return SV.streamed_profile(spark, f"{base}/profile").select("SegmentID", "Season", "IsWeekend", "HH", "Vol", "n_counts")


def upsert_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the counts that are new since the last run into a stored profile; return the stored table."""
    path = output_dir(spark, data_dir, "upsert_volume_profile")
    SV.merge_counts(spark, tables.counts(spark, data_dir), path)
    return SV.merged_profile(spark, path).select("SegmentID", "Season", "IsWeekend", "HH", "Vol", "vol_sum", "n_counts")
