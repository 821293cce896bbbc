"""Streams and merges: a stop and restart from the checkpoint gives the batch result."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbside.operators import traffic as T
from kerbside.plans import model as PM
from kerbside.plans import scoring as SC
from kerbside.plans import streams
from kerbside.sources import tables
from kerbside.streaming import scoring as SS
from kerbside.streaming import volume as SV


def _write_chunks(df, folder, n, order):
    """Split a table into ``n`` files in arrival order, named so the file source reads them in order."""
    ranked = df.withColumn("_k", F.ntile(n).over(Window.orderBy(*(order or [F.monotonically_increasing_id()]))))
    for i in range(1, n + 1):
        out = f"{folder}/tmp_{i:03d}"
        ranked.filter(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(out)
        part = next(p for p in os.listdir(out) if p.endswith(".parquet"))
        os.rename(f"{out}/{part}", f"{folder}/chunk_{i:03d}.parquet")


def _batch_profile(counts):
    return T.calendar_features(counts).groupBy(*T.PROFILE_KEYS).agg(
        F.avg("Vol").alias("Vol"), F.count("Vol").alias("n_counts"), F.sum("Vol").alias("vol_sum"))


def _profile_rows(df):
    return sorted((r.SegmentID, r.Season, -1 if r.IsWeekend is None else r.IsWeekend, r.HH,
                   None if r.Vol is None else round(r.Vol, 9), r.n_counts) for r in df.collect())


def test_score_stream_restart_matches_batch(spark, small_dir, tmp_path):
    src = tmp_path / "requests"
    _write_chunks(tables.requests(spark, small_dir), str(src / "stage"), 4, [])
    chunks = sorted(p.name for p in (src / "stage").iterdir() if p.name.startswith("chunk"))
    live = src / "live"
    live.mkdir()
    model = PM.saved_model(spark, small_dir)
    sink, ckpt = str(tmp_path / "scored"), str(tmp_path / "ckpt")
    for batch in (chunks[:2], chunks[2:]):
        for c in batch:
            (src / "stage" / c).rename(live / c)
        q = SS.score_stream(spark, str(live), model, sink, ckpt, glob="*.parquet", max_files_per_trigger=1)
        q.awaitTermination()
    out = spark.read.parquet(sink)
    assert out.count() == out.select("request_id").distinct().count()
    want = {r.request_id: r.level for r in SC.score_ready_requests(spark, small_dir).collect()}
    assert {r.request_id: r.level for r in out.collect()} == want
    times = {r.request_id: r.submitted_at for r in tables.requests(spark, small_dir).collect()}
    assert all(times[r.request_id] == r.submitted_at for r in out.collect())


def test_profile_stream_restart_matches_batch(spark, small_dir, tmp_path):
    counts = tables.counts(spark, small_dir)
    stage = tmp_path / "stage"
    _write_chunks(counts, str(stage), 5, ["Yr", "M", "D", "HH", "MM"])
    live = tmp_path / "live"
    live.mkdir()
    chunks = sorted(p.name for p in stage.iterdir() if p.name.startswith("chunk"))
    store_root, ckpt = str(tmp_path / "profile"), str(tmp_path / "ckpt")
    for batch in (chunks[:2], chunks[2:]):
        for c in batch:
            (stage / c).rename(live / c)
        q = SV.profile_stream(spark, str(live), store_root, ckpt, glob="*.parquet", max_files_per_trigger=1)
        q.awaitTermination()
    got = SV.streamed_profile(spark, store_root)
    # The profiles before the last two of a run are gone.
    assert len(os.listdir(store_root)) == 4
    batch = T.calendar_features(counts).groupBy(*T.PROFILE_KEYS).agg(F.avg("Vol").alias("Vol"), F.count("Vol").alias("n_counts"))
    assert _profile_rows(got) == _profile_rows(batch)


def test_upsert_is_exact_and_retry_is_a_noop(spark, small_dir, tmp_path):
    counts = tables.counts(spark, small_dir)
    root = str(tmp_path / "upsert")
    years = sorted(r[0] for r in counts.select("Yr").distinct().collect())
    early = counts.where((F.col("Yr") <= years[0]) & (F.col("RequestID") % 3 > 0))
    SV.merge_counts(spark, early, root)
    assert SV.merged_profile(spark, root).agg(F.sum("n_counts")).first()[0] < counts.count()
    # Late rows of a year merged before, alone and then as part of the whole table.
    SV.merge_counts(spark, counts.where((F.col("Yr") <= years[0]) & (F.col("RequestID") % 3 == 0)), root)
    assert _profile_rows(SV.merged_profile(spark, root)) == _profile_rows(_batch_profile(counts.where(F.col("Yr") <= years[0])))
    SV.merge_counts(spark, counts, root)
    files = sorted(str(p) for p in (tmp_path / "upsert").rglob("*.parquet"))
    SV.merge_counts(spark, counts, root)
    SV.merge_counts(spark, counts.where(F.col("Yr") == years[-1]), root)
    assert sorted(str(p) for p in (tmp_path / "upsert").rglob("*.parquet")) == files
    # A merge that failed before its profile was written is not read.
    os.makedirs(tmp_path / "upsert" / "profile" / "9-failed")
    got = SV.merged_profile(spark, root)
    batch = _batch_profile(counts)
    assert _profile_rows(got) == _profile_rows(batch)
    sums = {(r.SegmentID, r.Season, r.IsWeekend, r.HH): r.vol_sum for r in got.collect()}
    assert sums == {(r.SegmentID, r.Season, r.IsWeekend, r.HH): r.vol_sum for r in batch.collect()}


def test_streams_read_tables_that_are_folders_of_files(spark, small_dir, tmp_path):
    for name in ("requests", "traffic_counts", "street_segments", "parcels"):
        tables.read_table(spark, small_dir, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = {r.request_id: r.level for r in SC.score_ready_requests(spark, str(tmp_path)).collect()}
    assert {r.request_id: r.level for r in streams.score_stream(spark, str(tmp_path)).collect()} == want
    assert _profile_rows(streams.volume_profile_stream(spark, str(tmp_path))) == _profile_rows(streams.volume_profile_stream(spark, small_dir))
