"""Stored results belong to one data folder and one run, and text survives CSV files."""

from collections import Counter

from kerbside.operators import model as M
from kerbside.plans import features, ingest, streams, streets, traffic
from kerbside.sources import csv_files



def _rows(df):
    return Counter(map(str, df.collect()))


def test_stored_profiles_follow_their_folder(spark, small_dir, odd_dir):
    for job in (streams.upsert_volume_profile, streams.volume_profile_stream):
        for folder in (small_dir, odd_dir):
            assert job(spark, folder).count() == traffic.volume_profile(spark, folder).count(), job.__name__


def test_csv_text_survives(spark, tmp_path):
    rows = [(1, " Elm "), (2, 'a "quoted", name'), (3, "two\nlines"), (4, None), (5, "back\\slash")]
    df = spark.createDataFrame(rows, "k int, v string")
    csv_files.write(df, str(tmp_path / "t"))
    assert sorted(map(tuple, csv_files.read(spark, str(tmp_path / "t"), df.schema).collect())) == rows


def test_an_empty_table_is_counted(spark, tmp_path):
    spark.createDataFrame([], "draft_id long").write.parquet(str(tmp_path / "parcels.parquet"))
    assert [tuple(r) for r in streets.table_row_counts(spark, str(tmp_path), ["parcels"]).collect()] == [("parcels", 0)]


def test_a_constant_column_scales_to_zero(spark):
    columns = ["HH", "Season", *M.SCALED, M.LOG_SCALED, M.FLAG]
    rows = [(1, 0, *[30.1] * (len(columns) - 3), 0), (1, 0, *[30.1] * (len(columns) - 3), 0), (1, 0, *[None] * (len(columns) - 3), 0)]
    kinds = ["int", "int", *["double"] * (len(columns) - 3), "int"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(columns, kinds, strict=True)))
    for stage in M.fit_preprocessing(df):
        df = stage.transform(df)
    scaled = [f"_z_{c}" for c in [*M.SCALED, M.LOG_SCALED]]
    assert all(abs(v) < 1e-9 for r in df.select(*scaled).collect() for v in r)
