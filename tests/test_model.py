"""Model jobs: split quotas, preprocessing, optimality of the fit, persistence, scoring."""

import math
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.operators import model as M
from kerbside.plans import landuse as PL
from kerbside.plans import model as PM
from kerbside.plans import scoring as SC
from kerbside.sources import tables


def test_quotas_are_exact_and_within_one():
    counts = {"Low": 314, "Medium": 1377, "High": 289}
    q = M._quotas(counts, 0.25)
    assert sum(q.values()) == math.ceil(0.25 * sum(counts.values()))
    assert all(abs(q[k] - 0.25 * n) <= 1 for k, n in counts.items())


def test_split_is_stable_across_partitionings(spark, small_dir):
    rows = PM.labelled_rows(spark, small_dir)
    a = M.stratified_split(rows.repartition(3)).groupBy("level", "split", "SegmentID", "HH", "Season").count()
    b = M.stratified_split(rows.repartition(7)).groupBy("level", "split", "SegmentID", "HH", "Season").count()
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)
    counts = {r.level: r["count"] for r in rows.filter("level is not null").groupBy("level").count().collect()}
    test = {r.level: r["count"] for r in M.stratified_split(rows).filter("split = 'test'").groupBy("level").count().collect()}
    assert sum(test.values()) == math.ceil(0.25 * sum(counts.values()))
    assert all(abs(test[k] - 0.25 * n) <= 1 for k, n in counts.items())


def test_unseen_category_encodes_as_zeros(spark, small_dir):
    rows = PM.labelled_rows(spark, small_dir).filter("level is not null")
    stages = M.fit_preprocessing(rows.filter("HH < 12"))
    seen = rows.filter("HH < 12").select("HH").distinct().count()
    out = M.feature_array(stages, rows.filter("HH >= 12").limit(5)).collect()
    assert out and all(sum(r.features[:seen]) == 0 for r in out)


def test_features_layout_and_scaling(spark, small_dir):
    fm = PM.feature_matrix(spark, small_dir)
    rows = PM.labelled_rows(spark, small_dir).filter("level is not null")
    n_hh = rows.select("HH").distinct().count()
    n_season = rows.select("Season").distinct().count()
    X = np.array([r.features for r in fm.collect()])
    assert X.shape[1] == n_hh + n_season + 14 + 1 + 1
    assert set(np.unique(X[:, : n_hh + n_season])) <= {0.0, 1.0}
    assert (X[:, :n_hh].sum(axis=1) == 1).all()
    scaled = X[:, n_hh + n_season: -1]
    assert np.allclose(scaled.mean(axis=0), 0, atol=1e-9)
    sd = scaled.std(axis=0)
    assert np.all(np.isclose(sd, 1) | np.isclose(sd, 0))
    assert set(np.unique(X[:, -1])) <= {0.0, 1.0}


def test_fit_is_the_penalised_optimum(spark, small_dir):
    coef = PM.fit_classifier(spark, small_dir).collect()
    fm = PM.feature_matrix(spark, small_dir).collect()
    X = np.array([r.features for r in fm])
    y = np.array([M.LEVELS.index(r.level) for r in fm])
    k, d = len(M.LEVELS), X.shape[1]
    W = np.zeros((k, d)); b = np.zeros(k)
    for r in coef:
        if r.feature_index < 0:
            b[M.LEVELS.index(r.level)] = r.coefficient
        else:
            W[M.LEVELS.index(r.level), r.feature_index] = r.coefficient
    assert abs(b.sum()) < 1e-9
    z = X @ W.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True)); p /= p.sum(axis=1, keepdims=True)
    Y = np.eye(k)[y]
    grad_w = (p - Y).T @ X + W
    grad_b = (p - Y).sum(axis=0)
    assert np.abs(grad_w).max() < 1e-3 * max(1.0, len(y) / 100)
    assert np.abs(grad_b).max() < 1e-3 * max(1.0, len(y) / 100)


def test_train_roundtrip_and_scoring(spark, small_dir):
    ev = PM.train_and_evaluate(spark, small_dir).first()
    split = PM.split_rows(spark, small_dir).filter("split = 'test'")
    top = split.groupBy("level").count().orderBy(F.desc("count")).first()["count"]
    assert ev.n_test == split.count() and ev.accuracy >= top / ev.n_test
    rt = PM.model_roundtrip(spark, small_dir).collect()
    assert all(r.level_before == r.level_after for r in rt)
    assert sum(r.n for r in rt) == PM.labelled_rows(spark, small_dir).filter("level is not null").count()
    ready = SC.score_ready_requests(spark, small_dir).collect()
    assert ready and all(r.level in M.LEVELS and r.message.endswith(r.level) for r in ready)
    loc = SC.score_locations(spark, small_dir).collect()
    assert all((r.status == "ok") == (r.level is not None) for r in loc)


def test_scoring_restricted_to_chosen_streets_matches_full_enrichment(spark, small_dir):
    from kerbside.operators import requests as R
    from kerbside.sources import tables
    got = {r.request_id: r.level for r in SC.score_locations(spark, small_dir).collect()}
    located = SC.nearest_street(spark, small_dir).select("request_id", "record_no")
    parsed = R.parse_requests(tables.requests(spark, small_dir)).select("request_id", "Season", "HH", "IsWeekend")
    inputs = located.join(parsed, "request_id").join(SC.street_inputs(spark, small_dir), "record_no")
    want = {r.request_id: r[M.PREDICTION] for r in M.predict(PM.saved_model(spark, small_dir), inputs).collect()}
    assert got == want


def test_every_street_has_a_level_for_every_hour(spark, small_dir):
    city = SC.predict_city_traffic(spark, small_dir).cache()
    streets = PL.enrich_segments(spark, small_dir)
    keys = ["record_no", "Season", "IsWeekend", "HH"]
    assert city.count() == city.select(keys).distinct().count() == 192 * streets.count()
    assert {r.level for r in city.select("level").distinct().collect()} <= set(M.LEVELS)
    # A model that sees quarters fits the counts it was trained on better than the commonest level does.
    counts = tables.counts(spark, small_dir).withColumn("Season", F.quarter(F.make_date("Yr", "M", F.lit(1))) - 1)
    day = F.try_to_date(F.format_string("%04d-%02d-%02d", "Yr", "M", "D"), "yyyy-MM-dd")
    means = counts.where("SegmentID is not null").groupBy(
        F.col("SegmentID").alias("Segment_ID"), "Season", (F.weekday(day) >= 5).cast("int").alias("IsWeekend"), "HH").agg(F.avg("Vol").alias("Vol"))
    seen = M.volume_level(means.join(streets.select("record_no", "Segment_ID"), "Segment_ID")).where("level is not null")
    right = seen.select(*keys, F.col("level").alias("seen")).join(city, keys).where("level = seen").count()
    commonest = seen.groupBy("level").count().agg(F.max("count")).first()[0]
    assert right >= commonest


def test_the_most_accurate_classifier_is_chosen(spark, small_dir):
    rows = {r.classifier: r for r in PM.compare_classifiers(spark, small_dir).collect()}
    assert sorted(rows) == ["decision_tree", "logistic_regression", "random_forest"]
    levels = [r.level for r in PM.split_rows(spark, small_dir).filter("split = 'test' and level is not null").collect()]
    chosen = [r for r in rows.values() if r.chosen]
    assert len(chosen) == 1 and chosen[0].accuracy == max(r.accuracy for r in rows.values())
    assert chosen[0].accuracy >= max(map(levels.count, set(levels))) / len(levels)
    assert all(r.n_test == len(levels) and 0 < r.macro_f1 <= 1 for r in rows.values())


def test_a_later_application_scores_without_training(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(PM, "model_dir", lambda _: str(tmp_path))
    PM.train_and_evaluate(spark, small_dir).collect()
    script = (
        "import sys; from kerbside.session import local_session; from kerbside.plans import model, scoring\n"
        "spark = local_session(2); spark.conf.set('kerbside.model.dir', sys.argv[2]); model.train = None\n"
        "print('rated', scoring.score_ready_requests(spark, sys.argv[1]).where('level is not null').count())")
    done = subprocess.run([sys.executable, "-c", script, small_dir, str(tmp_path)], capture_output=True, text=True, timeout=120)
    assert "rated " in done.stdout and "rated 0" not in done.stdout, done.stderr[-2000:]
