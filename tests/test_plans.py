"""Physical plans: no Cartesian or nested-loop joins, no row-at-a-time Python, pruned scans."""

import pytest

from kerbside.plans import features, landuse, model, scoring, traffic

PLANNED = [
    landuse.landuse_pairs_intersects, landuse.landuse_pairs_contains, landuse.landuse_pairs_vertex,
    landuse.landuse_pairs_union, landuse.masked_parcels, landuse.landuse_shares, landuse.enrich_segments,
    landuse.clipped_parcel_areas, scoring.streets_near_points, scoring.nearest_street_within,
    scoring.segment_by_id, traffic.volume_profile, traffic.prune_uncounted_streets,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_no_cartesian_or_nested_loop_join(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_training_table_plan_prunes_and_pushes_down(spark, small_dir):
    plan = _plan(features.build_training_table(spark, small_dir))
    assert "PushedFilters: [IsNotNull(SegmentID)" in plan
    counts_scan = [line for line in plan.split("\n") if "traffic_counts" in line and "ReadSchema" in line]
    assert counts_scan and all("WktGeom" not in line and "street:" not in line for line in counts_scan)


def _logical_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_streets_are_searched_once_for_scoring(spark, small_dir):
    # The search reads the requests too; what is left of them is the fields to score.
    for job in (scoring.score_by_segment_id, scoring.score_locations):
        assert _logical_plan(job(spark, small_dir)).count("Relation [request_id") == 1, job.__name__


def test_cut_parcels_are_measured_where_they_are_matched(spark, small_dir):
    for job in (landuse.clipped_parcel_areas, landuse.landuse_area_shares):
        assert _logical_plan(job(spark, small_dir)).count("MapInArrow") == 1, job.__name__


def test_a_round_trip_builds_its_rows_once(spark, small_dir, monkeypatch):
    built = []
    build = model.build_training_table
    monkeypatch.setattr(model, "build_training_table", lambda *a: built.append(a) or build(*a))
    assert model.model_roundtrip(spark, small_dir).where("level_before <> level_after").isEmpty()
    assert len(built) == 1
