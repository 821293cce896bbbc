"""Jobs whose result plain SQL states, compared with that SQL run by DuckDB."""

import pytest

from kerbside.plans import landuse, scoring, streets, traffic
from tests.helpers import assert_same_bag, duck, rows_of_duck, rows_of_spark

CASES = [
    ("clean_streets", streets.clean_streets, streets.CLEAN_STREETS_SQL),
    ("street_lengths", streets.street_lengths, streets.STREET_LENGTHS_SQL),
    ("segment_defaults", streets.segment_defaults, streets.SEGMENT_DEFAULTS_SQL),
    ("parcel_vertices", streets.parcel_vertices, streets.PARCEL_VERTICES_SQL),
    ("street_centroids", streets.street_centroids, streets.STREET_CENTROIDS_SQL),
    ("reproject_streets", streets.reproject_streets, streets.REPROJECT_STREETS_SQL),
    ("parcel_areas", streets.parcel_areas, streets.PARCEL_AREAS_SQL),
    ("preview_rows", streets.preview_rows, streets.PREVIEW_ROWS_SQL),
    ("table_row_counts", streets.table_row_counts, streets.TABLE_ROW_COUNTS_SQL),
    ("calendar_features", traffic.calendar_features, traffic.CALENDAR_FEATURES_SQL),
    ("volume_profile", traffic.volume_profile, traffic.VOLUME_PROFILE_SQL),
    ("volume_all_directions", traffic.volume_all_directions, traffic.VOLUME_ALL_DIRECTIONS_SQL),
    ("volume_profile_summed", traffic.volume_profile_summed, traffic.VOLUME_PROFILE_SUMMED_SQL),
    ("segment_volume_by_hour", traffic.segment_volume_by_hour, traffic.SEGMENT_VOLUME_BY_HOUR_SQL),
    ("quarterly_traffic_trend", traffic.quarterly_traffic_trend, traffic.QUARTERLY_TRAFFIC_TREND_SQL),
    ("count_study_audit", traffic.count_study_audit, traffic.COUNT_STUDY_AUDIT_SQL),
    ("counted_segments", traffic.counted_segments, traffic.COUNTED_SEGMENTS_SQL),
    ("prune_uncounted_streets", traffic.prune_uncounted_streets, traffic.PRUNE_UNCOUNTED_STREETS_SQL),
    ("normalize_landuse", landuse.normalize_landuse, landuse.NORMALIZE_LANDUSE_SQL),
    ("label_landuse", landuse.label_landuse, landuse.LABEL_LANDUSE_SQL),
    ("parse_requests", scoring.parse_requests, scoring.PARSE_REQUESTS_SQL),
    ("request_points", scoring.request_points, scoring.REQUEST_POINTS_SQL),
]


# Areas in square metres agree to about 1e-8 relative; compare them at a coarser rounding.
DIGITS = {"parcel_areas": 3}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_equivalent_sql(spark, data_root, folder, name, job, sql):
    d = f"{data_root}/{folder}"
    digits = DIGITS.get(name, 6)
    got = rows_of_spark(job(spark, d), digits)
    want = rows_of_duck(duck(d), sql, digits)
    assert sum(want.values()) > 0
    assert_same_bag(got, want)
