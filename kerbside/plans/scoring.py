"""Scoring jobs: locate requests on the street network and rate their traffic level."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import geometry as G
from kerbside.functions import projection as P
from kerbside.operators import model as M
from kerbside.operators import nearest as N
from kerbside.operators import requests as R
from kerbside.operators import streets as S
from kerbside.operators import traffic as T
from kerbside.plans import landuse as PL
from kerbside.plans.features import join_profile
from kerbside.plans.model import saved_model
from kerbside.schemas import SHARE_COLUMNS
from kerbside.session import ensure_checkpoint_dir, run_dir
from kerbside.sources import tables

NEAR_RADIUS_FT = 500.0
SNAP_LIMIT_FT = 50.0
CENTRE_TOLERANCE_FT = 5.0
MESSAGE_PREFIX = "Predicted Traffic Volume Level: "

# Equivalent SQL (DuckDB dialect, tables as views) for request parsing.
_SHARES_SQL = ",\n       ".join(
    f"TRY_CAST(trim(LandUse_{c}) AS DOUBLE) AS LandUse_{c}" for c in ["01", "02", "03", "04", "05", "06",
                                                                        "07", "08", "09", "10", "11"])
PARSE_REQUESTS_SQL = f"""
SELECT DISTINCT request_id,
       TRY_CAST(trim(Season) AS INTEGER) AS Season,
       TRY_CAST(trim(split_part(trim(Hour), ':', 1)) AS INTEGER) AS HH,
       CASE WHEN IsWeekend IS NOT NULL THEN 1 ELSE 0 END AS IsWeekend,
       TRY_CAST(trim(StreetWidt) AS DOUBLE) AS StreetWidt,
       TRY_CAST(trim(Number_Tra) AS DOUBLE) AS Number_Tra,
       TRY_CAST(trim(SHAPE_Leng) AS DOUBLE) AS SHAPE_Leng,
       {_SHARES_SQL},
       TRY_CAST(trim(LandUse_00) AS DOUBLE) AS LandUse_NULL,
       TRY_CAST(trim(latitude) AS DOUBLE) AS latitude,
       TRY_CAST(trim(longitude) AS DOUBLE) AS longitude
FROM requests
"""


_C = P.LCC_CONSTANTS
REQUEST_POINTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT request_id, TRY_CAST(trim(longitude) AS DOUBLE) AS lon, TRY_CAST(trim(latitude) AS DOUBLE) AS lat
  FROM requests),
q AS (
  SELECT *, radians(lat) AS phi, {_C["n"]!r} * (radians(lon) - radians({P.LCC_CENTRAL_MERIDIAN!r})) AS theta
  FROM p WHERE lon IS NOT NULL AND lat IS NOT NULL),
r AS (
  SELECT *, {_C["aF"]!r} * pow(tan(pi() / 4 - phi / 2)
         / pow((1 - {_C["e"]!r} * sin(phi)) / (1 + {_C["e"]!r} * sin(phi)), {_C["e"] / 2!r}), {_C["n"]!r}) AS rho
  FROM q)
SELECT request_id, lon, lat,
       (rho * sin(theta) + {P.LCC_FALSE_EASTING_M!r}) / {P.US_SURVEY_FOOT_M!r} AS x_2263,
       ({_C["rho0"]!r} - rho * cos(theta) + {P.LCC_FALSE_NORTHING_M!r}) / {P.US_SURVEY_FOOT_M!r} AS y_2263,
       {P.MERCATOR_RADIUS!r} * radians(lon) AS x_3857,
       {P.MERCATOR_RADIUS!r} * ln(tan(pi() / 4 + radians(lat) / 2)) AS y_3857
FROM r
"""


def _points(spark: SparkSession, data_dir: str, srid: int) -> DataFrame:
    pts = R.request_points(tables.requests(spark, data_dir))
    suffix = "2263" if srid == P.NY_LONG_ISLAND_FT else "3857"
    return pts.select(F.col("request_id").alias("point_id"),
                      F.col(f"x_{suffix}").alias("px"), F.col(f"y_{suffix}").alias("py"))


def _lines(spark: SparkSession, data_dir: str, srid: int) -> DataFrame:
    return N.street_lines(S.clean_streets(tables.streets(spark, data_dir)), srid)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed model inputs of each distinct request."""
    return R.parse_requests(tables.requests(spark, data_dir))


def request_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicked point of each request in srid 4326, 2263 and 3857."""
    return R.request_points(tables.requests(spark, data_dir))


def streets_near_points(spark: SparkSession, data_dir: str, radius_ft: float = NEAR_RADIUS_FT) -> DataFrame:
    """Every cleaned street within 500 ft of each request's point."""
    pairs = N.lines_within(_points(spark, data_dir, P.NY_LONG_ISLAND_FT),
                           _lines(spark, data_dir, P.NY_LONG_ISLAND_FT), radius_ft)
    return pairs.select(F.col("point_id").alias("request_id"), "record_no", "Segment_ID",
                        F.col("distance").alias("distance_ft"))


def nearest_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's nearest cleaned street in web Mercator, with no distance limit."""
    pts = _points(spark, data_dir, P.WEB_MERCATOR)
    best = N.nearest(pts, _lines(spark, data_dir, P.WEB_MERCATOR))
    return pts.select("point_id").join(best, "point_id", "left").select(
        F.col("point_id").alias("request_id"), "record_no", "Segment_ID", "distance")


def nearest_street_within(spark: SparkSession, data_dir: str, max_distance_ft: float = SNAP_LIMIT_FT) -> DataFrame:
    """Nearest cleaned street within 50 ft of each request, else status out_of_bounds."""
    pts = _points(spark, data_dir, P.NY_LONG_ISLAND_FT)
    best = N.nearest_within(pts, _lines(spark, data_dir, P.NY_LONG_ISLAND_FT), max_distance_ft)
    out = pts.select("point_id").join(best, "point_id", "left")
    status = F.when(F.col("record_no").isNotNull(), F.lit("ok")).otherwise(F.lit("out_of_bounds"))
    return out.select(F.col("point_id").alias("request_id"), status.alias("status"), "record_no",
                      "Segment_ID", F.col("distance").alias("distance_ft"))


def _segment_matches(spark: SparkSession, data_dir: str, tolerance_ft: float) -> DataFrame:
    named = R.named_segments(tables.requests(spark, data_dir))
    lines = _lines(spark, data_dir, P.NY_LONG_ISLAND_FT)
    joined = named.join(lines, "Segment_ID")
    dist = G.point_line_distance(F.col("px"), F.col("py"), G.edges(F.col("_line")))
    return joined.select("request_id", "record_no", dist.alias("distance_ft")).filter(
        F.col("distance_ft") <= tolerance_ft)


def segment_by_id(spark: SparkSession, data_dir: str, tolerance_ft: float = CENTRE_TOLERANCE_FT) -> DataFrame:
    """Street records a request names by id that lie within 5 ft of its centre point."""
    return _segment_matches(spark, data_dir, tolerance_ft)


def street_inputs(spark: SparkSession, data_dir: str, segment_ids: DataFrame | None = None) -> DataFrame:
    """Model street inputs of cleaned records: enriched shares and scoring defaults.

    With ``segment_ids`` (a Segment_ID column), only records of those
    segments are described, so the spatial join runs for the streets that
    requests actually landed on; shares pool by Segment_ID, so the rows
    are the same as without the restriction.
    """
    streets = S.clean_streets(tables.streets(spark, data_dir))
    if segment_ids is not None:
        streets = streets.join(segment_ids.select("Segment_ID").filter(F.col("Segment_ID").isNotNull()),
                               "Segment_ID", "left_semi")
    return described(PL.enriched(spark, data_dir, streets))


def described(enriched: DataFrame) -> DataFrame:
    """Model street inputs of enriched records: gaps in width, lanes and length are filled."""
    filled = S.segment_defaults(enriched).select("record_no", "Number_Tra", "StreetWidt", "SHAPE_Leng")
    return enriched.select("record_no", *SHARE_COLUMNS).join(filled, "record_no")


def _score_located(spark: SparkSession, data_dir: str, located: DataFrame) -> DataFrame:
    """Score requests that have a ``record_no`` (or null) chosen; adds ``predicted_level``."""
    # Read three times below; the search for streets runs once.
    ensure_checkpoint_dir(spark)
    located = located.checkpoint()
    parsed = R.parse_requests(tables.requests(spark, data_dir)).select("request_id", "Season", "HH", "IsWeekend")
    chosen = located.filter(F.col("record_no").isNotNull()).select("record_no")
    ids = S.clean_streets(tables.streets(spark, data_dir)).join(chosen, "record_no", "left_semi").select("Segment_ID")
    streets = street_inputs(spark, data_dir, ids)
    inputs = located.join(parsed, "request_id", "left").join(streets, "record_no", "left")
    found = inputs.filter(F.col("record_no").isNotNull())
    scored = M.predict(saved_model(spark, data_dir), found).select("request_id", M.PREDICTION)
    return located.join(scored, "request_id", "left")


def score_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each request to its nearest cleaned street, describe it, and predict the level."""
    located = nearest_street(spark, data_dir).select("request_id", "record_no", "Segment_ID")
    out = _score_located(spark, data_dir, located)
    status = F.when(F.col("record_no").isNotNull(), F.lit("ok")).otherwise(F.lit("out_of_bounds"))
    return out.select("request_id", "Segment_ID", status.alias("status"), F.col(M.PREDICTION).alias("level"))


def score_by_segment_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests by the segment they name (lowest matching record_no near the centre)."""
    req = R.distinct_requests(tables.requests(spark, data_dir)).select("request_id")
    best = _segment_matches(spark, data_dir, CENTRE_TOLERANCE_FT).groupBy("request_id").agg(
        F.min("record_no").alias("record_no"))
    located = req.join(best, "request_id", "left")
    out = _score_located(spark, data_dir, located)
    status = F.when(F.col("record_no").isNotNull(), F.lit("ok")).otherwise(F.lit("not_found"))
    return out.select("request_id", "record_no", status.alias("status"), F.col(M.PREDICTION).alias("level"))


def score_parsed(model, parsed: DataFrame) -> DataFrame:
    """Score typed requests as filled in by the map: request_id, level, message."""
    scored = M.predict(model, parsed)
    return scored.select(
        "request_id", F.col(M.PREDICTION).alias("level"),
        F.concat(F.lit(MESSAGE_PREFIX), F.col(M.PREDICTION)).alias("message"),
    )


def score_ready_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests whose street attributes and shares came filled in."""
    parsed = R.parse_requests(tables.requests(spark, data_dir))
    return score_parsed(saved_model(spark, data_dir), parsed)


def predict_city_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic level of every cleaned street, counted or not, by calendar quarter, weekend flag and hour.

    The model is fitted on all counted streets with seasons as the request
    form offers them, saved whole, and the saved one rates the city.  Streets
    are matched with parcels once, for fitting and rating alike.
    """
    ensure_checkpoint_dir(spark)
    enriched = PL.enriched(spark, data_dir).checkpoint()
    profile = T.volume_profile(tables.counts(spark, data_dir), T.QUARTER)
    rows = M.volume_level(M.training_rows(join_profile(profile, enriched)).checkpoint())
    path = run_dir(spark, data_dir, "city_model")
    M.fit_model(rows.where("level is not null")).save(path)

    streets = described(enriched).join(enriched.select("record_no", "Segment_ID"), "record_no")
    for name, last in (("Season", 3), ("IsWeekend", 1), ("HH", 23)):
        streets = streets.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(last))))
    return M.predict(PipelineModel.load(path), streets).select(
        "record_no", "Segment_ID", "Season", "IsWeekend", "HH", F.col(M.PREDICTION).alias("level"))
