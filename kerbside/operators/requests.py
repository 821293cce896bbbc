"""Scoring requests as posted by the map form: parsing and locating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import projection as P
from kerbside.functions.text import to_double, to_int, to_long
from kerbside.schemas import LANDUSE_CODES, UNKNOWN_CODE


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: a re-sent request repeats the whole row, so any copy will do."""
    return requests.dropDuplicates(["request_id"])


def parse_requests(requests: DataFrame) -> DataFrame:
    """Form text to typed model inputs (one row per request_id).

    Hour ``HH:MM`` gives HH, a present weekend tick gives 1, numbers are
    parsed after trimming (null when unparseable) and the unknown share
    ``LandUse_00`` is renamed ``LandUse_NULL``.
    """
    return parse_request_fields(distinct_requests(requests))


def parse_request_fields(r: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed fields of every request row (no de-duplication); ``keep`` columns pass through."""
    shares = [to_double(F.col(f"LandUse_{c}")).alias(f"LandUse_{c}") for c in LANDUSE_CODES]
    return r.select(
        "request_id",
        to_int(F.col("Season")).alias("Season"),
        to_int(F.substring_index(F.trim(F.col("Hour")), ":", 1)).alias("HH"),
        F.col("IsWeekend").isNotNull().cast("int").alias("IsWeekend"),
        to_double(F.col("StreetWidt")).alias("StreetWidt"),
        to_double(F.col("Number_Tra")).alias("Number_Tra"),
        to_double(F.col("SHAPE_Leng")).alias("SHAPE_Leng"),
        *shares,
        to_double(F.col(f"LandUse_{UNKNOWN_CODE}")).alias("LandUse_NULL"),
        to_double(F.col("latitude")).alias("latitude"),
        to_double(F.col("longitude")).alias("longitude"),
        *keep,
    )


def request_points(requests: DataFrame) -> DataFrame:
    """Clicked points of requests whose latitude and longitude parse, in srid 4326, 2263 and 3857."""
    r = distinct_requests(requests).select(
        "request_id",
        to_double(F.col("longitude")).alias("lon"),
        to_double(F.col("latitude")).alias("lat"),
    ).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    x2, y2 = P.lcc_forward(F.col("lon"), F.col("lat"))
    x3, y3 = P.mercator_forward(F.col("lon"), F.col("lat"))
    return r.select(
        "request_id", "lon", "lat",
        x2.alias("x_2263"), y2.alias("y_2263"), x3.alias("x_3857"), y3.alias("y_3857"),
    )


def named_segments(requests: DataFrame) -> DataFrame:
    """Requests naming a segment id and its centre point, the point in srid 2263."""
    r = distinct_requests(requests).select(
        "request_id",
        to_long(F.col("Segment_ID")).alias("Segment_ID"),
        to_double(F.col("streetSegmentCentroidLongitude")).alias("lon"),
        to_double(F.col("streetSegmentCentroidLatitude")).alias("lat"),
    ).filter(F.col("Segment_ID").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    x, y = P.lcc_forward(F.col("lon"), F.col("lat"))
    return r.select("request_id", "Segment_ID", x.alias("px"), y.alias("py"))
