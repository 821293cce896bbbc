"""Closed-form map projections as Spark column expressions.

Three coordinate systems occur: srid 4326 (longitude, latitude in degrees),
srid 3857 (spherical web Mercator, metres on the projection) and srid 2263
(the New York Long Island state plane: Lambert conformal conic on GRS80, in
US survey feet).  NAD83 and WGS84 are treated as the same datum.

The Lambert inverse uses the series for latitude from the conformal
latitude (Snyder 1987, *Map Projections: A Working Manual*, eq. 3-5), which
needs no iteration, so each conversion is one flat expression that whole
stage code generation can compile.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.common import let

WGS84 = 4326
WEB_MERCATOR = 3857
NY_LONG_ISLAND_FT = 2263

# Sphere radius of web Mercator, metres.
MERCATOR_RADIUS = 6378137.0

# srid 2263 definition (EPSG registry): GRS80 ellipsoid, standard parallels
# 41 deg 02 min and 40 deg 40 min north, origin 40 deg 10 min north 74 deg west,
# false easting 300,000 m, false northing 0, unit the US survey foot.
GRS80_SEMI_MAJOR = 6378137.0
GRS80_INVERSE_FLATTENING = 298.257222101
LCC_STANDARD_PARALLEL_1 = 41 + 2 / 60
LCC_STANDARD_PARALLEL_2 = 40 + 40 / 60
LCC_LATITUDE_OF_ORIGIN = 40 + 10 / 60
LCC_CENTRAL_MERIDIAN = -74.0
LCC_FALSE_EASTING_M = 300000.0
LCC_FALSE_NORTHING_M = 0.0
US_SURVEY_FOOT_M = 1200 / 3937


def _lcc_constants() -> dict[str, float]:
    f = 1 / GRS80_INVERSE_FLATTENING
    e2 = f * (2 - f)
    e = math.sqrt(e2)

    def m(phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

    def t(phi: float) -> float:
        s = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

    p1 = math.radians(LCC_STANDARD_PARALLEL_1)
    p2 = math.radians(LCC_STANDARD_PARALLEL_2)
    p0 = math.radians(LCC_LATITUDE_OF_ORIGIN)
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    a_f = GRS80_SEMI_MAJOR * big_f
    e4, e6, e8 = e2 * e2, e2 ** 3, e2 ** 4
    return {
        "e": e,
        "n": n,
        "aF": a_f,
        "rho0": a_f * t(p0) ** n,
        # Series coefficients for latitude from conformal latitude.
        "c2": e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360,
        "c4": 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520,
        "c6": 7 * e6 / 120 + 81 * e8 / 1120,
        "c8": 4279 * e8 / 161280,
    }


LCC_CONSTANTS = _lcc_constants()


def lcc_forward(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Longitude, latitude in degrees to srid 2263 x, y in US feet."""
    c = LCC_CONSTANTS
    phi = F.radians(lat)
    es = F.sin(phi) * c["e"]
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), c["e"] / 2)
    rho = F.pow(t, c["n"]) * c["aF"]
    theta = (F.radians(lon) - math.radians(LCC_CENTRAL_MERIDIAN)) * c["n"]
    x = (rho * F.sin(theta) + LCC_FALSE_EASTING_M) / US_SURVEY_FOOT_M
    y = (F.lit(c["rho0"]) - rho * F.cos(theta) + LCC_FALSE_NORTHING_M) / US_SURVEY_FOOT_M
    return x, y


def _lcc_inverse_radians(x: Column, y: Column) -> tuple[Column, Column]:
    """srid 2263 x, y in US feet to longitude and latitude in radians."""
    c = LCC_CONSTANTS
    dx = x * US_SURVEY_FOOT_M - LCC_FALSE_EASTING_M
    dy = F.lit(c["rho0"] + LCC_FALSE_NORTHING_M) - y * US_SURVEY_FOOT_M
    theta = F.atan2(dx, dy)
    t = F.pow(F.hypot(dx, dy) / c["aF"], 1 / c["n"])
    chi = F.lit(math.pi / 2) - F.atan(t) * 2
    phi = let(chi, lambda x_: (
        x_
        + F.sin(x_ * 2) * c["c2"]
        + F.sin(x_ * 4) * c["c4"]
        + F.sin(x_ * 6) * c["c6"]
        + F.sin(x_ * 8) * c["c8"]
    ))
    return theta / c["n"] + math.radians(LCC_CENTRAL_MERIDIAN), phi


def lcc_to_mercator(x: Column, y: Column) -> tuple[Column, Column]:
    """srid 2263 straight to srid 3857, without passing through degrees."""
    lam, phi = _lcc_inverse_radians(x, y)
    return lam * MERCATOR_RADIUS, F.log(F.tan(phi / 2 + math.pi / 4)) * MERCATOR_RADIUS


def lcc_inverse(x: Column, y: Column) -> tuple[Column, Column]:
    """srid 2263 x, y in US feet to longitude, latitude in degrees."""
    c = LCC_CONSTANTS
    dx = x * US_SURVEY_FOOT_M - LCC_FALSE_EASTING_M
    dy = F.lit(c["rho0"]) - (y * US_SURVEY_FOOT_M - LCC_FALSE_NORTHING_M)
    rho = F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(dx, dy)
    t = F.pow(rho / c["aF"], 1 / c["n"])
    chi = F.lit(math.pi / 2) - F.atan(t) * 2
    phi = let(chi, lambda x: (
        x
        + F.sin(x * 2) * c["c2"]
        + F.sin(x * 4) * c["c4"]
        + F.sin(x * 6) * c["c6"]
        + F.sin(x * 8) * c["c8"]
    ))
    lon = F.degrees(theta / c["n"]) + LCC_CENTRAL_MERIDIAN
    return lon, F.degrees(phi)


def mercator_forward(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Longitude, latitude in degrees to srid 3857 x, y."""
    x = F.radians(lon) * MERCATOR_RADIUS
    y = F.log(F.tan(F.radians(lat) / 2 + math.pi / 4)) * MERCATOR_RADIUS
    return x, y


def mercator_inverse(x: Column, y: Column) -> tuple[Column, Column]:
    """srid 3857 x, y to longitude, latitude in degrees."""
    lon = F.degrees(x / MERCATOR_RADIUS)
    lat = F.degrees(F.atan(F.exp(y / MERCATOR_RADIUS)) * 2 - math.pi / 2)
    return lon, lat


def to_lonlat(x: Column, y: Column, srid: int) -> tuple[Column, Column]:
    if srid == WGS84:
        return x, y
    if srid == WEB_MERCATOR:
        return mercator_inverse(x, y)
    if srid == NY_LONG_ISLAND_FT:
        return lcc_inverse(x, y)
    raise ValueError(f"unsupported srid {srid}")


def from_lonlat(lon: Column, lat: Column, srid: int) -> tuple[Column, Column]:
    if srid == WGS84:
        return lon, lat
    if srid == WEB_MERCATOR:
        return mercator_forward(lon, lat)
    if srid == NY_LONG_ISLAND_FT:
        return lcc_forward(lon, lat)
    raise ValueError(f"unsupported srid {srid}")


def project_xy(x: Column, y: Column, src: int, dst: int) -> tuple[Column, Column]:
    """Convert coordinates between any two of srid 4326, 3857 and 2263."""
    if src == dst:
        return x, y
    if (src, dst) == (NY_LONG_ISLAND_FT, WEB_MERCATOR):
        return lcc_to_mercator(x, y)
    lon, lat = to_lonlat(x, y, src)
    return from_lonlat(lon, lat, dst)
