"""Great-circle distance on a spherical earth.

Spark has no distance function for geographic points, so distances are
computed with built-in trigonometry; the expressions stay in generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres (IUGG), used for every distance.
EARTH_RADIUS_KM = 6371.0088


def _c(col: str | Column | float) -> Column:
    if isinstance(col, Column):
        return col
    if isinstance(col, str):
        return F.col(col)
    return F.lit(float(col))


def haversine_km(lon1, lat1, lon2, lat2) -> Column:
    """Haversine distance in km between two (lon, lat) points in degrees.

    The asin argument is clamped to 1 so rounding never yields NaN for
    antipodal points.
    """
    phi1, phi2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lon: str | Column, lat: str | Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    lam, phi = F.radians(_c(lon)), F.radians(_c(lat))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_for_km(km: float) -> float:
    """Straight-line distance through the unit sphere for a surface distance."""
    theta = min(max(km, 0.0) / EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(theta / 2.0)


def lat_margin_deg(km: float) -> float:
    """Latitude span in degrees covered by a surface distance."""
    return math.degrees(max(km, 0.0) / EARTH_RADIUS_KM)
