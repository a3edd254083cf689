"""Coordinates: Web Mercator to degrees, and great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the Web Mercator sphere, in metres.
EARTH_RADIUS_METRES = 6378137.0
# Mean Earth radius used for great-circle distances, in miles.
EARTH_RADIUS_MILES = 3958.7613


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mercator_longitude(x: Column | str) -> Column:
    """Longitude in degrees of a Web Mercator x in metres; NULL stays NULL."""
    return F.degrees(_col(x) / F.lit(EARTH_RADIUS_METRES))


def mercator_latitude(y: Column | str) -> Column:
    """Latitude in degrees of a Web Mercator y: pi/2 - 2 atan(exp(-y/R))."""
    return F.degrees(
        F.lit(math.pi / 2) - F.lit(2.0) * F.atan(F.exp(-_col(y) / F.lit(EARTH_RADIUS_METRES)))
    )


def haversine_miles(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    a = half_dlat * half_dlat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_dlon * half_dlon
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Cartesian unit vector of a point on the sphere."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_for_miles(miles: float) -> float:
    """Straight-line distance between unit vectors whose arc is ``miles`` long."""
    return 2.0 * math.sin(min(math.pi, miles / EARTH_RADIUS_MILES) / 2.0)


def mercator_to_lonlat(df, x: str = "x", y: str = "y", lon: str = "longitude", lat: str = "latitude"):
    """Add degree columns to a DataFrame of Web Mercator points; NULL propagates, no range check."""
    return df.withColumns({lon: mercator_longitude(x), lat: mercator_latitude(y)})
