"""Column expressions used across the zones."""

from zonelake.functions.dates import first_iso_date, parse_month_day_year
from zonelake.functions.geo import (
    EARTH_RADIUS_METRES,
    EARTH_RADIUS_MILES,
    haversine_miles,
    mercator_latitude,
    mercator_longitude,
    mercator_to_lonlat,
)
from zonelake.functions.names import sanitize_name, sanitize_names
from zonelake.functions.postcodes import income_zip_key, zip5

__all__ = [
    "EARTH_RADIUS_METRES",
    "EARTH_RADIUS_MILES",
    "first_iso_date",
    "haversine_miles",
    "income_zip_key",
    "mercator_latitude",
    "mercator_longitude",
    "mercator_to_lonlat",
    "parse_month_day_year",
    "sanitize_name",
    "sanitize_names",
    "zip5",
]
