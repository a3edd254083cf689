"""Dates hidden in text: file names and US-style order dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_iso_date(text: Column | str) -> Column:
    """The first ``YYYY-MM-DD`` in the text as a date; NULL when absent or not a real date.

    Only the first such substring counts: ``2026-02-30_2026-01-01`` is NULL.
    """
    found = F.regexp_extract(_col(text), ISO_DATE_PATTERN, 1)
    return F.when(found != "", F.try_to_date(found, "yyyy-MM-dd"))


def parse_month_day_year(text: Column | str) -> Column:
    """A ``M/D/YYYY`` date (one- or two-digit month and day); NULL unless a real date."""
    t = _col(text)
    month = F.regexp_extract(t, MDY_PATTERN, 1)
    day = F.regexp_extract(t, MDY_PATTERN, 2)
    year = F.regexp_extract(t, MDY_PATTERN, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(month != "", F.try_to_date(iso, "yyyy-MM-dd"))
