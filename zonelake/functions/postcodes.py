"""ZIP code keys.

Sources spell ZIP codes differently: numbers that lost their leading zeros
(``2134``), text with ZIP+4 (``02134-1111``), spreadsheet floats (``2134.0``)
and padding spaces.  Every join and grouping on ZIP code goes through
:func:`zip5` so that these spellings meet on one five-digit key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 3 to 5 ASCII digits, optionally followed by a ZIP+4 suffix or a float's ".0".
ZIP_PATTERN = r"^([0-9]{3,5})(-[0-9]{4}|[.]0)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zip5(value: Column | str) -> Column:
    """Five-digit ZIP key of a postal code; other text stays trimmed, NULL stays NULL.

    ``2134``, ``'2134.0'``, ``' 02134-1111 '`` all give ``'02134'``;
    ``'K1A 0B1'`` stays ``'K1A 0B1'`` and ``''`` stays ``''``.
    """
    text = F.trim(_col(value).cast("string"))
    digits = F.regexp_extract(text, ZIP_PATTERN, 1)
    return F.when(digits != "", F.lpad(digits, 5, "0")).otherwise(text)


def income_zip_key(zipcode: Column | str) -> Column:
    """Key of a numeric income ZIP code: its decimal text, padded to five digits."""
    text = _col(zipcode).cast("string")
    return F.when(F.length(text) < 5, F.lpad(text, 5, "0")).otherwise(text)
