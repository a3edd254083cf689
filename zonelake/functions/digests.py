"""Short stand-ins for wide rows, so that comparing rows doesn't move all their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of the given columns, equal for the rows that grouping by these columns puts together.

    NULL equals NULL, NaN equals NaN, 0.0 equals -0.0, and text is compared
    exactly.  Values carry their length, so none can run into the next.
    For columns of text, numbers, dates and booleans.
    """
    def marked(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        if kind in ("double", "float"):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    kinds = dict(df.dtypes)
    return F.unhex(F.sha2(F.concat(*[marked(c, kinds[c]) for c in columns]), 256))
