"""Column-name cleaning for tables whose headers come from spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Characters that Parquet and database column names reject; each becomes the replacement.
INVALID_NAME_CHARACTERS = [" ", ";", "{", "}", "(", ")", "\n", "\t", "="]


def sanitize_name(name: str, replacement: str = "_") -> str:
    """Replace each invalid character one for one; case, ``/``, ``,`` and ``.`` stay."""
    for ch in INVALID_NAME_CHARACTERS:
        name = name.replace(ch, replacement)
    return name


def sanitize_names(df: DataFrame, replacement: str = "_") -> DataFrame:
    """Rename every column with :func:`sanitize_name`; raise if two names collide."""
    names = [sanitize_name(c, replacement) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)
