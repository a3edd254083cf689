"""Row rules of the trusted zone: filters, NULL rules, deduplication and renames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, names with literal dots included; absent names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_columns(df: DataFrame, columns: list[str], aliases: dict[str, str] | None = None) -> DataFrame:
    """Ordered projection; names are back-quoted so dotted names are read literally."""
    aliases = aliases or {}
    return df.select(*[F.col(f"`{c}`").alias(aliases.get(c, c)) for c in columns])


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove columns; absent names are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly (case and spaces matter); NULL fails."""
    return df.where(F.col(column) == F.lit(value))


def all_not_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in columns])


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where none of the columns is NULL; NaN passes."""
    return df.where(all_not_null(columns))


def rows_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL; an empty string is not missing."""
    return df.where(F.col(column).isNull())


def drop_incomplete(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows with NULL or NaN in any listed column."""
    return df.dropna(how="any", subset=subset)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose every column is NULL (or NaN)."""
    return df.dropna(how="all")


def replace_where(df: DataFrame, column: str, condition: Column, value: Column) -> DataFrame:
    """Replace ``column`` with ``value`` on rows matching ``condition`` only."""
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct keys, or distinct whole rows."""
    return (df.select(*columns) if columns else df).distinct()


def dedup_except(df: DataFrame, ignore: str) -> DataFrame:
    """One row per combination of every column but ``ignore``, keeping the smallest ``ignore``.

    NULLs compare equal and so do NaNs.  This is a deterministic
    ``dropDuplicates``: a hash aggregate whose map-side partial step collapses
    copies before the shuffle, so a group holding many copies stays cheap.
    Column order is kept.
    """
    match = [c for c in df.columns if c.lower() == ignore.lower()]
    if not match:
        raise ValueError(f"no column {ignore!r}")
    keep = match[0]
    others = [c for c in df.columns if c != keep]
    kept = df.groupBy(*[F.col(f"`{c}`") for c in others]).agg(F.min(F.col(f"`{keep}`")).alias(keep))
    return kept.select(*[F.col(f"`{c}`") for c in df.columns])


def null_safe_equal(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition: every listed column equal, NULL matching NULL."""
    return reduce(lambda a, b: a & b, [left[f"`{c}`"].eqNullSafe(right[f"`{c}`"]) for c in columns])
