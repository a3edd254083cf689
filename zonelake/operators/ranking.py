"""Per-group ranking, top-k and the wide "first k values" layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: str, ascending: bool) -> Column:
    return F.col(order).asc() if ascending else F.col(order).desc()


def rank_in_group(
    df: DataFrame, keys: list[str], order: str, tiebreak: str, ascending: bool = False, name: str = "rank"
) -> DataFrame:
    """Number rows 1.. within each key by ``order`` then ``tiebreak`` ascending (NULLs last)."""
    w = Window.partitionBy(*keys).orderBy(_order(order, ascending), F.col(tiebreak).asc_nulls_last())
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(
    df: DataFrame, keys: list[str], order: str, k: int, tiebreak: str, ascending: bool = False,
    name: str = "rank",
) -> DataFrame:
    """At most ``k`` rows per key; ties are cut by ``tiebreak``.

    ``row_number() <= k`` with a literal ``k`` is planned with a partial
    per-group limit before the shuffle, so a hot key ships only ``k`` rows per
    map partition.
    """
    return rank_in_group(df, keys, order, tiebreak, ascending, name).where(F.col(name) <= F.lit(k))


def pivot_ranks(df: DataFrame, keys: list[str], rank: str, value: str, k: int, prefix: str) -> DataFrame:
    """Turn ranks 1..k into columns ``prefix1..prefixk`` holding the value; missing ranks are NULL."""
    wide = df.groupBy(*keys).pivot(rank, list(range(1, k + 1))).agg(F.first(value))
    return wide.select(*keys, *[F.col(str(i)).alias(f"{prefix}{i}") for i in range(1, k + 1)])


def count_values(df: DataFrame, keys: list[str], value: str, name: str = "count") -> DataFrame:
    """Rows per (keys, value); NULL is a value."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(name))


def top_values(
    df: DataFrame, keys: list[str], value: str, k: int, count_name: str = "count", rank_name: str = "rank"
) -> DataFrame:
    """The ``k`` most frequent values per key in long form: keys, rank, value, count.

    Ties go to the smaller value in code point order, NULL last.
    """
    counts = count_values(df, keys, value, count_name)
    return top_k_per_group(counts, keys, count_name, k, value, name=rank_name)


def top_values_wide(
    df: DataFrame, keys: list[str], value: str, k: int, prefix: str, keep: int | None = None,
    ascending: bool = False,
) -> DataFrame:
    """The ``k`` most frequent values per key as ``k`` columns.

    ``keep`` (default ``k``) values are kept by count descending; with
    ``ascending=True`` the kept values are listed from least to most frequent,
    equal counts by value.
    """
    keep = keep or k
    ranked = top_values(df, keys, value, keep, count_name="_n", rank_name="_rank")
    if ascending:
        ranked = rank_in_group(ranked.drop("_rank"), keys, "_n", value, ascending=True, name="_rank")
    return pivot_ranks(ranked.where(F.col("_rank") <= k), keys, "_rank", value, k, prefix)


def rerank_ascending(df: DataFrame, keys: list[str], order: str, tiebreak: str, name: str = "rank") -> DataFrame:
    """Renumber rows within each key from least to most ``order``, ties by ``tiebreak``."""
    return rank_in_group(df.drop(name) if name in df.columns else df, keys, order, tiebreak, ascending=True,
                         name=name)


def group_mean(df: DataFrame, keys: list[str], measures: list[str], prefix: str = "average_") -> DataFrame:
    """Unweighted mean of each measure per key, ignoring NULLs (NULL when a key has none)."""
    return df.groupBy(*keys).agg(*[F.avg(m).alias(f"{prefix}{m}") for m in measures])


def sort_rows(df: DataFrame, by: list[str], limit: int | None = None) -> DataFrame:
    """Global ascending sort (a range-partitioned shuffle); with ``limit``, a top-n without a full sort."""
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in by])
    return ordered.limit(limit) if limit is not None else ordered
