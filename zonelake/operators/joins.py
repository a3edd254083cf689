"""Equi-joins on a shared key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def inner_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Many-to-many equi-join keeping one copy of the key; NULL keys never match."""
    return left.join(right, on, "inner")


def outer_join(frames: list[DataFrame], on: str | list[str]) -> DataFrame:
    """Chained full outer joins with a merged key; NULL keys never match."""
    return reduce(lambda a, b: a.join(b, on, "full"), frames)
