"""Comparison helpers: multiset equality with a tolerance, and DuckDB over the raw tables."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ("store_orders", "zip_income", "shop_pages", "zip_centroids", "landing_files")


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def assert_same_rows(got, want):
    """Multiset equality of two row lists, floats compared with a relative tolerance of 1e-9."""
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for r, s in zip(a, b):
        assert len(r) == len(s) and all(_close(x, y) for x, y in zip(r, s)), f"{r} != {s}"


def duck(sql: str, sf_dir: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf_dir, t + '.parquet')}'")
    return con.sql(sql).fetchall()


def rows(df):
    return [tuple(r) for r in df.collect()]
