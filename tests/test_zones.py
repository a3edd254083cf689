import os

from pyspark.sql import functions as F

from zonelake.lake import Lake
from zonelake.plans import zones
from zonelake.sources.inputs import raw_table
from zonelake.sources.tables import read_table
from tests.helpers import assert_same_rows, rows

TABLES = [("formatted", "income"), ("formatted", "orders"), ("formatted", "shops"), ("trusted", "income"),
          ("trusted", "orders"), ("trusted", "shops"), ("quarantine", "orders"), ("quarantine", "shops"),
          ("exploitation", "map"), ("exploitation", "features")]


def _raw(spark, sf_dir):
    return {"income": raw_table(spark, sf_dir, "zip_income"), "orders": raw_table(spark, sf_dir, "store_orders"),
            "shops": raw_table(spark, sf_dir, "shop_pages")}


def _snapshot(spark, lake):
    return {t: sorted(rows(read_table(spark, lake.table(*t))), key=str) for t in TABLES}


def test_second_run_and_restart_converge(spark, data_dir, scratch):
    sf_dir = os.path.join(data_dir, "sf0.001")
    raw, places = _raw(spark, sf_dir), raw_table(spark, sf_dir, "zip_centroids")
    lake = Lake(scratch)
    zones.refresh_zones(spark, raw, places, lake)
    first = _snapshot(spark, lake)
    assert all(first[t] for t in TABLES if t[0] != "quarantine")
    # A run stopped after the trusted orders, then a complete run.
    zones.refresh_zones(spark, raw, places, lake, datasets=("orders",), products=())
    zones.refresh_zones(spark, raw, places, lake)
    again = _snapshot(spark, lake)
    for t in TABLES:
        assert_same_rows(again[t], first[t])
    # Quarantines and trusted rows account for every input row.
    lines = raw["orders"].count()
    assert len(first[("trusted", "orders")]) + len(first[("quarantine", "orders")]) == lines


def test_unchosen_datasets_keep_their_tables(spark, data_dir, scratch):
    sf_dir = os.path.join(data_dir, "sf0.001")
    raw, places = _raw(spark, sf_dir), raw_table(spark, sf_dir, "zip_centroids")
    lake = Lake(scratch)
    zones.refresh_zones(spark, raw, places, lake)
    before = rows(read_table(spark, lake.table("trusted", "income")))
    shrunk = dict(raw, income=raw["income"].where(F.col("agi_stub") == 1), orders=raw["orders"].limit(10))
    zones.refresh_zones(spark, shrunk, places, lake, datasets=("orders",))
    assert_same_rows(rows(read_table(spark, lake.table("trusted", "income"))), before)
    assert read_table(spark, lake.table("formatted", "orders")).count() < raw["orders"].count()
