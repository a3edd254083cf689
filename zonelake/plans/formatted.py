"""Formatted zone: one table per dataset, loaded from the landed snapshots.

Income keeps only its latest snapshot (replaced on every load), order lines
keep every landed batch (one partition per batch, so re-loading a batch
replaces it), and shops keep the flattened features of the latest fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.lake import Lake
from zonelake.sources.inputs import latest_snapshot, raw_table, shop_features
from zonelake.sources.tables import overwrite_partitions, overwrite_table, read_table


def format_income(income: DataFrame) -> DataFrame:
    """The latest income snapshot, rows and columns unchanged."""
    return latest_snapshot(income)


def format_shops(pages: DataFrame) -> DataFrame:
    """The latest fetch's shop features, one row per feature, fields flattened."""
    return shop_features(latest_snapshot(pages))


def load_income(spark: SparkSession, income: DataFrame, lake: Lake) -> DataFrame:
    """Replace the formatted income table with the latest snapshot; return the stored table."""
    df = format_income(income)
    path = lake.table("formatted", "income")
    overwrite_table(df, path)
    return read_table(spark, path, df.schema)


def load_order_batches(spark: SparkSession, orders: DataFrame, lake: Lake) -> DataFrame:
    """Store every landed order batch as its own partition; re-loading a batch replaces only it."""
    path = lake.table("formatted", "orders")
    overwrite_partitions(orders, path, ["snapshot_date"])
    return read_table(spark, path, orders.schema)


def load_shops(spark: SparkSession, pages: DataFrame, lake: Lake) -> DataFrame:
    """Replace the formatted shops table with the latest fetch's features; return it."""
    df = format_shops(pages)
    path = lake.table("formatted", "shops")
    overwrite_table(df, path)
    return read_table(spark, path, df.schema)


def format_income_snapshot_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or Lake.for_run(spark, "format_income")
    return load_income(spark, raw_table(spark, root, "zip_income"), lake)


def format_orders_history_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or Lake.for_run(spark, "format_orders")
    return load_order_batches(spark, raw_table(spark, root, "store_orders"), lake)


def flat_shop_features(features: DataFrame) -> DataFrame:
    """Features (``attributes``, ``geometry``, ``snapshot_date``) as one flat row each, positions in metres."""
    return features.select("attributes.*", F.col("geometry.x").alias("geometry_x"), F.col("geometry.y").alias("geometry_y"),
                           "snapshot_date")


def format_shops_snapshot_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Replace the formatted table of flat shop features with those of the latest fetch."""
    lake = lake or Lake.for_run(spark, "format_shops")
    latest = latest_snapshot(raw_table(spark, root, "shop_pages"))
    flat = flat_shop_features(latest.select("snapshot_date", F.inline("features")))
    path = lake.table("formatted", "shop_features")
    overwrite_table(flat, path)
    return read_table(spark, path, flat.schema)


FORMAT_SHOPS_SNAPSHOT_SQL = """
SELECT unnest(f.attributes), f.geometry.x AS geometry_x, f.geometry.y AS geometry_y, snapshot_date
FROM (SELECT unnest(features) AS f, snapshot_date FROM shop_pages
      WHERE snapshot_date = (SELECT max(snapshot_date) FROM shop_pages))"""
FORMAT_INCOME_SNAPSHOT_SQL = "SELECT * FROM zip_income WHERE snapshot_date = (SELECT max(snapshot_date) FROM zip_income)"
FORMAT_ORDERS_HISTORY_SQL = "SELECT * FROM store_orders"
