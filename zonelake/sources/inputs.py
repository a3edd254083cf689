"""The raw tables of a lake folder, and the latest-snapshot view of a dated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("store_orders", "zip_income", "shop_pages", "zip_centroids", "landing_files")


def raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def latest_snapshot(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the greatest snapshot date.

    The maximum is a scalar subquery, so a table partitioned by the date column
    reads only the newest partition.
    """
    newest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == newest)


def shop_features(pages: DataFrame) -> DataFrame:
    """One row per element of ``features``, with its page and the flattened fields.

    Columns: page_id, snapshot_date, every attribute, and the point ``x``, ``y``
    (NULL when the geometry or the coordinate is absent).
    """
    exploded = pages.select("page_id", "snapshot_date", F.inline("features"))
    attribute_names = exploded.schema["attributes"].dataType.fieldNames()
    return exploded.select(
        "page_id",
        "snapshot_date",
        *[F.col("attributes").getField(n).alias(n) for n in attribute_names],
        F.col("geometry").getField("x").alias("x"),
        F.col("geometry").getField("y").alias("y"),
    )
