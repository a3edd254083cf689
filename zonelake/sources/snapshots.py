"""Dated snapshot stores: one Parquet partition per snapshot day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.sources.inputs import latest_snapshot
from zonelake.sources.tables import overwrite_partitions


def write_snapshot(df: DataFrame, store: str, snapshot_date: dt.date) -> None:
    """Store ``df`` as the snapshot of ``snapshot_date``; rewriting a day replaces only that day."""
    dated = df.drop("snapshot_date").withColumn("snapshot_date", F.lit(snapshot_date))
    overwrite_partitions(dated, store, ["snapshot_date"])


def read_snapshot(spark: SparkSession, store: str, snapshot_date: dt.date | None = None) -> DataFrame:
    """One snapshot of a store, the latest by default; only that day's partition is read."""
    rows = spark.read.parquet(store)
    if snapshot_date is None:
        return latest_snapshot(rows)
    return rows.where(F.col("snapshot_date") == F.lit(snapshot_date))
