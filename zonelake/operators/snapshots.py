"""Snapshot bookkeeping over a listing of landing files.

A listing has one row per file (dataset, file name, ...).  These operators
date each file by its name, pick the newest file per dataset, mark the rest
as expired and decide which datasets need a fresh download.  They only
report; nothing here deletes a file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelake.functions.dates import first_iso_date
from zonelake.operators.quality import all_not_null


def snapshot_catalog(files: DataFrame, name_col: str = "file_name", date_col: str = "snapshot_date") -> DataFrame:
    """Every file with the date of the first ``YYYY-MM-DD`` in its name (NULL if none or not real)."""
    return files.withColumn(date_col, first_iso_date(name_col))


def _newest_first(date_col: str, name_col: str, *payload: str) -> Column:
    # Smallest struct = greatest date, then smallest name in code point order.
    return F.min(F.struct((-F.unix_date(F.col(date_col))).alias("_age"), F.col(name_col).alias("_name"),
                          *[F.col(c) for c in payload]))


def latest_snapshots(
    catalog: DataFrame, by: str = "dataset", date_col: str = "snapshot_date", name_col: str = "file_name",
    id_col: str = "file_id",
) -> DataFrame:
    """Newest dated file per dataset; ties go to the smallest name. Undated files are ignored.

    One hash aggregate with a map-side partial step, so a dataset holding most
    of the files costs no more than any other.
    """
    best = (catalog.where(F.col(date_col).isNotNull())
            .groupBy(by).agg(_newest_first(date_col, name_col, id_col, date_col).alias("_best")))
    return best.select(by, F.col(f"_best.{id_col}").alias(id_col), F.col("_best._name").alias(name_col),
                       F.col(f"_best.{date_col}").alias(date_col))


def snapshot_retention(
    catalog: DataFrame, by: str = "dataset", date_col: str = "snapshot_date", name_col: str = "file_name",
    id_col: str = "file_id", keep: int = 1,
) -> DataFrame:
    """Every file with ``expired``: all but the newest ``keep`` dated files of each dataset.

    Undated files are always expired; a dataset with no dated file has all its
    files expired.  The kept files are joined back on the unique file id, so a
    large dataset does not concentrate on one task.
    """
    if keep == 1:
        kept = latest_snapshots(catalog, by, date_col, name_col, id_col).select(id_col)
    else:
        from zonelake.operators.ranking import rank_in_group

        dated = catalog.where(F.col(date_col).isNotNull()).withColumn("_age", -F.unix_date(F.col(date_col)))
        kept = rank_in_group(dated, [by], "_age", name_col, ascending=True, name="_r").where(
            F.col("_r") <= keep).select(id_col)
    flagged = catalog.join(kept.withColumn("_kept", F.lit(True)), id_col, "left")
    return flagged.select(*catalog.columns, F.col("_kept").isNull().alias("expired"))


def stale_datasets(
    spark: SparkSession, catalog: DataFrame, as_of: dt.date, required: list[str] = (),
    max_age_days: int = 30, force: list[str] = (), by: str = "dataset", date_col: str = "snapshot_date",
) -> DataFrame:
    """Which datasets need a fresh download.

    Datasets are those in the catalog plus ``required``.  A dataset is stale
    when forced, when it has no dated file, or when its newest file is
    ``max_age_days`` or more calendar days older than ``as_of``.  A date after
    ``as_of`` gives a negative age and is not stale.
    """
    extra = spark.createDataFrame([(name, None) for name in required],
                                  T.StructType([T.StructField(by, T.StringType()),
                                                T.StructField(date_col, T.DateType())]))
    newest = (catalog.select(by, date_col).unionByName(extra)
              .groupBy(by).agg(F.max(date_col).alias("latest_date")))
    age = F.datediff(F.lit(as_of), F.col("latest_date"))
    forced = F.col(by).isin(list(force)) if force else F.lit(False)
    return newest.select(
        by, "latest_date", age.alias("age_days"), forced.alias("forced"),
        (forced | F.col("latest_date").isNull() | (age >= F.lit(max_age_days))).alias("stale"),
    )


def upsert_latest(history: DataFrame | None, updates: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """Merge ``updates`` into ``history`` by key: per key the row with the greatest version wins.

    Keys absent from ``updates`` keep their history row (nothing is deleted).
    Rows with a NULL key are skipped.  Merging the same rows again changes
    nothing, and merging an older batch after a newer one cannot roll a key
    back.  One hash aggregate with a map-side partial step, so a hot key
    collapses before the shuffle.
    """
    rows = updates if history is None else history.unionByName(updates)
    payload = [c for c in rows.columns if c not in keys]
    rows = rows.where(all_not_null(keys))
    # Greatest version first; equal versions fall back to the whole row, so the pick is deterministic.
    best = rows.groupBy(*keys).agg(
        F.max(F.struct(F.struct(*version).alias("_v"), F.struct(*payload).alias("_p"))).alias("_row"))
    return best.select(*[F.col(c) for c in keys],
                       *[F.col("_row._p").getField(c).alias(c) for c in payload]).select(*rows.columns)
