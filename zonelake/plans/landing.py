"""Landing zone: dated snapshots, file bookkeeping and schema checks.

Raw payloads land as Parquet snapshot tables partitioned by
``snapshot_date``; re-landing a day replaces that day's partition only.
The landing listing (one row per file) drives freshness decisions: which
file is current per dataset, which files are superseded, which datasets
need a new download.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelake.operators.snapshots import latest_snapshots, snapshot_catalog, snapshot_retention, stale_datasets
from zonelake.lake import Lake, materialize
from zonelake.plans.formatted import flat_shop_features
from zonelake.schemas import DATASETS
from zonelake.sources.buckets import bucket_of
from zonelake.sources.inputs import raw_table
from zonelake.sources.json import read_features_json
from zonelake.sources.tables import overwrite_partitions, read_table

REQUIRED_DATASETS = ["zip_income", "store_orders", "shop_pages"]
CATALOG_COLUMNS = ["file_id", "dataset", "file_name", "snapshot_date"]
#: Folders of one landed day, each with the records of some datasets; fixed for the life of a store.
LANDING_PARTS = 16


def catalog(files: DataFrame) -> DataFrame:
    return snapshot_catalog(files).select(*CATALOG_COLUMNS)


def refresh_plan(
    spark: SparkSession, files: DataFrame, as_of: dt.date, force: list[str] = (), max_age_days: int = 30,
    required: list[str] = REQUIRED_DATASETS,
) -> DataFrame:
    """What a landing refresh does, per dataset, without doing it.

    One row per dataset: its current file, whether it must be downloaded
    again (forced, missing or too old), how many of its files are
    superseded and may be pruned, and the resulting action.
    """
    cat = catalog(files)
    stale = stale_datasets(spark, cat, as_of, required, max_age_days, force)
    current = latest_snapshots(cat).select("dataset", F.col("file_name").alias("current_file"))
    expired = snapshot_retention(cat).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"), F.count_if("expired").alias("prunable_files"))
    plan = stale.join(current, "dataset", "left").join(expired, "dataset", "left")
    return plan.select(
        "dataset", "current_file", "latest_date", "age_days", "forced", "stale",
        F.coalesce("files", F.lit(0)).alias("files"), F.coalesce("prunable_files", F.lit(0)).alias("prunable_files"),
        F.when(F.col("stale"), F.lit("download")).otherwise(F.lit("keep")).alias("action"))


def land_shops(spark: SparkSession, payloads: str, store: str) -> DataFrame:
    """Store the map service's JSON replies as flat shop features, one partition per day; a rerun replaces its days."""
    flat = flat_shop_features(read_features_json(spark, payloads))
    overwrite_partitions(flat, store, ["snapshot_date"])
    return read_table(spark, store, flat.schema)


def refresh_landing(plan: DataFrame, served: DataFrame, store: str, day: dt.date) -> DataFrame:
    """Land what the sources serve for every dataset that the plan wants downloaded.

    ``served`` has the sources' records (record_id, dataset, payload); equal
    records are copies.  They become the dataset's snapshot of ``day`` in
    ``store``, replacing an earlier one of that day; datasets that are fresh
    keep their rows, and nothing is pruned.  A day has ``LANDING_PARTS`` folders
    at most, however many datasets there are; those with new records are
    rewritten.  Returns the plan with the number of ``landed_rows``, 0 where a
    source serves nothing.
    """
    spark = plan.sparkSession
    wanted = plan.where(F.col("action") == "download").select("dataset")
    rows = materialize(served.join(wanted, "dataset", "left_semi").distinct().withColumns(
        {"snapshot_date": F.lit(day), "part": bucket_of("dataset", LANDING_PARTS)}), "served-records")
    overwrite_partitions(rows.unionByName(_kept_beside(rows, store, day)), store, ["snapshot_date", "part"])
    stored = read_table(spark, store, rows.schema).where(F.col("snapshot_date") == F.lit(day))
    landed = stored.join(wanted, "dataset", "left_semi").groupBy("dataset").agg(F.count(F.lit(1)).alias("landed_rows"))
    return plan.join(landed, "dataset", "left").withColumn("landed_rows", F.coalesce("landed_rows", F.lit(0)))


def _kept_beside(rows: DataFrame, store: str, day: dt.date) -> DataFrame:
    """What the day's folders that ``rows`` go to hold of other datasets."""
    try:
        stored = read_table(rows.sparkSession, store, rows.schema)
    except AnalysisException:  # nothing has landed yet
        return rows.limit(0)
    touched = [r.part for r in rows.select("part").distinct().collect()]
    beside = stored.where((F.col("snapshot_date") == F.lit(day)) & F.col("part").isin(touched))
    return materialize(beside.join(rows.select("dataset").distinct(), "dataset", "left_anti"), "kept-records")


def landed_snapshots(spark: SparkSession, store: str) -> list[DataFrame]:
    """Each day of a landed snapshot table, read with the schema of its own files."""
    days = [r[0] for r in spark.read.parquet(store).select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    return [spark.read.parquet(f"{store.rstrip('/')}/snapshot_date={day}").withColumn("snapshot_date", F.lit(day)) for day in days]


def column_status(dataset: str, declared: T.StructType, landed: T.StructType) -> list[tuple]:
    """(dataset, column, declared type, landed type, status) for every declared or landed column."""
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    have = {f.name: f.dataType.simpleString() for f in landed.fields if f.name != "snapshot_date"}
    out = []
    for name in list(want) + [n for n in have if n not in want]:
        d, t = want.get(name), have.get(name)
        status = "missing" if t is None else "unexpected" if d is None else "type_mismatch" if d != t else "ok"
        out.append((dataset, name, d, t, status))
    return out


STATUS_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in
                              ("dataset", "column_name", "declared_type", "landed_type", "status")])


def validate_snapshot_schema(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Check landed snapshots against their datasets' declared schemas.

    ``tables`` pairs dataset names with tables; a table that holds several
    days has one schema, so pass each of :func:`landed_snapshots` by itself
    where days may differ.

    One row per (dataset, snapshot_date, column) of the declared or the
    landed schema: the declared and landed types, a status (``ok``,
    ``missing``, ``unexpected`` or ``type_mismatch``), and the snapshot's
    row and NULL counts for the column (a missing column is all NULL), so a
    landed day whose column suddenly empties is visible before it is
    formatted.  The counts are one aggregate per dataset; the type check is
    schema metadata, joined on the column name.
    """
    reports = None
    for dataset, df in tables:
        statuses = column_status(dataset, DATASETS[dataset], df.schema)
        present = set(df.columns)
        names = [row[1] for row in statuses]
        counts = df.groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("rows"),
            *[(F.count_if(F.col(f"`{c}`").isNull()) if c in present else F.count(F.lit(1))).alias(c)
              for c in names])
        nulls = counts.unpivot(["snapshot_date", "rows"], names, "column_name", "nulls")
        part = nulls.join(F.broadcast(spark.createDataFrame(statuses, STATUS_SCHEMA)), "column_name")
        reports = part if reports is None else reports.unionByName(part)
    return reports.select("dataset", "snapshot_date", "column_name", "declared_type", "landed_type", "status",
                          "rows", "nulls")


# ---------------------------------------------------------------- entry points

STALE_AS_OF = dt.date(2026, 4, 25)
FORCED = ["shop_pages"]


def snapshot_catalog_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog(raw_table(spark, root, "landing_files"))


def latest_snapshots_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_snapshots(catalog(raw_table(spark, root, "landing_files")))


def snapshot_retention_query(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_retention(catalog(raw_table(spark, root, "landing_files")))


def stale_datasets_query(spark: SparkSession, root: str) -> DataFrame:
    return stale_datasets(spark, catalog(raw_table(spark, root, "landing_files")), STALE_AS_OF,
                          REQUIRED_DATASETS, 30, FORCED)


def refresh_landing_query(spark: SparkSession, root: str) -> DataFrame:
    plan = refresh_plan(spark, raw_table(spark, root, "landing_files"), STALE_AS_OF, FORCED)
    store = Lake.for_run(spark, "refresh_landing").table("landing", "snapshots")
    return refresh_landing(materialize(plan, "refresh-plan"), raw_table(spark, root, "source_records"), store, STALE_AS_OF)


def validate_snapshot_schema_query(spark: SparkSession, root: str) -> DataFrame:
    return validate_snapshot_schema(spark, [(d, raw_table(spark, root, d)) for d in DATASETS])


# ---------------------------------------------------------------- expected results as DuckDB statements

_DATE = ("try_strptime(nullif(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d')"
         "::DATE")

SNAPSHOT_CATALOG_SQL = f"SELECT file_id, dataset, file_name, {_DATE} AS snapshot_date FROM landing_files"

LATEST_SNAPSHOTS_SQL = f"""
SELECT dataset, file_id, file_name, snapshot_date FROM ({SNAPSHOT_CATALOG_SQL}) WHERE snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY snapshot_date DESC, file_name) = 1"""

SNAPSHOT_RETENTION_SQL = f"""
SELECT c.*, l.file_id IS NULL AS expired
FROM ({SNAPSHOT_CATALOG_SQL}) c LEFT JOIN ({LATEST_SNAPSHOTS_SQL}) l USING (file_id)"""

STALE_DATASETS_SQL = f"""
SELECT dataset, latest_date, CAST(DATE '2026-04-25' - latest_date AS INTEGER) AS age_days,
       dataset = 'shop_pages' AS forced,
       dataset = 'shop_pages' OR latest_date IS NULL OR DATE '2026-04-25' - latest_date >= 30 AS stale
FROM (SELECT dataset, max(snapshot_date) AS latest_date FROM (
        SELECT dataset, snapshot_date FROM ({SNAPSHOT_CATALOG_SQL})
        UNION ALL SELECT * FROM (VALUES ('zip_income', NULL::DATE), ('store_orders', NULL::DATE),
                                        ('shop_pages', NULL::DATE)) v(dataset, snapshot_date))
      GROUP BY dataset)"""
