"""Snapshot histories: current records merged from snapshots, and what changed.

A key present in a newer snapshot takes that version; keys absent from it
keep their older row, so nothing is deleted.  The merge is an upsert by key decided by version order
(snapshot date, then page), which makes re-merging a snapshot a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.lake import Lake
from zonelake.operators.snapshots import upsert_latest
from zonelake.sources.inputs import raw_table, shop_features
from zonelake.sources.tables import latest_version, read_latest, read_version, write_version

INCOME_KEYS = ["state", "zipcode", "agi_stub"]
SHOP_HISTORY_COLUMNS = ["objectid", "snapshot_date", "page_id", "shop", "name", "addr_postcode", "x", "y"]


def merge_snapshot(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], version: list[str]) -> int:
    """Upsert one or more snapshots into the history at ``path``; return the new version number.

    The new version is written beside the old one, so the merge never
    overwrites the table it reads.
    """
    current = latest_version(spark, path)
    history = None if current is None else read_version(spark, path, current, batch.schema)
    merged = upsert_latest(history, batch, keys, version)
    new = 0 if current is None else current + 1
    write_version(merged, path, new)
    return new


def _merge_all(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """Merge all snapshots in one write: the newest version of a key wins, whatever the order."""
    merge_snapshot(spark, path, rows, keys, version)
    return read_latest(spark, path, rows.schema)


def shop_versions(pages: DataFrame) -> DataFrame:
    """Every shop feature with a non-NULL id as one history row."""
    return shop_features(pages).where(F.col("objectid").isNotNull()).select(
        F.col("objectid"), "snapshot_date", "page_id", "shop", "name", "addr_postcode", "x", "y")


def merge_income_snapshots_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Merge every income snapshot into the income history; return the current rows."""
    lake = lake or Lake.for_run(spark, "income_history")
    income = raw_table(spark, root, "zip_income")
    return _merge_all(spark, lake.table("history", "income"), income, INCOME_KEYS, ["snapshot_date"])


def upsert_shop_snapshots_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Merge every shop snapshot into the shop history keyed by object id."""
    lake = lake or Lake.for_run(spark, "shop_history")
    rows = shop_versions(raw_table(spark, root, "shop_pages"))
    return _merge_all(spark, lake.table("history", "shops"), rows, ["objectid"], ["snapshot_date", "page_id"])


def shop_changes(pages: DataFrame) -> DataFrame:
    """Shops added, removed or changed between the two most recent snapshots.

    In each snapshot a shop is its occurrence on the greatest page; shops
    whose attributes and geometry are equal field by field (NULL equal to
    NULL) are omitted.
    """
    feats = pages.select("page_id", "snapshot_date", F.inline("features")).where(
        F.col("attributes.objectid").isNotNull())
    newest = pages.select(F.max("snapshot_date")).scalar()
    previous = pages.where(F.col("snapshot_date") < newest).select(F.max("snapshot_date")).scalar()

    def state(day) -> DataFrame:
        rows = feats.where(F.col("snapshot_date") == day)
        best = rows.groupBy(F.col("attributes.objectid").alias("objectid")).agg(
            F.max(F.struct("page_id", F.struct("attributes", "geometry").alias("f"))).alias("_s"))
        return best.select("objectid", F.col("_s.f.attributes").alias("a"), F.col("_s.f.geometry").alias("g"))

    old, new = state(previous).alias("o"), state(newest).alias("n")
    attr_fields = feats.schema["attributes"].dataType.fieldNames()
    geom_fields = feats.schema["geometry"].dataType.fieldNames()
    same = F.col("o.g").isNull() == F.col("n.g").isNull()
    for f in attr_fields:
        same = same & F.col(f"o.a.{f}").eqNullSafe(F.col(f"n.a.{f}"))
    for f in geom_fields:
        same = same & F.col(f"o.g.{f}").eqNullSafe(F.col(f"n.g.{f}"))
    joined = old.join(new, F.col("o.objectid") == F.col("n.objectid"), "full")
    change = (F.when(F.col("o.objectid").isNull(), F.lit("added"))
              .when(F.col("n.objectid").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return joined.select(F.coalesce("o.objectid", "n.objectid").alias("objectid"), change.alias("change")).where(
        F.col("change").isNotNull())


def shop_changes_between_snapshots_query(spark: SparkSession, root: str) -> DataFrame:
    return shop_changes(raw_table(spark, root, "shop_pages"))


# ---------------------------------------------------------------- expected results as DuckDB statements

MERGE_INCOME_SNAPSHOTS_SQL = """
SELECT DISTINCT * FROM zip_income
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY state, zipcode, agi_stub)"""

UPSERT_SHOP_SNAPSHOTS_SQL = """
WITH f AS (SELECT page_id, snapshot_date, unnest(features) AS f FROM shop_pages)
SELECT f.attributes.objectid AS objectid, snapshot_date, page_id, f.attributes.shop AS shop,
       f.attributes.name AS name, f.attributes.addr_postcode AS addr_postcode, f.geometry.x AS x, f.geometry.y AS y
FROM f WHERE f.attributes.objectid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.attributes.objectid
                           ORDER BY snapshot_date DESC, page_id DESC, f DESC) = 1"""

SHOP_CHANGES_BETWEEN_SNAPSHOTS_SQL = """
WITH d AS (SELECT max(snapshot_date) AS new_d,
                  (SELECT max(snapshot_date) FROM shop_pages
                   WHERE snapshot_date < (SELECT max(snapshot_date) FROM shop_pages)) AS old_d FROM shop_pages),
f AS (SELECT page_id, snapshot_date, unnest(features) AS f FROM shop_pages),
s AS (SELECT snapshot_date, f.attributes.objectid AS objectid, f FROM f WHERE f.attributes.objectid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY snapshot_date, f.attributes.objectid ORDER BY page_id DESC, f DESC) = 1),
o AS (SELECT * FROM s WHERE snapshot_date = (SELECT old_d FROM d)),
n AS (SELECT * FROM s WHERE snapshot_date = (SELECT new_d FROM d))
SELECT coalesce(o.objectid, n.objectid) AS objectid,
       CASE WHEN o.objectid IS NULL THEN 'added' WHEN n.objectid IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM o FULL JOIN n ON o.objectid = n.objectid
WHERE o.objectid IS NULL OR n.objectid IS NULL OR o.f IS DISTINCT FROM n.f"""
