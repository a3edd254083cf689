"""Trusted zone: cleaned income, order lines and shops, and what the cleaning rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.functions.geo import mercator_latitude, mercator_longitude
from zonelake.functions.names import sanitize_names
from zonelake.lake import Lake
from zonelake.operators.nearest import nearest_place
from zonelake.operators.quality import all_not_null
from zonelake.plans.sql_parts import CLEAN_ORDERS, CLEAN_SHOPS, LOCATED, haversine_sql, with_ctes
from zonelake.sources.inputs import latest_snapshot, raw_table, shop_features
from zonelake.sources.tables import overwrite_table, read_table

US = "United States of America"
RADIUS_MILES = 25.0

CLEAN_ORDER_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "segment",
    "country_region", "city", "state", "zipcode", "region", "sub_region", "product_id", "category",
    "sub_category", "product_name", "sales", "quantity", "discount", "profit",
]
SHOP_POINT_COLUMNS = ["latitude", "longitude", "shop", "name", "index", "postcode"]
CLEAN_SHOP_COLUMNS = ["latitude", "longitude", "shop", "name", "index", "zipcode"]


# ---------------------------------------------------------------- income

def clean_income(income: DataFrame) -> DataFrame:
    """Latest income snapshot with clean column names; rows and values untouched."""
    return sanitize_names(latest_snapshot(income))


# ---------------------------------------------------------------- orders

def _dedup_body(orders: DataFrame) -> list[str]:
    return [c for c in orders.columns if c not in ("row_id", "snapshot_date")]


def _trusted_lines(kept: DataFrame) -> DataFrame:
    return (kept.where(F.col("postal_code").isNotNull() & F.col("sub_region").isNotNull())
            .withColumnRenamed("postal_code", "zipcode").select(*CLEAN_ORDER_COLUMNS))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Trusted order lines.

    US lines only (exact country text), one line per group equal in every
    column but ``row_id`` and ``snapshot_date`` (the smallest ``row_id``
    kept), customer name dropped, lines without postal code or sub-region
    dropped, ``postal_code`` renamed ``zipcode``.  The NULL rules test group
    columns, so Catalyst applies them before the aggregate.
    """
    body = _dedup_body(orders)
    us = orders.where(F.col("country_region") == F.lit(US))
    return _trusted_lines(us.groupBy(*body).agg(F.min("row_id").alias("row_id")))


def kept_lines(orders: DataFrame, keys: list[str]) -> DataFrame:
    """The line that each duplicate group of US lines keeps: its ``keys``, and whether it is ``complete``.

    ``keys`` starts with ``row_id``; the smallest one is kept.
    """
    us = orders.where(F.col("country_region") == F.lit(US))
    kept = us.groupBy(*_dedup_body(orders)).agg(F.min(F.struct(*keys)).alias("kept"))
    return kept.select("kept.*", all_not_null(["postal_code", "sub_region"]).alias("complete"))


def line_outcomes(orders: DataFrame, keys: list[str], kept: DataFrame | None = None) -> DataFrame:
    """What becomes of all line occurrences: ``keys``, ``reason`` and the number of ``copies``.

    The reason is ``kept``, ``not_us``, ``duplicate`` or ``missing_field``.
    Rows with one ``row_id`` are copies of each other, so the lines are
    counted and joined by id alone: the wide columns are only needed to find
    the kept ids.
    """
    kept = kept_lines(orders, keys) if kept is None else kept
    counted = orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(F.col("country_region").eqNullSafe(F.lit(US))).alias("us"))

    def outcome(reason: str, copies: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), copies.cast("bigint").alias("copies"))

    n, found = F.col("n"), F.col("complete").isNotNull()
    outcomes = F.array(
        outcome("not_us", F.when(~F.col("us"), n)),
        outcome("duplicate", F.when(F.col("us"), n - found.cast("int"))),
        outcome("missing_field", F.when(~F.col("complete"), 1)),
        outcome("kept", F.when(F.col("complete"), 1)))
    return counted.join(kept, keys, "left").select(*keys, F.inline(outcomes)).where(F.col("copies") > 0)


def one_row_each(counted: DataFrame, chunk: int = 1000) -> DataFrame:
    """One row per copy instead of the ``copies`` column, made in chunks so that no array grows with their number."""
    chunks = counted.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("copies") - 1) / chunk))))
    size = F.least(F.lit(chunk).cast("bigint"), F.col("copies") - F.col("chunk") * chunk)
    return chunks.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).drop("copies", "chunk", "copy")


def orders_quarantine(orders: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Every line occurrence that :func:`clean_orders` rejects, with the first rule it fails.

    ``not_us``, then ``duplicate`` (every occurrence of a group except one
    with its smallest ``row_id``), then ``missing_field``.  Pass ``kept``
    (row_id, complete) where the kept lines are known.
    """
    rejected = line_outcomes(orders, ["row_id"], kept).where(F.col("reason") != "kept")
    return one_row_each(rejected).select("row_id", "reason")


def kept_beside(orders: DataFrame, trusted: DataFrame) -> DataFrame:
    """The kept lines when the trusted table is stored already.

    The fields that may be missing are part of a duplicate group, so a group
    is complete or not as a whole: only incomplete lines are deduplicated anew.
    """
    incomplete = orders.where(~all_not_null(["postal_code", "sub_region"]))
    return trusted.select("row_id", F.lit(True).alias("complete")).unionByName(kept_lines(incomplete, ["row_id"]))


# ---------------------------------------------------------------- shops

def locate(features: DataFrame) -> DataFrame:
    """Flattened shop features with degrees: page_id, latitude, longitude, shop, name, index, postcode."""
    return features.select(
        "page_id", mercator_latitude("y").alias("latitude"), mercator_longitude("x").alias("longitude"),
        "shop", "name", F.col("objectid").alias("index"), F.col("addr_postcode").alias("postcode"))


def located_features(pages: DataFrame) -> DataFrame:
    """The latest snapshot's shop features, located (see :func:`locate`)."""
    return locate(shop_features(latest_snapshot(pages)))


def shop_points(pages: DataFrame) -> DataFrame:
    """Latest shop features reprojected to degrees, with coordinates, type, name and id present."""
    return located_features(pages).where(all_not_null(["latitude", "longitude", "shop", "name", "index"])).select(
        *SHOP_POINT_COLUMNS)


def nearest_zip(pages: DataFrame, centroids: DataFrame, radius_miles: float = RADIUS_MILES) -> DataFrame:
    """Nearest ZIP centroid within the radius for every shop id of the latest snapshot."""
    return nearest_place(shop_points(pages), centroids, ["index"], radius_miles).select(
        "index", "zipcode", "miles")


def checked_shops(pages: DataFrame, centroids: DataFrame, radius_miles: float = RADIUS_MILES) -> DataFrame:
    """Every latest feature occurrence with its imputed ``zipcode`` and a ``reason`` if it is dropped."""
    return check_features(located_features(pages), centroids, radius_miles)


def check_features(feats: DataFrame, centroids: DataFrame, radius_miles: float = RADIUS_MILES) -> DataFrame:
    """Located features with the imputed ``zipcode`` and a ``reason`` for those dropped.

    Missing postcodes are looked up once per distinct point with NULL
    postcode.  Features that keep their postcode get a join key that no point has.
    """
    complete = all_not_null(["latitude", "longitude", "shop", "name", "index"])
    lacking = feats.where(complete & F.col("postcode").isNull())
    found = nearest_place(lacking, centroids, ["latitude", "longitude"], radius_miles).select(
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), F.col("zipcode").alias("_zip"))
    no_point = F.when(complete & F.col("postcode").isNull(), 0.0).otherwise(1000.0)
    looked_up = feats.join(found, (F.col("latitude") + no_point == F.col("_lat")) & (F.col("longitude") == F.col("_lon")), "left")
    zipcode = F.when(complete, F.coalesce("postcode", "_zip"))
    reason = F.when(~complete, "missing_field").when(zipcode.isNull(), "no_zip_nearby")
    return looked_up.select(*feats.columns, zipcode.alias("zipcode"), reason.alias("reason"))


def clean_shops(pages: DataFrame, centroids: DataFrame, radius_miles: float = RADIUS_MILES) -> DataFrame:
    """Trusted shops: shop points with NULL postcodes filled from the nearest centroid in range.

    Shops still without a code are dropped; repeated features stay repeated.
    """
    return checked_shops(pages, centroids, radius_miles).where(F.col("reason").isNull()).select(
        *CLEAN_SHOP_COLUMNS)


def shops_quarantine(pages: DataFrame, centroids: DataFrame, radius_miles: float = RADIUS_MILES) -> DataFrame:
    """Every latest feature occurrence that :func:`clean_shops` drops: page_id, objectid, reason."""
    return checked_shops(pages, centroids, radius_miles).where(F.col("reason").isNotNull()).select(
        "page_id", F.col("index").alias("objectid"), "reason")


# ---------------------------------------------------------------- entry points

def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    overwrite_table(df, path)
    return read_table(spark, path, df.schema)


def clean_income_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Write the trusted income table (overwriting) and return it."""
    lake = lake or Lake.for_run(spark, "clean_income")
    return _written(spark, clean_income(raw_table(spark, root, "zip_income")), lake.table("trusted", "income"))


def clean_orders_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Write the trusted orders table (overwriting; a rerun gives the same table) and return it."""
    lake = lake or Lake.for_run(spark, "clean_orders")
    return _written(spark, clean_orders(raw_table(spark, root, "store_orders")), lake.table("trusted", "orders"))


def orders_quarantine_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Write the orders quarantine table beside the trusted orders and return it."""
    lake = lake or Lake.for_run(spark, "orders_quarantine")
    return _written(spark, orders_quarantine(raw_table(spark, root, "store_orders")),
                    lake.table("quarantine", "orders"))


def shop_points_query(spark: SparkSession, root: str) -> DataFrame:
    return shop_points(raw_table(spark, root, "shop_pages"))


def nearest_zip_query(spark: SparkSession, root: str) -> DataFrame:
    return nearest_zip(raw_table(spark, root, "shop_pages"), raw_table(spark, root, "zip_centroids"))


def clean_shops_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Write the trusted shops table (overwriting) and return it."""
    lake = lake or Lake.for_run(spark, "clean_shops")
    shops = clean_shops(raw_table(spark, root, "shop_pages"), raw_table(spark, root, "zip_centroids"))
    return _written(spark, shops, lake.table("trusted", "shops"))


def shops_quarantine_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Write the shops quarantine table beside the trusted shops and return it."""
    lake = lake or Lake.for_run(spark, "shops_quarantine")
    rejected = shops_quarantine(raw_table(spark, root, "shop_pages"), raw_table(spark, root, "zip_centroids"))
    return _written(spark, rejected, lake.table("quarantine", "shops"))


# ---------------------------------------------------------------- expected results as DuckDB statements


_ORDER_BODY = ("order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region, "
               "city, state, postal_code, region, sub_region, product_id, category, sub_category, product_name, "
               "sales, quantity, discount, profit")

CLEAN_ORDERS_SQL = with_ctes(CLEAN_ORDERS) + "\nSELECT * FROM clean_orders"

CLEAN_INCOME_SQL = "SELECT * FROM zip_income WHERE snapshot_date = (SELECT max(snapshot_date) FROM zip_income)"

ORDERS_QUARANTINE_SQL = f"""
WITH us AS (
  SELECT *, row_number() OVER (PARTITION BY {_ORDER_BODY} ORDER BY row_id) AS rn
  FROM store_orders WHERE country_region = 'United States of America')
SELECT row_id, 'not_us' AS reason FROM store_orders
WHERE country_region IS DISTINCT FROM 'United States of America'
UNION ALL SELECT row_id, 'duplicate' FROM us WHERE rn > 1
UNION ALL SELECT row_id, 'missing_field' FROM us WHERE rn = 1 AND (postal_code IS NULL OR sub_region IS NULL)"""

SHOP_POINTS_SQL = with_ctes(LOCATED) + "\nSELECT * FROM shop_points"

NEAREST_ZIP_SQL = with_ctes(LOCATED) + f"""
SELECT "index", zipcode, miles FROM (
  SELECT p."index", z.zipcode, {haversine_sql('p.latitude', 'p.longitude', 'z.lat', 'z.lon')} AS miles
  FROM (SELECT DISTINCT "index", latitude, longitude FROM shop_points) p CROSS JOIN zip_centroids z)
WHERE miles <= 25
QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY miles, zipcode) = 1"""

CLEAN_SHOPS_SQL = with_ctes(CLEAN_SHOPS) + "\nSELECT * FROM clean_shops"

SHOPS_QUARANTINE_SQL = with_ctes(CLEAN_SHOPS) + """
SELECT page_id, "index" AS objectid, 'missing_field' AS reason FROM located
WHERE latitude IS NULL OR longitude IS NULL OR shop IS NULL OR name IS NULL OR "index" IS NULL
UNION ALL
SELECT l.page_id, l."index", 'no_zip_nearby' FROM located l
  LEFT JOIN best b ON l.latitude = b.latitude AND l.longitude = b.longitude
WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND l.shop IS NOT NULL AND l.name IS NOT NULL
  AND l."index" IS NOT NULL AND l.postcode IS NULL AND b.zipcode IS NULL"""


# ---------------------------------------------------------------- data-quality summary

def quarantine_summary(orders: DataFrame, pages: DataFrame, centroids: DataFrame,
                       radius_miles: float = RADIUS_MILES) -> DataFrame:
    """Rows kept and rejected per source and reason, with each reason's share of the source's input.

    ``orders`` counts raw line occurrences, ``shops`` the latest fetch's
    feature occurrences; ``kept`` is what the trusted tables hold, so each
    source's percents sum to 100.
    """
    order_rows = line_outcomes(orders, ["row_id"]).select("reason", "copies")
    shop_rows = checked_shops(pages, centroids, radius_miles).select(
        F.coalesce("reason", F.lit("kept")).alias("reason"), F.lit(1).cast("bigint").alias("copies"))
    counted = (order_rows.withColumn("source", F.lit("orders"))
               .unionByName(shop_rows.withColumn("source", F.lit("shops")))
               .groupBy("source", "reason").agg(F.sum("copies").alias("rows")))
    total = F.sum("rows").over(Window.partitionBy("source"))
    return counted.select("source", "reason", "rows", (F.lit(100.0) * F.col("rows") / total).alias("percent"))


def quarantine_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_summary(raw_table(spark, root, "store_orders"), raw_table(spark, root, "shop_pages"),
                              raw_table(spark, root, "zip_centroids"))


QUARANTINE_SUMMARY_SQL = with_ctes(CLEAN_ORDERS, CLEAN_SHOPS) + f""",
rejected_orders AS ({ORDERS_QUARANTINE_SQL}),
counted AS (
  SELECT 'orders' AS source, reason, count(*) AS rows FROM rejected_orders GROUP BY reason
  UNION ALL SELECT 'orders', 'kept', count(*) FROM clean_orders
  UNION ALL SELECT 'shops', 'missing_field', count(*) FROM located
    WHERE latitude IS NULL OR longitude IS NULL OR shop IS NULL OR name IS NULL OR "index" IS NULL
  UNION ALL SELECT 'shops', 'no_zip_nearby', count(*) FROM located l
    LEFT JOIN best b ON l.latitude = b.latitude AND l.longitude = b.longitude
    WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND l.shop IS NOT NULL AND l.name IS NOT NULL
      AND l."index" IS NOT NULL AND l.postcode IS NULL AND b.zipcode IS NULL
  UNION ALL SELECT 'shops', 'kept', count(*) FROM clean_shops)
SELECT source, reason, rows, 100.0 * rows / sum(rows) OVER (PARTITION BY source) AS percent
FROM counted WHERE rows > 0"""


def quarantine_by_batch(orders: DataFrame) -> DataFrame:
    """Order-line occurrences per landed batch and outcome: kept, not_us, duplicate or missing_field.

    The rules are those of :func:`orders_quarantine`; of the occurrences of
    one duplicate group the kept one has the smallest row id and, among
    equal ids, the earliest batch, so a batch that only re-delivers lines
    shows them as duplicates.  Each batch's rows sum to its line count.
    """
    return line_outcomes(orders, ["row_id", "snapshot_date"]).groupBy("snapshot_date", "reason").agg(
        F.sum("copies").alias("rows"))


def quarantine_by_batch_query(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_by_batch(raw_table(spark, root, "store_orders"))


QUARANTINE_BY_BATCH_SQL = f"""
WITH us AS (
  SELECT *, row_number() OVER (PARTITION BY {_ORDER_BODY} ORDER BY row_id, snapshot_date) AS rn
  FROM store_orders WHERE country_region = 'United States of America')
SELECT snapshot_date, reason, count(*) AS rows FROM (
  SELECT snapshot_date, 'not_us' AS reason FROM store_orders
  WHERE country_region IS DISTINCT FROM 'United States of America'
  UNION ALL
  SELECT snapshot_date, CASE WHEN rn > 1 THEN 'duplicate'
                             WHEN postal_code IS NULL OR sub_region IS NULL THEN 'missing_field'
                             ELSE 'kept' END
  FROM us)
GROUP BY snapshot_date, reason"""
