"""Exploitation zone: the map layer and the per-ZIP feature table.

Both products key every source by :func:`zip5`, so numeric income ZIPs,
typed order postcodes and imputed shop codes meet on one five-digit key.
Each source is aggregated to one row per ZIP before the joins, so the joins
are one-to-one and no hot ZIP lands on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.functions.postcodes import zip5
from zonelake.lake import Lake
from zonelake.operators.ranking import top_values, top_values_wide
from zonelake.plans.sql_parts import CLEAN_ORDERS, CLEAN_SHOPS, LATEST_INCOME, with_ctes, zip5_sql
from zonelake.plans.trusted import clean_orders, clean_shops
from zonelake.sources.inputs import latest_snapshot, raw_table
from zonelake.sources.tables import overwrite_table, read_table

FEATURE_COLUMNS = [
    "zipcode", "average_income", "top_category_1", "top_category_2", "top_category_3", "average_sales",
    "average_order_quantity", "top_shop_1", "top_shop_2", "top_shop_3", "top_shop_4", "top_shop_5",
]


def keyed(df: DataFrame, column: str = "zipcode") -> DataFrame:
    """``df`` with ``zipcode`` replaced by its five-digit key."""
    return df.withColumn("zipcode", zip5(column))


def map_table(income: DataFrame, shops: DataFrame) -> DataFrame:
    """Every shop point paired with each latest income row of its ZIP.

    ``avg_income_per_zipcode`` is that income row's total income, carried as
    it is (not averaged), so a ZIP with m income rows and n shops gives m*n
    rows.  NULL keys never match.  The income side holds a handful of rows
    per ZIP (one per bracket), so a ZIP with many shops is a skewed
    partition on one side only: AQE broadcasts the income side when it is
    small, and otherwise splits the hot shop partition against it.
    """
    inc = keyed(latest_snapshot(income)).select("zipcode", F.col("total_income").alias("avg_income_per_zipcode"))
    pts = keyed(shops).select("zipcode", "latitude", "longitude")
    return inc.join(pts, "zipcode").select("zipcode", "avg_income_per_zipcode", "latitude", "longitude")


def average_income(income: DataFrame) -> DataFrame:
    """Mean non-NULL total income per ZIP key over the latest snapshot; repeated rows count."""
    return keyed(latest_snapshot(income)).groupBy("zipcode").agg(F.avg("total_income").alias("average_income"))


def category_ranks(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent categories per ZIP key, long form: zipcode, rank, category, lines."""
    return top_values(keyed(orders), ["zipcode"], "category", k, count_name="lines").select(
        "zipcode", F.col("rank").cast("int"), "category", "lines")


def sales_features(orders: DataFrame) -> DataFrame:
    """Per ZIP key of trusted lines: three most frequent categories, mean sales and mean quantity.

    Categories rank by line count, ties by category in code point order with
    NULL last.  Means skip NULLs; a NaN sale makes the mean NaN.  One
    aggregate per (ZIP, category) feeds both the ranking and the means, so
    the lines are deduplicated and shuffled once.
    """
    per_category = keyed(orders).groupBy("zipcode", "category").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sales").alias("_s"), F.count("sales").alias("_sn"),
        F.sum("quantity").alias("_q"), F.count("quantity").alias("_qn"))
    # Rows per ZIP are its distinct categories; both windows share one partitioning.
    by_zip = Window.partitionBy("zipcode")
    ranked = per_category.select(
        "zipcode", "category",
        F.row_number().over(by_zip.orderBy(F.col("_n").desc(), F.col("category").asc_nulls_last())).alias("_rank"),
        *[F.sum(c).over(by_zip).alias(c) for c in ("_s", "_sn", "_q", "_qn")])
    out = ranked.groupBy("zipcode").agg(
        *[F.max(F.when(F.col("_rank") == i, F.col("category"))).alias(f"top_category_{i}") for i in (1, 2, 3)],
        *[F.first(c).alias(c) for c in ("_s", "_sn", "_q", "_qn")])
    return out.select(
        "zipcode", "top_category_1", "top_category_2", "top_category_3",
        F.when(F.col("_sn") > 0, F.col("_s") / F.col("_sn")).alias("average_sales"),
        F.when(F.col("_qn") > 0, F.col("_q") / F.col("_qn")).alias("average_order_quantity"))


def shop_type_ranks(shops: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most common shop types per ZIP key, long form: zipcode, rank, shop, shops."""
    return top_values(keyed(shops), ["zipcode"], "shop", k, count_name="shops").select(
        "zipcode", F.col("rank").cast("int"), "shop", "shops")


def top_shops(shops: DataFrame, ascending: bool = False) -> DataFrame:
    """Five most common shop types per ZIP key as ``top_shop_1..5``.

    With ``ascending=True`` the same five are listed from least to most
    frequent, for readers that expect that listing.
    """
    return top_values_wide(keyed(shops), ["zipcode"], "shop", 5, "top_shop_", ascending=ascending)


def feature_table(income: DataFrame, orders: DataFrame, shops: DataFrame, shops_ascending: bool = False) -> DataFrame:
    """One row per ZIP key with at least one trusted shop.

    Mean income, sales features and the top shop types; income and sales
    columns are NULL for ZIPs without income rows or order lines.  Written as
    left joins from the shop side, which is what full joins followed by a
    "has a shop" filter reduce to.
    """
    wide = top_shops(shops, shops_ascending)
    joined = wide.join(average_income(income), "zipcode", "left").join(sales_features(orders), "zipcode", "left")
    return joined.select(*FEATURE_COLUMNS)


# ---------------------------------------------------------------- entry points

def _inputs(spark: SparkSession, root: str):
    income = raw_table(spark, root, "zip_income")
    orders = clean_orders(raw_table(spark, root, "store_orders"))
    shops = clean_shops(raw_table(spark, root, "shop_pages"), raw_table(spark, root, "zip_centroids"))
    return income, orders, shops


def map_table_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Write the exploitation map table (overwriting) and return it."""
    lake = lake or Lake.for_run(spark, "map_table")
    income, _, shops = _inputs(spark, root)
    path = lake.table("exploitation", "map")
    df = map_table(income, shops)
    overwrite_table(df, path)
    return read_table(spark, path, df.schema)


def feature_table_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Write the exploitation feature table (overwriting) and return it."""
    lake = lake or Lake.for_run(spark, "feature_table")
    df = feature_table(*_inputs(spark, root))
    path = lake.table("exploitation", "features")
    overwrite_table(df, path)
    return read_table(spark, path, df.schema)


def feature_table_ascending_shops_query(spark: SparkSession, root: str) -> DataFrame:
    """The feature table with the five kept shop types listed from least to most frequent."""
    return feature_table(*_inputs(spark, root), shops_ascending=True)


def sales_features_query(spark: SparkSession, root: str) -> DataFrame:
    return sales_features(clean_orders(raw_table(spark, root, "store_orders")))


def category_ranks_query(spark: SparkSession, root: str) -> DataFrame:
    return category_ranks(clean_orders(raw_table(spark, root, "store_orders")))


def shop_type_ranks_query(spark: SparkSession, root: str) -> DataFrame:
    shops = clean_shops(raw_table(spark, root, "shop_pages"), raw_table(spark, root, "zip_centroids"))
    return shop_type_ranks(shops)


# ---------------------------------------------------------------- expected results as DuckDB statements

SALES_FEATURES_BODY = f"""keyed_orders AS (SELECT {zip5_sql('zipcode')} AS z, * EXCLUDE (zipcode) FROM clean_orders),
cat AS (
  SELECT z, list(category ORDER BY n DESC, category ASC NULLS LAST) AS c
  FROM (SELECT z, category, count(*) AS n FROM keyed_orders GROUP BY z, category) GROUP BY z),
sal AS (SELECT z, avg(sales) AS average_sales, avg(quantity) AS average_order_quantity
        FROM keyed_orders GROUP BY z)"""

SALES_FEATURES_SQL = with_ctes(CLEAN_ORDERS, SALES_FEATURES_BODY) + """
SELECT sal.z AS zipcode, c[1] AS top_category_1, c[2] AS top_category_2, c[3] AS top_category_3,
       average_sales, average_order_quantity
FROM sal JOIN cat USING (z)"""


def _feature_table_sql(ascending: bool) -> str:
    shop_order = "ORDER BY n ASC, shop ASC" if ascending else "ORDER BY n DESC, shop ASC"
    top5 = ("SELECT z, shop, n FROM (SELECT z, shop, n, row_number() OVER (PARTITION BY z ORDER BY n DESC, shop) AS r "
            "FROM (SELECT " + zip5_sql("zipcode") + " AS z, shop, count(*) AS n FROM clean_shops GROUP BY 1, 2)) "
            "WHERE r <= 5")
    return with_ctes(LATEST_INCOME, CLEAN_ORDERS, CLEAN_SHOPS, SALES_FEATURES_BODY, f"""inc AS (
  SELECT {zip5_sql('zipcode')} AS z, avg(total_income) AS average_income FROM latest_income GROUP BY 1),
shp AS (SELECT z, list(shop {shop_order}) AS s FROM ({top5}) GROUP BY z)""") + """
SELECT shp.z AS zipcode, average_income, c[1] AS top_category_1, c[2] AS top_category_2, c[3] AS top_category_3,
       average_sales, average_order_quantity, s[1] AS top_shop_1, s[2] AS top_shop_2, s[3] AS top_shop_3,
       s[4] AS top_shop_4, s[5] AS top_shop_5
FROM shp LEFT JOIN inc USING (z) LEFT JOIN cat USING (z) LEFT JOIN sal USING (z)"""


FEATURE_TABLE_SQL = _feature_table_sql(ascending=False)
FEATURE_TABLE_ASCENDING_SHOPS_SQL = _feature_table_sql(ascending=True)

MAP_TABLE_SQL = with_ctes(LATEST_INCOME, CLEAN_SHOPS) + f"""
SELECT {zip5_sql('i.zipcode')} AS zipcode, i.total_income AS avg_income_per_zipcode, s.latitude, s.longitude
FROM latest_income i JOIN clean_shops s ON {zip5_sql('i.zipcode')} = {zip5_sql('s.zipcode')}"""

CATEGORY_RANKS_SQL = with_ctes(CLEAN_ORDERS) + f"""
SELECT zipcode, CAST(rank AS INTEGER) AS rank, category, lines FROM (
  SELECT z AS zipcode, category, n AS lines,
         row_number() OVER (PARTITION BY z ORDER BY n DESC, category ASC NULLS LAST) AS rank
  FROM (SELECT {zip5_sql('zipcode')} AS z, category, count(*) AS n FROM clean_orders GROUP BY 1, 2))
WHERE rank <= 5"""

SHOP_TYPE_RANKS_SQL = with_ctes(CLEAN_SHOPS) + f"""
SELECT zipcode, CAST(rank AS INTEGER) AS rank, shop, shops FROM (
  SELECT z AS zipcode, shop, n AS shops,
         row_number() OVER (PARTITION BY z ORDER BY n DESC, shop ASC) AS rank
  FROM (SELECT {zip5_sql('zipcode')} AS z, shop, count(*) AS n FROM clean_shops GROUP BY 1, 2))
WHERE rank <= 5"""
