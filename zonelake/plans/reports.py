"""Reports over the trusted and raw zones: per-ZIP, per-state and per-month summaries.

Every report aggregates with Spark's partial (map-side) aggregation before
its shuffle, so a ZIP holding a large share of the lines costs one partial
row per map task.  Distinct counts go through Spark's two-level distinct
aggregation, which shuffles on (key, value) before it shuffles on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.functions.dates import parse_month_day_year
from zonelake.functions.digests import row_digest
from zonelake.functions.postcodes import income_zip_key, zip5
from zonelake.operators.nearest import radius_pairs
from zonelake.operators.profiling import sketch_key, value_shares
from zonelake.plans.products import FEATURE_TABLE_SQL, feature_table, keyed
from zonelake.plans.sql_parts import CLEAN_ORDERS, CLEAN_SHOPS, LATEST_INCOME, haversine_sql, with_ctes, zip5_sql
from zonelake.plans.trusted import clean_orders, clean_shops
from zonelake.sources.inputs import latest_snapshot, raw_table, shop_features


def _usable_sales() -> F.Column:
    return F.when(~F.isnan("sales"), F.col("sales"))


# ---------------------------------------------------------------- orders

def zip_sales_summary(orders: DataFrame) -> DataFrame:
    """Per ZIP key of trusted lines: lines, distinct orders and customers, total sales and units.

    Sales that are NULL or NaN are skipped; a total with nothing to add is NULL.
    """
    return keyed(orders).groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"), F.sum(_usable_sales()).alias("total_sales"),
        F.sum("quantity").alias("total_quantity"))


def approx_distinct_customers_per_zip(orders: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Per ZIP key: exact line count and an estimate of distinct customers.

    A theta sketch per ZIP is exact below ``2**lg_nom_entries`` distinct
    customers and about ``1/sqrt(2**lg_nom_entries)`` relative error beyond,
    with memory bounded per key however many lines a ZIP holds.
    """
    return keyed(orders).groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.theta_sketch_estimate(F.theta_sketch_agg(sketch_key(F.col("customer_id")), lg_nom_entries)).alias("customers"))


def approx_sales_quantiles_by_category(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category (NULL a group): n and approximate 50th, 90th and 99th percentiles of finite sales."""
    finite = orders.where(F.col("sales").isNotNull() & ~F.isnan("sales") &
                          (F.abs("sales") != F.lit(float("inf"))))
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    return finite.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def sales_by_state_category(orders: DataFrame) -> DataFrame:
    """Lines and sales per (state, category), with each category's share of its state's sales.

    The state totals are a window over the already aggregated pairs (one row
    per category of a state), not over lines.
    """
    pairs = orders.groupBy("state", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(_usable_sales()), F.lit(0.0)).alias("total_sales"))
    state_total = F.sum("total_sales").over(Window.partitionBy("state"))
    return pairs.withColumn("share", F.when(state_total != 0, F.lit(100.0) * F.col("total_sales") / state_total))


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Lines, sales and units per (month of the order date, region); unparseable dates form month NULL."""
    month = F.trunc(parse_month_day_year("order_date"), "month")
    return orders.groupBy(month.alias("month"), "region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(_usable_sales()), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))


def batch_lag_profile(orders: DataFrame) -> DataFrame:
    """Per landed batch: lines, unparseable order dates, order-date range and late arrivals."""
    d = parse_month_day_year("order_date")
    lag = F.datediff(F.col("snapshot_date"), d)
    return orders.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(d.isNull()).alias("unparsed_dates"),
        F.min(d).alias("min_order_date"), F.max(d).alias("max_order_date"),
        F.count_if(lag > 365).alias("late_lines"), F.max(lag).cast("int").alias("max_lag_days"))


def duplicate_line_report(orders: DataFrame) -> DataFrame:
    """Groups of raw lines equal in every column but ``row_id``, with two or more rows.

    Lines are compared by a digest, so only the columns of the report are
    shuffled.  They are first counted per (group, row_id), so whole-row copies
    collapse on the map side; the group totals then come from those counts.
    """
    group = ["_line", "order_id", "postal_code"]
    lines = orders.withColumn("_line", row_digest(orders, [c for c in orders.columns if c != "row_id"]))
    per_id = lines.groupBy(*group, "row_id").agg(F.count(F.lit(1)).alias("_n"))
    groups = per_id.groupBy(*group).agg(
        F.min("row_id").alias("keep_row"), F.sum("_n").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_rows"))
    return groups.where(F.col("occurrences") >= 2).select(
        "keep_row", "order_id", "postal_code", "occurrences", "distinct_rows")


# ---------------------------------------------------------------- income

def _latest_distinct_income(income: DataFrame) -> DataFrame:
    # Rows repeated whole within a snapshot are copies of one row.
    return latest_snapshot(income).distinct()


def zip_income_summary(income: DataFrame) -> DataFrame:
    """Per padded ZIP of the latest snapshot: returns, total income and income per return."""
    rows = _latest_distinct_income(income)
    out = rows.groupBy(income_zip_key("zipcode").alias("zipcode")).agg(
        F.sum("num_returns").alias("returns"), F.sum("total_income").alias("total_income"))
    return out.withColumn(
        "income_per_return",
        F.when(F.col("returns") != 0, F.col("total_income") / F.col("returns")))


def income_by_state(income: DataFrame) -> DataFrame:
    """Per (state, bracket) of the latest snapshot: distinct ZIPs, returns, total income and wages."""
    return _latest_distinct_income(income).groupBy("state", "agi_stub").agg(
        F.countDistinct("zipcode").alias("zips"), F.sum("num_returns").alias("returns"),
        F.sum("total_income").alias("total_income"), F.sum("wages_amount").alias("wages"))


def income_brackets_wide(income: DataFrame) -> DataFrame:
    """One row per (state, ZIP) with the total income of each bracket 1..6 as a column; other brackets have none."""
    rows = _latest_distinct_income(income)
    wide = rows.groupBy("state", "zipcode").pivot("agi_stub", [1, 2, 3, 4, 5, 6]).agg(F.first("total_income"))
    return wide.select("state", "zipcode", *[F.col(str(k)).alias(f"total_income_{k}") for k in range(1, 7)])


# ---------------------------------------------------------------- shops and ZIP coverage

def shop_type_distribution(pages: DataFrame) -> DataFrame:
    """Count and share of every shop type among the latest snapshot's features; NULL is a type."""
    return value_shares(shop_features(latest_snapshot(pages)), "shop")


def shops_per_zip(shops: DataFrame) -> DataFrame:
    """Per ZIP key of trusted shops: shops, distinct shop ids, distinct types and mean position."""
    return keyed(shops).groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("shops"), F.countDistinct("index").alias("distinct_shops"),
        F.countDistinct("shop").alias("shop_types"), F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"))


def zip_coverage(centroids: DataFrame, income: DataFrame, orders: DataFrame, shops: DataFrame) -> DataFrame:
    """Every ZIP key found in any source, with one flag per source."""
    flags = ["in_gazetteer", "has_income", "has_orders", "has_shops"]
    sources = [
        centroids.select(zip5("zipcode").alias("zipcode")),
        latest_snapshot(income).select(zip5("zipcode").alias("zipcode")),
        orders.select(zip5("zipcode").alias("zipcode")),
        shops.select(zip5("zipcode").alias("zipcode")),
    ]
    tagged = None
    for i, src in enumerate(sources):
        part = src.where(F.col("zipcode").isNotNull()).select(
            "zipcode", *[F.lit(i == j).alias(f) for j, f in enumerate(flags)])
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("zipcode").agg(*[F.bool_or(f).alias(f) for f in flags])


def postcode_normalization(orders: DataFrame, pages: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every distinct raw postal text of orders and shops (all snapshots), its ZIP key, and gazetteer presence."""
    raw = (orders.select(F.col("postal_code").alias("raw"))
           .unionByName(shop_features(pages).select(F.col("addr_postcode").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    known = centroids.select(F.col("zipcode").alias("_z")).distinct().withColumn("_known", F.lit(True))
    keyed_raw = raw.withColumn("zipcode", zip5("raw"))
    return keyed_raw.join(known, keyed_raw["zipcode"] == known["_z"], "left").select(
        "raw", "zipcode", F.coalesce(F.col("_known"), F.lit(False)).alias("in_gazetteer"))


def unmatched_postcodes(orders: DataFrame, shops: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per source and ZIP key unknown to the gazetteer: the number of rows with that key.

    Rows are counted per key first (map-side combine), then the few counted
    keys are anti-joined with the gazetteer.
    """
    counts = (orders.select(F.lit("orders").alias("source"), zip5("zipcode").alias("zipcode"))
              .unionByName(shops.select(F.lit("shops").alias("source"), zip5("zipcode").alias("zipcode")))
              .groupBy("source", "zipcode").agg(F.count(F.lit(1)).alias("rows")))
    known = centroids.select("zipcode")
    return counts.join(known, "zipcode", "left_anti").select("source", "zipcode", "rows")


def income_vs_shop_count(features: DataFrame, shops: DataFrame) -> DataFrame:
    """Pearson correlation across ZIPs between mean income and the number of trusted shops.

    NULL when fewer than two ZIPs or either variable is constant.
    """
    counts = keyed(shops).groupBy("zipcode").agg(F.count(F.lit(1)).cast("double").alias("shops"))
    pairs = features.where(F.col("average_income").isNotNull() & ~F.isnan("average_income")).select(
        "zipcode", "average_income").join(counts, "zipcode")
    stats = pairs.agg(
        F.count(F.lit(1)).alias("zips"), F.covar_pop("average_income", "shops").alias("_cov"),
        F.var_pop("average_income").alias("_vx"), F.var_pop("shops").alias("_vy"),
        F.avg("average_income").alias("mean_income"), F.avg("shops").alias("mean_shops"))
    ok = (F.col("zips") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    corr = F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return stats.select("zips", corr.alias("correlation"), "mean_income", "mean_shops")


# ---------------------------------------------------------------- entry points

def _orders(spark, root):
    return clean_orders(raw_table(spark, root, "store_orders"))


def _shops(spark, root):
    return clean_shops(raw_table(spark, root, "shop_pages"), raw_table(spark, root, "zip_centroids"))


def zip_sales_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return zip_sales_summary(_orders(spark, root))


def approx_distinct_customers_per_zip_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_per_zip(_orders(spark, root))


def approx_sales_quantiles_by_category_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_sales_quantiles_by_category(_orders(spark, root))


def sales_by_state_category_query(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_state_category(_orders(spark, root))


def monthly_sales_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales(_orders(spark, root))


def batch_lag_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return batch_lag_profile(raw_table(spark, root, "store_orders"))


def duplicate_line_report_query(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_line_report(raw_table(spark, root, "store_orders"))


def zip_income_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return zip_income_summary(raw_table(spark, root, "zip_income"))


def income_by_state_query(spark: SparkSession, root: str) -> DataFrame:
    return income_by_state(raw_table(spark, root, "zip_income"))


def income_brackets_wide_query(spark: SparkSession, root: str) -> DataFrame:
    return income_brackets_wide(raw_table(spark, root, "zip_income"))


def shop_type_distribution_query(spark: SparkSession, root: str) -> DataFrame:
    return shop_type_distribution(raw_table(spark, root, "shop_pages"))


def shops_per_zip_query(spark: SparkSession, root: str) -> DataFrame:
    return shops_per_zip(_shops(spark, root))


def zip_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    return zip_coverage(raw_table(spark, root, "zip_centroids"), raw_table(spark, root, "zip_income"),
                        _orders(spark, root), _shops(spark, root))


def postcode_normalization_query(spark: SparkSession, root: str) -> DataFrame:
    return postcode_normalization(raw_table(spark, root, "store_orders"), raw_table(spark, root, "shop_pages"),
                                  raw_table(spark, root, "zip_centroids"))


def unmatched_postcodes_query(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_postcodes(_orders(spark, root), _shops(spark, root), raw_table(spark, root, "zip_centroids"))


def income_vs_shop_count_query(spark: SparkSession, root: str) -> DataFrame:
    income = raw_table(spark, root, "zip_income")
    orders, shops = _orders(spark, root), _shops(spark, root)
    return income_vs_shop_count(feature_table(income, orders, shops), shops)


# ---------------------------------------------------------------- expected results as DuckDB statements

_USABLE_SALES = "CASE WHEN NOT isnan(sales) THEN sales END"

ZIP_SALES_SUMMARY_SQL = with_ctes(CLEAN_ORDERS) + f"""
SELECT {zip5_sql('zipcode')} AS zipcode, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, sum({_USABLE_SALES}) AS total_sales,
       sum(quantity) AS total_quantity
FROM clean_orders GROUP BY 1"""

SALES_BY_STATE_CATEGORY_SQL = with_ctes(CLEAN_ORDERS) + f"""
SELECT state, category, lines, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY state) <> 0
            THEN 100 * total_sales / sum(total_sales) OVER (PARTITION BY state) END AS share
FROM (SELECT state, category, count(*) AS lines, coalesce(sum({_USABLE_SALES}), 0) AS total_sales
      FROM clean_orders GROUP BY state, category)"""

_MDY = ("CASE WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
        "THEN try_strptime(order_date, '%m/%d/%Y')::DATE END")

MONTHLY_SALES_SQL = with_ctes(CLEAN_ORDERS) + f"""
SELECT date_trunc('month', {_MDY})::DATE AS month, region, count(*) AS lines,
       coalesce(sum({_USABLE_SALES}), 0) AS total_sales, coalesce(sum(quantity), 0) AS units
FROM clean_orders GROUP BY 1, 2"""

BATCH_LAG_PROFILE_SQL = f"""
SELECT snapshot_date, count(*) AS lines, count(*) FILTER (WHERE d IS NULL) AS unparsed_dates,
       min(d) AS min_order_date, max(d) AS max_order_date,
       count(*) FILTER (WHERE snapshot_date - d > 365) AS late_lines,
       CAST(max(snapshot_date - d) AS INTEGER) AS max_lag_days
FROM (SELECT *, {_MDY} AS d FROM store_orders) GROUP BY snapshot_date"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT min(row_id) AS keep_row, order_id, postal_code, count(*) AS occurrences,
       count(DISTINCT row_id) AS distinct_rows
FROM store_orders
GROUP BY order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region,
         city, state, postal_code, region, sub_region, product_id, category, sub_category, product_name,
         sales, quantity, discount, profit, snapshot_date
HAVING count(*) >= 2"""

ZIP_INCOME_SUMMARY_SQL = with_ctes(LATEST_INCOME) + """
SELECT zipcode, returns, total_income,
       CASE WHEN returns <> 0 THEN total_income / returns END AS income_per_return
FROM (SELECT lpad(CAST(zipcode AS VARCHAR), 5, '0') AS zipcode, sum(num_returns) AS returns,
             sum(total_income) AS total_income
      FROM (SELECT DISTINCT * FROM latest_income) GROUP BY 1)"""

INCOME_BY_STATE_SQL = with_ctes(LATEST_INCOME) + """
SELECT state, agi_stub, count(DISTINCT zipcode) AS zips, sum(num_returns) AS returns,
       sum(total_income) AS total_income, sum(wages_amount) AS wages
FROM (SELECT DISTINCT * FROM latest_income) GROUP BY state, agi_stub"""

INCOME_BRACKETS_WIDE_SQL = with_ctes(LATEST_INCOME) + """
SELECT state, zipcode,
       max(total_income) FILTER (WHERE agi_stub = 1) AS total_income_1,
       max(total_income) FILTER (WHERE agi_stub = 2) AS total_income_2,
       max(total_income) FILTER (WHERE agi_stub = 3) AS total_income_3,
       max(total_income) FILTER (WHERE agi_stub = 4) AS total_income_4,
       max(total_income) FILTER (WHERE agi_stub = 5) AS total_income_5,
       max(total_income) FILTER (WHERE agi_stub = 6) AS total_income_6
FROM (SELECT DISTINCT * FROM latest_income) GROUP BY state, zipcode"""

SHOP_TYPE_DISTRIBUTION_SQL = """
WITH f AS (SELECT unnest(features) AS f FROM shop_pages
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM shop_pages))
SELECT f.attributes.shop AS shop, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM f) AS percent
FROM f GROUP BY 1"""

SHOPS_PER_ZIP_SQL = with_ctes(CLEAN_SHOPS) + f"""
SELECT {zip5_sql('zipcode')} AS zipcode, count(*) AS shops, count(DISTINCT "index") AS distinct_shops,
       count(DISTINCT shop) AS shop_types, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM clean_shops GROUP BY 1"""

ZIP_COVERAGE_SQL = with_ctes(LATEST_INCOME, CLEAN_ORDERS, CLEAN_SHOPS) + f"""
SELECT zipcode, bool_or(s = 0) AS in_gazetteer, bool_or(s = 1) AS has_income, bool_or(s = 2) AS has_orders,
       bool_or(s = 3) AS has_shops
FROM (SELECT {zip5_sql('zipcode')} AS zipcode, 0 AS s FROM zip_centroids
      UNION ALL SELECT {zip5_sql('zipcode')}, 1 FROM latest_income
      UNION ALL SELECT {zip5_sql('zipcode')}, 2 FROM clean_orders
      UNION ALL SELECT {zip5_sql('zipcode')}, 3 FROM clean_shops)
WHERE zipcode IS NOT NULL GROUP BY zipcode"""

POSTCODE_NORMALIZATION_SQL = f"""
WITH raw AS (
  SELECT DISTINCT raw FROM (
    SELECT postal_code AS raw FROM store_orders
    UNION ALL SELECT unnest(features).attributes.addr_postcode FROM shop_pages) WHERE raw IS NOT NULL)
SELECT raw, {zip5_sql('raw')} AS zipcode,
       {zip5_sql('raw')} IN (SELECT zipcode FROM zip_centroids) AS in_gazetteer
FROM raw"""

UNMATCHED_POSTCODES_SQL = with_ctes(CLEAN_ORDERS, CLEAN_SHOPS) + f"""
SELECT source, zipcode, count(*) AS rows FROM (
  SELECT 'orders' AS source, {zip5_sql('zipcode')} AS zipcode FROM clean_orders
  UNION ALL SELECT 'shops', {zip5_sql('zipcode')} FROM clean_shops)
WHERE zipcode NOT IN (SELECT zipcode FROM zip_centroids) GROUP BY 1, 2"""


def zip_shop_density(centroids: DataFrame, shops: DataFrame, radius_miles: float = 25.0) -> DataFrame:
    """For every gazetteer centroid: trusted shops within the radius and their distinct types.

    Shops are first counted per (point, type), so many shops at one spot
    travel as one row; the centroid table is the side copied into
    neighbouring grid cells.
    """
    spots = shops.groupBy(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "shop").agg(
        F.count(F.lit(1)).alias("_n"))
    pairs = radius_pairs(spots, centroids.select("zipcode", "lat", "lon"), radius_miles, "_lat", "_lon")
    near = pairs.groupBy("zipcode").agg(F.sum("_n").alias("shops_within_25mi"),
                                        F.countDistinct("shop").alias("distinct_types"))
    return centroids.select("zipcode").join(near, "zipcode", "left").select(
        "zipcode", F.coalesce("shops_within_25mi", F.lit(0)).cast("long").alias("shops_within_25mi"),
        F.coalesce("distinct_types", F.lit(0)).cast("long").alias("distinct_types"))


def zip_shop_density_radius_query(spark: SparkSession, root: str) -> DataFrame:
    return zip_shop_density(raw_table(spark, root, "zip_centroids"), _shops(spark, root))


ZIP_SHOP_DENSITY_RADIUS_SQL = with_ctes(CLEAN_SHOPS) + f"""
SELECT z.zipcode, count(s.shop) AS shops_within_25mi, count(DISTINCT s.shop) AS distinct_types
FROM zip_centroids z LEFT JOIN clean_shops s
  ON {haversine_sql('s.latitude', 's.longitude', 'z.lat', 'z.lon')} <= 25
GROUP BY z.zipcode"""

INCOME_VS_SHOP_COUNT_SQL = FEATURE_TABLE_SQL.replace(
    "\nSELECT shp.z AS zipcode", ",\nft AS (SELECT shp.z AS zipcode", 1) + """),
cnt AS (SELECT """ + zip5_sql("zipcode") + """ AS zipcode, CAST(count(*) AS DOUBLE) AS shops FROM clean_shops GROUP BY 1),
p AS (SELECT ft.average_income AS x, cnt.shops AS y FROM ft JOIN cnt USING (zipcode)
      WHERE ft.average_income IS NOT NULL AND NOT isnan(ft.average_income))
SELECT count(*) AS zips,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS correlation,
       avg(x) AS mean_income, avg(y) AS mean_shops
FROM p"""
