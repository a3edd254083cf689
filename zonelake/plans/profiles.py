"""Data-quality and distribution profiles of the raw order lines.

These are the numbers behind the bar charts, histograms and box plots an
analyst looks at before trusting a dataset, computed on the cluster and
returned as tables instead of being collected to draw a chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonelake.operators import profiling
from zonelake.schemas import STORE_ORDERS
from zonelake.sources.inputs import raw_table

CATEGORY_FEATURES = ["category", "sub_region"]
HISTOGRAM_FEATURES = ["sales", "quantity"]
BOX_FEATURES = ["sales", "quantity", "discount", "profit"]


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "store_orders")


def category_distribution_query(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of every category and sub-region value, NULL included."""
    return profiling.category_distribution(_orders(spark, root), CATEGORY_FEATURES)


def numeric_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width 20-bin histograms of sales and quantity."""
    return profiling.histogram(_orders(spark, root), HISTOGRAM_FEATURES, bins=20)


def box_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Exact box-plot statistics of sales, quantity, discount and profit."""
    return profiling.box_summary(_orders(spark, root), BOX_FEATURES)


def approx_box_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics with sketch-based quartiles, for very large inputs."""
    return profiling.approx_box_summary(_orders(spark, root), BOX_FEATURES)


def box_outliers_query(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose sales lies beyond the box-plot fences."""
    return profiling.box_outliers(_orders(spark, root), "sales", ["row_id"])


def column_profile_query(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL, NULL and exact distinct counts of every order-line column."""
    return profiling.column_profile(_orders(spark, root))


def approx_column_profile_query(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL and NULL counts with sketch-based distinct counts, for very large inputs."""
    return profiling.column_profile(_orders(spark, root), approximate=True)


# ---------------------------------------------------------------- expected results as DuckDB statements

_FINITE = "value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)"


def _long(features: list[str], cast: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS {cast}) AS value FROM store_orders" for c in features)


CATEGORY_DISTRIBUTION_SQL = f"""
SELECT feature, value, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM store_orders) AS percent
FROM ({_long(CATEGORY_FEATURES, 'VARCHAR')}) GROUP BY feature, value"""

NUMERIC_HISTOGRAM_SQL = f"""
WITH f AS (SELECT * FROM ({_long(HISTOGRAM_FEATURES, 'DOUBLE')}) WHERE {_FINITE}),
r AS (SELECT feature, min(value) AS mn, max(value) AS mx, (max(value) - min(value)) / 20 AS w FROM f GROUP BY feature),
bins AS (SELECT feature, mn, mx, w, unnest(CASE WHEN w = 0 THEN [1] ELSE range(1, 21) END) AS bin FROM r),
c AS (SELECT feature, CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((value - mn) / w) + 1, 20) END AS BIGINT) AS bin,
             count(*) AS n
      FROM f JOIN r USING (feature) GROUP BY 1, 2)
SELECT feature, CAST(bin AS INTEGER) AS bin,
       CASE WHEN w = 0 THEN mn ELSE mn + (bin - 1) * w END AS lower,
       CASE WHEN w = 0 THEN mx ELSE mn + bin * w END AS upper, coalesce(n, 0) AS count
FROM bins LEFT JOIN c USING (feature, bin)"""

BOX_SUMMARY_SQL = f"""
WITH f AS (SELECT * FROM ({_long(BOX_FEATURES, 'DOUBLE')}) WHERE {_FINITE}),
s AS (SELECT feature, count(*) AS n, min(value) AS mn, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS med, quantile_cont(value, 0.75) AS q3, max(value) AS mx
      FROM f GROUP BY feature)
SELECT s.feature, n, mn AS min, q1, med AS median, q3, mx AS max,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
FROM s JOIN f USING (feature) GROUP BY s.feature, n, mn, q1, med, q3, mx"""

BOX_OUTLIERS_SQL = """
WITH f AS (SELECT row_id, sales FROM store_orders
           WHERE sales IS NOT NULL AND NOT isnan(sales) AND NOT isinf(sales)),
q AS (SELECT quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.75) AS q3 FROM f)
SELECT row_id, sales FROM f, q WHERE sales < q1 - 1.5 * (q3 - q1) OR sales > q3 + 1.5 * (q3 - q1)"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM store_orders"
    for c in [f.name for f in STORE_ORDERS.fields] + ["snapshot_date"])
