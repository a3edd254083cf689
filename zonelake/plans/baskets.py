"""Market baskets: products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.lake import materialize
from zonelake.plans.sql_parts import CLEAN_ORDERS, with_ctes
from zonelake.plans.trusted import clean_orders
from zonelake.sources.inputs import raw_table


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Every pair of products that some order holds, with how many orders hold both and either.

    ``lift`` tells how much more often they meet than if orders were filled at
    random.  A product counts once per order; lines without an order or product
    id are left out.  The lines of an order meet in a join, which adaptive
    execution splits where one order is very long.
    """
    baskets = materialize(orders.select("order_id", "product_id").dropna().distinct(), "baskets")
    held = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = baskets.agg(F.countDistinct("order_id")).first()[0]
    first = baskets.select("order_id", F.col("product_id").alias("product_1"))
    second = baskets.select("order_id", F.col("product_id").alias("product_2"))
    pairs = first.join(second, "order_id").where("product_1 < product_2").groupBy("product_1", "product_2").agg(F.count("*").alias("orders"))
    for side in ("1", "2"):
        pairs = pairs.join(held.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders") * F.lit(float(total)) / (F.col("orders_1").cast("double") * F.col("orders_2"))
    return pairs.select("product_1", "product_2", "orders", "orders_1", "orders_2", lift.alias("lift"))


def products_bought_together_query(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(clean_orders(raw_table(spark, root, "store_orders")))


PRODUCTS_BOUGHT_TOGETHER_SQL = with_ctes(CLEAN_ORDERS) + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM clean_orders),
held AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_1, b.product_id AS product_2, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_1, product_2, p.orders, x.orders AS orders_1, y.orders AS orders_2,
       CAST(p.orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM pairs p JOIN held x ON x.product_id = product_1 JOIN held y ON y.product_id = product_2"""
