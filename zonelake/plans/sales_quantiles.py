"""Quantiles of line sales over any range of days, from one stored summary per day.

A day's summary holds its number of lines and the sales at evenly spaced ranks.
Each stands for the same share of the day, so summaries of several days add up,
and days that are stored already are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.functions.dates import parse_month_day_year
from zonelake.lake import Lake
from zonelake.plans.trusted import clean_orders
from zonelake.sources.inputs import raw_table
from zonelake.sources.tables import overwrite_partitions, read_table

#: Ranks kept of each day.  A quantile over any days is at most 1 / POINTS (and a ten-thousandth) of their lines off.
POINTS = 128
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(orders: DataFrame) -> DataFrame:
    """One summary per order date of trusted lines with a valid date and finite sales."""
    dated = orders.select(parse_month_day_year("order_date").alias("day"), "sales").where(F.col("day").isNotNull() & (F.abs("sales") < float("inf")))
    ranks = [k / POINTS for k in range(1, POINTS + 1)]
    return dated.groupBy("day").agg(F.count("*").alias("lines"), F.percentile_approx("sales", ranks, 10_000).alias("points")).select("lines", "points", "day")


def range_quantiles(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Number of lines and quantiles for each range of days (``name``, ``first``, ``last``), from the summaries alone.

    Running totals of points fall short of those of lines by less than one point's share, which the limits allow for.
    """
    days = ranges.withColumn("day", F.explode(F.sequence("first", "last"))).select("name", "day")
    inside = days.join(summaries, "day").select("name", "lines", F.explode("points").alias("value"))
    running = Window.partitionBy("name").orderBy("value")
    added = (inside.groupBy("name", "value").agg(F.sum("lines").alias("weight"))
             .select("name", "value", F.sum("weight").over(running).alias("below"), F.sum("weight").over(Window.partitionBy("name")).alias("all")))
    return added.groupBy("name").agg(
        (F.max("all") / POINTS).cast("long").alias("n"),
        *[F.min(F.when(F.col("below") >= F.lit(q - 1 / POINTS) * F.col("all"), F.col("value"))).alias(p) for p, q in QUANTILES.items()])


def rolling_sales_quantiles(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For every summarised day, the quantiles over it and the days before, ``days`` in all."""
    ranges = summaries.select(F.col("day").alias("name"), F.date_sub("day", days - 1).alias("first"), F.col("day").alias("last"))
    return range_quantiles(summaries, ranges).withColumnRenamed("name", "day")


def rolling_sales_quantiles_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Store the daily summaries, one partition per month, and answer from them."""
    lake = lake or Lake.for_run(spark, "rolling_sales_quantiles")
    path = lake.table("exploitation", "daily_sales")
    summaries = daily_summaries(clean_orders(raw_table(spark, root, "store_orders")))
    overwrite_partitions(summaries.withColumn("month", F.trunc("day", "month")), path, ["month"])
    return rolling_sales_quantiles(read_table(spark, path).select("lines", "points", "day"))
