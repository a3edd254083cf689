"""How far each landed order batch differs in its values from the batch before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.sources.inputs import raw_table

NUMBERS = ("sales", "quantity", "discount", "profit")
TEXTS = ("category", "sub_region", "segment", "ship_mode")
#: Ranges of values whose running totals are computed side by side.
SLICES = 64


def _compared(counts: DataFrame, pairs: DataFrame, value: str) -> DataFrame:
    """For each value of a batch or the one before: the shares of both that have it."""
    totals = counts.groupBy("snapshot_date", "feature").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, ["snapshot_date", "feature"]).withColumn("share", F.col("n") / F.col("total")).drop("n", "total")
    now = shares.join(pairs, "snapshot_date").withColumn("before", F.lit(0.0))
    then = (shares.join(pairs.select(F.col("snapshot_date").alias("later"), F.col("previous_date").alias("snapshot_date")), "snapshot_date")
            .select(F.col("later").alias("snapshot_date"), "feature", value, F.lit(0.0).alias("share"), F.col("share").alias("before"),
                    F.col("snapshot_date").alias("previous_date")))
    return now.unionByName(then).groupBy("snapshot_date", "previous_date", "feature", value).agg(
        F.sum("share").alias("share"), F.sum("before").alias("before"))


def _greatest_gap(compared: DataFrame, cuts: DataFrame) -> DataFrame:
    """The largest difference between both running totals over the ordered values.

    Values are split into ranges that hold about equally many of them.  The totals of
    the ranges before come first, so that each range is added up by itself.
    """
    key = ["snapshot_date", "previous_date", "feature"]
    sliced = compared.join(cuts, "feature").withColumn("slice", F.size(F.filter("cuts", lambda c: c < F.col("number")))).drop("cuts")
    before = Window.partitionBy(*key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(*key, "slice").agg(F.sum(F.col("share") - F.col("before")).alias("gap")).select(
        *key, "slice", F.coalesce(F.sum("gap").over(before), F.lit(0.0)).alias("start"))
    running = Window.partitionBy(*key, "slice").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    gaps = sliced.withColumn("gap", F.sum(F.col("share") - F.col("before")).over(running)).join(starts, [*key, "slice"])
    return gaps.groupBy(*key).agg(F.max(F.abs(F.col("start") + F.col("gap"))).alias("distance"),
                                  F.sum("share").alias("now"), F.sum("before").alias("then"))


def order_batch_drift(orders: DataFrame) -> DataFrame:
    """One row per feature and batch but the first: its ``distance`` from the batch before, from 0 (alike) to 1.

    Numbers are compared by the largest difference between the shares of values
    up to any limit, texts by half the sum of the differences between shares.
    Only finite numbers count; a NULL text is a value.  The distance is NULL where
    a batch has nothing that counts.
    """
    earlier = F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))
    pairs = orders.select("snapshot_date").distinct().withColumn("previous_date", earlier).where(F.col("previous_date").isNotNull())

    def counted(columns: tuple[str, ...], kind: str, name: str) -> DataFrame:
        long = orders.select("snapshot_date", F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias(name)) for c in columns])).alias("f"))
        return long.groupBy("snapshot_date", "f.feature", f"f.{name}").agg(F.count("*").alias("n"))

    numbers = counted(NUMBERS, "double", "number").where(F.abs("number") < float("inf"))
    cuts = numbers.groupBy("feature").agg(F.percentile_approx("number", [k / SLICES for k in range(1, SLICES)], 1000).alias("cuts"))
    gaps = _greatest_gap(_compared(numbers, pairs, "number"), cuts).where((F.col("now") > 0) & (F.col("then") > 0))
    texts = _compared(counted(TEXTS, "string", "text"), pairs, "text").groupBy("snapshot_date", "previous_date", "feature").agg(
        (F.sum(F.abs(F.col("share") - F.col("before"))) / 2).alias("distance"))
    every = pairs.select("snapshot_date", "previous_date", F.explode(F.array(*map(F.lit, NUMBERS + TEXTS))).alias("feature"))
    found = gaps.select("snapshot_date", "feature", "distance").unionByName(texts.select("snapshot_date", "feature", "distance"))
    # Adding shares leaves rounding errors, which would make equal batches differ.
    distance = F.when(F.col("distance").isNotNull(), F.least(F.lit(1.0), F.round("distance", 12))).alias("distance")
    return every.join(found, ["snapshot_date", "feature"], "left").select("snapshot_date", "feature", "previous_date", distance)


def order_batch_drift_query(spark: SparkSession, root: str) -> DataFrame:
    return order_batch_drift(raw_table(spark, root, "store_orders"))


# The expected result as a DuckDB statement.
ORDER_BATCH_DRIFT_SQL = """
WITH days AS (
  SELECT * FROM (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
                 FROM (SELECT DISTINCT snapshot_date FROM store_orders)) WHERE previous_date IS NOT NULL),
long AS (FROM (SELECT snapshot_date, sales, CAST(quantity AS DOUBLE) AS quantity, discount, profit FROM store_orders)
         UNPIVOT INCLUDE NULLS (v FOR feature IN (sales, quantity, discount, profit))),
counts AS (SELECT snapshot_date, feature, v, count(*) AS n FROM long WHERE v IS NOT NULL AND isfinite(v) GROUP BY ALL),
numbers AS (
  SELECT d.snapshot_date, d.previous_date, c.feature, c.v,
         sum(CASE WHEN c.snapshot_date = d.snapshot_date THEN n ELSE 0 END) AS a, sum(CASE WHEN c.snapshot_date = d.previous_date THEN n ELSE 0 END) AS b
  FROM days d JOIN counts c ON c.snapshot_date IN (d.snapshot_date, d.previous_date) GROUP BY ALL),
running AS (
  SELECT snapshot_date, previous_date, feature, sum(a) OVER w AS a, sum(b) OVER w AS b, sum(a) OVER p AS ta, sum(b) OVER p AS tb
  FROM numbers WINDOW w AS (PARTITION BY snapshot_date, feature ORDER BY v), p AS (PARTITION BY snapshot_date, feature)),
texts AS (FROM (SELECT snapshot_date, category, sub_region, segment, ship_mode FROM store_orders)
          UNPIVOT INCLUDE NULLS (v FOR feature IN (category, sub_region, segment, ship_mode))),
text_counts AS (
  SELECT d.snapshot_date, d.previous_date, t.feature, t.v,
         count(*) FILTER (WHERE t.snapshot_date = d.snapshot_date) AS a, count(*) FILTER (WHERE t.snapshot_date = d.previous_date) AS b
  FROM days d JOIN texts t ON t.snapshot_date IN (d.snapshot_date, d.previous_date) GROUP BY ALL),
text_shares AS (SELECT *, sum(a) OVER p AS ta, sum(b) OVER p AS tb FROM text_counts WINDOW p AS (PARTITION BY snapshot_date, feature))
SELECT snapshot_date, feature, previous_date, max(abs(a / ta - b / tb)) AS distance FROM running WHERE ta > 0 AND tb > 0 GROUP BY ALL
UNION ALL SELECT snapshot_date, feature, previous_date, sum(abs(a / ta - b / tb)) / 2 FROM text_shares GROUP BY ALL"""
