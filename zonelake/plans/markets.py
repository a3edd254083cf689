"""Markets around shops: the nearest ZIP codes of each shop, and incomes filled in from neighbouring ZIP codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.postcodes import income_zip_key
from zonelake.operators.nearest import nearest_places
from zonelake.plans.sql_parts import CLEAN_SHOPS, LATEST_INCOME, haversine_sql, with_ctes
from zonelake.plans.trusted import clean_shops
from zonelake.sources.inputs import latest_snapshot, raw_table

NEAREST = 5
#: Distances below this many miles weigh like this one.
LEAST_MILES = 0.001


def _finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def zip_incomes(income: DataFrame) -> DataFrame:
    """Mean non-NULL total income per five-digit ZIP code of the latest snapshot; repeated rows count."""
    return latest_snapshot(income).groupBy(income_zip_key("zipcode").alias("zipcode")).agg(F.avg("total_income").alias("income"))


def shop_positions(shops: DataFrame) -> DataFrame:
    """One position per shop id: the smallest of its rows with finite coordinates."""
    return (shops.where(_finite(F.col("latitude")) & _finite(F.col("longitude")))
            .groupBy("index").agg(F.min(F.struct("latitude", "longitude", "shop")).alias("p")).select("index", "p.*"))


def shop_catchments(shops: DataFrame, centroids: DataFrame, income: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest ZIP codes of every shop, with their residents and their income weighted by residents."""
    places = centroids.join(zip_incomes(income), "zipcode", "left").select("zipcode", "lat", "lon", "population", "income")
    near = nearest_places(shop_positions(shops), places, ["index"], k, carry=("population", "income"))

    def total(value) -> Column:
        return F.aggregate("nearest", F.lit(0.0), lambda sum_, z: sum_ + F.coalesce(value(z), F.lit(0.0)))

    residents = total(lambda z: F.when(z["income"].isNotNull(), z["population"].cast("double")))
    earned = total(lambda z: z["income"] * z["population"])
    return near.select(
        "index", F.transform("nearest", lambda z: z["zipcode"]).alias("zipcodes"), F.element_at("nearest", -1)["miles"].alias("reach_miles"),
        F.aggregate("nearest", F.lit(0).cast("bigint"), lambda sum_, z: sum_ + z["population"]).alias("population"),
        F.when(residents != 0, earned / residents).alias("average_income"))


def estimate_missing_income(income: DataFrame, centroids: DataFrame, k: int = NEAREST) -> DataFrame:
    """Reported and estimated income of every ZIP code.

    The estimate is the mean income of the ``k`` nearest other ZIP codes that
    report one, weighted by the inverse square of the distance.  A ZIP's own
    income never enters its estimate, so the two can be compared.
    """
    reported = centroids.join(zip_incomes(income).where(_finite(F.col("income"))), "zipcode", "left").select("zipcode", "lat", "lon", "income")
    near = nearest_places(reported.select("zipcode", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")),
                          reported.where(F.col("income").isNotNull()).withColumnRenamed("zipcode", "other"),
                          ["zipcode"], k + 1, place_id="other", carry=("income",))
    others = near.select("zipcode", F.slice(F.filter("nearest", lambda z: z["other"] != F.col("zipcode")), 1, k).alias("others"))

    def total(value) -> Column:
        return F.aggregate("others", F.lit(0.0), lambda sum_, z: sum_ + value(z) / F.pow(F.greatest(z["miles"], F.lit(LEAST_MILES)), 2))

    estimated = others.select("zipcode", F.when(F.size("others") > 0, total(lambda z: z["income"]) / total(lambda z: F.lit(1.0))).alias("estimated_income"))
    return reported.join(estimated, "zipcode", "left").select(
        "zipcode", F.col("income").alias("reported_income"), "estimated_income", F.coalesce("income", "estimated_income").alias("average_income"))


# ---------------------------------------------------------------- entry points

def shop_catchments_query(spark: SparkSession, root: str) -> DataFrame:
    centroids = raw_table(spark, root, "zip_centroids")
    return shop_catchments(clean_shops(raw_table(spark, root, "shop_pages"), centroids), centroids, raw_table(spark, root, "zip_income"))


def estimate_missing_income_query(spark: SparkSession, root: str) -> DataFrame:
    return estimate_missing_income(raw_table(spark, root, "zip_income"), raw_table(spark, root, "zip_centroids"))


# ---------------------------------------------------------------- expected results as DuckDB statements

_INCOMES = """incomes AS (
  SELECT CASE WHEN length(CAST(zipcode AS VARCHAR)) < 5 THEN lpad(CAST(zipcode AS VARCHAR), 5, '0') ELSE CAST(zipcode AS VARCHAR) END AS zipcode,
         avg(total_income) AS income
  FROM latest_income GROUP BY 1)"""

SHOP_CATCHMENTS_SQL = with_ctes(CLEAN_SHOPS, LATEST_INCOME, _INCOMES) + f""",
spots AS (
  SELECT "index", latitude, longitude FROM clean_shops WHERE isfinite(latitude) AND isfinite(longitude)
  QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY latitude, longitude) = 1),
near AS (
  SELECT s."index", z.zipcode, z.population, i.income, {haversine_sql('s.latitude', 's.longitude', 'z.lat', 'z.lon')} AS miles
  FROM spots s CROSS JOIN zip_centroids z LEFT JOIN incomes i ON i.zipcode = z.zipcode
  QUALIFY row_number() OVER (PARTITION BY s."index" ORDER BY miles, z.zipcode) <= 5)
SELECT "index", list(zipcode ORDER BY miles, zipcode) AS zipcodes, max(miles) AS reach_miles, CAST(sum(population) AS BIGINT) AS population,
       sum(income * population) / nullif(sum(population) FILTER (WHERE income IS NOT NULL), 0) AS average_income
FROM near GROUP BY 1"""

ESTIMATE_MISSING_INCOME_SQL = with_ctes(LATEST_INCOME, _INCOMES) + f""",
reported AS (SELECT z.*, CASE WHEN isfinite(i.income) THEN i.income END AS income FROM zip_centroids z LEFT JOIN incomes i USING (zipcode)),
near AS (
  SELECT a.zipcode, b.income, greatest(0.001, {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')}) AS miles
  FROM reported a JOIN reported b ON a.zipcode <> b.zipcode AND b.income IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.zipcode ORDER BY {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')}, b.zipcode) <= 5),
estimated AS (SELECT zipcode, sum(income / miles ** 2) / sum(1 / miles ** 2) AS estimated_income FROM near GROUP BY zipcode)
SELECT zipcode, income AS reported_income, estimated_income, coalesce(income, estimated_income) AS average_income
FROM reported LEFT JOIN estimated USING (zipcode)"""
