"""The map layer as web-map tiles, so that it can be drawn at any size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.postcodes import zip5
from zonelake.lake import Lake
from zonelake.plans.products import average_income
from zonelake.plans.sql_parts import CLEAN_SHOPS, LATEST_INCOME, with_ctes, zip5_sql
from zonelake.plans.trusted import clean_shops
from zonelake.sources.inputs import raw_table
from zonelake.sources.tables import overwrite_table, read_table

MAX_ZOOM = 12


def _tile(share: Column, zoom: int) -> Column:
    """The tile at which a share (0 to 1) of the map's width or height lies."""
    n = 2 ** zoom
    return F.floor(F.greatest(F.lit(0.0), F.least(F.lit(n - 1.0), share * n)))


def map_tiles(shops: DataFrame, income: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Shops, mean income and most frequent shop type per tile, for each zoom from 0 to ``max_zoom``.

    Shops are counted once, per type in the finest tiles; the coarser tiles
    add those counts up, since each holds whole finer ones.
    """
    lat = F.radians("latitude")
    height = F.signum(lat) * F.log(F.tan(F.abs(lat)) + 1 / F.cos(lat))
    finite = (F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf"))
    per_zip = shops.where(finite).select(
        zip5("zipcode").alias("zipcode"), "shop", _tile((F.col("longitude") + 180) / 360, max_zoom).alias("x"),
        _tile((1 - height / math.pi) / 2, max_zoom).alias("y")).groupBy("zipcode", "shop", "x", "y").agg(F.count("*").alias("n"))
    known = F.when(F.col("average_income").isNotNull(), F.col("n"))
    finest = per_zip.join(average_income(income), "zipcode", "left").groupBy("x", "y", "shop").agg(
        F.sum("n").alias("n"), F.sum(F.col("average_income") * F.col("n")).alias("income"), F.sum(known).alias("known"))
    zoomed = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    width = F.pow(F.lit(2.0), F.lit(max_zoom) - F.col("zoom"))
    per_type = zoomed.groupBy("zoom", F.floor(F.col("x") / width).cast("int").alias("tile_x"),
                              F.floor(F.col("y") / width).cast("int").alias("tile_y"), "shop").agg(
        *[F.sum(c).alias(c) for c in ("n", "income", "known")])
    return per_type.groupBy("zoom", "tile_x", "tile_y").agg(
        F.sum("n").alias("shops"), (F.sum("income") / F.sum("known")).alias("average_income"),
        F.min(F.struct(-F.col("n"), "shop")).getField("shop").alias("top_shop"))


def map_tiles_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Write the exploitation map tile table (overwriting) and return it."""
    lake = lake or Lake.for_run(spark, "map_tiles")
    shops = clean_shops(raw_table(spark, root, "shop_pages"), raw_table(spark, root, "zip_centroids"))
    tiles = map_tiles(shops, raw_table(spark, root, "zip_income"))
    path = lake.table("exploitation", "map_tiles")
    overwrite_table(tiles, path)
    return read_table(spark, path, tiles.schema)


MAP_TILES_SQL = with_ctes(LATEST_INCOME, CLEAN_SHOPS, f"""inc AS (
  SELECT {zip5_sql('zipcode')} AS z, avg(total_income) AS income FROM latest_income GROUP BY 1),
placed AS (
  SELECT zoom, shop, income,
         CAST(greatest(0, least(n - 1, floor(n * (longitude + 180) / 360))) AS INTEGER) AS tile_x,
         CAST(greatest(0, least(n - 1, floor(n * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2))) AS INTEGER) AS tile_y
  FROM clean_shops LEFT JOIN inc ON z = {zip5_sql('zipcode')}
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS zoom, pow(2, range) AS n FROM range(13))
  WHERE isfinite(latitude) AND isfinite(longitude)),
types AS (
  SELECT zoom, tile_x, tile_y, shop FROM placed GROUP BY zoom, tile_x, tile_y, shop
  QUALIFY row_number() OVER (PARTITION BY zoom, tile_x, tile_y ORDER BY count(*) DESC, shop) = 1)""") + """
SELECT zoom, tile_x, tile_y, count(*) AS shops, avg(income) AS average_income, any_value(types.shop) AS top_shop
FROM placed JOIN types USING (zoom, tile_x, tile_y) GROUP BY ALL"""
