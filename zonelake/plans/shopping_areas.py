"""Shopping areas: dense groups of shops, found by density clustering on a grid.

Cubes are so small that all shops in one are near each other.  A cube with
enough shops therefore needs no comparisons: all its shops are central and
belong together.  Only shops of sparser cubes are compared with those around
them.  Cubes are first joined where their first shops are near each other.
Only where different areas still lie side by side are their shops compared,
which is mostly settled by one shop for each part of a cube.  So a city block
with very many shops costs no more than its shops, and its cubes are spread
over all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.geo import chord_for_miles, haversine_miles, unit_vector
from zonelake.lake import Lake, materialize
from zonelake.operators.components import component_roots
from zonelake.operators.ranking import top_values
from zonelake.plans.markets import shop_positions
from zonelake.plans.sql_parts import CLEAN_SHOPS, haversine_sql, with_ctes
from zonelake.plans.trusted import clean_shops
from zonelake.sources.inputs import raw_table
from zonelake.sources.tables import overwrite_table, read_table

NEAR_MILES = 0.5
LEAST_SHOPS = 5
#: Each side of a cube is split into so many parts.
PARTS = 8


def _cell(side: float) -> Column:
    """The cube of the given side that holds a row's position on the unit sphere."""
    return F.struct(*[F.floor(v / F.lit(side)).alias(a) for a, v in zip("xyz", unit_vector("latitude", "longitude"))])


def _block_side(miles: float) -> float:
    return chord_for_miles(miles) * (1 + 1e-6)


def _away() -> Column:
    return haversine_miles("latitude", "longitude", "near_latitude", "near_longitude")


def _gridded(shops: DataFrame, miles: float) -> DataFrame:
    """Shops with their ``part``, ``cube`` (all shops in one are near each other) and ``block`` (as wide as near reaches)."""
    reach = chord_for_miles(miles)
    cube = reach / math.sqrt(3) * (1 - 1e-6)
    gridded = shops.withColumns({"part": _cell(cube / PARTS), "block": _cell(_block_side(miles))})
    return gridded.withColumn("cube", F.struct(*[F.floor(F.col(f"part.{a}") / PARTS).alias(a) for a in "xyz"]))


def _around(shops: DataFrame, miles: float) -> DataFrame:
    """Copies of the shops in every block that may hold a place at most ``miles`` away, with every column but ``block`` prefixed."""
    side = _block_side(miles)
    shifts = F.array(*[F.struct(*[F.lit(d).alias(a) for a, d in zip("xyz", (a, b, c))]) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    copies = shops.withColumn("shift", F.explode(shifts))
    gaps, heights, widths = [], [], []
    for axis, v in zip("xyz", unit_vector("latitude", "longitude")):
        shift, inside = F.col(f"shift.{axis}"), v / F.lit(side) - F.col(f"block.{axis}")
        gaps.append(F.when(shift > 0, 1 - inside).when(shift < 0, inside).otherwise(0.0))
        heights.append(v * (shift + 0.5 - inside))
        widths.append(F.abs(v) / 2)
    within_reach = sum(gap * gap for gap in gaps) <= 1
    # The ground is level over a few blocks, but for its curvature; blocks above or below it are empty.
    on_the_ground = F.abs(sum(heights)) <= sum(widths) + 6 * side
    block = F.struct(*[(F.col(f"block.{a}") + F.col(f"shift.{a}")).alias(a) for a in "xyz"])
    return copies.where(within_reach & on_the_ground).select(
        *[F.col(c).alias(f"near_{c}") for c in shops.columns if c != "block"], block.alias("block"))


def _near_pairs(left: DataFrame, right: DataFrame, miles: float) -> DataFrame:
    """Pairs from both sides at most ``miles`` apart, with their distance."""
    # There are several copies of each shop, so even those of a small table are too many to send to every task.
    return left.join(_around(right, miles).hint("merge"), "block").withColumn("miles", _away()).where(F.col("miles") <= miles)


def _side_by_side(central: DataFrame, miles: float) -> DataFrame:
    """The central shops that may have one of another ``area`` near them."""
    seen = _around(central.select("latitude", "longitude", "area", "block"), miles).groupBy("block").agg(
        F.min("near_area").alias("least"), F.max("near_area").alias("greatest"))
    return central.join(seen.where("least < greatest").select("block"), "block", "left_semi")


def _area_links(central: DataFrame, miles: float) -> DataFrame:
    """Pairs of areas that hold central shops near each other."""
    firsts = central.groupBy("area", "part").agg(F.min(F.struct("index", "latitude", "longitude")).alias("s")).select("area", "part", "s.*")
    # Shops within one part are at most this much farther apart than the parts' first shops.
    slack = 2 * miles / PARTS * (1 + 1e-6)
    firsts = firsts.withColumn("block", _cell(_block_side(miles + slack)))
    pairs = materialize(_near_pairs(firsts, firsts, miles + slack).where("area < near_area")
                        .select("area", "part", "near_area", "near_part", "miles"), "area-parts")
    settled = pairs.where(F.col("miles") <= miles).select("area", "near_area").distinct()
    spots = central.select("area", "part", "latitude", "longitude").distinct()
    others = spots.select(*[F.col(c).alias(f"near_{c}") for c in spots.columns])
    compared = (pairs.join(settled, ["area", "near_area"], "left_anti").join(spots, ["area", "part"]).join(others, ["near_area", "near_part"])
                .where(_away() <= miles).select("area", "near_area").distinct())
    return settled.union(compared)


def _with_areas(central: DataFrame, miles: float) -> DataFrame:
    """Central shops with their ``area``, the smallest index that a chain of near ones leads to."""
    cubes = materialize(central.groupBy("cube").agg(F.min(F.struct("index", "latitude", "longitude", "block")).alias("first")), "area-cubes")
    firsts = cubes.select("first.*")
    roots = component_roots(_near_pairs(firsts, firsts, miles).where("index < near_index").select("index", "near_index"))
    begun = cubes.join(roots, F.col("first.index") == F.col("node"), "left").select("cube", F.coalesce("root", "first.index").alias("area"))
    placed = materialize(central.join(begun, "cube"), "begun-areas")
    joined = component_roots(_area_links(_side_by_side(placed, miles), miles))
    return placed.join(joined, F.col("area") == F.col("node"), "left").withColumn("area", F.coalesce("root", "area"))


def area_members(shops: DataFrame, miles: float = NEAR_MILES, least: int = LEAST_SHOPS) -> DataFrame:
    """Every shop of an area: index, area, ``central``, latitude, longitude and shop type.

    A shop is central when ``least`` shops, itself included, are at most
    ``miles`` away.  Central shops near each other share an area, through chains
    of any length; other shops join the nearest central one within reach.  An
    area is named by the smallest index of its central shops.
    """
    positions = shop_positions(shops.where((F.col("latitude") != 0) | (F.col("longitude") != 0)))
    gridded = materialize(_gridded(positions, miles), "gridded-shops")
    sizes = gridded.groupBy("cube").agg(F.count("*").alias("size"))
    sized = gridded.join(sizes, "cube")
    dense, sparse = sized.where(F.col("size") >= least).drop("size"), sized.where(F.col("size") < least).drop("size")
    pairs = materialize(_near_pairs(sparse.select("index", "latitude", "longitude", "block"),
                                    gridded.select("index", "latitude", "longitude", "block"), miles)
                        .select("index", "near_index", "miles"), "near-shops")
    counted = pairs.groupBy("index").agg(F.count("*").alias("near"))
    judged = materialize(sparse.join(counted, "index").withColumn("central", F.col("near") >= least).drop("near")
                         .unionByName(dense.withColumn("central", F.lit(True))), "judged-shops")
    columns = ["index", "area", "central", "latitude", "longitude", "shop"]
    inner = _with_areas(judged.where("central"), miles).select(*columns)
    nearest = (pairs.join(judged.where(~F.col("central")).select("index"), "index")
               .join(inner.select(F.col("index").alias("near_index"), "area"), "near_index")
               .groupBy("index").agg(F.min_by("area", F.struct("miles", "near_index")).alias("area")))
    return inner.unionByName(judged.where(~F.col("central")).join(nearest, "index").select(*columns))


def shopping_areas(members: DataFrame) -> DataFrame:
    """One row per area: shops, central shops, mean position and most frequent shop type."""
    totals = members.groupBy("area").agg(F.count("*").alias("shops"), F.count_if("central").alias("central_shops"),
                                         F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    top = top_values(members, ["area"], "shop", 1).select("area", F.col("shop").alias("top_shop"))
    return totals.join(top, "area").select("area", "shops", "central_shops", "latitude", "longitude", "top_shop")


def shopping_areas_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Write the area of every shop that has one, and return the areas."""
    lake = lake or Lake.for_run(spark, "shopping_areas")
    path = lake.table("exploitation", "shop_areas")
    members = area_members(clean_shops(raw_table(spark, root, "shop_pages"), raw_table(spark, root, "zip_centroids")))
    overwrite_table(members, path)
    return shopping_areas(read_table(spark, path, members.schema))


# The expected result as a DuckDB statement.
SHOPPING_AREAS_SQL = with_ctes(CLEAN_SHOPS).replace("WITH ", "WITH RECURSIVE ", 1) + f""",
placed AS (
  SELECT "index", latitude, longitude, shop FROM clean_shops
  WHERE isfinite(latitude) AND isfinite(longitude) AND (latitude <> 0 OR longitude <> 0)
  QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY latitude, longitude, shop) = 1),
near AS (
  SELECT a."index" AS a, b."index" AS b, {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS miles
  FROM placed a JOIN placed b ON abs(a.latitude - b.latitude) < 0.01
  WHERE {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 0.5),
central AS (SELECT a AS c FROM near GROUP BY a HAVING count(*) >= 5),
links AS (SELECT a, b FROM near WHERE a IN (FROM central) AND b IN (FROM central)),
reached AS (SELECT c AS a, c AS b FROM central UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
areas AS (SELECT b AS "index", min(a) AS area FROM reached GROUP BY b),
joined AS (
  SELECT "index", area, true AS is_central FROM areas
  UNION ALL
  SELECT a, area, false FROM (
    SELECT n.a, r.area FROM near n JOIN areas r ON n.b = r."index" WHERE n.a NOT IN (FROM central)
    QUALIFY row_number() OVER (PARTITION BY n.a ORDER BY n.miles, n.b) = 1)),
typed AS (
  SELECT area, shop FROM joined JOIN placed USING ("index") GROUP BY area, shop
  QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, shop) = 1)
SELECT area, count(*) AS shops, count(*) FILTER (WHERE is_central) AS central_shops, avg(latitude) AS latitude,
       avg(longitude) AS longitude, any_value(typed.shop) AS top_shop
FROM joined JOIN placed USING ("index") JOIN typed USING (area) GROUP BY area"""
