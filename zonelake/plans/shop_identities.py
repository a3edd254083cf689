"""One lasting key per shop, although the map service recorded some shops under several ids."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions.geo import chord_for_miles, haversine_miles, mercator_latitude, mercator_longitude, unit_vector
from zonelake.lake import materialize
from zonelake.operators.components import component_roots
from zonelake.sources.inputs import raw_table, shop_features

SAME_PLACE_MILES = 0.03


def _cube(side: float) -> Column:
    """The cube of the given side that holds the unit vector of a row's position."""
    axes = unit_vector("latitude", "longitude")
    return F.struct(*[F.floor(v / F.lit(side)).alias(n) for v, n in zip(axes, "xyz")])


def named_places(features: DataFrame) -> DataFrame:
    """Distinct objectid, name (lower case, trimmed) and position of the features that have all of them."""
    def finite(c: str) -> Column:
        return F.abs(c) < F.lit(float("inf"))

    located = features.where(finite("x") & finite("y") & ~((F.col("x") == 0) & (F.col("y") == 0)))
    return located.select("objectid", F.lower(F.trim("name")).alias("name"), mercator_latitude("y").alias("latitude"),
                          mercator_longitude("x").alias("longitude")).where(F.col("name") != "").distinct()


def same_shop_links(places: DataFrame, miles: float = SAME_PLACE_MILES) -> DataFrame:
    """Links between ids with one name at most ``miles`` apart; ids may be linked through others.

    Places in one small cube are all close enough, so each is linked to the
    cube's smallest id instead of to every other one.  Only places of
    different small cubes are compared, within neighbouring larger cubes.
    """
    reach = chord_for_miles(miles)
    cubed = places.withColumn("small", _cube(reach / math.sqrt(3) * (1 - 1e-6)))
    firsts = cubed.groupBy("name", "small").agg(F.min("objectid").alias("first"))
    within = cubed.join(firsts, ["name", "small"]).select(F.col("objectid").alias("a"), F.col("first").alias("b"))

    spots = cubed.select("name", "small", "latitude", "longitude").distinct().join(firsts, ["name", "small"]).select(
        "name", "first", "latitude", "longitude", _cube(reach * (1 + 1e-6)).alias("cube"))
    shifts = F.array(*[F.struct(*[F.lit(d).alias(n) for d, n in zip((a, b, c), ("dx", "dy", "dz"))])
                       for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    around = spots.select("name", F.col("first").alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "cube",
                          F.inline(shifts))
    around = around.withColumn("cube", F.struct((F.col("cube.x") + F.col("dx")).alias("x"), (F.col("cube.y") + F.col("dy")).alias("y"),
                                                (F.col("cube.z") + F.col("dz")).alias("z"))).drop("dx", "dy", "dz")
    across = spots.join(around, ["name", "cube"]).where(
        (F.col("first") > F.col("other")) & (haversine_miles("latitude", "longitude", "lat", "lon") <= miles))
    return within.union(across.select("first", "other")).where("a != b").distinct()


def resolve_shop_identities(pages: DataFrame) -> DataFrame:
    """Every shop id of every fetch with its ``shop_key`` and the number of ids that share it.

    Two ids are one shop if their names are equal and their positions at most
    0.03 miles apart, or if other ids connect them.  The key is the smallest
    id of the group.  Features without a name or a position keep their own id.
    """
    features = shop_features(pages).where(F.col("objectid").isNotNull())
    roots = component_roots(same_shop_links(materialize(named_places(features), "named-places")))
    keyed = features.select("objectid").distinct().join(roots, F.col("objectid") == F.col("node"), "left").select(
        "objectid", F.coalesce("root", "objectid").alias("shop_key"))
    members = keyed.groupBy("shop_key").agg(F.count("*").alias("members"))
    return keyed.join(members, "shop_key").select("objectid", "shop_key", "members")


def resolve_shop_identities_query(spark: SparkSession, root: str) -> DataFrame:
    return resolve_shop_identities(raw_table(spark, root, "shop_pages"))
