"""Radius and nearest-neighbour joins between points and places on the sphere.

Each point and place is mapped to a unit vector and the vector to a cube of
side ``chord(radius)``.  Two points within the radius differ by at most one
cube per axis, so copying every *place* into its own and the 26 adjacent
cubes and equi-joining the *points* on their own cube finds every pair within
the radius exactly, with no nested-loop join.  The copied side is the place
table (a gazetteer), which grows with the number of places, not with the data.

The nearest places are sought in nested grids instead, whose cells double in
size from level to level, so that dense and empty regions both need few pairs.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions.geo import chord_for_miles, haversine_miles, unit_vector
from zonelake.lake import materialize

_NEIGHBOURS = list(itertools.product((-1, 0, 1), repeat=3))
# Largest number of copied place rows (places x 27 cells) sent to every executor; beyond it the join shuffles.
BROADCAST_PLACE_ROWS = 2_000_000
# Level of the smallest nested grid cells, about two miles wide; each level below it doubles the width.
FINEST = 13


def _cells(lat: str, lon: str, side: float) -> list:
    x, y, z = unit_vector(lat, lon)
    return [F.floor(v / F.lit(side)).alias(n) for v, n in zip((x, y, z), ("_cx", "_cy", "_cz"))]


def radius_pairs(
    points: DataFrame, places: DataFrame, radius_miles: float,
    point_lat: str = "latitude", point_lon: str = "longitude",
    place_lat: str = "lat", place_lon: str = "lon", distance: str = "miles",
    broadcast_rows: int = BROADCAST_PLACE_ROWS,
) -> DataFrame:
    """Every (point, place) pair at most ``radius_miles`` apart, with the distance.

    Column names of the two inputs must not overlap.  Points with a NULL
    coordinate match nothing.  The copied places are broadcast only when
    their count (places are counted once, a small job) times 27 is at most
    ``broadcast_rows``; otherwise both sides are shuffled on the cell and a
    crowded cell is split by adaptive skew handling.
    """
    side = chord_for_miles(radius_miles) * (1.0 + 1e-9)
    pts = points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull()).select(
        "*", *_cells(point_lat, point_lon, side)
    )
    shifts = F.array(*[F.struct(F.lit(a).alias("_dx"), F.lit(b).alias("_dy"), F.lit(c).alias("_dz"))
                       for a, b, c in _NEIGHBOURS])
    plc = (
        places.where(F.col(place_lat).isNotNull() & F.col(place_lon).isNotNull())
        .select("*", *_cells(place_lat, place_lon, side))
        .select("*", F.inline(shifts))
        .withColumns({"_cx": F.col("_cx") + F.col("_dx"), "_cy": F.col("_cy") + F.col("_dy"),
                      "_cz": F.col("_cz") + F.col("_dz")})
        .drop("_dx", "_dy", "_dz")
    )
    plc = F.broadcast(plc) if places.count() * len(_NEIGHBOURS) <= broadcast_rows else plc.hint("merge")
    joined = pts.join(plc, ["_cx", "_cy", "_cz"], "inner").drop("_cx", "_cy", "_cz")
    return joined.withColumn(
        distance, haversine_miles(point_lat, point_lon, place_lat, place_lon)
    ).where(F.col(distance) <= F.lit(float(radius_miles)))


def _at_levels(df: DataFrame) -> DataFrame:
    """One row for each level of the nested grids, with the cell (``x``, ``y``, ``z``) that holds the row there."""
    levels = df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST))))
    return levels.withColumns({axis: F.expr(f"shiftright({axis}, {FINEST} - level)") for axis in "xyz"})


def _candidates(cells: DataFrame, places: DataFrame, k: int, within_miles: float | None) -> DataFrame:
    """For each finest cell (column ``cell``): every place that may be among the ``k`` nearest of a point in it.

    The smallest grid cell around it that holds k places gives a first bound.  The
    k-th nearest place to the cell's centre, and the cell's own size, then tell
    how far such places can lie, and so in which grid its 27 neighbours hold them all.
    """
    size = 4.0 / 2 ** FINEST
    half = size * math.sqrt(3) / 2
    nested = _at_levels(places)
    away = F.sqrt(sum((F.col(f"u{a}") - ((F.col(f"cell.{a}") + 0.5) * size - 1.5)) ** 2 for a in "xyz"))
    grid = ["level", "x", "y", "z"]
    crowded = nested.groupBy(*grid).count().where(F.col("count") >= k).select(*grid)
    own = _at_levels(cells.select("cell", "cell.*")).join(crowded, grid)
    smallest = own.groupBy("cell").agg(F.max(F.struct(*grid)).alias("g")).select("cell", "g.*")
    ranks = Window.partitionBy("cell").orderBy("away")
    kth = (smallest.join(nested, grid).select("cell", away.alias("away")).withColumn("rank", F.row_number().over(ranks))
           .where(F.col("rank") <= F.lit(k)).groupBy("cell").agg(F.max("away").alias("kth")))
    reach = F.coalesce(F.col("kth") + 2 * half, F.lit(4.0))
    if within_miles is not None:
        reach = F.least(reach, F.lit(chord_for_miles(within_miles) + half))
    shifts = F.array(*[F.struct(*[F.lit(d).alias(f"d{a}") for a, d in zip("xyz", shift)]) for shift in _NEIGHBOURS])
    around = (cells.join(kth, "cell", "left").select("cell", (reach * (1 + 1e-9)).alias("reach"))
              .withColumn("level", F.least(F.lit(FINEST), F.greatest(F.lit(0), F.floor(F.log2(4 / F.col("reach"))).cast("int"))))
              .select("*", F.inline(shifts)))
    around = around.select("cell", "reach", "level", *[F.expr(f"shiftright(cell.{a}, {FINEST} - level) + d{a}").alias(a) for a in "xyz"])
    return around.join(nested, grid).where(away <= F.col("reach")).drop("reach", *grid, "ux", "uy", "uz")


def nearest_places(
    points: DataFrame, places: DataFrame, key: list[str], k: int, within_miles: float | None = None,
    place_id: str = "zipcode", carry: tuple[str, ...] = (), point_lat: str = "latitude", point_lon: str = "longitude",
    place_lat: str = "lat", place_lon: str = "lon", distance: str = "miles",
) -> DataFrame:
    """For each point key, its ``k`` nearest places: an array ``nearest`` of (distance, place id, carried columns).

    The array is ordered by distance, equal distances by place id, and shorter
    where fewer places exist or lie within ``within_miles``; keys without any
    are absent, and so are points without finite coordinates.  Searching is done
    once per small grid cell that holds points, however many those are; a point
    is then compared only with the few places that may be nearest in its cell.
    """
    def cell(lat: str, lon: str) -> list:
        return [F.floor((v + 1.5) / (4.0 / 2 ** FINEST)).cast("int").alias(a) for a, v in zip("xyz", unit_vector(lat, lon))]

    def finite(df: DataFrame, lat: str, lon: str) -> DataFrame:
        return df.where((F.abs(lat) < float("inf")) & (F.abs(lon) < float("inf")))

    point_cols = list(dict.fromkeys([*key, point_lat, point_lon]))
    spots = materialize(finite(points, point_lat, point_lon).select(*point_cols).distinct()
                        .withColumn("cell", F.struct(*cell(point_lat, point_lon))), "lookup-points")
    located = finite(places, place_lat, place_lon).select(
        F.struct(place_id, *carry).alias("place"), F.col(place_lat).alias("place_lat"), F.col(place_lon).alias("place_lon"),
        *[v.alias(f"u{a}") for a, v in zip("xyz", unit_vector(place_lat, place_lon))], *cell(place_lat, place_lon))
    pairs = spots.join(_candidates(spots.select("cell").distinct(), located, k, within_miles), "cell").withColumn(
        distance, haversine_miles(point_lat, point_lon, "place_lat", "place_lon"))
    if within_miles is not None:
        pairs = pairs.where(F.col(distance) <= F.lit(float(within_miles)))
    found = F.struct(distance, *[F.col("place").getField(c).alias(c) for c in (place_id, *carry)])
    if k == 1:
        return pairs.groupBy(*key).agg(F.array(F.min(found)).alias("nearest"))
    return pairs.groupBy(*key).agg(F.slice(F.array_sort(F.collect_list(found)), 1, k).alias("nearest"))


def nearest_place(
    points: DataFrame, places: DataFrame, key: list[str], radius_miles: float,
    place_id: str = "zipcode", point_lat: str = "latitude", point_lon: str = "longitude",
    place_lat: str = "lat", place_lon: str = "lon", distance: str = "miles",
) -> DataFrame:
    """For each point key, the nearest place within the radius: key, ``place_id``, distance.

    Equal distances go to the smaller place id.  Keys with no place in range are absent.
    """
    found = nearest_places(points, places, key, 1, radius_miles, place_id, (), point_lat, point_lon, place_lat, place_lon, distance)
    return found.select(*key, F.col("nearest")[0][place_id].alias(place_id), F.col("nearest")[0][distance].alias(distance))


def impute_nearest(
    df: DataFrame, target: str, places: DataFrame, radius_miles: float, place_id: str = "zipcode",
    point_lat: str = "latitude", point_lon: str = "longitude", place_lat: str = "lat",
    place_lon: str = "lon", drop_unmatched: bool = True,
) -> DataFrame:
    """Fill NULL ``target`` values from the nearest place within the radius.

    Only rows whose target is NULL are looked up, once per distinct point;
    rows with a value (empty text included) keep it.  Rows still NULL are
    dropped unless ``drop_unmatched`` is false.
    """
    have = df.where(F.col(target).isNotNull())
    missing = df.where(F.col(target).isNull())
    found = nearest_place(missing, places, [point_lat, point_lon], radius_miles, place_id,
                          point_lat, point_lon, place_lat, place_lon).select(
        point_lat, point_lon, F.col(place_id).alias("_found"))
    how = "inner" if drop_unmatched else "left"
    filled = missing.join(found, [point_lat, point_lon], how).withColumn(
        target, F.col("_found")).select(*df.columns)
    return have.unionByName(filled)
