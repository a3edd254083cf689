"""Mistyped postal codes mended with the gazetteer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _folded(text: str) -> Column:
    return F.lower(F.trim(text))


def _shortened(code: str) -> Column:
    """The code itself and every text that one missing character leaves of it; codes one typing error apart share one."""
    places = F.sequence(F.lit(1), F.length(code))
    left = F.transform(places, lambda k: F.concat(F.substring(code, F.lit(1), k - 1), F.substring(code, k + 1, F.length(code))))
    return F.array_distinct(F.when(F.length(code) > 0, F.array_append(left, F.col(code))).otherwise(F.array(F.col(code))))


def _swapped(a: str, b: str) -> Column:
    """Whether two neighbouring characters of ``a`` change places in ``b``."""
    def swap(k: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), k - 1), F.substring(a, k + 1, F.lit(1)), F.substring(a, k, F.lit(1)), F.substring(a, k + 2, F.length(a)))

    return (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(a) - 1)), lambda k: swap(k) == F.col(b))


def repair_postcodes(lines: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per line whose code (``typed``) the gazetteer lacks: row_id, typed and the repaired ``zipcode``.

    Candidates are ZIP codes of the line's state one typing error away: one
    character replaced, missing or added, or two neighbours swapped.  If several
    fit, the line's city decides; the repair is NULL unless one is left.
    ``lines`` has row_id, typed, state and city.
    """
    unknown = lines.join(centroids.select(F.col("zipcode").alias("typed")), "typed", "left_anti")
    asked = unknown.select("typed", _folded("state").alias("region"), _folded("city").alias("town")).distinct()
    places = centroids.select("zipcode", _folded("state").alias("region"), _folded("place_name").alias("place"))
    longest = places.select(F.max(F.length("zipcode"))).scalar()
    sought = asked.where(F.length("typed") <= longest + 1).withColumn("part", F.explode(_shortened("typed")))
    near = (F.levenshtein("typed", "zipcode") == 1) | _swapped("typed", "zipcode")
    found = (sought.join(places.withColumn("part", F.explode(_shortened("zipcode"))), ["region", "part"]).where(near)
             .select("typed", "region", "town", "zipcode", (F.col("place") == F.col("town")).alias("here")).distinct())
    only = lambda codes: F.when(F.size(codes) == 1, F.get(codes, F.lit(0)))
    repairs = found.groupBy("typed", "region", "town").agg(
        F.collect_set("zipcode").alias("all"), F.collect_set(F.when(F.col("here"), F.col("zipcode"))).alias("here")).select(
        "typed", "region", "town", F.when(F.size("all") == 1, only(F.col("all"))).otherwise(only(F.col("here"))).alias("zipcode"))
    repairs = repairs.withColumnRenamed("typed", "code")
    same = (F.col("typed") == F.col("code")) & (_folded("state") == F.col("region")) & _folded("city").eqNullSafe(F.col("town"))
    return unknown.select("row_id", "typed", "state", "city").join(repairs, same, "left").select("row_id", "typed", "zipcode")
