"""Connected components of a graph given as links, without collecting it anywhere.

Alternates two steps until the links form stars.  In the first, every node
tells its greater neighbours the smallest node it knows; in the second, it
tells its smaller ones.  Long chains shrink by a constant factor each time, so
the number of passes grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.lake import materialize


def _star(links: DataFrame, to_greater: bool) -> DataFrame:
    seen = links.union(links.select("b", "a")).toDF("a", "b") if to_greater else links
    least = seen.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    told = seen.join(least, "a")
    if to_greater:
        told = told.where("b > a").select("b", "m")
    else:
        told = told.select("b", "m").union(least.select("a", "m"))
    return told.toDF("a", "b").where("a > b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the component's smallest node) for every linked node but the roots.

    ``links`` has two columns of one orderable type.  NULL ends, loops and
    repeated links are ignored; an empty table gives an empty result.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                      .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        now = materialize(_star(_star(now, True), False), "links")
    return now.toDF("node", "root")
