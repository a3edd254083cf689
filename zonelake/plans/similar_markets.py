"""ZIP codes whose mix of shop types is alike."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.lake import materialize
from zonelake.plans.products import keyed
from zonelake.plans.sql_parts import CLEAN_SHOPS, with_ctes, zip5_sql
from zonelake.plans.trusted import clean_shops
from zonelake.sources.inputs import raw_table

MOST_SIMILAR = 5
#: ZIP codes are compared in blocks of about this many.
BLOCK_ZIPS = 1000
#: Shop types that one step of a block's comparison takes.
TYPES_AT_ONCE = 4096


def shop_mixes(shops: DataFrame) -> DataFrame:
    """Per ZIP code: the shop types it has (``types``) and how many shops of each (``counts``)."""
    counted = keyed(shops).where(F.col("zipcode").isNotNull() & F.col("shop").isNotNull()).groupBy("zipcode", "shop").count()
    mixes = counted.groupBy("zipcode").agg(F.collect_list(F.struct("shop", "count")).alias("mix"))
    return mixes.select("zipcode", F.col("mix.shop").alias("types"), F.col("mix.count").alias("counts"))


def _most_similar(k: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def compare(blocks: tuple, mixes: pd.DataFrame) -> pd.DataFrame:
        mixes = mixes.sort_values("zipcode", ignore_index=True)
        zips, own = mixes["zipcode"].to_numpy(), mixes["block"].to_numpy()
        row = np.repeat(np.arange(len(mixes)), mixes["types"].map(len))
        kind = pd.factorize(np.concatenate(mixes["types"].to_list()))[0]
        count = np.concatenate(mixes["counts"].to_list()).astype(np.float64)
        products = np.zeros((len(mixes), len(mixes)))
        for start in range(0, kind.max() + 1, TYPES_AT_ONCE):
            part = (kind >= start) & (kind < start + TYPES_AT_ONCE)
            dense = np.zeros((len(mixes), min(TYPES_AT_ONCE, kind.max() + 1 - start)))
            dense[row[part], kind[part] - start] = count[part]
            products += dense @ dense.T
        size = np.sqrt(np.diag(products))
        similarity = np.round(products / np.outer(size, size), 9)
        # Two blocks: pairs across them; one block: all pairs of different ZIP codes.
        similarity[own[:, None] == own if blocks[0] != blocks[1] else np.eye(len(own), dtype=bool)] = 0
        order = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
        best = np.take_along_axis(similarity, order, axis=1)
        at = np.nonzero(best > 0)
        return pd.DataFrame({"zipcode": zips[at[0]], "similar_zipcode": zips[order[at]], "similarity": best[at]})

    return compare


def similar_zips(shops: DataFrame, k: int = MOST_SIMILAR, block_zips: int = BLOCK_ZIPS) -> DataFrame:
    """The ``k`` other ZIP codes whose numbers of shops per type have the greatest cosine with a ZIP's own.

    Popular types are found nearly everywhere, so nearly all ZIP codes have
    something in common.  They are compared block by block as matrices; each
    task holds two blocks and passes on only the best of each ZIP code.
    """
    mixes = materialize(shop_mixes(shops), "shop-mixes")
    blocks = 1 + mixes.count() // block_zips
    dealt = mixes.withColumn("block", F.pmod(F.xxhash64("zipcode"), F.lit(blocks)).cast("int"))
    copies = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = copies.select("zipcode", "types", "counts", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = pairs.groupBy("low", "high").applyInPandas(_most_similar(k), "zipcode string, similar_zipcode string, similarity double")
    best = Window.partitionBy("zipcode").orderBy(F.desc("similarity"), "similar_zipcode")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("zipcode", "rank", "similar_zipcode", "similarity")


def similar_zips_query(spark: SparkSession, root: str) -> DataFrame:
    return similar_zips(clean_shops(raw_table(spark, root, "shop_pages"), raw_table(spark, root, "zip_centroids")))


SIMILAR_ZIPS_SQL = with_ctes(CLEAN_SHOPS) + f""",
counted AS (SELECT {zip5_sql('zipcode')} AS zipcode, shop, CAST(count(*) AS DOUBLE) AS n FROM clean_shops GROUP BY ALL),
sizes AS (SELECT zipcode, sqrt(sum(n * n)) AS size FROM counted GROUP BY ALL),
products AS (
  SELECT a.zipcode, b.zipcode AS similar_zipcode, sum(a.n * b.n) AS product
  FROM counted a JOIN counted b ON a.shop = b.shop AND a.zipcode <> b.zipcode GROUP BY ALL),
similarities AS (
  SELECT p.zipcode, similar_zipcode, round(product / (a.size * b.size), 9) AS similarity
  FROM products p JOIN sizes a ON a.zipcode = p.zipcode JOIN sizes b ON b.zipcode = similar_zipcode)
SELECT zipcode, CAST(row_number() OVER (PARTITION BY zipcode ORDER BY similarity DESC, similar_zipcode) AS INTEGER) AS rank,
       similar_zipcode, similarity
FROM similarities WHERE similarity > 0 QUALIFY rank <= {MOST_SIMILAR}"""
