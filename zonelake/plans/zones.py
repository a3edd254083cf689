"""One run through every zone: landing tables to formatted, trusted and exploitation tables.

Each step reads the tables the previous zone stored and overwrites its own,
so the zones are the only hand-over between steps and every table is cut
from its upstream lineage.  No step reads the table it writes.  A run
stopped anywhere and started again rewrites each table from its inputs, and
a second complete run rewrites the same rows: no table ever gains copies.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.lake import Lake, materialize
from zonelake.plans.formatted import load_income, load_order_batches, load_shops
from zonelake.plans.products import feature_table, map_table
from zonelake.plans.trusted import (
    CLEAN_SHOP_COLUMNS,
    check_features,
    clean_income,
    clean_orders,
    kept_beside,
    locate,
    orders_quarantine,
)
from zonelake.sources.inputs import raw_table
from zonelake.sources.tables import overwrite_table, read_table

ALL_DATASETS = ("income", "orders", "shops")
ALL_PRODUCTS = ("map", "features")


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    overwrite_table(df, path)
    return read_table(spark, path, df.schema)


def refresh_zones(
    spark: SparkSession, raw: dict[str, DataFrame], places: DataFrame, lake: Lake,
    datasets: tuple[str, ...] = ALL_DATASETS, products: tuple[str, ...] = ALL_PRODUCTS,
) -> DataFrame | None:
    """Carry the chosen datasets to the trusted zone, then build the chosen products.

    ``raw`` maps ``income``, ``orders`` and ``shops`` to their landed
    snapshot tables; ``places`` is the ZIP gazetteer used to impute shop
    postcodes.  Datasets not chosen keep their stored tables, and the
    products read whatever the trusted zone holds.  Returns the stored
    feature table when it is built.
    """
    unknown = set(datasets) - set(ALL_DATASETS) | set(products) - set(ALL_PRODUCTS)
    if unknown:
        raise ValueError(f"unknown datasets or products: {sorted(unknown)}")

    def income_branch() -> None:
        formatted = load_income(spark, raw["income"], lake)
        _store(spark, clean_income(formatted), lake.table("trusted", "income"))

    def orders_branch() -> None:
        formatted = load_order_batches(spark, raw["orders"], lake)
        trusted = _store(spark, clean_orders(formatted), lake.table("trusted", "orders"))
        _store(spark, orders_quarantine(formatted, kept_beside(formatted, trusted)), lake.table("quarantine", "orders"))

    def shops_branch() -> None:
        formatted = load_shops(spark, raw["shops"], lake)
        # Both the trusted table and the quarantine come from one pass over the checked features.
        checked = materialize(check_features(locate(formatted), places), "checked-shops")
        _store(spark, checked.where(F.col("reason").isNull()).select(*CLEAN_SHOP_COLUMNS), lake.table("trusted", "shops"))
        _store(spark, checked.where(F.col("reason").isNotNull()).select(
            "page_id", F.col("index").alias("objectid"), "reason"), lake.table("quarantine", "shops"))

    branches = {"income": income_branch, "orders": orders_branch, "shops": shops_branch}
    _run_concurrently([branches[d] for d in ALL_DATASETS if d in datasets])

    def trusted_table(name: str) -> DataFrame:
        return read_table(spark, lake.table("trusted", name))

    steps = []
    if "map" in products:
        steps.append(lambda: _store(spark, map_table(trusted_table("income"), trusted_table("shops")),
                                    lake.table("exploitation", "map")))
    if "features" in products:
        steps.append(lambda: _store(spark, feature_table(*map(trusted_table, ("income", "orders", "shops"))),
                                    lake.table("exploitation", "features")))
    _run_concurrently(steps)
    if "features" in products:
        return read_table(spark, lake.table("exploitation", "features"))
    return None


def _run_concurrently(steps: list) -> None:
    """Run independent steps as concurrent Spark jobs; the first failure is raised after all finish.

    The steps write different tables from different inputs, so their jobs
    can share the executors: one step's small stages no longer leave the
    cluster idle while it waits.
    """
    if len(steps) <= 1:
        for step in steps:
            step()
        return
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error


def refresh_zones_job(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    """Refresh every dataset and both products from the raw tables in ``root``; return the feature table."""
    lake = lake or Lake.for_run(spark, "refresh_zones")
    raw = {"income": raw_table(spark, root, "zip_income"), "orders": raw_table(spark, root, "store_orders"),
           "shops": raw_table(spark, root, "shop_pages")}
    return refresh_zones(spark, raw, raw_table(spark, root, "zip_centroids"), lake)
