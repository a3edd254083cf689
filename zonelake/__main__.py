"""Command line: ``python -m zonelake refresh --raw <folder> --lake <folder> [--datasets ...] [--products ...]``.

Reads the raw tables (``<raw>/<table>.parquet``), refreshes the chosen
datasets and products into the lake and prints the feature-table row count.
Master, memory and ``spark.checkpoint.dir`` come from the usual Spark
configuration (spark-defaults.conf or spark-submit options).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from zonelake.lake import Lake
from zonelake.plans.zones import ALL_DATASETS, ALL_PRODUCTS, refresh_zones
from zonelake.sources.inputs import raw_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="zonelake")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="carry raw tables through the zones to the products")
    refresh.add_argument("--raw", required=True, help="folder holding <table>.parquet raw tables")
    refresh.add_argument("--lake", required=True, help="lake root; one folder per zone is kept below it")
    refresh.add_argument("--datasets", nargs="*", default=list(ALL_DATASETS), choices=ALL_DATASETS)
    refresh.add_argument("--products", nargs="*", default=list(ALL_PRODUCTS), choices=ALL_PRODUCTS)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("zonelake-refresh").getOrCreate()
    raw = {"income": raw_table(spark, args.raw, "zip_income"),
           "orders": raw_table(spark, args.raw, "store_orders"),
           "shops": raw_table(spark, args.raw, "shop_pages")}
    features = refresh_zones(spark, raw, raw_table(spark, args.raw, "zip_centroids"), Lake(args.lake),
                             tuple(args.datasets), tuple(args.products))
    if features is not None:
        print(f"feature table: {features.count()} ZIP codes")
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
