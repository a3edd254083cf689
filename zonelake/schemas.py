"""Declared schemas of the raw datasets.

Landing readers use these instead of inference, so ZIP codes keep their
leading zeros, dates stay text until a rule parses them, and a bad number
becomes NULL instead of turning its column into text.
"""

from __future__ import annotations

from pyspark.sql import types as T

STORE_ORDERS = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [
        T.StructField(name, T.StringType())
        for name in (
            "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
            "segment", "country_region", "city", "state", "postal_code", "region", "sub_region",
            "product_id", "category", "sub_category", "product_name",
        )
    ]
    + [
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
    ]
)

ZIP_INCOME = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("zipcode", T.LongType()),
        T.StructField("agi_stub", T.LongType()),
        T.StructField("num_returns", T.LongType()),
        T.StructField("num_joint_returns", T.LongType()),
        T.StructField("num_dependents", T.LongType()),
        T.StructField("agi_amount", T.DoubleType()),
        T.StructField("total_income", T.DoubleType()),
        T.StructField("wages_amount", T.DoubleType()),
        T.StructField("interest_amount", T.DoubleType()),
    ]
)

SHOP_ATTRIBUTES = T.StructType(
    [T.StructField("objectid", T.LongType()), T.StructField("osm_id", T.LongType())]
    + [
        T.StructField(name, T.StringType())
        for name in (
            "shop", "name", "brand", "addr_housenumber", "addr_street", "addr_city",
            "addr_state", "addr_postcode", "opening_hours",
        )
    ]
)

SHOP_GEOMETRY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

SHOP_FEATURE = T.StructType(
    [T.StructField("attributes", SHOP_ATTRIBUTES), T.StructField("geometry", SHOP_GEOMETRY)]
)

SHOP_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("exceeded_transfer_limit", T.BooleanType()),
        T.StructField("features", T.ArrayType(SHOP_FEATURE)),
    ]
)

ZIP_CENTROIDS = T.StructType(
    [
        T.StructField("zipcode", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("place_name", T.StringType()),
        T.StructField("population", T.LongType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

# Declared payload schema of each landed dataset, without its snapshot_date.
DATASETS = {"store_orders": STORE_ORDERS, "zip_income": ZIP_INCOME, "shop_pages": SHOP_PAGES}


def with_snapshot_date(schema: T.StructType) -> T.StructType:
    """The schema of a snapshot table: payload columns, then ``snapshot_date``."""
    return T.StructType(list(schema.fields) + [T.StructField("snapshot_date", T.DateType())])
