"""Changes applied to the stored feature table, batch drift, daily sales summaries and mended postal codes."""

from __future__ import annotations

import datetime as dt
import os
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, rows
from zonelake.plans import drift, postcode_repair, sales_quantiles
from zonelake.plans.feature_updates import stored_features, update_features
from zonelake.plans.products import feature_table
from zonelake.plans.trusted import clean_orders, clean_shops
from zonelake.sources.buckets import BucketedTable
from zonelake.sources.inputs import latest_snapshot, raw_table


def test_feature_table_follows_changes(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    income, orders, pages, centroids = (raw_table(spark, root, t) for t in ("zip_income", "store_orders", "shop_pages", "zip_centroids"))
    shops = clean_shops(pages, centroids)
    part = F.pmod(F.xxhash64("row_id"), F.lit(10))
    first, more = orders.where(part < 8), orders.where(part >= 8)
    update_features(spark, scratch, 1, added=first, income=latest_snapshot(income), shops=shops)
    before = rows(stored_features(spark, scratch))
    assert_same_rows(before, rows(feature_table(income, clean_orders(first), shops)))

    # Made-up lines with amounts that can't be taken back by subtracting.
    strange = first.limit(3).withColumns({"sales": F.expr("double('nan')"), "product_id": F.lit("made up"), "row_id": F.lit(-5).cast("long")})
    strange = strange.unionByName(strange.withColumns({"sales": F.expr("double('infinity')"), "quantity": F.lit(None).cast("long")}))
    added = more.unionByName(strange)
    after = rows(update_features(spark, scratch, 2, added=added))
    assert_same_rows(after, rows(feature_table(income, clean_orders(first.unionByName(added)), shops)))
    assert_same_rows(rows(update_features(spark, scratch, 2, added=added)), after)
    assert_same_rows(rows(update_features(spark, scratch, 3, removed=added)), before)

    fewer = shops.where("zipcode > '5'")
    assert_same_rows(rows(update_features(spark, scratch, 4, shops=fewer)), rows(feature_table(income, clean_orders(first), fewer)))


def test_untouched_buckets_are_not_written(spark, scratch):
    table = BucketedTable(scratch, "k string")
    made = lambda *found: spark.createDataFrame(found, "k string, bucket int")
    table.write(made(("a", 1), ("b", 2)), 1, [1, 2])
    table.write(made(("c", 2)), 2, [2, 3])
    assert sorted(os.listdir(f"{scratch}/rows/write=2")) == ["bucket=2"]
    assert sorted(rows(table.read(spark))) == [("a", 1), ("c", 2)]
    assert sorted(rows(table.read(spark, before=2))) == [("a", 1), ("b", 2)]
    table.write(made(), 3, [1])
    assert rows(table.read(spark)) == [("c", 2)] and table.newest(spark) == {-1: 3, 1: 3, 2: 2, 3: 2}


def test_drift_finds_a_shifted_batch(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    # Made-up batches: the second repeats the first twice over, the third has higher sales, the fourth none that count.
    made = [(day, float("nan") if day == days[3] else v + (50.0 if day == days[2] else 0.0), v % 5, None, 1.0, "a" if v % 2 else None, "s", "x", "y")
            for day in days for v in range(100) for _ in range(2 if day == days[1] else 1)]
    frame = spark.createDataFrame(made, "snapshot_date date, sales double, quantity long, discount double, profit double, category string, "
                                        "sub_region string, segment string, ship_mode string")
    got = {(r.snapshot_date, r.feature): r.distance for r in drift.order_batch_drift(frame).collect()}
    assert len(got) == 24 and got[days[1], "sales"] == 0 and got[days[2], "sales"] == 0.5 and got[days[3], "sales"] is None
    assert got[days[1], "category"] == got[days[2], "quantity"] == 0 and got[days[1], "discount"] is None


def test_quantiles_of_any_days_stay_within_the_error(spark, data_dir):
    orders = clean_orders(raw_table(spark, os.path.join(data_dir, "sf0.01"), "store_orders"))
    summaries = sales_quantiles.daily_summaries(orders)
    ranges = spark.createDataFrame([("year", dt.date(2024, 1, 1), dt.date(2024, 12, 31)), ("all", dt.date(2020, 1, 1), dt.date(2027, 1, 1))],
                                   "name string, first date, last date")
    found = [(r.name, *[r[c] for c in ("n", "p50", "p90", "p99")]) for r in sales_quantiles.range_quantiles(summaries, ranges).collect()]
    rolling = [tuple(r) for r in sales_quantiles.rolling_sales_quantiles(summaries).collect()]
    from zonelake.functions.dates import parse_month_day_year
    lines = rows(orders.select(parse_month_day_year("order_date").alias("day"), "sales").where("day is not null and abs(sales) < double('infinity')"))
    spans = {"year": (dt.date(2024, 1, 1), dt.date(2024, 12, 31)), "all": (dt.date(2020, 1, 1), dt.date(2027, 1, 1))}
    assert len(found) == 2 and {r[0] for r in rolling} == {day for day, _ in lines}
    for name, n, *quantiles in found + rolling[:60]:
        first, last = spans.get(name) or (name - dt.timedelta(27), name)
        values = sorted(v for day, v in lines if first <= day <= last)
        assert n == len(values)
        for p, v in zip((0.5, 0.9, 0.99), quantiles):
            low, high = bisect_left(values, v) + 1, bisect_right(values, v)
            assert low <= high and max(low - p * n, p * n - high) <= max(1, 0.01 * n)


@pytest.mark.parametrize("typed,state,city,want", [
    ("01001", "NY", None, "10001"), ("10010", "NY", None, None), ("1001", "NY", " old TOWN ", "10011"), ("1001", "NY", "elsewhere", None), ("100001", "ny ", None, "10001"),
    ("20x02", "TX", None, "20002"), ("", "NY", None, None), ("K1A 0B1", "NY", None, None), ("10010", "TX", None, None), ("10010", None, None, None),
    ("1" * 5000, "NY", None, None)])
def test_typing_errors_are_mended(spark, typed, state, city, want):
    places = [("10001", "NY", "Newville"), ("10011", "NY", "Old Town"), ("20002", "TX", "Newville")]
    lines = spark.createDataFrame([(1, typed, state, city), (2, "10001", "NY", None)], "row_id long, typed string, state string, city string")
    got = rows(postcode_repair.repair_postcodes(lines, spark.createDataFrame(places, "zipcode string, state string, place_name string")))
    assert got == [(1, typed, want)]
