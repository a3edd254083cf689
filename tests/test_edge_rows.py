"""Hand-worked results for rows that the sample tables lack."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests.helpers import rows
from zonelake.lake import Lake
from zonelake.plans import landing, reports, trusted, zones
from zonelake.schemas import STORE_ORDERS, ZIP_INCOME, with_snapshot_date
from zonelake.sources.csv import read_csv
from zonelake.sources.inputs import raw_table

DAY = dt.date(2026, 4, 20)
LINE = {"order_id": "o", "order_date": "1/2/2026", "customer_id": "c", "product_id": "p", "country_region": trusted.US,
        "postal_code": "02134", "sub_region": "east", "sales": 1.0, "snapshot_date": DAY}


def lines(spark, *changes):
    schema = with_snapshot_date(STORE_ORDERS)
    return spark.createDataFrame([tuple((LINE | change).get(n) for n in schema.fieldNames()) for change in changes], schema)


def test_zip_with_other_brackets_only_keeps_its_row(spark):
    schema = with_snapshot_date(ZIP_INCOME)
    made = [{"state": "MA", "zipcode": 1, "agi_stub": 0, "total_income": 5.0}, {"state": "MA", "zipcode": 2, "agi_stub": 3, "total_income": 7.0}]
    income = spark.createDataFrame([tuple((row | {"snapshot_date": DAY}).get(n) for n in schema.fieldNames()) for row in made], schema)
    assert sorted(rows(reports.income_brackets_wide(income))) == [("MA", 1, *[None] * 6), ("MA", 2, None, None, 7.0, None, None, None)]


def test_every_order_line_has_one_outcome(spark):
    orders = lines(spark, *[{"row_id": 1}] * 2500, {"row_id": 2}, {"row_id": 3, "country_region": None}, {"row_id": 4, "sub_region": None, "order_id": "q"},
                   *[{"row_id": 5, "sub_region": None, "order_id": "q"}] * 2, {"row_id": 6, "order_id": "r", "snapshot_date": dt.date(2026, 3, 2)})
    got = rows(trusted.orders_quarantine(orders).groupBy("row_id", "reason").count())
    assert sorted(got) == [(1, "duplicate", 2499), (2, "duplicate", 1), (3, "not_us", 1), (4, "missing_field", 1), (5, "duplicate", 2)]
    kept = trusted.clean_orders(orders)
    assert sorted(r.row_id for r in kept.collect()) == [1, 6]
    again = trusted.orders_quarantine(orders, trusted.kept_beside(orders, kept))
    assert sorted(rows(again.groupBy("row_id", "reason").count())) == sorted(got)
    assert kept.count() + again.count() == orders.count()


def test_copies_beyond_the_integer_range_are_counted(spark):
    counted = spark.createDataFrame([(1, 3_000_000_000)], "row_id long, copies long")
    assert trusted.one_row_each(counted, 1000).limit(5).count() == 5


@pytest.mark.parametrize("dataset", zones.ALL_DATASETS)
def test_one_dataset_alone_refreshes_a_new_lake(spark, data_dir, scratch, dataset):
    root = os.path.join(data_dir, "sf0.001")
    raw = {"income": raw_table(spark, root, "zip_income"), "orders": raw_table(spark, root, "store_orders"), "shops": raw_table(spark, root, "shop_pages")}
    lake = Lake(scratch)
    assert zones.refresh_zones(spark, raw, raw_table(spark, root, "zip_centroids"), lake, (dataset,), ()) is None
    assert os.listdir(os.path.join(scratch, "trusted")) == [dataset]


def test_reordered_csv_header_is_refused(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w") as file:
        file.write("b,a\n1,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, scratch, spark.createDataFrame([], "a long, b long").schema).collect()


def test_schema_of_each_landed_day(spark, scratch):
    full = spark.createDataFrame([], ZIP_INCOME)
    for day, frame in (("2026-03-02", full), ("2026-04-20", full.drop("agi_amount").selectExpr("*", "1 as added").withColumn("state", full["zipcode"]))):
        spark.createDataFrame([tuple(1 if t in ("bigint", "int") else 1.0 if t == "double" else "x" for _, t in frame.dtypes)], frame.schema).write.parquet(
            f"{scratch}/landed/snapshot_date={day}")
    report = landing.validate_snapshot_schema(spark, [("zip_income", s) for s in landing.landed_snapshots(spark, scratch + "/landed")])
    odd = report.where("status != 'ok'").select("snapshot_date", "column_name", "status")
    assert sorted(rows(odd)) == [(DAY, "added", "unexpected"), (DAY, "agi_amount", "missing"), (DAY, "state", "type_mismatch")]


def test_shop_payloads_land_by_day(spark, scratch):
    os.mkdir(scratch + "/payloads")
    page = {"features": [{"attributes": {"objectid": 1, "name": "Café \"A\""}, "geometry": {"x": 1.5}}, {"attributes": {"objectid": 2}}, None]}
    for name in ("2026-03-02_1_shops.json", "2026-04-20_2_shops.json"):
        with open(f"{scratch}/payloads/{name}", "w", encoding="utf-8") as file:
            json.dump(page, file, ensure_ascii=False, indent=1)
    landing.land_shops(spark, scratch + "/payloads", scratch + "/landed")
    again = landing.land_shops(spark, scratch + "/payloads/2026-04-20_2_shops.json", scratch + "/landed")
    got = rows(again.where("snapshot_date = '2026-04-20'").select("objectid", "name", "geometry_x", "geometry_y"))
    assert again.count() == 6 and sorted(got, key=str) == [(1, 'Café "A"', 1.5, None), (2, None, None, None), (None, None, None, None)]


def test_only_stale_datasets_land(spark, scratch):
    plan = spark.createDataFrame([("old", "download"), ("gone", "download"), ("fresh", "keep")], "dataset string, action string")
    served = spark.createDataFrame([(1, "old", "{}"), (1, "old", "{}"), (2, "old", None), (3, "fresh", "{}")], "record_id long, dataset string, payload string")
    for _ in range(2):
        got = landing.refresh_landing(plan, served, scratch + "/landed", DAY)
        assert sorted(rows(got)) == [("fresh", "keep", 0), ("gone", "download", 0), ("old", "download", 2)]
    assert spark.read.parquet(scratch + "/landed").count() == 2


def test_many_datasets_land_in_few_folders(spark, scratch):
    served = spark.range(300).selectExpr("id AS record_id", "concat('feed', id % 100) AS dataset", "'{}' AS payload")
    plan = served.selectExpr("dataset", "'download' AS action").distinct()
    assert landing.refresh_landing(plan, served, scratch + "/landed", DAY).where("landed_rows = 3").count() == 100
    assert len([f for f, _, names in os.walk(scratch + "/landed") if any(n.endswith(".parquet") for n in names)]) <= landing.LANDING_PARTS
    # Landing one dataset again replaces its records and leaves those that share its folder.
    newer = served.where("record_id = 7")
    again = landing.refresh_landing(plan.where("dataset = 'feed7'"), newer, scratch + "/landed", DAY)
    assert rows(again) == [("feed7", "download", 1)] and spark.read.parquet(scratch + "/landed").count() == 298


def test_duplicate_lines_are_compared_exactly_and_briefly(spark):
    # Made-up order lines: text that only differs in where a value ends, NULL beside empty text, equal and unequal numbers.
    frame = spark.createDataFrame(
        [(1, "o1", "1", "ab", "c", 0.0), (2, "o1", "1", "ab", "c", -0.0), (2, "o1", "1", "ab", "c", 0.0), (3, "o1", "1", "a", "bc", 0.0),
         (4, "o2", None, None, "", float("nan")), (5, "o2", None, None, "", float("nan")), (6, "o2", None, "", None, float("nan")),
         (7, "o2", "", None, "", float("nan")), (8, "o3", "1", "x", "y", None), (9, "o3", "1", "x", "y", 1e-300)],
        "row_id long, order_id string, postal_code string, city string, product_name string, sales double")
    report = reports.duplicate_line_report(frame)
    assert sorted(rows(report)) == [(1, "o1", "1", 3, 2), (4, "o2", None, 2, 2)]
    shuffled = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffled and not any("product_name" in line for line in shuffled)
