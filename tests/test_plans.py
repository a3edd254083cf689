"""Physical-plan properties: everything stays in the JVM, no pairwise joins, partition pruning."""

import datetime as dt
import os

import pytest

from zonelake.plans import history, landing, products, profiles, reports, trusted
from zonelake.sources.snapshots import read_snapshot, write_snapshot

QUERIES = [
    products.sales_features_query, products.feature_table_ascending_shops_query, products.category_ranks_query,
    products.shop_type_ranks_query, trusted.shop_points_query, trusted.nearest_zip_query,
    trusted.quarantine_summary_query, history.shop_changes_between_snapshots_query,
    landing.snapshot_catalog_query, landing.latest_snapshots_query, landing.snapshot_retention_query,
    landing.stale_datasets_query, landing.refresh_landing_query, landing.validate_snapshot_schema_query,
    reports.zip_sales_summary_query, reports.approx_distinct_customers_per_zip_query,
    reports.approx_sales_quantiles_by_category_query, reports.sales_by_state_category_query,
    reports.monthly_sales_query, reports.batch_lag_profile_query, reports.duplicate_line_report_query,
    reports.zip_income_summary_query, reports.income_by_state_query, reports.income_brackets_wide_query,
    reports.shop_type_distribution_query, reports.shops_per_zip_query, reports.zip_coverage_query,
    reports.postcode_normalization_query, reports.unmatched_postcodes_query, reports.income_vs_shop_count_query,
    reports.zip_shop_density_radius_query, profiles.category_distribution_query, profiles.numeric_histogram_query,
    profiles.approx_box_summary_query, profiles.column_profile_query, profiles.approx_column_profile_query,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_stays_in_jvm_without_pairwise_joins(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("EvalPython", "InPandas", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_latest_snapshot_reads_one_partition(spark, scratch):
    store = os.path.join(scratch, "store")
    for day in (dt.date(2024, 1, 1), dt.date(2024, 2, 1)):
        write_snapshot(spark.range(3), store, day)
    plan = _plan(read_snapshot(spark, store, dt.date(2024, 2, 1)))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "2024-02-01" in plan.split("PartitionFilters")[1]


def test_schema_report_flags_drift(spark):
    from zonelake.plans.landing import validate_snapshot_schema
    from zonelake.schemas import ZIP_INCOME

    # Made-up landed income rows: one column dropped, one retyped, one added.
    rows = [("NY", "10001", 1, 5, 1, 1, 1.0, 2.0, 3.0, dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "state string, zipcode string, agi_stub long, num_returns long, "
                                     "num_joint_returns long, num_dependents long, agi_amount double, "
                                     "total_income double, extra double, snapshot_date date")
    report = {r["column_name"]: (r["status"], r["nulls"]) for r in
              validate_snapshot_schema(spark, [("zip_income", df)]).collect()}
    assert report["zipcode"] == ("type_mismatch", 0)
    assert report["wages_amount"] == ("missing", 1) and report["interest_amount"] == ("missing", 1)
    assert report["extra"] == ("unexpected", 0) and report["state"] == ("ok", 0)
    assert len(report) == len(ZIP_INCOME.fields) + 1


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    from tests.helpers import assert_same_rows, rows

    sf_dir = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([rows(products.feature_table_ascending_shops_query(spark, sf_dir)),
                            rows(trusted.quarantine_summary_query(spark, sf_dir)),
                            rows(profiles.box_summary_query(spark, sf_dir))])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*results):
        assert_same_rows(a, b)
