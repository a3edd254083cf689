"""Every query with a DuckDB statement of its expected result, on the odd tables and at sf0.01."""

import os

import pytest

from zonelake.plans import (baskets, drift, formatted, history, landing, markets, products, profiles, reports, shopping_areas,
                            similar_markets, tiles, trusted, zones)
from tests.helpers import assert_same_rows, duck, rows

CASES = {
    "map_table": (products.map_table_job, products.MAP_TABLE_SQL),
    "map_tiles": (tiles.map_tiles_job, tiles.MAP_TILES_SQL),
    "sales_features": (products.sales_features_query, products.SALES_FEATURES_SQL),
    "feature_table": (products.feature_table_job, products.FEATURE_TABLE_SQL),
    "feature_table_ascending_shops": (products.feature_table_ascending_shops_query,
                                      products.FEATURE_TABLE_ASCENDING_SHOPS_SQL),
    "category_ranks": (products.category_ranks_query, products.CATEGORY_RANKS_SQL),
    "shop_type_ranks": (products.shop_type_ranks_query, products.SHOP_TYPE_RANKS_SQL),
    "refresh_zones": (zones.refresh_zones_job, products.FEATURE_TABLE_SQL),
    "clean_income": (trusted.clean_income_job, trusted.CLEAN_INCOME_SQL),
    "clean_orders": (trusted.clean_orders_job, trusted.CLEAN_ORDERS_SQL),
    "orders_quarantine": (trusted.orders_quarantine_job, trusted.ORDERS_QUARANTINE_SQL),
    "shop_points": (trusted.shop_points_query, trusted.SHOP_POINTS_SQL),
    "nearest_zip": (trusted.nearest_zip_query, trusted.NEAREST_ZIP_SQL),
    "clean_shops": (trusted.clean_shops_job, trusted.CLEAN_SHOPS_SQL),
    "shops_quarantine": (trusted.shops_quarantine_job, trusted.SHOPS_QUARANTINE_SQL),
    "quarantine_summary": (trusted.quarantine_summary_query, trusted.QUARANTINE_SUMMARY_SQL),
    "quarantine_by_batch": (trusted.quarantine_by_batch_query, trusted.QUARANTINE_BY_BATCH_SQL),
    "format_income_snapshot": (formatted.format_income_snapshot_job, formatted.FORMAT_INCOME_SNAPSHOT_SQL),
    "format_shops_snapshot": (formatted.format_shops_snapshot_job, formatted.FORMAT_SHOPS_SNAPSHOT_SQL),
    "format_orders_history": (formatted.format_orders_history_job, formatted.FORMAT_ORDERS_HISTORY_SQL),
    "merge_income_snapshots": (history.merge_income_snapshots_job, history.MERGE_INCOME_SNAPSHOTS_SQL),
    "upsert_shop_snapshots": (history.upsert_shop_snapshots_job, history.UPSERT_SHOP_SNAPSHOTS_SQL),
    "shop_changes_between_snapshots": (history.shop_changes_between_snapshots_query,
                                       history.SHOP_CHANGES_BETWEEN_SNAPSHOTS_SQL),
    "snapshot_catalog": (landing.snapshot_catalog_query, landing.SNAPSHOT_CATALOG_SQL),
    "latest_snapshots": (landing.latest_snapshots_query, landing.LATEST_SNAPSHOTS_SQL),
    "snapshot_retention": (landing.snapshot_retention_query, landing.SNAPSHOT_RETENTION_SQL),
    "stale_datasets": (landing.stale_datasets_query, landing.STALE_DATASETS_SQL),
    "shop_catchments": (markets.shop_catchments_query, markets.SHOP_CATCHMENTS_SQL),
    "estimate_missing_income": (markets.estimate_missing_income_query, markets.ESTIMATE_MISSING_INCOME_SQL),
    "shopping_areas": (shopping_areas.shopping_areas_job, shopping_areas.SHOPPING_AREAS_SQL),
    "similar_zips": (similar_markets.similar_zips_query, similar_markets.SIMILAR_ZIPS_SQL),
    "products_bought_together": (baskets.products_bought_together_query, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "order_batch_drift": (drift.order_batch_drift_query, drift.ORDER_BATCH_DRIFT_SQL),
    "zip_sales_summary": (reports.zip_sales_summary_query, reports.ZIP_SALES_SUMMARY_SQL),
    "sales_by_state_category": (reports.sales_by_state_category_query, reports.SALES_BY_STATE_CATEGORY_SQL),
    "monthly_sales": (reports.monthly_sales_query, reports.MONTHLY_SALES_SQL),
    "batch_lag_profile": (reports.batch_lag_profile_query, reports.BATCH_LAG_PROFILE_SQL),
    "duplicate_line_report": (reports.duplicate_line_report_query, reports.DUPLICATE_LINE_REPORT_SQL),
    "zip_income_summary": (reports.zip_income_summary_query, reports.ZIP_INCOME_SUMMARY_SQL),
    "income_by_state": (reports.income_by_state_query, reports.INCOME_BY_STATE_SQL),
    "income_brackets_wide": (reports.income_brackets_wide_query, reports.INCOME_BRACKETS_WIDE_SQL),
    "shop_type_distribution": (reports.shop_type_distribution_query, reports.SHOP_TYPE_DISTRIBUTION_SQL),
    "shops_per_zip": (reports.shops_per_zip_query, reports.SHOPS_PER_ZIP_SQL),
    "zip_coverage": (reports.zip_coverage_query, reports.ZIP_COVERAGE_SQL),
    "postcode_normalization": (reports.postcode_normalization_query, reports.POSTCODE_NORMALIZATION_SQL),
    "unmatched_postcodes": (reports.unmatched_postcodes_query, reports.UNMATCHED_POSTCODES_SQL),
    "income_vs_shop_count": (reports.income_vs_shop_count_query, reports.INCOME_VS_SHOP_COUNT_SQL),
    "zip_shop_density_radius": (reports.zip_shop_density_radius_query, reports.ZIP_SHOP_DENSITY_RADIUS_SQL),
    "category_distribution": (profiles.category_distribution_query, profiles.CATEGORY_DISTRIBUTION_SQL),
    "numeric_histogram": (profiles.numeric_histogram_query, profiles.NUMERIC_HISTOGRAM_SQL),
    "box_summary": (profiles.box_summary_query, profiles.BOX_SUMMARY_SQL),
    "box_outliers": (profiles.box_outliers_query, profiles.BOX_OUTLIERS_SQL),
    "column_profile": (profiles.column_profile_query, profiles.COLUMN_PROFILE_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_statement(spark, data_dir, folder, name):
    fn, sql = CASES[name]
    sf_dir = os.path.join(data_dir, folder)
    assert_same_rows(rows(fn(spark, sf_dir)), duck(sql, sf_dir))


def _rank_error_ok(values, q, p):
    n = len(values)
    below = sum(v < q for v in values)
    at_most = sum(v <= q for v in values)
    tolerance = max(1.0, 0.001 * n)
    return q in values and below - tolerance <= p * n <= at_most + tolerance


def test_approximate_box_quartiles_are_within_rank_tolerance(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.01")
    got = {r["feature"]: r for r in profiles.approx_box_summary_query(spark, sf_dir).collect()}
    exact = {r[0]: r for r in duck(profiles.BOX_SUMMARY_SQL, sf_dir)}
    for feature in profiles.BOX_FEATURES:
        values = [v for (v,) in duck(f"SELECT CAST({feature} AS DOUBLE) FROM store_orders WHERE {feature} IS NOT NULL "
                                     f"AND NOT isnan(CAST({feature} AS DOUBLE))", sf_dir)]
        row = got[feature]
        assert (row["n"], row["min"], row["max"]) == (exact[feature][1], exact[feature][2], exact[feature][6])
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_error_ok(values, row[col], p)
        iqr = row["q3"] - row["q1"]
        assert row["lower_whisker"] == min(v for v in values if v >= row["q1"] - 1.5 * iqr)
        assert row["upper_whisker"] == max(v for v in values if v <= row["q3"] + 1.5 * iqr)


def test_approximate_distinct_counts(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.01")
    approx = {r[0]: r[1:] for r in rows(profiles.approx_column_profile_query(spark, sf_dir))}
    for name, non_null, nulls, distinct in duck(profiles.COLUMN_PROFILE_SQL, sf_dir):
        a_non_null, a_nulls, a_distinct = approx[name]
        assert (a_non_null, a_nulls) == (non_null, nulls)
        if distinct <= 1000:
            assert a_distinct == distinct, name
        else:
            assert abs(a_distinct - distinct) <= 0.05 * distinct, name
    customers = {r[0]: r[1:] for r in rows(reports.approx_distinct_customers_per_zip_query(spark, sf_dir))}
    exact = duck(reports.ZIP_SALES_SUMMARY_SQL, sf_dir)
    assert len(customers) == len(exact)
    for zipcode, lines, _, n_customers, _, _ in exact:
        assert customers[zipcode][0] == lines
        assert customers[zipcode][1] == n_customers if n_customers <= 100 else \
            abs(customers[zipcode][1] - n_customers) <= 0.05 * n_customers


def test_approximate_sales_quantiles(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.01")
    got = rows(reports.approx_sales_quantiles_by_category_query(spark, sf_dir))
    from zonelake.plans.sql_parts import CLEAN_ORDERS, with_ctes

    values = {}
    for cat, s in duck(with_ctes(CLEAN_ORDERS) + " SELECT category, sales FROM clean_orders "
                       "WHERE sales IS NOT NULL AND NOT isnan(sales)", sf_dir):
        values.setdefault(cat, []).append(s)
    assert {r[0] for r in got} == set(values)
    for cat, n, p50, p90, p99 in got:
        assert n == len(values[cat])
        for q, p in ((p50, 0.5), (p90, 0.9), (p99, 0.99)):
            assert _rank_error_ok(values[cat], q, p)


def test_schema_report_and_refresh_plan(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.01")
    report = landing.validate_snapshot_schema_query(spark, sf_dir)
    assert {r["status"] for r in report.collect()} == {"ok"}
    nulls = {(r["dataset"], r["column_name"]): r["nulls"] for r in
             report.groupBy("dataset", "column_name").agg({"nulls": "sum"}).withColumnRenamed(
                 "sum(nulls)", "nulls").collect()}
    assert nulls[("store_orders", "postal_code")] == duck(
        "SELECT count(*) FROM store_orders WHERE postal_code IS NULL", sf_dir)[0][0]
    plan = {r["dataset"]: r for r in landing.refresh_landing_query(spark, sf_dir).collect()}
    stale = {r[0]: r[4] for r in duck(landing.STALE_DATASETS_SQL, sf_dir)}
    assert {d: r["action"] == "download" for d, r in plan.items()} == stale
