import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from zonelake.operators.nearest import impute_nearest, nearest_place, radius_pairs
from zonelake.operators.profiling import (
    approx_box_summary,
    box_outliers,
    box_summary,
    category_distribution,
    column_profile,
    exact_quantiles,
    histogram,
)
from zonelake.operators.quality import dedup_except, drop_incomplete, require_not_null
from zonelake.operators.ranking import top_k_per_group, top_values_wide
from zonelake.operators.snapshots import latest_snapshots, snapshot_catalog, snapshot_retention, stale_datasets, upsert_latest
from tests.helpers import rows


def test_not_null_versus_incomplete(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,)], "v double")
    assert require_not_null(df, ["v"]).count() == 2
    assert drop_incomplete(df, ["v"]).count() == 1


def test_dedup_keeps_smallest_id_and_customer_key(spark):
    df = spark.createDataFrame(
        [(7, "A", "x"), (3, "A", "x"), (9, "B", "x"), (4, None, "y"), (2, None, "y"), (5, "C", None)],
        "row bigint, customer string, v string")
    assert sorted(rows(dedup_except(df, "ROW"))) == sorted([(3, "A", "x"), (9, "B", "x"), (2, None, "y"),
                                                              (5, "C", None)])
    assert dedup_except(df, "row").columns == ["row", "customer", "v"]


def _counts(spark, pairs):
    return spark.createDataFrame([("z", v) for v, n in pairs for _ in range(n)], "k string, v string")


def test_top_values_descending_and_ascending(spark):
    df = _counts(spark, [("a", 6), ("b", 5), ("c", 4), ("d", 3), ("e", 2), ("f", 1)])
    desc = rows(top_values_wide(df, ["k"], "v", 5, "top_"))
    asc = rows(top_values_wide(df, ["k"], "v", 5, "top_", ascending=True))
    assert desc == [("z", "a", "b", "c", "d", "e")]
    assert asc == [("z", "e", "d", "c", "b", "a")]


def test_top_values_ties_and_missing_places(spark):
    df = _counts(spark, [("b", 2), ("a", 2)])
    assert rows(top_values_wide(df, ["k"], "v", 3, "top_")) == [("z", "a", "b", None)]
    with_null = _counts(spark, [("b", 2), ("a", 1)]).unionByName(
        spark.createDataFrame([("z", None), ("z", None)], "k string, v string"))
    assert rows(top_values_wide(with_null, ["k"], "v", 3, "top_")) == [("z", "b", None, "a")]


def test_top_k_is_planned_as_group_limit(spark):
    df = _counts(spark, [("a", 3), ("b", 2), ("c", 1)]).groupBy("k", "v").count()
    plan = top_k_per_group(df, ["k"], "count", 2, "v")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _brute_nearest(points, places, radius):
    out = {}
    for pid, plat, plon in points:
        best = None
        for zid, zlat, zlon in places:
            a = (math.sin(math.radians(zlat - plat) / 2) ** 2 + math.cos(math.radians(plat))
                 * math.cos(math.radians(zlat)) * math.sin(math.radians(zlon - plon) / 2) ** 2)
            d = 2 * 3958.7613 * math.asin(math.sqrt(min(1.0, a)))
            if d <= radius and (best is None or (d, zid) < best):
                best = (d, zid)
        if best:
            out[pid] = best
    return out


coordinate = st.tuples(st.floats(-89.9, 89.9), st.floats(-179.9, 179.9))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=st.lists(coordinate, min_size=1, max_size=25), places=st.lists(coordinate, min_size=1, max_size=25),
       radius=st.sampled_from([5.0, 25.0, 400.0]))
def test_nearest_matches_brute_force(spark, points, places, radius):
    # Cluster the generated points near the places so that many pairs fall in range.
    pts = [(i, places[i % len(places)][0] + (p[0] % 1.0) / 10, places[i % len(places)][1] + (p[1] % 1.0) / 10)
           for i, p in enumerate(points)]
    plc = [(f"z{j:03d}", lat, lon) for j, (lat, lon) in enumerate(places)]
    pdf = spark.createDataFrame(pts, "id long, latitude double, longitude double")
    zdf = spark.createDataFrame(plc, "zipcode string, lat double, lon double")
    got = {r["id"]: (r["miles"], r["zipcode"]) for r in nearest_place(pdf, zdf, ["id"], radius).collect()}
    want = _brute_nearest(pts, plc, radius)
    assert set(got) == set(want)
    for k, (d, z) in want.items():
        assert got[k][0] == pytest.approx(d, abs=1e-7) and got[k][1] == z


def test_nearest_across_antimeridian_and_pole(spark):
    pts = spark.createDataFrame([(1, 52.0, 179.95), (2, 89.9, 0.0)], "id long, latitude double, longitude double")
    plc = spark.createDataFrame([("a", 52.0, -179.95), ("b", 89.9, 180.0)], "zipcode string, lat double, lon double")
    got = {r["id"]: r["zipcode"] for r in nearest_place(pts, plc, ["id"], 25.0).collect()}
    assert got == {1: "a", 2: "b"}


def test_nearest_join_has_no_nested_loop(spark):
    pts = spark.createDataFrame([(1, 40.0, -100.0)], "id long, latitude double, longitude double")
    plc = spark.createDataFrame([("a", 40.1, -100.0)], "zipcode string, lat double, lon double")
    plan = radius_pairs(pts, plc, 25.0)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_impute_fills_only_nulls(spark):
    df = spark.createDataFrame(
        [(1, 40.0, -100.0, None), (2, 10.0, 10.0, None), (3, 40.0, -100.0, ""), (4, 40.0, -100.0, "77777"),
         (4, 40.0, -100.0, None)], "index long, latitude double, longitude double, postcode string")
    plc = spark.createDataFrame([("11111", 40.05, -100.0)], "zipcode string, lat double, lon double")
    got = sorted(rows(impute_nearest(df, "postcode", plc, 25.0)))
    assert got == [(1, 40.0, -100.0, "11111"), (3, 40.0, -100.0, ""), (4, 40.0, -100.0, "11111"),
                   (4, 40.0, -100.0, "77777")]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0, 7.0, None), (5.0, 7.0, None), (10.0, 7.0, None)],
                               "a double, c double, n double")
    got = sorted(rows(histogram(df, ["a", "c", "n"], bins=2)))
    assert got == [("a", 1, 0.0, 5.0, 1), ("a", 2, 5.0, 10.0, 2), ("c", 1, 7.0, 7.0, 3)]


def test_box_summary_and_outliers(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100, float("nan")])] + [(9, None)],
                               "id long, v double")
    got = rows(box_summary(df, ["v"]))
    assert got == [("v", 5, 1.0, 2.0, 3.0, 4.0, 100.0, 1.0, 4.0)]
    assert rows(box_outliers(df, "v", ["id"])) == [(4, 100.0)]
    approx = rows(approx_box_summary(df, ["v"]))[0]
    assert approx[1] == 5 and approx[2] == 1.0 and approx[6] == 100.0


def test_category_distribution_sums_to_100(spark):
    df = spark.createDataFrame([("a", "x"), ("A", None), ("a", "x"), (None, "y")], "c string, d string")
    got = rows(category_distribution(df, ["c", "d"]))
    for feature in ("c", "d"):
        assert sum(r[3] for r in got if r[0] == feature) == pytest.approx(100.0)
    assert ("c", None, 1, 25.0) in got and ("c", "A", 1, 25.0) in got


def test_column_profile_exact_and_sketch(spark):
    df = spark.createDataFrame([("", 1.0), ("x", float("nan")), ("x", float("nan")), (None, None), (" x", -0.0),
                                ("y", 0.0)], "s string, d double")
    exact = {r[0]: r[1:] for r in rows(column_profile(df))}
    approx = {r[0]: r[1:] for r in rows(column_profile(df, approximate=True))}
    assert exact == {"s": (5, 1, 4), "d": (5, 1, 3)}
    assert approx == exact


def test_snapshot_rules(spark):
    files = spark.createDataFrame(
        [(1, "a", "2024-01-01_a"), (2, "a", "2024-02-01_a"), (3, "a", "notes"), (4, "a", "2024-13-45_a"),
         (5, "b", "2024-02-01_z"), (6, "b", "2024-02-01_y"), (7, "c", "undated")],
        "file_id long, dataset string, file_name string")
    cat = snapshot_catalog(files)
    assert sorted(rows(latest_snapshots(cat))) == [("a", 2, "2024-02-01_a", dt.date(2024, 2, 1)),
                                                   ("b", 6, "2024-02-01_y", dt.date(2024, 2, 1))]
    kept = {r["file_id"] for r in snapshot_retention(cat).collect() if not r["expired"]}
    assert kept == {2, 6}


def test_stale_datasets(spark):
    cat = spark.createDataFrame(
        [("fresh", dt.date(2024, 1, 30)), ("old", dt.date(2024, 1, 29)), ("forced", dt.date(2024, 2, 27)),
         ("future", dt.date(2024, 3, 30))], "dataset string, snapshot_date date")
    got = {r["dataset"]: (r["age_days"], r["stale"]) for r in
           stale_datasets(spark, cat, dt.date(2024, 2, 28), ["missing"], 30, ["forced"]).collect()}
    assert got == {"fresh": (29, False), "old": (30, True), "forced": (1, True), "future": (-31, False),
                   "missing": (None, True)}


def test_upsert_is_idempotent_and_never_rolls_back(spark):
    old = spark.createDataFrame([("k1", 1, dt.date(2024, 1, 1)), ("k2", 2, dt.date(2024, 1, 1))],
                                "k string, v long, d date")
    new = spark.createDataFrame([("k1", 10, dt.date(2024, 2, 1)), (None, 5, dt.date(2024, 2, 1))],
                                "k string, v long, d date")
    merged = upsert_latest(old, new, ["k"], ["d"])
    want = [("k1", 10, dt.date(2024, 2, 1)), ("k2", 2, dt.date(2024, 1, 1))]
    assert sorted(rows(merged)) == want
    assert sorted(rows(upsert_latest(merged, new, ["k"], ["d"]))) == want
    assert sorted(rows(upsert_latest(merged, old, ["k"], ["d"]))) == want


def test_copied_places_broadcast_only_under_the_bound(spark):
    pts = spark.createDataFrame([(1, 40.0, -100.0)], "id long, latitude double, longitude double")
    plc = spark.createDataFrame([("a", 40.1, -100.0), ("b", 40.2, -100.0)], "zipcode string, lat double, lon double")
    small = radius_pairs(pts, plc, 25.0)._jdf.queryExecution().executedPlan().toString()
    large = radius_pairs(pts, plc, 25.0, broadcast_rows=10)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large
    assert sorted(r["zipcode"] for r in radius_pairs(pts, plc, 25.0, broadcast_rows=10).collect()) == ["a", "b"]


def test_quartiles_beside_outliers_of_several_magnitudes(spark):
    # Nearly all values share one bucket until the outliers are split off, one magnitude after the other.
    values = [*range(3000), 2e8, 3e12, 4e17, 1e300, -1e308]
    counts = spark.createDataFrame([("f", float(v), 1) for v in values], "feature string, value double, _c long")
    got = {p: q for _, p, q in rows(exact_quantiles(counts, "feature", [0.0, 0.25, 0.5, 0.75, 1.0], buckets=16, cell_rows=20))}
    assert got == {p: float(np.percentile(values, 100 * p)) for p in got} and len(got) == 5
