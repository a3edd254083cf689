"""Nearest ZIP codes, shopping areas and income estimates on rows made up here."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_same_rows, rows
from zonelake.operators.nearest import nearest_places
from zonelake.plans import markets, shopping_areas

PLACES = "zipcode string, lat double, lon double, state string, place_name string, population long"


def miles(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 3958.7613 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("count", [3, 400])
def test_nearest_places_match_brute_force(spark, count):
    random = np.random.default_rng(1)
    # A dense city, a spread-out country, places across the date line and at a pole, and two at one spot.
    spots = [(40 + random.normal() / 50, -100 + random.normal() / 50) for _ in range(count // 2)]
    spots += [(random.uniform(-80, 80), random.uniform(-180, 180)) for _ in range(count // 2)] + [(10.0, 179.99), (90.0, 5.0), (1.0, 1.0), (1.0, 1.0)]
    places = [(f"{k:05d}", *s) for k, s in enumerate(spots)]
    points = [(k, random.uniform(-90, 90), random.uniform(-180, 180)) for k in range(60)]
    points += [(100 + k, *spots[k % len(spots)]) for k in range(40)] + [(200, 10.0, -179.99), (201, -90.0, 0.0)]
    frame = spark.createDataFrame([*points, (300, None, 1.0), (301, float("nan"), 1.0)], "id long, latitude double, longitude double")
    for within in (None, 60.0):
        found = nearest_places(frame, spark.createDataFrame(places, "zipcode string, lat double, lon double"), ["id"], 5, within)
        got = {r.id: [(round(n.miles, 6), n.zipcode) for n in r.nearest] for r in found.collect()}
        want = {i: sorted((round(miles((a, b), (c, d)), 6), z) for z, c, d in places if within is None or miles((a, b), (c, d)) <= within)[:5]
                for i, a, b in points}
        assert got == {i: near for i, near in want.items() if near}


def test_few_places_are_compared_with_each_point(spark):
    random = np.random.default_rng(2)
    places = spark.createDataFrame([(f"{k:05d}", float(a), float(b)) for k, (a, b) in enumerate(random.uniform((30, -110), (45, -80), (5000, 2)))],
                                   "zipcode string, lat double, lon double")
    points = spark.createDataFrame([(k, float(a), float(b)) for k, (a, b) in enumerate(random.uniform((30, -110), (45, -80), (500, 2)))],
                                   "id long, latitude double, longitude double")
    from zonelake.operators import nearest
    compared = []
    original = nearest._candidates
    try:
        nearest._candidates = lambda *a: compared.append(original(*a)) or compared[-1]
        nearest_places(points, places, ["id"], 5)
    finally:
        nearest._candidates = original
    assert compared[0].count() <= 40 * 500


def test_incomes_are_estimated_from_neighbours(spark):
    # Made-up incomes that change slowly from west to east.
    random = np.random.default_rng(3)
    places = [(f"{10000 + k}", float(a), float(b), "NY", "x", 1) for k, (a, b) in enumerate(random.uniform((35, -100), (45, -80), (600, 2)))]
    income = [("NY", int(z), 1, 1, 1, 1, 1.0, 50_000 + 2000 * (b + 100) + random.normal() * 1000, None) for z, a, b, *_ in places[:500]]
    frame = spark.createDataFrame(income, "state string, zipcode long, agi_stub long, num_returns long, num_joint_returns long, "
                                          "num_dependents long, agi_amount double, total_income double, snapshot_date date").selectExpr(
        "* except (snapshot_date)", "date'2024-01-01' as snapshot_date")
    got = markets.estimate_missing_income(frame, spark.createDataFrame(places, PLACES)).collect()
    known = np.array([(r.reported_income, r.estimated_income) for r in got if r.reported_income is not None])
    assert len(got) == 600 and len(known) == 500 and all(r.average_income is not None for r in got)
    assert np.abs(known[:, 0] - known[:, 1]).mean() < 0.3 * np.abs(known[:, 0] - known[:, 0].mean()).mean()


def plain_areas(shops: list[tuple]) -> list[tuple]:
    """Areas by comparing all shops (latitude, longitude, shop, index)."""
    near = {i: [j for *q, _, j in shops if miles(p, q) <= 0.5] for *p, _, i in shops}
    central = {i for i, others in near.items() if len(others) >= 5}
    area = {i: i for i in central}
    while any(area[j] < area[i] for i in central for j in near[i] if j in central):
        area = {i: min(area[j] for j in near[i] if j in central) for i in central}
    at = {i: (a, b) for a, b, _, i in shops}
    area |= {i: area[min((miles(at[i], at[j]), j) for j in near[i] if j in central)[1]]
             for i in near.keys() - central if central & set(near[i])}
    found = []
    for name in set(area.values()):
        own = [s for s in shops if area.get(s[3]) == name]
        top = min(Counter(s[2] for s in own).items(), key=lambda x: (-x[1], x[0]))[0]
        found.append((name, len(own), sum(s[3] in central for s in own), float(np.mean([s[0] for s in own])), float(np.mean([s[1] for s in own])), top))
    return found


def test_shopping_areas_match_all_pairs(spark):
    random = np.random.default_rng(4)
    spots = [(40 + 0.03 * random.random(), -90 + 0.04 * random.random()) for _ in range(160)]  # a town near the limit
    spots += [(41 + 0.0005 * random.random(), -90 + 0.004 * k / 60) for k in range(300)]  # a long, dense street
    spots += [(41.0 + random.normal() / 400, -89.9) for _ in range(60)] + [(42.0, -90.0)] * 30 + [(42.0072, -90.0)] * 6
    shops = [(float(a), float(b), "abc"[k % 3], int(i)) for k, ((a, b), i) in enumerate(zip(spots, random.permutation(len(spots))))]
    schema = "latitude double, longitude double, shop string, name string, index long, zipcode string"
    made = [(a, b, s, "n", i, "00001") for a, b, s, i in shops]
    frame = spark.createDataFrame(made + made[:9] + [(0.0, 0.0, "a", "n", 5000 + k, "1") for k in range(9)] + [(float("nan"), 1.0, "a", "n", 6000, "1")], schema)
    assert_same_rows(rows(shopping_areas.shopping_areas(shopping_areas.area_members(frame))), plain_areas(shops))
    assert shopping_areas.shopping_areas(shopping_areas.area_members(frame.limit(0))).count() == 0


def test_one_dense_area_needs_few_copies_and_comparisons(spark):
    random = np.random.default_rng(5)
    shops = [(k, float(a), float(b), "a") for k, (a, b) in enumerate(random.uniform((40, -90), (40.04, -89.96), (4000, 2)))]
    gridded = shopping_areas._gridded(spark.createDataFrame(shops, "index long, latitude double, longitude double, shop string"), 0.5)
    assert shopping_areas._around(gridded, 0.5).count() <= 14 * 4000
    compared = []
    original = shopping_areas._area_links
    try:
        shopping_areas._area_links = lambda central, miles: compared.append(central.count()) or original(central, miles)
        areas = shopping_areas.area_members(gridded.select("index", "latitude", "longitude", "shop")).select("area").distinct().count()
    finally:
        shopping_areas._area_links = original
    assert areas == 1 and compared == [0]
