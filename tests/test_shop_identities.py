"""Shop identities against a plain comparison of all pairs."""

import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.helpers import rows
from zonelake.plans.shop_identities import resolve_shop_identities
from zonelake.sources.inputs import raw_table, shop_features


def miles(a, b):
    (lat1, lon1), (lat2, lon2) = a, b
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 3958.7613 * math.asin(math.sqrt(min(1.0, h)))


def expected(features):
    parent, named = {}, defaultdict(set)

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for key, name, x, y in features:
        if key is None:
            continue
        parent[key] = key
        if name and name.strip(" ") and x is not None and y is not None and math.isfinite(x) and math.isfinite(y) and (x or y):
            at = math.pi / 2 - 2 * math.atan(math.exp(-y / 6378137)), x / 6378137
            named[name.strip(" ").lower()].add((key, at))
    for places in named.values():
        for (a, p), (b, q) in combinations(places, 2):
            if miles(p, q) <= 0.03:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    keys = {k: find(k) for k in parent}
    members = Counter(keys.values())
    return sorted((k, root, members[root]) for k, root in keys.items())


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_identities_of_the_sample_tables(spark, data_dir, folder):
    pages = raw_table(spark, os.path.join(data_dir, folder), "shop_pages")
    assert sorted(rows(resolve_shop_identities(pages))) == expected(rows(shop_features(pages).select("objectid", "name", "x", "y")))


def test_chains_crowds_and_odd_features(spark, data_dir):
    # Made-up shops: a chain 40 m apart, a crowd at one spot, and features that only their id identifies.
    chain = [(100 + k, " Cafe" if k % 2 else "cafe ", 40.0 * k + 1e6, 5e5) for k in range(12)]
    crowd = [(300 - k, "Bäckerei", -1e6 + k % 5, -4e6) for k in range(60)]
    odd = [(1, "cafe", None, 5e5), (2, "cafe", 0.0, 0.0), (3, "  ", 1e6, 5e5), (4, None, 1e6, 5e5), (5, "cafe", float("nan"), 5e5),
           (6, "backerei", -1e6, -4e6), (None, "cafe", 1e6, 5e5), (7, None, None, None), (7, "cafe", 1e6, 5e5 + 10)]
    features = chain + crowd + odd
    pages = raw_table(spark, os.path.join(data_dir, "odd"), "shop_pages")
    kind = pages.schema["features"].dataType.elementType
    names = kind["attributes"].dataType.fieldNames()
    made = [(tuple({"objectid": i, "name": n}.get(c) for c in names), (x, y)) for i, n, x, y in features]
    one_page = spark.createDataFrame([(tuple({"page_id": 1, "features": made}.get(c) for c in pages.columns))], pages.schema)
    got = sorted(rows(resolve_shop_identities(one_page)))
    assert got == expected(features)
    assert (107, 7, 13) in got and (300, 241, 60) in got
